import pytest

from itemrec.operators.model import model_entries
from itemrec.operators.scoring import predict
from tests.helpers import model_df, ratings_df, titles_df

MODEL = {1: [(2, 0.8), (4, 0.5), (3, 0.5), (5, 0.2)], 2: [(1, 0.8), (3, 0.4)], 6: [(2, 0.3)]}
RATINGS = [(7, 3, 2.0), (7, 4, 4.0), (7, 5, 5.0), (8, 1, 1.0), (8, 2, 3.0)]
TITLES = {i: f"Item {i}" for i in range(1, 5)}


def _requests(spark, pairs):
    return spark.createDataFrame(pairs, "user_id long, item_id long")


@pytest.mark.parametrize("k,expected", [(1, "4.0000"), (2, "3.0000"), (3, "3.3333")])
def test_predictions_take_k_after_join(spark, k, expected):
    # (7, 1) asked twice, plus an untitled item and an unknown user.
    req = _requests(spark, [(7, 1), (7, 1), (8, 2), (8, 6), (9, 1)])
    out = predict(req, model_entries(model_df(spark, MODEL)), ratings_df(spark, RATINGS),
                  titles_df(spark, TITLES), k).collect()
    got = {(r["user_id"], r["item_id"]): r["score_str"] for r in out}
    assert got == {(7, 1): expected, (8, 2): "1.0000"}


def test_single_pair_score(spark):
    out = predict(_requests(spark, [(100, 10)]), model_entries(model_df(spark, {10: [(11, 0.5)]})),
                  ratings_df(spark, [(100, 10, 5.0), (100, 11, 5.0), (100, 20, 0.0)]),
                  titles_df(spark, {10: "Movie 10", 11: "Movie 11"}), 30).collect()
    assert [(r["user_id"], r["item_id"], r["score_str"], r["title"]) for r in out] == [
        (100, 10, "5.0000", "Movie 10")
    ]


def test_null_entries_are_ignored(spark):
    model = spark.createDataFrame(
        [(1, [(2, 0.5), None, (3, None), (None, 0.4)], 1)],
        "item_id long, top_items array<struct<item_id:long,similarity:double>>, version long",
    )
    assert [(r["neighbor_id"], r["position"]) for r in model_entries(model).collect()] == [(2, 1)]
