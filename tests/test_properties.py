import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from itemrec.operators import similarity as sim
from itemrec.operators.model import model_entries, model_triples, pack_triples
from itemrec.operators.ratings import explode_profiles, user_profiles
from itemrec.operators.scoring import rated_neighbors, top_k_rated_neighbors, weighted_scores
from tests.helpers import ratings_df
from tests.test_similarity import _brute_force

HALVES = st.sampled_from([0.0, 0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0, 10.0])
CELLS = st.dictionaries(
    st.tuples(st.integers(1, 6), st.integers(1, 7)), HALVES, min_size=1, max_size=30
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _rows(cells):
    return [(u, i, r) for (u, i), r in sorted(cells.items())]


@SETTINGS
@given(CELLS, st.sampled_from([1, 2, 3, 256]))
def test_similarity_matches_brute_force(spark, cells, block_rows):
    rows = _rows(cells)
    got = {(r[0], r[1]): r[2] for r in sim.adjusted_cosine(ratings_df(spark, rows), block_rows).collect()}
    want = _brute_force(rows)
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert got[key] == pytest.approx(value, abs=1e-8)
        assert -1 - 1e-9 <= got[key] <= 1 + 1e-9
        assert got[key] == got[(key[1], key[0])]


@SETTINGS
@given(CELLS)
def test_partitioning_changes_nothing(spark, cells):
    df = ratings_df(spark, _rows(cells))
    a = sorted(sim.adjusted_cosine(df).collect())
    b = sorted(sim.adjusted_cosine(df.repartition(5)).collect())
    assert a == b


@SETTINGS
@given(CELLS, st.integers(1, 3))
def test_scores_lie_between_used_ratings(spark, cells, k):
    df = ratings_df(spark, _rows(cells))
    model = sim.train_neighbor_lists(df, model_size=3)
    entries = model_entries(model.withColumn("version", F.lit(1)))
    requests = df.select("user_id", "item_id")
    rated = rated_neighbors(requests, entries, df)
    top = top_k_rated_neighbors(rated, k)
    used = {}
    for r in top.collect():
        used.setdefault((r["user_id"], r["item_id"]), []).append(r["rating"])
    for r in weighted_scores(top).collect():
        values = used[(r["user_id"], r["item_id"])]
        assert len(values) <= k
        assert min(values) - 1e-9 <= r["score"] <= max(values) + 1e-9
    for lst in model.collect():
        assert 1 <= len(lst["top_items"]) <= 3


@SETTINGS
@given(CELLS)
def test_profiles_and_lists_round_trip(spark, cells):
    df = ratings_df(spark, _rows(cells))
    back = explode_profiles(user_profiles(df))
    assert sorted(back.collect()) == sorted(df.collect())
    model = sim.train_neighbor_lists(df, model_size=4).withColumn("version", F.lit(1))
    packed = pack_triples(model_triples(model))
    assert sorted(packed.collect()) == sorted(model.select("item_id", "top_items").collect())
