"""Movies under several ids, carts as training data, factors, and the whole run
from files. All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from itemrec.operators.asof import as_of
from itemrec.operators.catalogue import replaced_ids, under_kept_ids
from itemrec.operators.factors import learn_factors, predict_by_factors
from itemrec.plans import auditing, common, training
from itemrec.sources.store import scan_model, scan_ratings, scan_titles
from tests.helpers import ratings_df, titles_df


def test_equal_titles_share_the_smallest_id(spark):
    titles = titles_df(spark, {
        5: "Straße (1990)", 3: "STRASSE (1990)\u3000", 9: " strasse (1990)", 4: "Café", 8: "CAFÉ", 1: "", 2: " ", 7: None, 6: "Strase (1990)",
    })
    replaced = replaced_ids(titles)
    assert {tuple(row) for row in replaced.collect()} == {(5, 3), (9, 3), (8, 4)}
    ratings = ratings_df(spark, [(1, 9, 2.0), (1, 1, 1.0)])
    assert {tuple(row) for row in under_kept_ids(ratings, replaced).collect()} == {(1, 3, 2.0), (1, 1, 1.0)}


def test_factors_beat_the_means(spark):
    rows = [(u, i, 3.0 + (u % 2 * 2 - 1) * (i % 2 * 2 - 1)) for u in range(40) for i in range(1 << 40, (1 << 40) + 30) if (u * 7 + i) % 5]
    users, items = learn_factors(ratings_df(spark, rows), common.stager(spark))
    asked = ratings_df(spark, [(u, i, 3.0 + (u % 2 * 2 - 1) * (i % 2 * 2 - 1)) for u in range(40) for i in range(1 << 40, (1 << 40) + 30) if not (u * 7 + i) % 5] + [(99, 1, 1.0)])
    found = predict_by_factors(asked, users, items)
    assert found.count() == asked.count() - 1
    # Every user and every movie has the mean 3, which is wrong by 1 each time.
    assert found.agg(F.avg(F.abs(F.col("rating") - F.col("prediction")))).first()[0] < 0.5


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_as_of_sees_what_was_written_by_then(spark, block):
    writes = spark.createDataFrame([(1, 10, 5), (1, 20, 3), (1, 30, 9), (1, 30, 8), (2, 5, 1)], "k long, t long, v long")
    asked = [(1, 9, "a"), (1, 10, "b"), (1, 29, "c"), (1, 30, "d"), (1, 99, "e"), (2, 4, "f"), (3, 50, "g"), (1, 10, "b")]
    got = as_of(spark.createDataFrame(asked, "k long, t long, name string"), writes, ["k"], "t", "v", block)
    assert sorted(tuple(r) for r in got.select("name", "v").collect() if r["v"]) == [("b", 5), ("b", 5), ("c", 5), ("d", 9), ("e", 9)]
    assert got.count() == len(asked)


def test_later_data_changes_no_replayed_request(spark):
    def tables(late):
        at = "TIMESTAMP_NTZ'2020-01-01 00:00:00'"
        now = 1577836800000
        requests = spark.sql(f"SELECT 1L request_id, 7L user_id, 10L item_id, {at} requested_at UNION ALL SELECT 2L, 7L, 10L, {at} - INTERVAL 2 DAY")
        cells = [f"(7L, 11L, 4D, 50L, {at})", f"(7L, 11L, 2D, 40L, {at} - INTERVAL 1 DAY)"] + [f"(7L, 11L, 1D, 60L, {at} + INTERVAL 1 MICROSECOND)"] * late
        lists = [f"(10L, array(struct(11L, 0.5D)), {now - 9 * 86400000}L)"] + [f"(10L, array(struct(12L, 0.5D)), {now + 1}L)"] * late
        titles = [f"(10L, 'old', {now}L)"] + [f"(10L, 'new', {now + 1}L)"] * late
        return (
            requests,
            spark.sql("SELECT * FROM VALUES " + ",".join(cells) + " AS t(user_id, item_id, rating, version, ingested_at)"),
            spark.sql("SELECT item_id, transform(l, x -> struct(x.col1 AS item_id, x.col2 AS similarity)) top_items, version FROM VALUES " + ",".join(lists) + " AS t(item_id, l, version)"),
            spark.sql("SELECT * FROM VALUES " + ",".join(titles) + " AS t(item_id, title, version)"),
        )

    for late in (0, 1):
        # The earlier request had neither a title nor a rating to go by.
        assert [tuple(row) for row in auditing.predict_as_of(*tables(late)).collect()] == [(1, 7, 10, 4.0, "old")]
