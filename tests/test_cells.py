from pyspark.sql import functions as F

from itemrec import schemas
from itemrec.operators.versions import current_model, current_ratings
from itemrec.plans.training import store_model
from itemrec.session import new_work_dir
from itemrec.sources.cells import CellTable
from tests.helpers import as_lists, model_df


def _cells(spark, rows):
    return spark.createDataFrame(
        [(u, i, r, v, None) for u, i, r, v in rows],
        "user_id long, item_id long, rating double, version long, ingested_at timestamp_ntz",
    )


def test_newest_version_wins_then_greater_rating(spark):
    rows = [(1, 10, 3.0, 1), (1, 10, 4.5, 2), (1, 11, 2.0, 5), (1, 11, 1.0, 5), (1, 12, float("nan"), 9),
            (1, 12, 2.5, 3), (1, 13, float("inf"), 1)]
    got = {(r[0], r[1]): (r[2], r[3]) for r in current_ratings(_cells(spark, rows)).collect()}
    assert got == {(1, 10): (4.5, 2), (1, 11): (2.0, 5), (1, 12): (2.5, 3)}


def test_upsert_and_overwrite(spark):
    v1 = model_df(spark, {1: [(2, 0.8)], 2: [(1, 0.8)]})
    v2 = model_df(spark, {1: [(3, 0.6)]}).select("item_id", "top_items")
    upsert = CellTable(spark, new_work_dir(spark, "model"), schemas.MODEL_CELLS)
    upsert.append(v1)
    store_model(spark, v2, 2, upsert, "upsert")
    assert as_lists(current_model(upsert.read())) == {1: [(3, 0.6)], 2: [(1, 0.8)]}
    over = CellTable(spark, new_work_dir(spark, "model"), schemas.MODEL_CELLS)
    over.append(v1)
    store_model(spark, v2, 2, over, "overwrite")
    assert as_lists(current_model(over.read())) == {1: [(3, 0.6)]}


def test_ledger_and_uncommitted_folders(spark):
    table = CellTable(spark, new_work_dir(spark, "cells"), schemas.IMPORTED_RATINGS)
    rows = spark.createDataFrame(
        [(7, 1, 1, 10, 4.0, 100), (7, 2, 1, 11, 3.0, 100), (8, 1, 2, 10, 5.0, 200)],
        "batch_id long, line_no int, user_id long, item_id long, rating double, version long",
    )
    table.append(rows, batch_col="batch_id")
    # A write that crashed before its log entry: data on disk, never visible.
    rows.write.parquet(f"{table.path}/data/commit=1")
    assert table.read().count() == 3
    assert sorted(r[0] for r in table.committed_batches().collect()) == [7, 8]
    table.replace(rows.where(F.col("batch_id") == 8))
    assert table.read().count() == 1
    assert sorted(r[0] for r in table.committed_batches().collect()) == [7, 8]


def test_table_scans_and_writers(spark):
    from itemrec.sources.store import scan_model, scan_ratings, scan_titles, write_model, write_ratings, write_titles

    ratings_path, titles_path, model_path = (new_work_dir(spark, n) for n in ("r", "t", "m"))
    r = spark.createDataFrame([(1, 10, 3.0), (1, 11, 2.0), (2, 10, 5.0)], "user_id long, item_id long, rating double")
    write_ratings(spark, r, ratings_path, 1)
    write_ratings(spark, r.where("item_id = 10").withColumn("rating", F.lit(4.5)), ratings_path, 2)
    got = sorted(tuple(x) for x in scan_ratings(spark, ratings_path, users=[1]).collect())
    assert got == [(1, 10, 4.5), (1, 11, 2.0)]
    write_titles(spark, spark.createDataFrame([(10, "Old")], "item_id long, title string"), titles_path, 1)
    write_titles(spark, spark.createDataFrame([(10, "New")], "item_id long, title string"), titles_path, 2)
    assert [tuple(x) for x in scan_titles(spark, titles_path).collect()] == [(10, "New")]
    write_model(spark, model_df(spark, {1: [(2, 0.8), (3, 0.1)], 2: [(1, 0.8)]}), model_path, 1)
    write_model(spark, model_df(spark, {1: [(3, 0.6)]}), model_path, 2)
    entries = sorted((x["item_id"], x["neighbor_id"], x["similarity"]) for x in scan_model(spark, model_path).collect())
    assert entries == [(1, 3, 0.6), (2, 1, 0.8)]
    assert scan_model(spark, model_path, items=[2]).count() == 1


def test_strict_csv_readers(spark, tmp_path):
    import pytest

    from itemrec.sources.files import read_ratings_csv, read_titles_csv

    good = tmp_path / "good"
    good.mkdir()
    (good / "r.csv").write_text("1,10,4.0\n2,11,0.0\n")
    assert sorted(tuple(x) for x in read_ratings_csv(spark, str(good)).collect()) == [(1, 10, 4.0), (2, 11, 0.0)]
    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "r.csv").write_text("1,10,4.0\n1,,3.0\n")
    with pytest.raises(ValueError, match="line 2"):
        read_ratings_csv(spark, str(bad))
    titles = tmp_path / "titles"
    titles.mkdir()
    # Made-up titles with quoting.
    (titles / "t.csv").write_text('7,"x, ""y"""\n8,Plain\n')
    assert sorted(tuple(x) for x in read_titles_csv(spark, str(titles)).collect()) == [(7, 'x, "y"'), (8, "Plain")]
