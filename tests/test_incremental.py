import datetime

from pyspark.sql import functions as F

from itemrec import schemas
from itemrec.operators import similarity as sim
from itemrec.operators.versions import current_model, current_ratings
from itemrec.plans.training import refresh_model, store_model, touched_items, trained_through
from itemrec.session import new_work_dir
from itemrec.sources.cells import CellTable
from tests.helpers import as_lists


def _cells(spark, rows):
    return spark.createDataFrame(
        [(u, i, float(r), v, None) for u, i, r, v in rows],
        "user_id long, item_id long, rating double, version long, ingested_at timestamp_ntz",
    )


def test_refresh_equals_full_retrain(spark):
    old = [(u, i, (u * 3 + i * 7) % 5 + 0.5, 10) for u in range(1, 9) for i in range(1, 12) if (u + i) % 3]
    # Newer cells: a re-rating and a new rating, plus a separate group of
    # items (20, 21) rated only by users 50 and 51 that no new cell reaches.
    new = [(2, 4, 0.5, 20), (3, 9, 5.0, 20)]
    side = [(50, 20, 4.0, 10), (50, 21, 3.0, 10), (50, 22, 1.0, 10), (51, 20, 2.0, 10), (51, 21, 3.5, 10),
            (51, 22, 5.0, 10)]
    before = _cells(spark, old + side)
    table = CellTable(spark, new_work_dir(spark, "model"), schemas.MODEL_CELLS)
    lists = sim.train_neighbor_lists(current_ratings(before).select("user_id", "item_id", "rating"))
    store_model(spark, lists, 100, table, trained_through=10)
    assert trained_through(table) == 10

    after = _cells(spark, old + side + new)
    refresh_model(spark, after, table, 200)
    got = current_model(table.read())
    full = as_lists(sim.train_neighbor_lists(current_ratings(after).select("user_id", "item_id", "rating")))
    assert as_lists(got) == full
    versions = {r["item_id"]: r["version"] for r in got.collect()}
    assert {versions[i] for i in (20, 21, 22) if i in versions} == {100}
    assert trained_through(table) == 20
    assert got.where(F.col("version") == 200).count() > 0


def test_late_cells_are_found_and_few_pairs_are_formed(spark):
    early, late = datetime.datetime(2020, 1, 1), datetime.datetime(2020, 2, 1)
    rows = [(u, i, (u * 3 + i * 7) % 5 + 0.5, 10, early) for u in range(1, 9) for i in range(1, 12) if (u + i) % 3]
    rows += [(50, 20, 4.0, 10, early), (50, 21, 3.0, 10, early), (51, 20, 2.0, 10, early), (51, 21, 3.5, 10, early), (51, 22, 1.0, 10, early)]
    schema = "user_id long, item_id long, rating double, version long, ingested_at timestamp_ntz"
    before = spark.createDataFrame(rows, schema)
    table = CellTable(spark, new_work_dir(spark, "model"), schemas.MODEL_CELLS)
    refresh_model(spark, before, table, 100)
    # Older than every stored cell, but it arrives after the training.
    after = spark.createDataFrame([*rows, (50, 22, 5.0, 1, late)], schema)
    mark = trained_through(table)
    refresh_model(spark, after, table, 200)
    ratings = current_ratings(after).select("user_id", "item_id", "rating")
    assert as_lists(current_model(table.read())) == as_lists(sim.train_neighbor_lists(ratings))

    reached = touched_items(after, ratings, mark + 1)
    assert {r[0] for r in reached.collect()} == {20, 21, 22}
    assert sim.half_similarities(ratings, items=reached).count() == 3 < sim.half_similarities(ratings).count()
