import pytest

from itemrec.operators import versions
from itemrec.plans import  reading, reports, training


def test_tasks_that_resolve_versions_follow_the_rows(spark, monkeypatch):
    monkeypatch.setattr(versions, "TASK_ROWS", 100)
    cells = spark.range(2000).selectExpr("id % 7 user_id", "id % 400 item_id", "cast(id as double) rating", "id version")
    current = versions.current_ratings(cells)
    assert versions.dealt_by(cells, ["user_id", "item_id"]).rdd.getNumPartitions() == 20
    assert current.count() == cells.select("user_id", "item_id").distinct().count()


@pytest.fixture
def table_of_ratings(spark, tmp_path):
    """A tables folder with 2,000 made-up ratings, all asked for."""
    cells = spark.range(2000).selectExpr(
        "id % 50 user_id", "id item_id", "cast(id % 5 as double) rating", "1370044800000 + id % 2 - 1 version", "timestamp_ntz'2013-06-01 00:00:00' ingested_at")
    cells.write.parquet(f"{tmp_path}/rating_cells.parquet")
    spark.range(50).selectExpr("id request_id", "id user_id", "id item_id", "timestamp_ntz'2013-06-01 00:00:00' requested_at").write.parquet(f"{tmp_path}/score_requests.parquet")
    spark.range(2000).selectExpr("id item_id", "concat('Movie ', id) title", "1L version").write.parquet(f"{tmp_path}/title_cells.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("job", [
    reading.centered_ratings,
    reading.item_norms,
    reading.user_means,
    reading.explode_profiles,
    reading.user_profiles,
    reading.ratings_as_of,
    reading.ratings_for_users,
    reports.item_rating_stats,
    reports.rating_histogram,
    training.predict_from_factors,
    reports.pair_fanout,
])
def test_jobs_deal_the_ratings_by_how_many_there_are(spark, monkeypatch, table_of_ratings, job):
    monkeypatch.setattr(versions, "TASK_ROWS", 200)
    plan = job(spark, table_of_ratings)._jdf.queryExecution().executedPlan().toString()
    dealt = [int(line.split("), REPARTITION_BY_NUM")[0].rsplit(", ", 1)[1]) for line in plan.splitlines() if "REPARTITION_BY_NUM" in line]
    assert dealt and min(dealt) >= 10
