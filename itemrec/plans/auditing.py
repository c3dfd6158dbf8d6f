"""Answering past requests from what was known at their time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemrec.functions import epoch_micros, epoch_millis
from itemrec.operators.asof import DAY_MILLIS, as_of
from itemrec.operators.model import model_entries
from itemrec.operators.scoring import PREDICTION_NEIGHBORS, attach_titles, top_k_rated_neighbors, weighted_scores
from itemrec.operators.versions import usable_ratings
from itemrec.plans import common
from itemrec.sources.tables import read_tables


def _in_force(requests: DataFrame, cells: DataFrame, value: str, stage: Callable[[DataFrame, str], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The requests with ``<value>_id``, naming the cell of their item in force
    at their time, without those that have none; and the cells by that name.

    Only versions take part in the as-of join. The values follow by an equal
    join on stored tables, which Spark can split for a popular item."""
    name = f"{value}_id"
    named = F.concat_ws("@", "item_id", "version").alias(name)
    found = as_of(requests.withColumn("version", epoch_millis("requested_at")),
                  cells.select("item_id", "version", F.col("version").alias("_newest")).distinct(),
                  ["item_id"], "version", "_newest")
    found = found.where(F.col("_newest").isNotNull()).drop("version").withColumnRenamed("_newest", "version")
    best = cells.groupBy("item_id", "version").agg(F.max(value).alias(value))
    return stage(found.select("*", named).drop("version"), f"asked-{value}"), stage(best.select(named, value), f"past-{value}")


def predict_as_of(requests: DataFrame, rating_cells: DataFrame, model_cells: DataFrame, title_cells: DataFrame,
                  k: int = PREDICTION_NEIGHBORS, stage: Callable[[DataFrame, str], DataFrame] | None = None) -> DataFrame:
    """(request_id, user_id, item_id, score, title) for each request that had a
    prediction when it was asked.

    Ratings count from when they were ingested, lists and titles from their
    version. Of what was there, the greatest version holds, as for a
    prediction made now; what came later changes nothing."""
    stage = stage or (lambda df, name: df)
    asked = requests.select("request_id", "user_id", "item_id", "requested_at")
    asked, titles = _in_force(asked, title_cells, "title", stage)
    asked, lists = _in_force(asked, model_cells, "top_items", stage)
    entries = stage(model_entries(lists.withColumnRenamed("top_items_id", "item_id")).withColumnRenamed("item_id", "top_items_id"), "past-entries")
    wanted = asked.join(entries.drop("position"), "top_items_id").select(
        "request_id", "user_id", "neighbor_id", "similarity", epoch_micros("requested_at").alias("micros")
    )
    writes = usable_ratings(rating_cells).select(
        "user_id", F.col("item_id").alias("neighbor_id"), epoch_micros("ingested_at").alias("micros"), F.struct("version", "rating").alias("cell")
    )
    rated = as_of(wanted, writes, ["user_id", "neighbor_id"], "micros", "cell", 1000 * DAY_MILLIS)
    rated = rated.where(F.col("cell").isNotNull()).withColumn("rating", F.col("cell.rating"))
    scores = weighted_scores(top_k_rated_neighbors(rated, k, ["request_id"]), ["request_id"])
    scored = scores.join(asked.select("request_id", "user_id", "item_id", "title_id"), "request_id")
    return attach_titles(scored, titles.withColumnRenamed("title_id", "item_id"), "title_id").select(
        "request_id", "user_id", "item_id", "score", "title"
    )


def replay_requests(spark: SparkSession, tables_dir: str, k: int = PREDICTION_NEIGHBORS) -> DataFrame:
    """Every request answered as it would have been when it was asked, to audit
    past predictions. Repeated requests each get a row."""
    tables = read_tables(spark, tables_dir, "score_requests", "rating_cells", "model_cells", "title_cells")
    return predict_as_of(*tables, k=k, stage=common.stager(spark))
