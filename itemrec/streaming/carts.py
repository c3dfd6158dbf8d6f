"""Cart recommendations kept current as cart lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from itemrec.functions import round9, score_text
from itemrec.operators.recommend import sort_recommendations
from itemrec.operators.scoring import attach_titles
from itemrec.operators.versions import latest_numeric_cells
from itemrec.sources.cells import CellTable
from itemrec.streaming.sinks import once_per_epoch

CART_SCORES = T.StructType(
    [
        T.StructField("cart_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("version", T.LongType()),
    ]
)


def cart_scores_stream(cart_lines: DataFrame, entries: DataFrame, table: CellTable, checkpoint: str,
                       name: str = "cart-scores", available_now: bool = True) -> StreamingQuery:
    """Keep every cart's candidate scores current in ``table``.

    Repeated cart lines are dropped by streaming de-duplication, each new
    cart item meets its (static) neighbour list, and the summed similarity
    per (cart, candidate) is stateful, so late lines are simply added in.
    Each micro-batch upserts the changed candidates, versioned by the
    table's commits, so those of a stream begun anew replace older ones.
    """
    scores = (
        cart_lines.select("cart_id", "item_id")
        .dropDuplicates(["cart_id", "item_id"])
        .join(entries.select("item_id", "neighbor_id", "similarity"), "item_id")
        .groupBy("cart_id", "neighbor_id")
        .agg(F.sum("similarity").alias("score"))
        .select("cart_id", F.col("neighbor_id").alias("item_id"), "score")
    )

    def write(batch: DataFrame, tag: str) -> None:
        version = F.lit(table.next_commit()).cast("long")
        table.append(batch.withColumn("version", version), source=tag)

    sink = once_per_epoch(table, name, write)
    writer = scores.writeStream.outputMode("update").foreachBatch(sink).option(
        "checkpointLocation", checkpoint
    ).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_recommendations(table: CellTable, titles: DataFrame) -> DataFrame:
    """Each cart's current recommendations from the score table: the newest
    score per candidate, titled and numbered by ascending score."""
    current = latest_numeric_cells(table.read(), ["cart_id", "item_id"], "score")
    scored = current.select("cart_id", "item_id", round9("score").alias("score"))
    titled = attach_titles(scored, titles)
    return sort_recommendations(titled).select(
        "cart_id", "item_id", "score", score_text("score").alias("score_str"), "title", "position"
    )
