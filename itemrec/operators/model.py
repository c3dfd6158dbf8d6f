"""Neighbour lists: flattening, packing and request filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def model_triples(model: DataFrame) -> DataFrame:
    """One row per stored entry: (item_id, position, neighbor_id, similarity),
    position 1-based, null entries and repeats kept; an empty list gives no
    rows."""
    return model.select(
        "item_id", F.posexplode("top_items").alias("_pos", "_entry")
    ).select(
        "item_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_entry.item_id").alias("neighbor_id"),
        F.col("_entry.similarity").alias("similarity"),
    )


def model_entries(model: DataFrame) -> DataFrame:
    """The usable entries of the lists: (item_id, position, neighbor_id,
    similarity) without entries that are null or have a null field."""
    return model_triples(model).where(
        F.col("neighbor_id").isNotNull() & F.col("similarity").isNotNull()
    )


def pack_triples(triples: DataFrame) -> DataFrame:
    """Inverse of ``model_triples``: lists rebuilt in position order."""
    entries = F.sort_array(
        F.collect_list(F.struct("position", F.struct(F.col("neighbor_id").alias("item_id"), "similarity").alias("e")))
    )
    return triples.groupBy("item_id").agg(F.transform(entries, lambda x: x["e"]).alias("top_items"))


def model_for_items(model: DataFrame, items: DataFrame) -> DataFrame:
    """Lists of the items that occur in ``items.item_id``."""
    return model.join(items.select("item_id"), "item_id", "left_semi")


def explode_model(model: DataFrame) -> DataFrame:
    """Neighbour arrays as (item_id, neighbor_id, similarity) triples; the
    inner ``item_id`` of an entry becomes ``neighbor_id``."""
    return model_entries(model).select("item_id", "neighbor_id", "similarity")
