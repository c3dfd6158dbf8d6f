"""Labelled documents to learn from, and those held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(doc_id: Column) -> Column:
    """True for about a third of all documents, whose labels no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def known_labels(labels: DataFrame, label: str) -> DataFrame:
    """Rows (doc_id, label) for all documents with label 0 or 1 that are not
    held out. A document labelled both ways counts as 1."""
    return (
        labels.where(F.col(label).isin(0, 1) & ~is_held_out(F.col("doc_id")))
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(label).cast("int").alias("label"))
    )


def training_labels(labels: DataFrame, label: str, limit: int) -> DataFrame:
    """At most ``limit`` rows of ``known_labels`` with each label, drawn by a
    hash of doc_id."""
    known = known_labels(labels, label)
    drawn = [known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit) for value in (0, 1)]
    return drawn[0].union(drawn[1])
