"""Inputs every job resolves the same way."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from itemrec.operators.model import model_entries
from itemrec.operators.versions import current_model, current_ratings, current_titles
from itemrec.session import stage as _stage
from itemrec.sources import store
from itemrec.sources.tables import read_table


def now_millis() -> int:
    return int(time.time() * 1000)


def ratings(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Current (user_id, item_id, rating) cells, of the ratings table at ``table`` if it is given."""
    if table:
        return store.scan_ratings(spark, table)
    return current_ratings(read_table(spark, tables_dir, "rating_cells")).select(
        "user_id", "item_id", "rating"
    )


def titles(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Current (item_id, title), of the titles table at ``table`` if it is given."""
    if table:
        return store.scan_titles(spark, table)
    return current_titles(read_table(spark, tables_dir, "title_cells")).select("item_id", "title")


def model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current (item_id, top_items, version)."""
    return current_model(read_table(spark, tables_dir, "model_cells"))


def entries(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Usable entries of the current lists, of the model table at ``table`` if it is given."""
    if table:
        return store.scan_model(spark, table)
    return model_entries(model(spark, tables_dir))


def stager(spark: SparkSession):
    """A staging callback for operators: writes a named intermediate table
    under the scratch root and returns its reader."""
    return lambda df, name: _stage(spark, df, name)


def stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Materialise an intermediate table under the scratch root."""
    return _stage(spark, df, name)
