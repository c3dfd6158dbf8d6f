"""Reading and writing the recommender's own versioned tables by path.

These are the table-level entry points a job uses: scans resolve versions
(the newest cell wins) and writers append a commit with the given version,
so no existing file is ever rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemrec import schemas
from itemrec.operators.model import model_entries, model_for_items
from itemrec.operators.ratings import ratings_for_users
from itemrec.operators.versions import current_model, current_ratings, current_titles
from itemrec.sources.cells import CellTable
from itemrec.sources.text import csv_line, write_lines


def _version(version: int | Column) -> Column:
    return (version if isinstance(version, Column) else F.lit(version)).cast("long").alias("version")


def write_ratings(spark: SparkSession, ratings: DataFrame, path: str, version: int | Column) -> int:
    """Upsert (user_id, item_id, rating) cells at ``version``: one commit
    appended to the ratings table, other cells untouched."""
    rows = ratings.select("user_id", "item_id", "rating", _version(version), F.lit(None).alias("ingested_at"))
    return CellTable(spark, path, schemas.RATING_CELLS).append(rows)


def write_titles(spark: SparkSession, titles: DataFrame, path: str, version: int | Column) -> int:
    """Upsert (item_id, title) cells at ``version``."""
    return CellTable(spark, path, schemas.TITLE_CELLS).append(titles.select("item_id", "title", _version(version)))


def write_model(spark: SparkSession, model: DataFrame, path: str, version: int | Column,
                mode: str = "upsert") -> int:
    """Write neighbour lists at ``version``. ``upsert`` appends (other items
    keep their lists; a list is replaced whole), ``overwrite`` atomically
    replaces the table."""
    table = CellTable(spark, path, schemas.MODEL_CELLS)
    rows = model.select("item_id", "top_items", _version(version))
    if mode == "overwrite":
        return table.replace(rows)
    if mode == "upsert":
        return table.append(rows)
    raise ValueError(f"unknown mode {mode!r}")


def scan_ratings(spark: SparkSession, path: str, users: DataFrame | list[int] | None = None) -> DataFrame:
    """Current (user_id, item_id, rating) of the ratings table, optionally for
    some users (a list, pushed into the scan, or a DataFrame, semi-joined)."""
    cells = CellTable(spark, path, schemas.RATING_CELLS).read()
    if isinstance(users, list):
        cells = cells.where(F.col("user_id").isin(users))
    current = current_ratings(cells).select("user_id", "item_id", "rating")
    return ratings_for_users(current, users) if isinstance(users, DataFrame) else current


def scan_titles(spark: SparkSession, path: str) -> DataFrame:
    """Exactly one current (item_id, title) per movie."""
    return current_titles(CellTable(spark, path, schemas.TITLE_CELLS).read()).select("item_id", "title")


def scan_model(spark: SparkSession, path: str, items: DataFrame | list[int] | None = None) -> DataFrame:
    """Usable entries (item_id, position, neighbor_id, similarity) of the
    current lists, optionally for some items. Versions are resolved on whole
    lists before they are flattened, so entries of older lists never show."""
    cells = CellTable(spark, path, schemas.MODEL_CELLS).read()
    if isinstance(items, list):
        cells = cells.where(F.col("item_id").isin(items))
    model = current_model(cells)
    if isinstance(items, DataFrame):
        model = model_for_items(model, items)
    return model_entries(model)


def write_results_csv(df: DataFrame, path: str, columns: list[str]) -> str:
    """Write ``columns`` of ``df`` as headerless CSV lines in a text folder;
    strings are quoted only when they hold a comma, quote, CR or LF."""
    return write_lines(df.select(csv_line(columns, df).alias("line")), path)
