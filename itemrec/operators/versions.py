"""Resolving versioned cells to their current values.

Every stored table keeps all versions of a cell; readers see the newest.
Resolution is one hash aggregation keyed by the cell, which combines
map-side, so repeated writes of one cell never travel twice and a hot user
is spread over its (user, item) keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemrec.functions import is_finite


def usable_ratings(cells: DataFrame) -> DataFrame:
    """Rating cells whose rating is a finite number (NaN and infinity are
    never current)."""
    return cells.where(is_finite("rating"))


def latest_cells(df: DataFrame, keys: list[str], value: str, version: str = "version") -> DataFrame:
    """Per key, the value at the greatest version; on a version tie the greater
    value wins. Returns ``keys + [value, version]``."""
    best = F.max(F.struct(F.col(version).alias("v"), F.col(value).alias("x"))).alias("best")
    return df.groupBy(*keys).agg(best).select(
        *keys, F.col("best.x").alias(value), F.col("best.v").alias(version)
    )


#: Rows that one task resolves at most, on average. The keys it holds take
#: some hundred bytes a row.
TASK_ROWS = 1 << 19
#: Smaller tables are dealt as the session's settings say.
MIN_TASKS = 8


def dealt_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` dealt by ``keys`` over tasks whose number follows the rows, so
    the memory of a task stays the same however large the table is."""
    return dealt_for(df, keys, df.count())


def dealt_for(df: DataFrame, keys: list[str], n_rows: int) -> DataFrame:
    """The same where ``n_rows``, about the number of rows, is known without counting them."""
    n_tasks = -(-n_rows // TASK_ROWS)
    return df.repartition(n_tasks, *keys) if n_tasks > MIN_TASKS else df.repartition(*keys)


def latest_numeric_cells(df: DataFrame, keys: list[str], value: str, version: str = "version") -> DataFrame:
    """``latest_cells`` for a numeric value, as two hash aggregations over one
    shuffle: the greatest value per (key, version), then the value of the
    greatest version. Both stay on fixed-width buffers, which a max over a
    struct cannot, and both are satisfied by one hash partitioning on the
    keys, so the rows cross the network once."""
    per_version = dealt_by(df, keys).groupBy(*keys, version).agg(F.max(value).alias(value))
    return per_version.groupBy(*keys).agg(
        F.max_by(value, version).alias(value), F.max(version).alias(version)
    )


def current_ratings(cells: DataFrame) -> DataFrame:
    """One row per (user_id, item_id): the current rating and its version."""
    return latest_numeric_cells(usable_ratings(cells), ["user_id", "item_id"], "rating")


def ratings_as_of(cells: DataFrame, as_of_version: int) -> DataFrame:
    """The ratings as they stood at ``as_of_version``: writes with a greater
    version are not yet visible."""
    return current_ratings(cells.where(F.col("version") <= F.lit(as_of_version)))


def current_titles(cells: DataFrame) -> DataFrame:
    """One row per item_id: the title at the greatest version, the greater
    string by code points on a tie, kept exactly."""
    return latest_cells(cells, ["item_id"], "title")


def current_model(cells: DataFrame) -> DataFrame:
    """One row per item_id: the neighbour list of the greatest version; on a
    version tie the list greater entry by entry (nulls lowest). Lists are
    replaced whole, so entries of older versions never appear."""
    return latest_cells(cells, ["item_id"], "top_items")


def compact_ratings(cells: DataFrame) -> DataFrame:
    """The one current row per (user_id, item_id) with all its columns: the
    greatest version, the greater rating on a tie, then the earliest
    ``ingested_at``. Readers resolve the result exactly as the input."""
    usable = usable_ratings(cells)
    best = F.min_by(
        F.struct("rating", "version", "ingested_at"),
        F.struct(-F.col("version"), -F.col("rating"), F.col("ingested_at")),
    ).alias("best")
    return usable.groupBy("user_id", "item_id").agg(best).select("user_id", "item_id", "best.*")
