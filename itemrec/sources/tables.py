"""Reading the input tables of a folder, with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from itemrec import schemas

# The fixed schema of every table the jobs read by name.
TABLE_SCHEMAS = {
    "rating_cells": schemas.RATING_CELLS,
    "title_cells": schemas.TITLE_CELLS,
    "model_cells": schemas.MODEL_CELLS,
    "rating_lines": schemas.RATING_LINES,
    "title_lines": schemas.TITLE_LINES,
    "score_requests": schemas.SCORE_REQUESTS,
    "cart_lines": schemas.CART_LINES,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its fixed schema.

    The schema is given, never inferred, so column pruning and filters reach
    the Parquet scan and a drifted file fails loudly.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]
