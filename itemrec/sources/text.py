"""Result sinks: a Parquet results table and headerless CSV text folders.

CSV lines are built with Column expressions (``csv_field`` quotes only the
fields that need it), so a title is written exactly, spaces and empty
strings included, and reading a line back as CSV gives the values
unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemrec.functions import csv_field


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a reader of it: the
    plan runs once, and later actions read the written table."""
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def csv_line(columns: list[str], df: DataFrame) -> Column:
    """One CSV line of ``columns``: numbers in plain decimal, strings as CSV
    fields."""
    parts = []
    for name in columns:
        dtype = df.schema[name].dataType.typeName()
        parts.append(csv_field(F.col(name)) if dtype == "string" else F.col(name).cast("string"))
    return F.concat_ws(",", *parts)


def write_lines(df: DataFrame, path: str) -> str:
    """Write the ``line`` column of ``df`` as a text folder."""
    df.select("line").write.mode("errorifexists").text(path)
    return path


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", "line")
