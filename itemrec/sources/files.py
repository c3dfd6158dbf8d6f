"""Delivered CSV files as line tables.

Lines end in LF or CRLF and are numbered from 1, so the strict parsers and
whole-file acceptance of the importers apply to files exactly as to line
tables. A large file is read in splits by several tasks; the line counts of
the splits before it give each split its first number.
The batch id of a file is a hash of its path and modification time, so a
file delivered again (a new modification time) is a new batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemrec.functions import parse_rating_line, parse_title_line


def _utc_ntz(ts):
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch)


def read_delivered_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the ``rating_lines`` shape (line_id, batch_id, file_path,
    arrived_at, line_no, line) for the text files at ``path``. A final line
    end adds no line; an empty file has no lines."""
    rows = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_path"),
        _utc_ntz(F.col("_metadata.file_modification_time")).alias("arrived_at"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )
    earlier = Window.partitionBy("file_path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("file_path", "split").count().select(
        "file_path", "split", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start")
    )
    in_split = Window.partitionBy("file_path", "split").orderBy("row")
    lines = rows.join(starts, ["file_path", "split"]).select(
        F.xxhash64("file_path", "arrived_at").alias("batch_id"),
        "file_path",
        "arrived_at",
        (F.col("start") + F.row_number().over(in_split)).cast("int").alias("line_no"),
        "line",
    )
    return lines.select(F.xxhash64("batch_id", "line_no").alias("line_id"), *lines.columns)


def read_delivered_title_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the ``title_lines`` shape for the title files at ``path``."""
    return read_delivered_files(spark, path).drop("file_path")


def _fail_on_bad_lines(checked: DataFrame, what: str) -> DataFrame:
    bad = checked.where(~F.col("valid")).select("file_path", "line_no", "line").limit(1).collect()
    if bad:
        b = bad[0]
        raise ValueError(f"bad {what} line {b['line_no']} of {b['file_path']}: {b['line']!r}")
    return checked


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Strictly read headerless ``user,movie,rating`` files as (user_id,
    item_id, rating); any bad line (header, empty or non-numeric field, NaN,
    infinity) fails the read, naming the first one found."""
    lines = read_delivered_files(spark, path)
    checked = lines.select("file_path", "line_no", "line", parse_rating_line("line").alias("p")).select(
        "file_path", "line_no", "line", "p.*"
    )
    return _fail_on_bad_lines(checked, "ratings").select("user_id", "item_id", "rating")


def read_titles_csv(spark: SparkSession, path: str) -> DataFrame:
    """Strictly read headerless ``movie,title`` CSV files as (item_id, title);
    any bad line fails the read."""
    lines = read_delivered_files(spark, path)
    checked = lines.select("file_path", "line_no", "line", parse_title_line("line").alias("p")).select(
        "file_path", "line_no", "line", "p.*"
    )
    return _fail_on_bad_lines(checked, "titles").select("item_id", "title")
