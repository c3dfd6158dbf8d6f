import csv
import io

import pytest
from pyspark.sql import functions as F

from itemrec.functions import csv_field, epoch_millis, score_text, utc_day


def test_score_text_rounds_halves_up(spark):
    df = spark.createDataFrame([(0.03125,), (1234.5,), (5.0,), (0.0,), (2.00005,)], "s double")
    assert [r[0] for r in df.select(score_text("s")).collect()] == [
        "0.0313", "1234.5000", "5.0000", "0.0000", "2.0001"
    ]


def test_csv_field_round_trip(spark):
    # Made-up titles with every character that needs quoting.
    titles = ['x, "y"', "plain", " spaced ", "", 'quote"inside', "line\nbreak"]
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    lines = [r[0] for r in df.select(F.concat_ws(",", F.lit("1"), csv_field("t"))).collect()]
    assert lines[0] == '1,"x, ""y"""'
    assert lines[1] == "1,plain"
    for line, title in zip(lines, titles):
        assert next(csv.reader(io.StringIO(line))) == ["1", title]


def test_epoch_millis_and_day(spark):
    df = spark.createDataFrame([("2012-08-15 13:45:14.883",)], "s string").select(
        F.col("s").cast("timestamp_ntz").alias("t")
    )
    row = df.select(epoch_millis("t").alias("ms"), utc_day(epoch_millis("t")).alias("d")).first()
    assert row["ms"] == 1345038314883
    assert str(row["d"]) == "2012-08-15"
