"""As-of joins: what a table held at the time of each question.

Questions and writes of a key are put in one order of time, and the greatest
value written so far is carried along. That costs one shuffle and grows with
the number of rows, while a join on the key with a time condition would meet
every write with every question. The order is kept within blocks of time and
the value before each block is added, so a task orders one key's rows of one
block and never a popular key's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MILLIS = 86_400_000


def as_of(questions: DataFrame, writes: DataFrame, keys: list[str], time: str, value: str,
          block: int = DAY_MILLIS) -> DataFrame:
    """``questions`` with ``value``: the greatest value that ``writes`` (keys,
    time, value) hold for the same keys at or before the question's time, null
    if there is none.

    ``time`` is a whole number in both tables and ``block`` how much of it one
    task orders. A value that depends on more than one column is a struct of
    them, most significant first."""
    asked = [c for c in questions.columns if c not in (*keys, time)]
    events = writes.select(*keys, time, value, F.lit(None).cast(questions.select(F.struct(F.lit(True), *asked)).schema[0].dataType).alias("_asked")).union(
        questions.select(*keys, time, F.lit(None).cast(writes.schema[value].dataType), F.struct(F.lit(True), *asked))
    )
    events = events.withColumn("_block", F.floor(F.col(time) / F.lit(block)))
    # Rows of equal time see each other: a write at the very time of a question counts.
    within = Window.partitionBy(*keys, "_block").orderBy(time).rangeBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = events.groupBy(*keys, "_block").agg(F.max(value).alias("_most"), F.max(F.col("_asked").isNotNull()).alias("_has_question"))
    before = blocks.withColumn("_before", F.max("_most").over(earlier)).where("_has_question").select(*keys, "_block", "_before")
    answered = events.withColumn("_within", F.max(value).over(within)).where(F.col("_asked").isNotNull())
    return answered.join(before, [*keys, "_block"]).select(
        *keys, time, *(F.col("_asked")[c].alias(c) for c in asked), F.greatest("_within", "_before").alias(value)
    )
