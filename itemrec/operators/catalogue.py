"""Movies that are catalogued under several ids."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))


@F.pandas_udf(T.StringType())
def caseless_title(titles: pd.Series) -> pd.Series:
    """Titles in a form that is equal for those which match whatever their
    case and whether letters are composed; white space at the ends is dropped.
    Spark has no function for Unicode's full case folding."""

    def fold(title: str | None) -> str | None:
        folded = unicodedata.normalize("NFD", title.strip(WHITE_SPACE)) if title else ""
        return unicodedata.normalize("NFD", folded.casefold())

    return titles.map(fold)


def replaced_ids(titles: DataFrame) -> DataFrame:
    """(item_id, kept_id) for each movie whose title another movie with a
    smaller id has too; the smallest id is kept. Empty titles match nothing."""
    folded = titles.select("item_id", caseless_title("title").alias("folded")).where("folded <> ''")
    kept = folded.groupBy("folded").agg(F.min("item_id").alias("kept_id"))
    return folded.join(kept, "folded").where("item_id <> kept_id").select("item_id", "kept_id")


def under_kept_ids(rows: DataFrame, replaced: DataFrame) -> DataFrame:
    """``rows`` with each replaced ``item_id`` exchanged for the one kept."""
    found = rows.join(replaced, "item_id", "left")
    return found.withColumn("item_id", F.coalesce("kept_id", "item_id")).select(*rows.columns)
