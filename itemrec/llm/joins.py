"""Joins of wide rows, such as whole texts, with few narrow ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few numbers that are sent to every task, about 64 MB there.
SENT_ROWS = 2_000_000


def sent(narrow: DataFrame, most_rows: int = SENT_ROWS) -> DataFrame:
    """``narrow``, a stored table with a few numbers in a row, marked to be
    sent to all tasks of a join, so that the wide side stays where it is. With
    more than ``most_rows`` it is left as it is, and the join shuffles both."""
    return F.broadcast(narrow) if narrow.count() <= most_rows else narrow
