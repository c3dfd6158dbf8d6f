import pytest

from itemrec.plans import reading


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_m_is_limited_before_the_shuffle(spark, small_tables):
    plan = _plan(reading.top_m_neighbors(spark, small_tables))
    assert "WindowGroupLimit" in plan


def test_scan_reads_only_needed_columns(spark, small_tables):
    plan = _plan(reading.current_ratings(spark, small_tables))
    assert "ingested_at" not in plan.split("ReadSchema")[1].split("\n")[0]
