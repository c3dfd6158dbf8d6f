"""Scalar Column helpers; all of them stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Computed doubles are rounded to this many decimals before they are
# compared, ranked or filtered, so that the order of floating-point sums
# cannot change a result.
DECIMALS = 9

# Scores are printed with this many decimals.
SCORE_DECIMALS = 4


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: Column | str) -> Column:
    """True for a double that is neither NaN nor infinite (null stays null)."""
    c = _col(c)
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def round9(c: Column | str) -> Column:
    """Round half up to the fixed number of decimals."""
    return F.round(_col(c), DECIMALS)


def score_text(c: Column | str) -> Column:
    """A score as text with four decimals, halves rounded up (0.03125 -> 0.0313).

    The double is first read as its nine-decimal value, then rounded as a
    decimal, so binary noise below the ninth decimal cannot flip a half.
    Values too large for a decimal fall back to Java formatting.
    """
    c = _col(c)
    as_decimal = F.round(round9(c).cast("decimal(38,9)"), SCORE_DECIMALS)
    return F.when(F.abs(c) < F.lit(1e27), as_decimal.cast("string")).otherwise(
        F.format_string("%.4f", c)
    )


def csv_field(c: Column | str) -> Column:
    """A string as one CSV field: quoted, with inner quotes doubled, only when
    it holds a comma, a double quote, CR or LF; otherwise written exactly."""
    c = _col(c)
    needs_quotes = c.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.regexp_replace(c, '"', '""'), F.lit('"'))
    return F.when(needs_quotes, quoted).otherwise(c)


def epoch_micros(c: Column | str) -> Column:
    """Microseconds since 1970 of a timestamp without time zone, read as UTC
    and independent of the session time zone."""
    return F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), _col(c))


def epoch_millis(c: Column | str) -> Column:
    """Whole milliseconds since 1970 of such a timestamp."""
    return F.floor(epoch_micros(c) / F.lit(1000)).cast("long")


def utc_day(millis: Column | str) -> Column:
    """The UTC calendar date of a time given in milliseconds since 1970."""
    return F.date_from_unix_date(F.floor(_col(millis) / F.lit(86_400_000)).cast("int"))
