"""Lenient number parsing: text that is a plain decimal number becomes a number, anything else NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with at most one point, optional exponent,
# surrounding spaces allowed. Hexadecimal, type suffixes ('1d', '5f'), grouping commas,
# currency signs, 'inf' and 'NaN' do not match.
DECIMAL_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

_INF = float("inf")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_decimal_number(col: Column | str) -> Column:
    return _c(col).rlike(DECIMAL_NUMBER)


def to_double(col: Column | str) -> Column:
    """Parse text as a double; junk, NULL and values overflowing to infinity give NULL."""
    c = _c(col)
    value = F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("double"))
    return F.when((value != F.lit(_INF)) & (value != F.lit(-_INF)), value)


def to_whole_number(col: Column | str) -> Column:
    """Parse text such as '12', '12.0', ' 12' or '1e3' as a bigint, rounding half up.

    The text goes through an exact decimal so that '5000008766.0' keeps every digit; values that
    do not fit a bigint give NULL.
    """
    c = _c(col)
    exact = c.try_cast("decimal(38,18)")
    return F.when(c.rlike(DECIMAL_NUMBER), F.round(exact, 0).try_cast("bigint"))


def round_half_up(col: Column | str, places: int) -> Column:
    """Round to a number of decimal places, halves away from zero, judged on the decimal shown.

    A stored 0.125 rounds to 0.13: Spark reads the double as its shortest decimal text first.
    """
    return F.round(_c(col), places).cast("double")


def rounded_sum(col: Column | str, places: int) -> Column:
    """Sum of a double measure, rounded once like round_half_up; NULL when all values are NULL.

    Values are added as decimals, so that 0.1 + 0.2 is 0.3 before rounding. Where one does not fit a
    decimal of 18 places, the doubles are added instead.
    """
    c = _c(col)
    exact = c.try_cast("decimal(38,18)")
    total = F.when(F.count(exact) == F.count(c), F.round(F.try_sum(exact), places).cast("double"))
    return F.coalesce(total, F.round(F.sum(c), places))
