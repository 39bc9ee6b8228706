"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The rate used to convert foreign-currency (USD) amounts into INR.
USD_TO_INR = 83.5

# A leading decimal number, after optional spaces: '12 pcs' -> 12, ' 2.5' -> 2.5.
LEADING_DECIMAL = r"^\s*([+-]?(\d+\.?\d*|\.\d+))"
# A leading integer, after optional spaces: '2.5' -> 2, '-1x' -> -1.
LEADING_INTEGER = r"^\s*([+-]?\d+)"
# A whole string that is one decimal number, surrounding spaces allowed.
WHOLE_DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"


def half_even(col: Column, places: int) -> Column:
    """Round a double to ``places`` decimals, halves to even on the scaled value.

    This is how array libraries round (scale, round to nearest even, unscale);
    it differs from rounding the exact binary value only at near-ties."""
    scale = float(10 ** places)
    return F.rint(col.cast("double") * F.lit(scale)) / F.lit(scale)


def safe_div(num: Column, den: Column) -> Column:
    """Division that yields NULL instead of failing on a zero divisor."""
    return F.try_divide(num, den)


def leading_decimal(col: Column) -> Column:
    """The leading decimal number of a string as decimal(38,10), else NULL.

    '12 pcs' is 12, '1,250.00' is 1, '₹999' is NULL."""
    text = F.regexp_extract(col, LEADING_DECIMAL, 1)
    return F.when(text != "", text).try_cast("decimal(38,10)")


def leading_integer(col: Column) -> Column:
    """The leading integer of a string as bigint, else NULL ('2.5' is 2)."""
    text = F.regexp_extract(col, LEADING_INTEGER, 1)
    return F.when(text != "", text).try_cast("bigint")


def strict_decimal(col: Column) -> Column:
    """The string as a decimal(38,10) if it is one number (spaces allowed), else NULL."""
    return F.when(col.rlike(WHOLE_DECIMAL), F.trim(col)).try_cast("decimal(38,10)")


def money(col: Column, precision: int = 14) -> Column:
    """Round half up to 2 places as decimal(precision, 2); NULL if it doesn't fit."""
    return F.round(col.try_cast("decimal(38,10)"), 2).try_cast(f"decimal({precision},2)")


def nonzero(col: Column) -> Column:
    """NULL when the value is NULL or numerically 0."""
    return F.when(col != 0, col)
