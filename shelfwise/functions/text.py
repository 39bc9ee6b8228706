"""Text helpers: collation-aware keys and first-non-empty field choice."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Case- and accent-insensitive comparison, as the catalog database compares text.
FOLDED = "UNICODE_CI_AI"
# The same, also ignoring trailing spaces.
FOLDED_RTRIM = "UNICODE_CI_AI_RTRIM"


def folded(col: Column) -> Column:
    """``col`` under the case- and accent-insensitive collation."""
    return F.collate(col, FOLDED)


def folded_rtrim(col: Column) -> Column:
    """``col`` under the collation that also ignores trailing spaces."""
    return F.collate(col, FOLDED_RTRIM)


def first_nonempty(*cols: Column) -> Column:
    """The first value that is neither NULL nor the empty string."""
    return F.coalesce(*[F.when(c != "", c) for c in cols])


def contains_folded(col: Column, needle: str) -> Column:
    """Literal substring test ignoring case and accents (no wildcards)."""
    return folded(col).contains(F.lit(needle))


def sku_key(col: Column) -> Column:
    """SKU comparison key: case-insensitive, trailing spaces ignored."""
    return F.collate(col, "UTF8_LCASE_RTRIM")
