"""Frame helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of ``one_row`` to every row of ``df``.

    ``one_row`` must be a global aggregate (an ``agg`` without grouping), so
    it has exactly one row: it is broadcast and each row of ``df`` meets
    exactly one partner, which keeps the work linear in ``df``."""
    return df.crossJoin(F.broadcast(one_row))
