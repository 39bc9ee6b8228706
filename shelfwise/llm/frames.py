"""Helpers shared by the operators on document tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from shelfwise.session import new_work_dir


def without(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the columns that an operator is about to add, ignoring case."""
    taken = {n.lower() for n in names}
    return df.drop(*[c for c in df.columns if c.lower() in taken])


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` into the shared work folder and read it back.

    This cuts its lineage: a lost executor costs a reread, not a recomputation."""
    path = f"{new_work_dir(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
