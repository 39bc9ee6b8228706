"""Global running sums and row numbers without a single-task window.

A window with an ORDER BY but no PARTITION BY runs in one task. These helpers
split the ordered rows into chunks by a column that is monotone in the sort
order and has a bounded number of values: each chunk runs its own window, and
the totals of earlier chunks (one row per chunk, so small and bounded) are
broadcast back as offsets. The result equals the single-window one exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.frames import attach_scalars
from shelfwise.session import new_work_dir

# Sub-bands per doubling of a value: chunks are about 4% wide in value.
BANDS_PER_OCTAVE = 16
# Chunk keys of positive values are at most 64 octaves * 16; these offsets keep
# zero and negative values in separate, later chunks.
_ZERO_BAND = 1 << 20
_NEGATIVE_BAND = 1 << 21


def descending_band(value: Column) -> Column:
    """Chunk key, ascending in the order of ``value`` descending.

    Equal values share a chunk, larger values get smaller keys, zero follows
    all positive values and negative values come last. For a decimal(38,2)
    value there are fewer than 2,500 distinct keys."""
    v = value.cast("double")
    pos = -F.floor(F.log2(v) * BANDS_PER_OCTAVE)
    neg = F.lit(_NEGATIVE_BAND) + F.floor(F.log2(-v) * BANDS_PER_OCTAVE)
    return (F.when(v > 0, pos).when(v == 0, F.lit(_ZERO_BAND))
            .when(v < 0, neg).otherwise(F.lit(_NEGATIVE_BAND * 2))).cast("bigint")


def _with_offsets(df: DataFrame, chunk: Column, measure: Column, order: list[Column],
                  out: str) -> DataFrame:
    base = df.withColumn("_chunk", chunk).withColumn("_measure", measure)
    frame = (Window.partitionBy("_chunk").orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = base.withColumn("_local", F.sum("_measure").over(frame))
    totals = base.groupBy("_chunk").agg(F.sum("_measure").alias("_chunk_total"))
    # One row per chunk: a bounded table, safe to order in one task and broadcast.
    earlier = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_chunk", F.coalesce(F.sum("_chunk_total").over(earlier),
                                                 F.lit(0)).alias("_offset"))
    return (d.join(F.broadcast(offsets), "_chunk")
            .withColumn(out, F.col("_local") + F.col("_offset"))
            .drop("_chunk", "_measure", "_local", "_offset"))


def global_running_sum(df: DataFrame, value: str, order: list[Column], chunk: Column,
                       out: str = "running") -> DataFrame:
    """Add ``out`` = sum of ``value`` over all rows up to and including this one
    in ``order``. ``chunk`` must be non-decreasing along ``order``."""
    return _with_offsets(df, chunk, F.col(value), order, out)


def global_row_number(df: DataFrame, order: list[Column], chunk: Column,
                      out: str = "row_number") -> DataFrame:
    """Add ``out`` = 1-based position of the row in ``order`` over the whole
    frame. ``order`` must be a total order and ``chunk`` non-decreasing along it."""
    return _with_offsets(df, chunk, F.lit(1).cast("bigint"), order, out)


def number_rows(df: DataFrame, order: list[Column], out: str = "row_number", columns: list[str] | None = None) -> DataFrame:
    """Add ``out`` = 1-based position of each row in ``order`` over the whole frame, whatever the values to order by.

    Spark samples the rows for range boundaries; every range is sorted by a task
    of its own and written to the work folder, and a row's number is its place
    in its range after the counts of the ranges before (one row per range).
    ``order`` must be a total order up to equal rows. ``columns`` are the ones to
    keep (by default all)."""
    path = f"{new_work_dir(df.sparkSession, 'numbered')}/rows"
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The id holds the range in its upper bits and the place in it, from 0, in the lower 33.
    ranges.select(*(columns or df.columns), F.monotonically_increasing_id().alias("_at")).write.parquet(path)
    rows = df.sparkSession.read.parquet(path).withColumn("_range", F.shiftright("_at", 33))
    sizes = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    place = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return (rows.join(F.broadcast(offsets), "_range").withColumn(out, (F.col("_offset") + place + 1).cast("bigint"))
            .drop("_range", "_at", "_offset"))


def with_linear_band(df: DataFrame, value: Column, out: str, buckets: int = 1024) -> DataFrame:
    """Add chunk key ``out``: ``value`` (a number or timestamp) cut into
    ``buckets`` equal-width ranges between its minimum and maximum.

    Suits keys spread over a range, such as ids, change sequence numbers and
    timestamps; the min / max come from a one-row aggregate."""
    v = F.unix_micros(value.cast("timestamp")) if _is_timestamp(df, value) else value
    d = df.withColumn("_band_value", v.cast("double"))
    stats = d.agg(F.min("_band_value").alias("_lo"), F.max("_band_value").alias("_hi"))
    width = F.greatest((F.col("_hi") - F.col("_lo") + 1) / F.lit(float(buckets)), F.lit(1.0))
    return (attach_scalars(d, stats)
            .withColumn(out, F.coalesce(F.floor((F.col("_band_value") - F.col("_lo")) / width), F.lit(-1)).cast("bigint"))
            .drop("_band_value", "_lo", "_hi"))


def _is_timestamp(df: DataFrame, value: Column) -> bool:
    try:
        dtype = df.select(value).schema.fields[0].dataType.simpleString()
    except Exception:
        return False
    return dtype.startswith("timestamp")


def chunked_lag(df: DataFrame, key: str, order: str, value: str, out: str) -> DataFrame:
    """Add ``out`` = ``value`` of the previous row of the same ``key`` in
    ``order`` (NULL for the key's first row), like ``lag`` over a window
    partitioned by ``key``, without sending all rows of a hot key to one task.

    Rows are windowed per (key, range of ``order``); the first row of a range
    takes the last value of the key's previous non-empty range, found from one
    row per (key, range). ``order`` must be unique within a key."""
    d = with_linear_band(df, F.col(order), "_band")
    local = Window.partitionBy(key, "_band").orderBy(order)
    d = d.withColumn("_lag", F.lag(value).over(local)).withColumn("_pos", F.row_number().over(local))
    last = d.groupBy(key, "_band").agg(F.max_by(F.col(value), F.col(order)).alias("_last"))
    # One row per key and range: a key has at most 1,024 ranges.
    prev = last.select(key, "_band", F.lag("_last").over(Window.partitionBy(key).orderBy("_band")).alias("_prev"))
    return (d.join(prev, [key, "_band"], "left")
            .withColumn(out, F.when(F.col("_pos") == 1, F.col("_prev")).otherwise(F.col("_lag")))
            .drop("_band", "_lag", "_pos", "_prev"))
