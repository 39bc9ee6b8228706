from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.functions.ordering import (chunked_lag, descending_band, global_running_sum, number_rows)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=10**9), min_size=1, max_size=60))
def test_running_sum_equals_single_window(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id bigint, v bigint")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = {r.id: r.running for r in global_running_sum(df, "v", order, descending_band(F.col("v"))).collect()}
    want = {r.id: r.w for r in df.select("id", F.sum("v").over(Window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)).alias("w")).collect()}
    assert got == want


@settings(max_examples=6, deadline=None)
@given(st.lists(st.text(alphabet="abcé Z_-", max_size=12), min_size=1, max_size=50))
def test_row_number_over_strings_equals_single_window(spark, names):
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "id bigint, s string")
    got = {r.id: r.n for r in number_rows(df.repartition(3), [F.col("s"), F.col("id")], "n").collect()}
    want = {r.id: r.n for r in df.select("id", F.row_number().over(Window.orderBy("s", "id")).alias("n")).collect()}
    assert got == want


def test_numbering_spreads_rows_that_open_alike(spark):
    df = spark.range(40_000).select("id", F.format_string("upload-of-today-%08d", F.col("id") * 7919 % 40_000).alias("s"))
    # Spark joins ranges of so few rows into one; keep them apart to see how the rows spread.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = number_rows(df, [F.col("s")], "n")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(numbered.inputFiles()) > 4
    assert numbered.where(F.col("n") != F.col("id") * 7919 % 40_000 + 1).count() == 0


def test_chunked_lag_equals_plain_lag(spark):
    rows = [(k, s, s * 3) for k in (1, 2) for s in range(0, 5000, 7 if k == 1 else 13)]
    df = spark.createDataFrame(rows, "k bigint, s bigint, v bigint")
    got = {(r.k, r.s): r.prev for r in chunked_lag(df, "k", "s", "v", "prev").collect()}
    want = {(r.k, r.s): r.prev for r in df.select("k", "s", F.lag("v").over(Window.partitionBy("k").orderBy("s"))
                                                  .alias("prev")).collect()}
    assert got == want
