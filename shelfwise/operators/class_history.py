"""How products move between revenue classes from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.frames import attach_scalars
from shelfwise.functions.ordering import descending_band
from shelfwise.operators.facts import facts


def abc_class_history(sales: DataFrame, months: int = 12, a: int = 80, b: int = 95) -> DataFrame:
    """One row for each month and product whose ABC class differs from the month before.

    A month's classes are those of :func:`shelfwise.operators.classify.abc_analysis`
    on the ``months`` calendar months that end with it. A product without sales
    in them has no class (NULL), so its first row comes from NULL and, once it
    has stopped selling, a last one leads to NULL with revenue 0.

    Sales shrink to one row per product and month before they are counted for
    the windows they belong to. Products are ranked in bands of like revenue, so
    no task ranks a whole month."""
    month = (F.year("sale_date") * 12 + F.month("sale_date") - 1).alias("m")
    monthly = facts(sales).groupBy("product_id", month).agg(F.sum("revenue").alias("revenue"))
    last = monthly.agg(F.max("m").alias("last"))
    windows = (attach_scalars(monthly, last)
               .select("product_id", "revenue", "last", F.explode(F.sequence("m", F.least(F.col("m") + months - 1, F.col("last")))).alias("m"))
               .groupBy("m", "product_id").agg(F.sum("revenue").cast("decimal(24,2)").alias("revenue"), F.first("last").alias("last"))
               .withColumn("band", descending_band(F.col("revenue"))))
    # Of each month one row per band: a few hundred.
    bands = windows.groupBy("m", "band").agg(F.sum("revenue").alias("in_band"))
    earlier = Window.partitionBy("m").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = bands.select("m", "band", F.coalesce(F.sum("in_band").over(earlier), F.lit(0)).alias("above"),
                         F.sum("in_band").over(Window.partitionBy("m")).alias("total"))
    ranked = Window.partitionBy("m", "band").orderBy(F.desc("revenue"), "product_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = (F.sum("revenue").over(ranked) + F.col("above")) * 100
    reaches = lambda share: (F.col("total") != 0) & (F.col("running") <= F.col("total") * share)
    classed = (windows.join(bands, ["m", "band"]).withColumn("running", running)
               .withColumn("abc_class", F.when(reaches(a), "A").when(reaches(b), "B").otherwise("C")))

    by_month = Window.partitionBy("product_id").orderBy("m")
    before = F.when(F.lag("m").over(by_month) == F.col("m") - 1, F.lag("abc_class").over(by_month))
    ends = (F.col("m") < F.col("last")) & ~F.lead("m").over(by_month).eqNullSafe(F.col("m") + 1)
    steps = classed.select("product_id", "m", "abc_class", "revenue", before.alias("before"), ends.alias("ends"))
    row = lambda m, previous, now, revenue: F.struct(m.alias("m"), previous.alias("previous_class"), now.alias("abc_class"),
                                                     revenue.cast("decimal(24,2)").alias("revenue_inr"))
    rows = F.array(row(F.col("m"), F.col("before"), F.col("abc_class"), F.col("revenue")),
                   F.when(F.col("ends"), row(F.col("m") + 1, F.col("abc_class"), F.lit(None).cast("string"), F.lit(0))))
    return (steps.select("product_id", F.inline(F.array_compact(rows))).where(~F.col("previous_class").eqNullSafe(F.col("abc_class")))
            .select(F.format_string("%04d-%02d", F.floor(F.col("m") / 12), F.col("m") % 12 + 1).alias("month"),
                    "product_id", "previous_class", "abc_class", "revenue_inr"))
