"""Product classifications: revenue (ABC) classes, stock velocity classes and
days of supply, with their per-class summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.frames import attach_scalars
from shelfwise.functions.numbers import half_even, safe_div
from shelfwise.functions.ordering import descending_band, global_running_sum
from shelfwise.operators.facts import facts, product_totals
from shelfwise.schemas import ABC_CLASSES, DOS_STATUSES, STOCK_CLASSES


def abc_analysis(sales: DataFrame, products: DataFrame, a: int = 80, b: int = 95) -> DataFrame:
    """Pareto classes of the products by their share of total revenue.

    Products are ranked by revenue descending, then id. The running share
    includes the product itself: up to ``a`` percent is class A, up to ``b``
    class B, the rest C, judged exactly in decimals. Only products with sales
    appear; ids missing from the catalog keep a NULL name. A zero grand total
    gives NULL shares and class C. The catalog's is_active flag is ignored."""
    revenue = (facts(sales).groupBy("product_id")
               .agg(F.sum("revenue").cast("decimal(24,2)").alias("total_revenue_inr")))
    grand = revenue.agg(F.sum("total_revenue_inr").cast("decimal(38,2)").alias("grand_total"))
    ranked = global_running_sum(
        revenue, "total_revenue_inr",
        order=[F.col("total_revenue_inr").desc(), F.col("product_id").asc()],
        chunk=descending_band(F.col("total_revenue_inr")), out="running")
    ranked = attach_scalars(ranked, grand)
    has_total = F.col("grand_total") != 0
    pct = lambda c: F.when(has_total, safe_div(F.col(c).cast("double"),
                                               F.col("grand_total").cast("double")) * 100)
    running100 = F.col("running") * 100
    abc = (F.when(has_total & (running100 <= F.col("grand_total") * a), "A")
           .when(has_total & (running100 <= F.col("grand_total") * b), "B")
           .otherwise("C"))
    catalog = products.select(F.col("id").alias("product_id"), "name", "category_id")
    return (ranked.join(catalog, "product_id", "left")
            .select(F.col("product_id").cast("bigint"), "name", F.col("category_id").cast("bigint"),
                    "total_revenue_inr",
                    pct("total_revenue_inr").alias("revenue_pct"),
                    pct("running").alias("cumulative_pct"),
                    abc.alias("abc_class")))


def stock_velocity_classes(sales: DataFrame, fast: float = 30, slow: float = 5,
                           idle_days: int = 90) -> DataFrame:
    """Fast, slow or dead moving class of each sold product.

    The monthly mean averages units over the calendar months in which the
    product sold (empty months do not count, which overstates sparse demand).
    A product whose last sale is more than ``idle_days`` before the latest
    sale of all products is dead; otherwise a mean of at least ``fast`` is
    fast, at least ``slow`` is slow, and anything less is dead."""
    f = facts(sales)
    monthly = (f.groupBy("product_id", F.trunc("sale_date", "month").alias("month"))
               .agg(F.sum("units").alias("units"), F.max("sale_date").alias("last_sale_date")))
    per_product = (monthly.groupBy("product_id")
                   .agg(F.avg(F.col("units").cast("double")).alias("avg_monthly_units"),
                        F.max("last_sale_date").alias("last_sale_date")))
    # The latest sale of all products is the latest of the per-month latest sales.
    cutoff = monthly.agg(F.date_sub(F.max("last_sale_date"), idle_days).alias("cutoff"))
    cls = (F.when(F.col("last_sale_date") < F.col("cutoff"), "dead")
           .when(F.col("avg_monthly_units") >= fast, "fast")
           .when(F.col("avg_monthly_units") >= slow, "slow")
           .otherwise("dead"))
    return (attach_scalars(per_product, cutoff)
            .select(F.col("product_id").cast("bigint"), "avg_monthly_units", "last_sale_date",
                    cls.alias("stock_classification")))


def days_of_supply(products: DataFrame, sales: DataFrame, default_demand: float = 0.1) -> DataFrame:
    """Days of stock left for every catalog product, active or not.

    Demand is the mean quantity per sale line (not per calendar day), or
    ``default_demand`` for a product without sales. Stock over demand is
    rounded to one decimal, halves to even, then banded: under 7 critical,
    under 30 low, up to 90 normal, above that overstock."""
    totals = product_totals(sales).select(
        F.col("product_id").alias("id"),
        safe_div(F.col("units").cast("double"), F.col("sale_count").cast("double")).alias("demand"))
    demand = F.coalesce(F.col("demand"), F.lit(default_demand))
    days = half_even(safe_div(F.col("quantity_in_stock").cast("double"), F.col("avg_daily_demand")), 1)
    status = (F.when(F.col("days_of_supply") < 7, "critical")
              .when(F.col("days_of_supply") < 30, "low")
              .when(F.col("days_of_supply") <= 90, "normal")
              .otherwise("overstock"))
    return (products.select("id", "name", "quantity_in_stock", "reorder_level")
            .join(totals, "id", "left")
            .withColumn("avg_daily_demand", demand)
            .withColumn("days_of_supply", days)
            .select(F.col("id").cast("bigint"), "name", F.col("quantity_in_stock").cast("int"),
                    F.col("reorder_level").cast("int"), "avg_daily_demand", "days_of_supply",
                    status.alias("dos_status")))


def _class_counts(spark: SparkSession, rows: DataFrame, key: str, values: list[str],
                  extra: dict | None = None) -> DataFrame:
    """Per-class counts with every class present, zeros included."""
    aggs = [F.count(F.lit(1)).alias("products")]
    for name, expr in (extra or {}).items():
        aggs.append(expr.alias(name))
    counted = rows.groupBy(key).agg(*aggs)
    classes = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"_pos int, {key} string")
    out = classes.join(F.broadcast(counted), key, "left")
    cols = [F.col(key), F.coalesce("products", F.lit(0)).cast("bigint").alias("products")]
    return out.orderBy("_pos").select(*cols, *[
        F.coalesce(F.col(n), F.lit(0)).cast(expr_type).alias(n)
        for n, expr_type in ((n, "decimal(24,2)") for n in (extra or {}))])


def abc_summary(abc: DataFrame) -> DataFrame:
    """Products and revenue per ABC class; classes without products show 0."""
    spark = abc.sparkSession
    return _class_counts(spark, abc, "abc_class", ABC_CLASSES,
                         {"revenue_inr": F.sum("total_revenue_inr")})


def stock_class_counts(velocity: DataFrame) -> DataFrame:
    """Products per stock velocity class, zeros kept."""
    return _class_counts(velocity.sparkSession, velocity, "stock_classification", STOCK_CLASSES)


def dos_status_counts(dos: DataFrame) -> DataFrame:
    """Products per days-of-supply band, zeros kept."""
    return _class_counts(dos.sparkSession, dos, "dos_status", DOS_STATUSES)
