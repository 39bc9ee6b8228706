"""Sales facts: the measures every sales analysis sums.

Analyses accept either raw sale lines or the product-day aggregate built by
:func:`product_day`. Both are viewed through :func:`facts`, which exposes
``units``, ``revenue`` and ``sale_count`` so that an analysis sums the same
three columns whichever input it gets. Jobs that run many analyses build the
product-day aggregate once (it is far smaller than the sale lines) and feed it
to all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def facts(sales: DataFrame) -> DataFrame:
    """(product_id, sale_date, units, revenue, sale_count) from sale lines or
    from a product-day aggregate."""
    if "sale_count" in sales.columns:
        return sales.select("product_id", "sale_date", "units", "revenue", "sale_count")
    return sales.select(
        "product_id", "sale_date",
        F.col("quantity_sold").cast("bigint").alias("units"),
        F.col("total_amount").alias("revenue"),
        F.lit(1).cast("bigint").alias("sale_count"))


DAY_GRAIN_COLUMNS = ["product_id", "sale_date", "units", "revenue", "sale_count"]


def product_day(sales: DataFrame) -> DataFrame:
    """Units, revenue and sale lines per product and selling day.

    Every sale line counts, repeats included. The partial aggregation before
    the shuffle keeps a heavily sold product from overloading one task. A
    frame that already has exactly the product-day columns is returned as it
    is (it is taken to be this aggregate, for example a saved copy of it)."""
    if sales.columns == DAY_GRAIN_COLUMNS:
        return sales
    return (facts(sales)
            .groupBy("product_id", "sale_date")
            .agg(F.sum("units").cast("bigint").alias("units"),
                 F.sum("revenue").cast("decimal(24,2)").alias("revenue"),
                 F.sum("sale_count").cast("bigint").alias("sale_count")))


def product_totals(sales: DataFrame) -> DataFrame:
    """Revenue, units, sale lines and last sale date per product."""
    return (facts(sales)
            .groupBy("product_id")
            .agg(F.sum("revenue").cast("decimal(24,2)").alias("revenue"),
                 F.sum("units").cast("bigint").alias("units"),
                 F.sum("sale_count").cast("bigint").alias("sale_count"),
                 F.max("sale_date").alias("last_sale_date")))
