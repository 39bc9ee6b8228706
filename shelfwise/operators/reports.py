"""Top-k lists and ordered slices for reports and dashboard widgets.

Every ordering ends with the row key ascending, so ties are deterministic.
A top-k is an ``orderBy(...).limit(k)``, which Spark runs as a per-partition
top-k followed by a merge of k rows per partition, never a full sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.facts import facts


def ordered_slice(df: DataFrame, order: list[Column], n: int,
                  position: str | None = None) -> DataFrame:
    """First ``n`` rows of ``df`` in ``order``, returned in that order.

    ``order`` must be a total order. With ``position`` set, a 1-based int
    position column is added."""
    picked = df.orderBy(*order).limit(n)
    if position:
        # The slice holds at most n rows, so one window over it is small.
        picked = picked.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))
        return picked.orderBy(position)
    return picked.orderBy(*order)


def last_rows(df: DataFrame, keys: list[str], n: int) -> DataFrame:
    """Last ``n`` rows of ``df`` in ascending ``keys`` order, oldest first."""
    return df.orderBy(*[F.col(k).desc() for k in keys]).limit(n).orderBy(*keys)


def top_by_revenue(sales: DataFrame, k: int) -> DataFrame:
    """The ``k`` product ids with the highest revenue (ties by id), with rank."""
    revenue = facts(sales).groupBy("product_id").agg(
        F.sum("revenue").cast("decimal(24,2)").alias("revenue_inr"))
    return ordered_slice(revenue, [F.col("revenue_inr").desc(), F.col("product_id").asc()], k,
                         position="rank")


def top_sellers(sales: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` products by revenue over all sale lines; ids missing from the
    catalog are dropped **after** the cut, so fewer than ``k`` may remain."""
    top = top_by_revenue(sales, k)
    names = products.select(F.col("id").alias("product_id"), "name")
    return (top.join(names, "product_id")
            .select("rank", F.col("product_id").cast("bigint"), "name", "revenue_inr")
            .orderBy("rank"))


def top_products_report(sales: DataFrame, products: DataFrame, k: int = 10,
                        name_chars: int = 32) -> DataFrame:
    """Top ``k`` catalog products by revenue for the printed report: products
    missing from the catalog drop before the cut, inactive ones stay."""
    agg = facts(sales).groupBy("product_id").agg(
        F.sum("revenue").cast("decimal(24,2)").alias("revenue_inr"),
        F.sum("units").cast("bigint").alias("units"))
    known = agg.join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    top = ordered_slice(known, [F.col("revenue_inr").desc(), F.col("product_id").asc()], k, position="rank")
    names = products.select(F.col("id").alias("product_id"), F.substring("name", 1, name_chars).alias("name"))
    return (top.join(names, "product_id")
            .select("rank", F.col("product_id").cast("bigint"), "name", "revenue_inr", "units")
            .orderBy("rank"))


def lowest_stock_report(products: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` active low-stock products with the least stock."""
    low = products.filter(F.col("is_active") & (F.col("quantity_in_stock") <= F.col("reorder_level")))
    return (ordered_slice(low.select("id", "name", "quantity_in_stock", "reorder_level"),
                          [F.col("quantity_in_stock").asc(), F.col("id").asc()], k, position="rank")
            .select("rank", "id", "name", "quantity_in_stock", "reorder_level"))


def pareto_top(abc: DataFrame, k: int = 15, name_chars: int = 16) -> DataFrame:
    """The first ``k`` rows of the ABC analysis, names cut for the chart."""
    top = ordered_slice(abc, [F.col("total_revenue_inr").desc(), F.col("product_id").asc()], k,
                        position="rank")
    return top.select("rank", "product_id", F.substring("name", 1, name_chars).alias("short_name"),
                      "total_revenue_inr", "abc_class")


def lowest_supply(dos: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` products with the fewest days of supply (ties by id)."""
    top = ordered_slice(dos, [F.col("days_of_supply").asc_nulls_last(), F.col("id").asc()], k,
                        position="rank")
    return top.select("rank", "id", "name", "quantity_in_stock", "days_of_supply", "dos_status")
