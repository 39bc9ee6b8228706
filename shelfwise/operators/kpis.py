"""Headline figures and per-category / per-product revenue tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.frames import attach_scalars
from shelfwise.functions.numbers import safe_div
from shelfwise.functions.text import folded
from shelfwise.operators.classify import stock_velocity_classes
from shelfwise.operators.facts import facts, product_totals
from shelfwise.operators.reports import top_sellers
from shelfwise.operators.trends import month_over_month


def _stock_value(products: DataFrame) -> F.Column:
    return (F.col("quantity_in_stock") * F.col("cost_price")).cast("decimal(23,2)")


def kpi_summary(products: DataFrame, sales: DataFrame, top_k: int = 5) -> DataFrame:
    """One row of headline figures over all products and sale lines.

    Revenue, stock value (stock x cost), low-stock and dead-stock products,
    product and sale-line counts, revenue of the latest calendar month in the
    data and its growth over the month before, and the top sellers."""
    sales_row = facts(sales).agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(24,2)").alias("total_revenue_inr"),
        F.coalesce(F.sum("sale_count"), F.lit(0)).cast("bigint").alias("total_sales_records"))
    product_row = products.agg(
        F.coalesce(F.sum(_stock_value(products)), F.lit(0)).cast("decimal(24,2)").alias("inventory_value_inr"),
        F.count_if(F.col("quantity_in_stock") <= F.col("reorder_level")).cast("bigint").alias("low_stock_items"),
        F.count(F.lit(1)).cast("bigint").alias("total_products"))
    dead_row = stock_velocity_classes(sales).agg(
        F.count_if(F.col("stock_classification") == "dead").cast("bigint").alias("dead_stock_items"))
    month_row = month_over_month(sales).select("this_month_revenue", "mom_growth_pct")
    # At most top_k rows, collected into one array in rank order.
    top_row = top_sellers(sales, products, top_k).agg(F.sort_array(F.collect_list(
        F.struct("rank", "product_id", "name", "revenue_inr"))).alias("_top"))
    sellers = F.transform("_top", lambda r: F.struct(r["product_id"].alias("product_id"),
                                                      r["name"].alias("name"),
                                                      r["revenue_inr"].alias("revenue_inr")))
    one = sales_row
    for part in (product_row, dead_row, month_row, top_row):
        one = attach_scalars(one, part)
    return one.select(
        "total_revenue_inr", "inventory_value_inr", "low_stock_items", "dead_stock_items",
        "total_products", "total_sales_records",
        F.col("this_month_revenue").cast("decimal(24,2)"), "mom_growth_pct",
        sellers.alias("top_sellers"))


def active_kpis(products: DataFrame, sales: DataFrame, fanout: bool = False) -> DataFrame:
    """Headline figures over active products only.

    Each active product counts once in stock value and the low-stock count.
    With ``fanout=True`` each counts ``max(sale lines, 1)`` times instead,
    which is what a query joining products to sales before summing reports."""
    per_product = product_totals(sales).select(
        F.col("product_id").alias("id"), "revenue", "sale_count")
    active = (products.filter(F.col("is_active"))
              .select("id", "quantity_in_stock", "reorder_level", "cost_price")
              .join(per_product, "id", "left"))
    weight = F.greatest(F.coalesce(F.col("sale_count"), F.lit(0)), F.lit(1)) if fanout else F.lit(1)
    value = F.col("quantity_in_stock") * F.col("cost_price") * weight
    low = F.when(F.col("quantity_in_stock") <= F.col("reorder_level"), weight).otherwise(0)
    return active.agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(24,2)").alias("total_revenue_inr"),
        F.coalesce(F.sum(value), F.lit(0)).cast("decimal(24,2)").alias("inventory_value_inr"),
        F.coalesce(F.sum(low), F.lit(0)).cast("bigint").alias("low_stock_items"),
        F.count(F.lit(1)).cast("bigint").alias("total_products"),
        F.coalesce(F.sum("sale_count"), F.lit(0)).cast("bigint").alias("total_sales_records"))


def sales_profile(sales: DataFrame, products: DataFrame) -> DataFrame:
    """One-row profile: row counts, distinct invoices, products sold, lines
    of unknown products, date range, revenue and mean revenue per selling day."""
    # One grouping by date gives the row count, revenue, date range and selling days.
    by_day = sales.groupBy("sale_date").agg(F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_rev"))
    base = by_day.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("sales_rows"),
                      F.min("sale_date").alias("first_date"), F.max("sale_date").alias("last_date"),
                      F.coalesce(F.sum("_rev"), F.lit(0)).cast("decimal(24,2)").alias("revenue_inr"),
                      F.count("sale_date").cast("bigint").alias("selling_days"))
    invoices = sales.select("invoice_no").distinct().agg(
        F.count("invoice_no").cast("bigint").alias("distinct_invoices"))
    catalog_ids = products.select(F.col("id").alias("product_id"), F.lit(True).alias("_known"))
    per_product = product_totals(sales).select("product_id", "sale_count").join(catalog_ids, "product_id", "left")
    prod = per_product.agg(
        F.count(F.lit(1)).cast("bigint").alias("products_sold"),
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("sale_count"))), F.lit(0))
        .cast("bigint").alias("unknown_product_rows"))
    catalog = products.agg(F.count(F.lit(1)).cast("bigint").alias("catalog_products"))
    one = base
    for part in (invoices, catalog, prod):
        one = attach_scalars(one, part)
    return one.select("sales_rows", "distinct_invoices", "catalog_products", "products_sold",
                      "unknown_product_rows", "first_date", "last_date", "revenue_inr", "selling_days",
                      safe_div(F.col("revenue_inr").cast("double"), F.col("selling_days").cast("double"))
                      .alias("mean_daily_revenue_inr"))


def category_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per category_id from sales of catalog products (active or not);
    unknown products and products without a category drop out.

    Sales are summed per product before the join, so the join sees one row
    per product instead of every sale line."""
    per_product = product_totals(sales).select("product_id", "revenue")
    cats = products.filter(F.col("category_id").isNotNull()).select(
        F.col("id").alias("product_id"), "category_id")
    return (per_product.join(cats, "product_id")
            .groupBy("category_id")
            .agg(F.sum("revenue").cast("decimal(24,2)").alias("revenue_inr"))
            .select(F.col("category_id").cast("bigint"), "revenue_inr"))


def category_product_counts(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Every category with its number of active products (0 if none), ordered
    by name ignoring case and accents, then id."""
    counts = (products.filter(F.col("is_active")).groupBy("category_id")
              .agg(F.count(F.lit(1)).alias("product_count")))
    return (categories.join(counts, categories["id"] == counts["category_id"], "left")
            .select(categories["id"].cast("bigint").alias("id"), categories["name"],
                    categories["description"],
                    F.coalesce("product_count", F.lit(0)).cast("bigint").alias("product_count"))
            .orderBy(folded(F.col("name")), F.col("id")))


def category_distribution(categories: DataFrame, products: DataFrame, sales: DataFrame) -> DataFrame:
    """Every category with its active product count, revenue of those products
    (NULL if none sold) and percent of all categories' revenue, rounded half
    away from zero to 2 places. Ordered by revenue descending, NULLs last, then id."""
    active = products.filter(F.col("is_active")).select(F.col("id").alias("product_id"), "category_id")
    per_product = product_totals(sales).select("product_id", "revenue")
    per_cat = (active.join(per_product, "product_id", "left").groupBy("category_id")
               .agg(F.count(F.lit(1)).alias("product_count"), F.sum("revenue").alias("revenue")))
    rows = categories.join(per_cat, categories["id"] == per_cat["category_id"], "left").select(
        categories["id"].cast("bigint").alias("id"), categories["name"].alias("category"),
        F.coalesce("product_count", F.lit(0)).cast("bigint").alias("product_count"),
        F.col("revenue").cast("decimal(24,2)").alias("revenue_inr"))
    # Categories are a small dimension: one row each, summed into a one-row total.
    total = rows.agg(F.sum("revenue_inr").alias("_total"))
    pct = F.round(F.col("revenue_inr") * 100 / F.nullif(F.col("_total"), F.lit(0)), 2).cast("double")
    return (attach_scalars(rows, total)
            .select("id", "category", "product_count", "revenue_inr", pct.alias("revenue_pct"))
            .orderBy(F.col("revenue_inr").desc_nulls_last(), F.col("id")))


def product_performance(products: DataFrame, categories: DataFrame, sales: DataFrame) -> DataFrame:
    """Per active product: revenue, units, cost of goods at the current cost
    price, gross profit (all 0 when unsold) and stock value."""
    per_product = product_totals(sales).select(F.col("product_id").alias("id"), "revenue", "units")
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    rows = (products.filter(F.col("is_active"))
            .join(per_product, "id", "left")
            .join(cats, "category_id", "left"))
    revenue = F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(24,2)")
    units = F.coalesce(F.col("units"), F.lit(0)).cast("bigint")
    cost = (units * F.col("cost_price")).cast("decimal(24,2)")
    return rows.select(
        F.col("id").cast("bigint"), "sku", "name", "unit_price", "cost_price", "quantity_in_stock",
        "reorder_level", "abc_class", "stock_classification", "category",
        revenue.alias("total_revenue_inr"), units.alias("total_units_sold"), cost.alias("total_cost_inr"),
        (revenue - cost).cast("decimal(25,2)").alias("gross_profit_inr"),
        _stock_value(products).alias("inventory_value_inr"))
