"""Revenue statements: by region, by month with corrections, and profit by category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.frames import attach_scalars
from shelfwise.operators.kpis import product_performance


def regional_sales(loaded: DataFrame) -> DataFrame:
    """Sales by region, city and customer type with subtotals, from loaded sale lines (one per invoice).

    In subtotal rows NULL means 'all'. Regions and cities are compared and shown in lower case."""
    places = loaded.groupBy(F.lower("region").alias("region"), F.lower("city").alias("city"), "customer_type").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity_sold").alias("u"), F.sum("total_amount").alias("r"))
    whole = places.agg(F.sum("r").cast("double").alias("_all"))
    totals = places.rollup("region", "city", "customer_type").agg(
        F.sum("n").alias("invoices"), F.sum("u").cast("bigint").alias("units"),
        F.sum("r").cast("decimal(24,2)").alias("revenue_inr"))
    share = F.try_divide(F.col("revenue_inr").cast("double") * 100, F.nullif(F.col("_all"), F.lit(0.0)))
    return attach_scalars(totals, whole).withColumn("revenue_pct", share).drop("_all")


def revenue_restatement(sales: DataFrame) -> DataFrame:
    """Monthly revenue of all sale rows, of each invoice's first version, and of its latest version.

    Rows with one invoice number are versions of one sale. ``corrected_invoices``
    counts, in the month of the latest version, those whose quantity, total or date changed."""
    version = F.struct("created_at", "quantity_sold", "total_amount", "sale_date")
    invoices = sales.groupBy("invoice_no").agg(F.min(version).alias("first"), F.max(version).alias("last"))
    changed = F.lit(False)
    for c in ("quantity_sold", "total_amount", "sale_date"):
        changed = changed | ~F.col(f"first.{c}").eqNullSafe(F.col(f"last.{c}"))
    none, month = F.lit(None).cast("decimal(14,2)"), lambda day: F.date_format(day, "yyyy-MM")
    # An invoice counts in two months at most: that of its first and that of its latest version.
    parts = invoices.select(F.inline(F.array(
        F.struct(month("first.sale_date").alias("month"), F.col("first.total_amount").alias("stored"),
                 none.alias("corrected"), F.lit(0).alias("changed")),
        F.struct(month("last.sale_date").alias("month"), none.alias("stored"),
                 F.col("last.total_amount").alias("corrected"), changed.cast("int").alias("changed")))))
    counted = sales.select(month("sale_date").alias("month"), F.col("total_amount").alias("counted"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(24,2)").alias(f"{c}_revenue_inr")
    return counted.unionByName(parts, allowMissingColumns=True).groupBy("month").agg(
        total("counted"), total("stored"), total("corrected"),
        F.coalesce(F.sum("changed"), F.lit(0)).cast("bigint").alias("corrected_invoices"))


def category_profit(products: DataFrame, categories: DataFrame, sales: DataFrame) -> DataFrame:
    """Per category: revenue, gross profit, margin, stock value and shortage of its active products.

    Categories without products stay, with zeros. Active products without a known
    category form one more row with a NULL category."""
    names = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    places = (products.select("id", "category_id").join(names.select("category_id"), "category_id", "left_semi"))
    rows = product_performance(products, categories, sales).join(places, "id", "left")
    short = F.col("quantity_in_stock") <= F.col("reorder_level")
    sums = rows.groupBy("category_id").agg(
        F.sum("total_revenue_inr").alias("revenue_inr"), F.sum("total_units_sold").alias("units"),
        F.sum("gross_profit_inr").alias("gross_profit_inr"), F.sum("inventory_value_inr").alias("inventory_value_inr"),
        F.count_if(short).alias("low_stock_products"),
        F.sum(F.when(short, F.col("reorder_level").cast("bigint") - F.col("quantity_in_stock"))).alias("shortage_qty"))
    full = names.join(sums, "category_id", "full")
    zero = lambda c, kind: F.coalesce(F.col(c), F.lit(0)).cast(kind).alias(c)
    margin = F.try_divide(F.col("gross_profit_inr").cast("double") * 100,
                          F.nullif(F.col("revenue_inr").cast("double"), F.lit(0.0)))
    return full.select(
        "category_id", "category_name", zero("revenue_inr", "decimal(38,2)"), zero("units", "bigint"),
        zero("gross_profit_inr", "decimal(38,2)"), margin.alias("margin_pct"),
        zero("inventory_value_inr", "decimal(38,2)"), zero("low_stock_products", "bigint"), zero("shortage_qty", "bigint"))
