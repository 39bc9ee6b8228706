"""Stock going in and out: the audit trail of movements, and stock levels checked against sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MOVEMENT = ["transaction_type", "reference_no", "transaction_date"]


def stock_movements(sales: DataFrame, adjustments: DataFrame, products: DataFrame, adjusted_at: dt.datetime) -> DataFrame:
    """One row per stock movement of a catalog product, positive in and negative out.

    Every version of an invoice (by its load time) takes its quantity out as a
    'sale'; a correction first brings back the previous version's quantity as a
    'return', so an invoice's movements add up to its latest version. Manual
    edits are 'adjustments' dated ``adjusted_at``. Repeated rows count once."""
    versions = sales.groupBy("invoice_no", "created_at").agg(F.min(F.struct("product_id", "quantity_sold")).alias("now"))
    before = F.lag("now").over(Window.partitionBy("invoice_no").orderBy("created_at"))
    moves = versions.withColumn("before", before).select(
        F.col("invoice_no").alias("reference_no"), F.col("created_at").alias("transaction_date"), F.inline(F.array(
            F.struct(F.lit("sale").alias("transaction_type"), F.col("now.product_id").alias("product_id"), (-F.col("now.quantity_sold")).alias("quantity")),
            F.struct(F.lit("return").alias("transaction_type"), F.col("before.product_id").alias("product_id"), F.col("before.quantity_sold").alias("quantity")))))
    cost = products.select(F.col("id").alias("product_id"), F.col("cost_price").alias("unit_cost"))
    sold = moves.join(cost, "product_id").withColumn("created_by", F.lit(None).cast("bigint"))
    edits = adjustments.join(cost.select("product_id"), "product_id", "left_semi").select(
        "product_id", F.col("patch_id").cast("string").alias("reference_no"), F.lit(adjusted_at.isoformat(sep=" ")).cast("timestamp_ntz").alias("transaction_date"),
        F.lit("adjustment").alias("transaction_type"), F.col("quantity_delta").alias("quantity"),
        F.lit(None).cast("decimal(12,2)").alias("unit_cost"), "created_by")
    return sold.unionByName(edits).select(*MOVEMENT, "product_id", "quantity", "unit_cost", "created_by")


def reconcile_stock(updates: DataFrame, sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per product and day with stock changes: how far the change since its last such day differs from what was sold.

    A day closes with its newest change. Above 0 goods came in, below 0 goods
    are missing. An invoice counts once, in its latest version. Sales and stock
    levels meet as daily totals per product, so no sale is compared with a range of days."""
    closing = (updates.groupBy(F.col("id").alias("product_id"), F.to_date("updated_at").alias("day"))
               .agg(F.max_by("quantity_in_stock", "seq").alias("closing_stock")))
    latest = sales.groupBy("invoice_no").agg(F.max(F.struct("created_at", "product_id", "quantity_sold", "sale_date")).alias("s"))
    sold = latest.groupBy(F.col("s.product_id").alias("product_id"), F.col("s.sale_date").alias("day")).agg(F.sum("s.quantity_sold").alias("units"))
    by_day = Window.partitionBy("product_id").orderBy("day")
    days = (closing.join(sold, ["product_id", "day"], "full").withColumn("sold_so_far", F.coalesce(F.sum("units").over(by_day), F.lit(0)))
            .where(F.col("closing_stock").isNotNull()))
    past = {name: F.lag(c).over(by_day) for name, c in (("previous_day", "day"), ("opening_stock", "closing_stock"), ("sold_before", "sold_so_far"))}
    units_sold = (F.col("sold_so_far") - F.col("sold_before")).cast("bigint")
    unexplained = F.col("closing_stock").cast("bigint") - F.col("opening_stock") + F.col("units_sold")
    cost = products.select(F.col("id").alias("product_id"), "cost_price")
    return (days.withColumns(past).where(F.col("previous_day").isNotNull()).withColumn("units_sold", units_sold)
            .withColumn("unexplained_units", unexplained).join(cost, "product_id", "left")
            .select("product_id", "day", "previous_day", "opening_stock", "closing_stock", "units_sold", "unexplained_units",
                    (F.col("unexplained_units") * F.col("cost_price")).cast("decimal(38,2)").alias("unexplained_value_inr")))
