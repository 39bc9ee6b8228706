"""Restocking recommendations for products running short of supply."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.classify import abc_analysis, days_of_supply, stock_velocity_classes
from shelfwise.operators.forecast import forecast_totals
from shelfwise.operators.reports import ordered_slice

PRIORITY_ORDER = ["HIGH", "MEDIUM", "LOW"]


def restock_recommendations(products: DataFrame, sales: DataFrame, horizon_days: int = 30,
                            default_forecast: int = 50, safety: float = 1.2,
                            level_multiple: int = 3, model: DataFrame | None = None) -> DataFrame:
    """Order quantity, priority and reason for every catalog product whose
    days of supply are critical or low (active or not).

    The order quantity is max(floor(1.2 x 30-day forecast), 3 x reorder
    level); a product without a demand model is assumed to need 50 units.
    Priority follows the ABC class: A is HIGH, B MEDIUM, anything else LOW.
    Only the short products are fitted (or taken from ``model``)."""
    dos = days_of_supply(products, sales).filter(F.col("dos_status").isin("critical", "low"))
    abc = abc_analysis(sales, products).select(F.col("product_id").alias("id"), "abc_class")
    velocity = stock_velocity_classes(sales).select(F.col("product_id").alias("id"),
                                                    F.col("stock_classification").alias("stock_class"))
    wanted = dos.select(F.col("id").alias("product_id"))
    forecast = forecast_totals(sales, horizon_days, products=wanted, model=model).select(
        F.col("product_id").alias("id"), "total_forecast_qty")
    rows = (dos.join(abc, "id", "left").join(velocity, "id", "left").join(forecast, "id", "left"))
    qty = F.coalesce(F.col("total_forecast_qty"), F.lit(default_forecast)).cast("bigint")
    restock = F.greatest(F.floor(F.lit(safety) * F.col("forecast_30d_qty")).cast("bigint"),
                         (F.col("reorder_level") * level_multiple).cast("bigint"))
    priority = F.when(F.col("abc_class") == "A", "HIGH").when(F.col("abc_class") == "B", "MEDIUM").otherwise("LOW")
    reason = F.format_string("Only %d days of stock remaining. Forecast demand: %d units/30 days.",
                             F.rint(F.col("days_of_supply")).cast("bigint"), F.col("forecast_30d_qty"))
    out = rows.withColumn("forecast_30d_qty", qty).select(
        F.col("id").alias("product_id"), F.col("name").alias("product_name"),
        F.col("quantity_in_stock").alias("current_stock"), "days_of_supply", "abc_class", "dos_status",
        "stock_class", "forecast_30d_qty", restock.alias("restock_qty"), priority.alias("priority"),
        reason.alias("reason"))
    return out.orderBy(*restock_order())


def restock_order():
    """Sort keys of the recommendations: priority, days of supply, product id."""
    rank = F.when(F.col("priority") == "HIGH", 0).when(F.col("priority") == "MEDIUM", 1).otherwise(2)
    return [rank, F.col("days_of_supply").asc_nulls_last(), F.col("product_id")]


def restock_head(recommendations: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` recommendations with their 1-based position."""
    head = ordered_slice(recommendations, restock_order(), n, position="position")
    return head.select("position", "product_id", "product_name", "current_stock", "days_of_supply",
                       "priority", "restock_qty")
