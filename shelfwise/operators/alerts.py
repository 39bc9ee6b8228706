"""Stock alerts: listing, raising low-stock and overstock alerts, marking
alerts read and summarising open ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.frames import attach_scalars
from shelfwise.functions.ordering import global_row_number, with_linear_band

ALERT_COLUMNS = ["id", "product_id", "alert_type", "severity", "message", "is_read", "is_resolved",
                 "created_at", "resolved_at"]


def list_alerts(alerts: DataFrame, products: DataFrame, is_read: bool | None = None,
                alert_type: str | None = None, limit: int = 50) -> DataFrame:
    """The newest ``limit`` alerts (resolved ones included, ties by id) with
    the product's name and SKU, NULL when the product is missing."""
    rows = alerts
    if is_read is not None:
        rows = rows.filter(F.col("is_read") == F.lit(is_read))
    if alert_type:
        rows = rows.filter(F.col("alert_type") == F.lit(alert_type))
    newest = rows.orderBy(F.col("created_at").desc(), F.col("id").asc()).limit(limit)
    names = products.select(F.col("id").alias("_pid"), F.col("name").alias("product_name"), "sku")
    return (newest.join(names, newest["product_id"] == names["_pid"], "left")
            .select(*ALERT_COLUMNS, "product_name", "sku")
            .orderBy(F.col("created_at").desc(), F.col("id").asc()))


def _open_of_type(alerts: DataFrame, alert_type: str) -> DataFrame:
    return (alerts.filter((F.col("alert_type") == alert_type) & ~F.col("is_resolved")
                          & F.col("product_id").isNotNull())
            .select(F.col("product_id").alias("id")).distinct())


def low_stock_alerts(products: DataFrame, alerts: DataFrame) -> DataFrame:
    """Active products at or below reorder level without an open low-stock
    alert (read or not): 'critical' at zero stock, else 'warning'."""
    due = (products.filter(F.col("is_active") & (F.col("quantity_in_stock") <= F.col("reorder_level")))
           .join(_open_of_type(alerts, "low_stock"), "id", "left_anti"))
    return due.select(
        F.col("id").alias("product_id"),
        F.when(F.col("quantity_in_stock") == 0, "critical").otherwise("warning").alias("severity"),
        F.format_string("%s: Only %d units left (reorder level: %d)", F.col("name"),
                        F.col("quantity_in_stock"), F.col("reorder_level")).alias("message"))


def overstock_alerts(products: DataFrame, alerts: DataFrame, factor: int = 5) -> DataFrame:
    """Active products holding more than ``factor`` x their reorder level
    without an open overstock alert; severity 'info'."""
    due = (products.filter(F.col("is_active") & (F.col("quantity_in_stock") > F.col("reorder_level") * factor))
           .join(_open_of_type(alerts, "overstock"), "id", "left_anti"))
    return due.select(
        F.col("id").alias("product_id"), F.lit("info").alias("severity"),
        F.format_string(f"%s: Overstock detected (%d units, {factor}× above reorder level)",
                        F.col("name"), F.col("quantity_in_stock")).alias("message"))


def generate_alerts(products: DataFrame, alerts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """New low-stock then overstock alerts, unread and open, created at
    ``as_of``. Ids continue from the greatest existing id in the order (low
    stock before overstock, then product id). Running it again on the table
    with these rows appended raises nothing new."""
    new = (low_stock_alerts(products, alerts).withColumn("alert_type", F.lit("low_stock"))
           .withColumn("_type_rank", F.lit(0))
           .unionByName(overstock_alerts(products, alerts).withColumn("alert_type", F.lit("overstock"))
                        .withColumn("_type_rank", F.lit(1))))
    banded = with_linear_band(new, F.col("product_id"), "_band")
    numbered = global_row_number(banded, [F.col("_type_rank"), F.col("product_id")],
                                 chunk=F.col("_type_rank") * 4096 + F.col("_band"), out="_n")
    top = alerts.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max_id"))
    return (attach_scalars(numbered, top)
            .select((F.col("_max_id") + F.col("_n")).cast("bigint").alias("id"),
                    F.col("product_id").cast("bigint"), "alert_type", "severity", "message",
                    F.lit(False).alias("is_read"), F.lit(False).alias("is_resolved"),
                    F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz").alias("created_at"),
                    F.lit(None).cast("timestamp_ntz").alias("resolved_at")))


def alert_summary(alerts: DataFrame) -> DataFrame:
    """Counts over open alerts: total, unread, critical, warning, low-stock."""
    open_ = alerts.filter(~F.col("is_resolved"))
    return open_.agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        F.count_if(~F.col("is_read")).cast("bigint").alias("unread"),
        F.count_if(F.col("severity") == "critical").cast("bigint").alias("critical"),
        F.count_if(F.col("severity") == "warning").cast("bigint").alias("warning"),
        F.count_if(F.col("alert_type") == "low_stock").cast("bigint").alias("low_stock"))


def pending_alerts(alerts: DataFrame) -> DataFrame:
    """Per product id its open alerts and how many of them are unread."""
    return (alerts.filter(~F.col("is_resolved")).groupBy(F.col("product_id").alias("id"))
            .agg(F.count(F.lit(1)).alias("open_alerts"), F.count_if(~F.col("is_read")).alias("unread_alerts")))


def mark_alerts_read(alerts: DataFrame, alert_ids: DataFrame) -> DataFrame:
    """The alert table with ``is_read`` set on every alert named in
    ``alert_ids`` (column ``alert_id``); unknown ids are ignored."""
    named = alert_ids.select(F.col("alert_id").alias("id")).filter(F.col("id").isNotNull()) \
        .distinct().withColumn("_named", F.lit(True))
    return (alerts.join(named, "id", "left")
            .withColumn("is_read", F.when(F.col("_named"), F.lit(True)).otherwise(F.col("is_read")))
            .select(*ALERT_COLUMNS))
