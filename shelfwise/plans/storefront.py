"""Catalog, supplier and alert queries of the storefront back office."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import alerts, catalog
from shelfwise.sources.tables import read_table
from shelfwise.sources.versions import begin_version, saved, write_version

DEFAULT_AS_OF = dt.date(2024, 12, 31)
# Time stamped on alerts raised by the alert job unless given.
DEFAULT_ALERT_TIME = dt.datetime(2024, 12, 31, 0, 0, 0)


def _dims(spark: SparkSession, root: str):
    return (read_table(spark, root, "catalog_products"), read_table(spark, root, "product_categories"),
            read_table(spark, root, "supply_partners"))


def product_search(spark: SparkSession, root: str, search: str = "rice") -> DataFrame:
    """Active products whose name or SKU contains ``search``."""
    products, categories, suppliers = _dims(spark, root)
    return catalog.product_search(products, categories, suppliers, search=search)


def product_page(spark: SparkSession, root: str, search: str | None = None, stock_status: str | None = "low",
                 sort_by: str = "unit_price", order: str = "DESC", page: int = 2, limit: int = 20) -> DataFrame:
    """One page of the filtered, sorted active product list with totals."""
    products, categories, suppliers = _dims(spark, root)
    found = catalog.product_search(products, categories, suppliers, search=search, stock_status=stock_status)
    return catalog.page_products(found, sort_by, order, page, limit).select(
        "position", "id", "sku", "name", "unit_price", "quantity_in_stock", "reorder_level", "category",
        "supplier", "is_low_stock", "inventory_value_inr", "total", "pages")


def product_detail(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Full detail of every product with its recent daily sales."""
    products, categories, suppliers = _dims(spark, root)
    return catalog.product_detail(products, categories, suppliers, read_table(spark, root, "sale_records"),
                                  as_of, 30)


def active_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Active suppliers with contact details, by name."""
    return catalog.active_suppliers(read_table(spark, root, "supply_partners"))


def low_stock_shortage(spark: SparkSession, root: str) -> DataFrame:
    """Active low-stock products with shortage, supplier and category."""
    products, categories, suppliers = _dims(spark, root)
    return catalog.low_stock_shortage(products, suppliers, categories)


def low_stock_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of active products at or below reorder level."""
    return catalog.low_stock_count(read_table(spark, root, "catalog_products"))


def alert_list(spark: SparkSession, root: str) -> DataFrame:
    """The 50 newest alerts with product name and SKU."""
    return alerts.list_alerts(read_table(spark, root, "stock_alerts"),
                              read_table(spark, root, "catalog_products"), limit=50)


def low_stock_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Low-stock alerts due now."""
    return alerts.low_stock_alerts(read_table(spark, root, "catalog_products"),
                                   read_table(spark, root, "stock_alerts"))


def overstock_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Overstock alerts due now."""
    return alerts.overstock_alerts(read_table(spark, root, "catalog_products"),
                                   read_table(spark, root, "stock_alerts"), 5)


def alert_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts over open alerts."""
    return alerts.alert_summary(read_table(spark, root, "stock_alerts"))


def alert_generation(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_ALERT_TIME) -> DataFrame:
    """The alerts a run of the alert job raises now."""
    return alerts.generate_alerts(read_table(spark, root, "catalog_products"),
                                  read_table(spark, root, "stock_alerts"), as_of)


def run_alert_generation(spark: SparkSession, root: str, out_root: str,
                         as_of: dt.datetime = DEFAULT_ALERT_TIME) -> DataFrame:
    """Raise due alerts, append them to a new alert table version under
    ``out_root`` and return one row with the number created."""
    stored = read_table(spark, root, "stock_alerts")
    new = alerts.generate_alerts(read_table(spark, root, "catalog_products"), stored, as_of)
    begin_version(spark, out_root, root)
    written = saved(new, f"{out_root}/work/new_alerts.parquet")
    write_version({}, out_root, root, {"stock_alerts": written.select(*stored.columns)})
    return written.agg(F.count(F.lit(1)).cast("bigint").alias("alerts_created"))


def alert_read_marking(spark: SparkSession, root: str) -> DataFrame:
    """Alert read flags after applying the mark-read requests."""
    requests = read_table(spark, root, "catalog_requests").filter(F.col("action") == "mark_alert_read")
    return alerts.mark_alerts_read(read_table(spark, root, "stock_alerts"), requests).select("id", "is_read")


def run_alert_read_marking(spark: SparkSession, root: str, out_root: str) -> str:
    """Write the alert table with the mark-read requests applied to ``out_root`` and return that folder."""
    requests = read_table(spark, root, "catalog_requests").filter(F.col("action") == "mark_alert_read")
    marked = alerts.mark_alerts_read(read_table(spark, root, "stock_alerts"), requests)
    return write_version({"stock_alerts": marked}, out_root, root)


def low_stock_monitor(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Run the low-stock streaming job over all stock changes available under
    ``root`` and return the final count."""
    from shelfwise.session import new_work_dir
    from shelfwise.streaming.low_stock import current_low_stock, start_low_stock_monitor

    work = work or new_work_dir(spark, "low-stock")
    products = read_table(spark, root, "catalog_products")
    query = start_low_stock_monitor(spark, f"{root.rstrip('/')}/stock_updates*.parquet", products,
                                    f"{work}/state", f"{work}/checkpoint", {"availableNow": True})
    query.awaitTermination()
    return current_low_stock(spark, f"{work}/state", products)
