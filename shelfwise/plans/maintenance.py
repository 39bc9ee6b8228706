"""Catalog maintenance jobs: apply tables of creation requests, edit patches
and deactivations, log stock adjustments, and check the schema's rules.

The ``*`` query functions return the resulting rows; the ``run_*`` functions
also write the new table versions into a fresh folder ``out_root``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import alerts, maintenance
from shelfwise.plans.storefront import DEFAULT_ALERT_TIME
from shelfwise.session import new_work_dir
from shelfwise.sources.tables import read_table
from shelfwise.sources.versions import begin_version, saved, table_locations, write_version

LOG = "inventory_transactions"


def _products(spark, root):
    return read_table(spark, root, "catalog_products")


def product_creation(spark: SparkSession, root: str) -> DataFrame:
    """Products created from the creation requests (accepted ones)."""
    new, _ = maintenance.create_products(_products(spark, root), read_table(spark, root, "catalog_requests"))
    return new


def run_product_creation(spark: SparkSession, root: str, out_root: str) -> tuple[DataFrame, DataFrame]:
    """Append accepted products to a new product table version; return the
    accepted rows and the rejected requests with their reasons."""
    products = _products(spark, root)
    new, rejected = maintenance.create_products(products, read_table(spark, root, "catalog_requests"))
    begin_version(spark, out_root, root)
    created = saved(new, f"{out_root}/work/created_products.parquet")
    write_version({}, out_root, root, {"catalog_products": maintenance.as_products(created, products)})
    return created, rejected


def product_patch_apply(spark: SparkSession, root: str) -> DataFrame:
    """The catalog after applying the edit patches (editable columns)."""
    patched, _ = maintenance.patch_products(_products(spark, root), read_table(spark, root, "product_patches"))
    return patched.select("id", *maintenance.EDITABLE_FIELDS)


def stored_log(spark: SparkSession, root: str) -> DataFrame | None:
    """The inventory log that the runs up to ``root`` have written, if any."""
    paths = table_locations(spark, root).get(LOG)
    return spark.read.parquet(*paths) if paths else None


def _new_entries(spark: SparkSession, root: str, entries: DataFrame) -> DataFrame:
    """The entries of patches that the stored log doesn't have yet."""
    stored = stored_log(spark, root)
    return entries if stored is None else entries.join(stored.select("patch_id"), "patch_id", "left_anti")


def run_product_patches(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Write the patched product table, add this run's stock adjustments to the
    inventory log; return the rejected patches with their reasons."""
    products = _products(spark, root)
    patches = read_table(spark, root, "product_patches")
    patched, rejected = maintenance.patch_products(products, patches)
    log = maintenance.stock_adjustment_log(products, patches)
    write_version({"catalog_products": patched}, out_root, root, {LOG: _new_entries(spark, root, log)})
    return rejected


def stock_adjustment_log(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """One adjustment entry per accepted edit that sets the stock level.

    Adds those that the stored log lacks to the log; ``out_root`` then has the grown one."""
    entries = maintenance.stock_adjustment_log(_products(spark, root), read_table(spark, root, "product_patches"))
    out_root = out_root or new_work_dir(spark, "stock-log")
    begin_version(spark, out_root, root)
    entries = saved(entries, f"{out_root}/work/entries.parquet")
    write_version({}, out_root, root, {LOG: _new_entries(spark, root, entries)})
    return entries


def _deactivation_ids(spark, root):
    return read_table(spark, root, "catalog_requests").filter(F.col("action") == "deactivate_product")


def product_deactivation(spark: SparkSession, root: str) -> DataFrame:
    """Active flags after the deactivation requests."""
    updated, _ = maintenance.deactivate_products(_products(spark, root), _deactivation_ids(spark, root))
    return updated.select("id", "is_active")


def run_product_deactivation(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Write the product table with deactivations applied; return requests
    naming unknown products (reason not_found)."""
    updated, unknown = maintenance.deactivate_products(_products(spark, root), _deactivation_ids(spark, root))
    write_version({"catalog_products": updated}, out_root, root)
    return unknown


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking each not-null, unique, enumeration and foreign-key rule."""
    return maintenance.check_constraints(
        _products(spark, root), read_table(spark, root, "product_categories"),
        read_table(spark, root, "supply_partners"), read_table(spark, root, "sale_records"),
        read_table(spark, root, "stock_alerts"))


def product_creation_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Creation requests that were rejected, with the reason
    (missing_fields or sku_taken)."""
    _, rejected = maintenance.create_products(_products(spark, root), read_table(spark, root, "catalog_requests"))
    return rejected


def product_patch_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Edit patches that were rejected, with the reason (not_found,
    no_fields or null_required)."""
    _, rejected = maintenance.patch_products(_products(spark, root), read_table(spark, root, "product_patches"))
    return rejected


def unknown_deactivations(spark: SparkSession, root: str) -> DataFrame:
    """Deactivation requests naming products that are not in the catalog."""
    _, unknown = maintenance.deactivate_products(_products(spark, root), _deactivation_ids(spark, root))
    return unknown


def catalog_maintenance_run(spark: SparkSession, root: str, out_root: str | None = None,
                            as_of: dt.datetime = DEFAULT_ALERT_TIME, requests: DataFrame | None = None,
                            patches: DataFrame | None = None, part: str = "") -> DataFrame:
    """Apply all pending catalog work and return the resulting catalog with its open and unread alerts.

    Creations come first, then edits, deactivations, read marks and new
    alerts, each on what the earlier steps left. ``requests`` and ``patches``
    limit the work to some of the stored ones; ``part`` then names them. Writes
    the new product and alert tables and ``rejected_changes`` (source, id,
    reason) to ``out_root`` and adds the stock edits to the inventory log."""
    out_root = out_root or new_work_dir(spark, "maintenance")
    begin_version(spark, out_root, root, part)
    requests = read_table(spark, root, "catalog_requests") if requests is None else requests
    patches = read_table(spark, root, "product_patches") if patches is None else patches
    work = lambda df, name: saved(df, f"{out_root}/work/{name}.parquet")
    stored = _products(spark, root)
    created, refused = maintenance.create_products(stored, requests)
    created = created.join(requests.select("request_id", F.col("requested_at").alias("created_at")), "request_id")
    catalog = stored.unionByName(work(maintenance.as_products(created, stored), "created"))
    patched, bad_patches = maintenance.patch_products(catalog, patches)
    deactivations = requests.filter(F.col("action") == "deactivate_product")
    updated, unknown = maintenance.deactivate_products(patched, deactivations)
    final = work(updated, "catalog")
    log = _new_entries(spark, root, maintenance.stock_adjustment_log(catalog, patches))
    rejected = [df.select(F.lit(source).alias("source"), F.col(key).alias("id"), "reason")
                for source, df, key in (("creation", refused, "request_id"), ("edit", bad_patches, "patch_id"),
                                        ("deactivation", unknown, "request_id"))]
    marked = work(alerts.mark_alerts_read(read_table(spark, root, "stock_alerts"),
                                          requests.filter(F.col("action") == "mark_alert_read")), "marked_alerts")
    raised = alerts.generate_alerts(final, marked, as_of)
    write_version({"catalog_products": final, "stock_alerts": marked.unionByName(raised.select(marked.columns)),
                   "rejected_changes": rejected[0].unionByName(rejected[1]).unionByName(rejected[2])}, out_root, root, {LOG: log})
    return (read_table(spark, out_root, "catalog_products")
            .select("id", "sku", "name", "quantity_in_stock", "reorder_level", "is_active")
            .join(alerts.pending_alerts(read_table(spark, out_root, "stock_alerts")), "id", "left")
            .na.fill(0, ["open_alerts", "unread_alerts"]))
