"""Month after month of store keeping: each run starts from the tables that the last one left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.alerts import pending_alerts
from shelfwise.plans import sql_statement
from shelfwise.plans.file_uploads import uploaded_files_import
from shelfwise.plans.imports import run_classification_writeback
from shelfwise.plans.maintenance import catalog_maintenance_run
from shelfwise.session import new_work_dir
from shelfwise.sources.tables import publish_tables, read_table

# Reporting views for SQL users and the statements that define them.
REPORTS = {"vw_daily_sales": "daily_category_sales", "vw_product_performance": "product_performance",
           "vw_low_stock_alerts": "low_stock_shortage"}


def store_monthly_runs(spark: SparkSession, root: str, store: str | None = None, database: str = "shelfwise") -> DataFrame:
    """Import each month's files, apply its requests, raise alerts and renew the classes; return the final catalog.

    Every calendar month with an uploaded catalog or sales file or a request is
    a run; edits carry no date and belong to the last. A run's tables lie in
    folders of its own under ``store``; started again after a stop, finished
    runs are kept. The final tables and three reporting views can then be
    queried by name in ``database``."""
    store = (store or new_work_dir(spark, "monthly-runs")).rstrip("/")
    files = read_table(spark, root, "uploaded_files").where(F.col("kind").isin("products", "sales"))
    requests, patches = read_table(spark, root, "catalog_requests"), read_table(spark, root, "product_patches")
    month = lambda time: F.date_format(time, "yyyy-MM")
    # One row per calendar month.
    months = sorted(r.month for r in files.select(month("uploaded_at").alias("month"))
                    .union(requests.select(month("requested_at"))).distinct().collect()) or [""]
    last = root
    for name in months:
        folder = f"{store}/{name or 'all'}"
        uploaded_files_import(spark, last, f"{folder}/1-imports", files.where(month("uploaded_at") == name), name)
        catalog_maintenance_run(spark, f"{folder}/1-imports", f"{folder}/2-maintenance", part=name,
                                requests=requests.where(month("requested_at") == name),
                                patches=patches if name == months[-1] else patches.limit(0))
        last = f"{folder}/3-classes"
        run_classification_writeback(spark, f"{folder}/2-maintenance", last)
    publish_tables(spark, last, {view: sql_statement(job) for view, job in REPORTS.items()}, database)
    revenue = read_table(spark, last, "sale_records").groupBy(F.col("product_id").alias("id")).agg(F.sum("total_amount").alias("revenue"))
    return (read_table(spark, last, "catalog_products").join(revenue, "id", "left")
            .join(pending_alerts(read_table(spark, last, "stock_alerts")), "id", "left")
            .select("id", "sku", "created_at", "quantity_in_stock", "is_active", "abc_class", "stock_classification",
                    F.coalesce("revenue", F.lit(0)).cast("decimal(24,2)").alias("revenue_inr"),
                    F.coalesce("open_alerts", F.lit(0)).alias("open_alerts"), F.coalesce("unread_alerts", F.lit(0)).alias("unread_alerts")))
