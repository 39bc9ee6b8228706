"""Purchase planning and management statements over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import category_forecast, planning, statements
from shelfwise.plans import dashboard, imports, storefront
from shelfwise.session import new_work_dir
from shelfwise.sources.tables import read_table
from shelfwise.sources.versions import latest_table, next_version_root
from shelfwise.streaming import stock_episodes, stock_history

# Views for SQL users and the jobs whose rows they show.
REPORT_VIEWS = {
    "vw_daily_sales": dashboard.daily_category_sales,
    "vw_product_performance": dashboard.product_performance,
    "vw_low_stock_alerts": storefront.low_stock_shortage,
}


def supplier_reorder_plan(spark: SparkSession, root: str) -> DataFrame:
    """Restocking quantities grouped per supplier, for purchase orders."""
    return planning.supplier_reorder_plan(dashboard.restock_recommendations(spark, root),
                                          read_table(spark, root, "catalog_products"),
                                          read_table(spark, root, "supply_partners"))


def stockout_projection(spark: SparkSession, root: str) -> DataFrame:
    """Days until active products run out at their forecast demand, and the days left to order."""
    return planning.stockout_projection(read_table(spark, root, "catalog_products"),
                                        read_table(spark, root, "sale_records"),
                                        read_table(spark, root, "supply_partners"))


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """The demand model's error on the last 30 days, against expecting mean demand."""
    return planning.forecast_backtest(read_table(spark, root, "sale_records"))


def stored_demand_forecasts(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Add today's forecasts to the forecast table under ``store`` and return the whole table.

    New rows replace stored ones of the same product and date. Each run writes
    the next version of the table; without ``store`` it starts an empty one."""
    store = store or new_work_dir(spark, "forecasts")
    rows = planning.forecast_records(read_table(spark, root, "catalog_products"), read_table(spark, root, "sale_records"))
    stored = latest_table(spark, store, "demand_forecasts")
    if stored is not None:
        rows = rows.unionByName(stored.join(rows, ["product_id", "forecast_date"], "left_anti"))
    path = f"{next_version_root(spark, store)}/demand_forecasts.parquet"
    rows.write.parquet(path)
    return spark.read.parquet(path)


def regional_sales_report(spark: SparkSession, root: str) -> DataFrame:
    """Sales by region, city and customer type with subtotals."""
    return statements.regional_sales(imports.bulk_load_sales(spark, root))


def revenue_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue as counted, as stored, and with corrected invoices."""
    return statements.revenue_restatement(read_table(spark, root, "sale_records"))


def category_profit_report(spark: SparkSession, root: str) -> DataFrame:
    """Profit, stock value and shortage per category; also registers the reporting views for SQL users."""
    for view, job in REPORT_VIEWS.items():
        job(spark, root).createOrReplaceTempView(view)
    return statements.category_profit(read_table(spark, root, "catalog_products"),
                                      read_table(spark, root, "product_categories"),
                                      read_table(spark, root, "sale_records"))


def low_stock_count_history(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream all stock changes there are and return the low-stock count of every hour with a change."""
    work = work or new_work_dir(spark, "stock-history")
    query = stock_history.start_stock_history(
        spark, f"{root.rstrip('/')}/stock_updates*.parquet", read_table(spark, root, "catalog_products"),
        f"{work}/state", f"{work}/checkpoint", {"availableNow": True})
    query.awaitTermination()
    return stock_history.saved_history(spark, f"{work}/state")


def category_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Daily demand per category for the next 30 days and, as a check, for the last 30."""
    return category_forecast.category_demand_forecast(read_table(spark, root, "sale_records"), read_table(spark, root, "catalog_products"))


def low_stock_episodes(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream all stock changes there are and return every stretch of low stock, resolved or open."""
    work = work or new_work_dir(spark, "stock-episodes")
    query = stock_episodes.start_episodes(
        spark, f"{root.rstrip('/')}/stock_updates*.parquet", read_table(spark, root, "catalog_products"),
        f"{work}/state", f"{work}/checkpoint", {"availableNow": True})
    query.awaitTermination()
    return stock_episodes.saved_episodes(spark, f"{work}/state")
