"""Refresh jobs: recompute every dashboard analysis and save the results.

The sale lines are reduced once to the product-day aggregate, which is
checkpointed to the shared checkpoint folder (cutting the lineage, so a lost
executor never forces a rescan of the sale lines) and feeds all ten sections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import classify, cleaning, forecast, kpis, restock, trends
from shelfwise.operators.facts import product_day
from shelfwise.session import checkpoint_root, new_work_dir
from shelfwise.sources.files import read_products_csv, read_sales_csv, write_clean_tables
from shelfwise.sources.results import MissingResults, input_state, read_results, section_counts, write_results
from shelfwise.sources.tables import read_table
from shelfwise.sources.versions import begin_version, saved

# Section names of a saved result set, in the order they are written.
SECTIONS = ["kpis", "abc_analysis", "stock_classification", "days_of_supply", "daily_trend",
            "weekly_trend", "monthly_trend", "restock_recommendations", "forecasts", "category_revenue"]


def analysis_sections(products: DataFrame, sales: DataFrame, top_k: int = 5,
                      horizon_days: int = 30, model: DataFrame | None = None) -> dict[str, DataFrame]:
    """The ten result sections computed from a catalog and sale lines (or
    their product-day aggregate); ``model`` optionally holds the demand
    models both forecasting sections use."""
    return {
        "kpis": kpis.kpi_summary(products, sales, top_k),
        "abc_analysis": classify.abc_analysis(sales, products),
        "stock_classification": classify.stock_velocity_classes(sales),
        "days_of_supply": classify.days_of_supply(products, sales),
        "daily_trend": trends.daily_trend(sales, 90),
        "weekly_trend": trends.weekly_trend(sales, 52),
        "monthly_trend": trends.monthly_growth(sales),
        "restock_recommendations": restock.restock_recommendations(products, sales, horizon_days, model=model),
        "forecasts": forecast.top_product_forecasts(sales, top_k, horizon_days, model=model),
        "category_revenue": kpis.category_revenue(sales, products),
    }


def refresh_results(spark: SparkSession, products: DataFrame, sales: DataFrame, out_root: str) -> DataFrame:
    """Compute and save all sections into a result set under ``out_root``;
    return (section, rows) of the saved set. After a stop, a refresh of the
    same files completes the set that was begun."""
    run = input_state(spark, products, sales)
    checkpoint_root(spark)
    daily = product_day(sales).checkpoint(eager=True)
    folder = write_results(spark, analysis_sections(products, daily), out_root, run=run)
    return section_counts(spark, folder)


def full_analysis_refresh(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Refresh job over the stored tables; results go to ``out_root`` (by
    default a new folder under the shared checkpoint folder)."""
    out_root = out_root or new_work_dir(spark, "results")
    return refresh_results(spark, read_table(spark, root, "catalog_products"),
                           read_table(spark, root, "sale_records"), out_root)


def read_saved_section(spark: SparkSession, results_root: str, section: str, tables_root: str) -> DataFrame:
    """Serve a saved section. Without a complete saved result set, the KPI
    section falls back to live figures over active products; any other
    section is an error."""
    try:
        return read_results(spark, results_root, section)
    except MissingResults:
        if section != "kpis":
            raise
        return kpis.active_kpis(read_table(spark, tables_root, "catalog_products"),
                                read_table(spark, tables_root, "sale_records"))


def till_export_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """Typed INR sale rows cleaned from the raw till export lines."""
    sales, _ = cleaning.clean_till_export(read_table(spark, root, "till_exports"))
    return sales


def till_derived_products(spark: SparkSession, root: str) -> DataFrame:
    """One product per distinct till product line."""
    lines = cleaning.clean_lines(cleaning.standardize_columns(read_table(spark, root, "till_exports")))
    return cleaning.derive_products(lines)


def till_dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """One-row profile of the till export cleaning run."""
    raw = read_table(spark, root, "till_exports")
    # Products and sales both come from the cleaned lines, which are written once.
    lines = saved(cleaning.clean_lines(cleaning.standardize_columns(raw)), f"{new_work_dir(spark, 'profile')}/clean_lines.parquet")
    products = saved(cleaning.derive_products(lines), f"{new_work_dir(spark, 'profile')}/products.parquet")
    return cleaning.dataset_profile(raw, cleaning.derive_sales(lines, products), products)


def till_export_full_refresh(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Clean the till export, save clean sales and products as CSV, read them
    back with their fixed schemas and save the full analysis on them.

    Started again with the same ``out_root`` after a stop, it keeps the files that were finished."""
    out_root = out_root or new_work_dir(spark, "till-refresh")
    begin_version(spark, out_root, root)
    raw = read_table(spark, root, "till_exports")
    # Both clean files derive from the cleaned lines: write them once, so the
    # raw export is scanned and de-duplicated a single time.
    lines = saved(cleaning.clean_lines(cleaning.standardize_columns(raw)), f"{out_root}/work/clean_lines.parquet")
    products = saved(cleaning.derive_products(lines), f"{out_root}/work/products.parquet")
    sales = cleaning.derive_sales(lines, products)
    sales_path, products_path = write_clean_tables(sales, products, f"{out_root}/clean")
    return refresh_results(spark, read_products_csv(spark, products_path), read_sales_csv(spark, sales_path),
                           f"{out_root}/results")
