"""Dashboard analyses of the stored sales and catalog tables.

Every job reads the tables under ``root`` and counts every sale line,
repeats and corrections included. Anchored jobs take ``as_of`` explicitly
and never read the clock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import catalog, class_history, classify, forecast, kpis, reports, restock, trends
from shelfwise.operators.facts import product_day
from shelfwise.session import new_work_dir
from shelfwise.sources.tables import read_table
from shelfwise.sources.versions import saved

# Anchor date of the anchored reports: the last day of the sales history.
DEFAULT_AS_OF = dt.date(2024, 12, 31)


def _sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sale_records")


def _products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalog_products")


def abc_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Pareto (ABC) classes of products by revenue share."""
    return classify.abc_analysis(_sales(spark, root), _products(spark, root))


def abc_summary(spark: SparkSession, root: str) -> DataFrame:
    """Products and revenue per ABC class, zeros kept."""
    return classify.abc_summary(abc_analysis(spark, root))


def pareto_top(spark: SparkSession, root: str) -> DataFrame:
    """The 15 highest-revenue products of the ABC analysis, for the Pareto chart."""
    return reports.pareto_top(abc_analysis(spark, root), 15)


def abc_class_history(spark: SparkSession, root: str) -> DataFrame:
    """Every monthly change of a product's ABC class over the last twelve months' revenue."""
    return class_history.abc_class_history(_sales(spark, root))


def stock_velocity_classes(spark: SparkSession, root: str) -> DataFrame:
    """Fast, slow or dead class of every sold product."""
    return classify.stock_velocity_classes(_sales(spark, root))


def stock_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Products per stock velocity class, zeros kept."""
    return classify.stock_class_counts(stock_velocity_classes(spark, root))


def days_of_supply(spark: SparkSession, root: str) -> DataFrame:
    """Days of stock left and its band for every catalog product."""
    return classify.days_of_supply(_products(spark, root), _sales(spark, root))


def dos_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Products per days-of-supply band, zeros kept."""
    return classify.dos_status_counts(days_of_supply(spark, root))


def lowest_supply(spark: SparkSession, root: str) -> DataFrame:
    """The 25 products with the fewest days of supply."""
    return reports.lowest_supply(days_of_supply(spark, root), 25)


def daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and units of the 90 latest dates with sales."""
    return trends.daily_trend(_sales(spark, root), 90)


def dashboard_trend_tail(spark: SparkSession, root: str) -> DataFrame:
    """The 60 latest points of the daily trend, oldest first."""
    return reports.last_rows(trends.daily_trend(_sales(spark, root), 90), ["sale_date"], 60)


def weekly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and units of the 52 latest Monday-to-Sunday weeks with sales."""
    return trends.weekly_trend(_sales(spark, root), 52)


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and units of every month with sales."""
    return trends.monthly_trend(_sales(spark, root))


def monthly_growth(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trend with growth over the previous month with sales."""
    return trends.monthly_growth(_sales(spark, root))


def yearweek_trend(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and units per Sunday-based week key."""
    return trends.yearweek_trend(_sales(spark, root))


def daily_trend_since(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Revenue and units per date from 90 days before ``as_of`` onward."""
    return trends.daily_trend_since(_sales(spark, root), as_of, 90)


def month_over_month(spark: SparkSession, root: str) -> DataFrame:
    """Latest month's revenue and growth over the previous calendar month."""
    return trends.month_over_month(_sales(spark, root))


def demand_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """The latest 28 weekly revenues as a positional 7 x 4 grid."""
    return trends.demand_heatmap(_sales(spark, root), 28)


def demand_heatmap_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by weekday and week of month over the latest 28 weeks."""
    return trends.demand_heatmap_calendar(_sales(spark, root), 28)


def daily_category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units and distinct invoices per date and category."""
    return trends.daily_category_sales(_sales(spark, root), _products(spark, root),
                                       read_table(spark, root, "product_categories"))


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row of headline figures over all products and sale lines."""
    return kpis.kpi_summary(_products(spark, root), _sales(spark, root))


def active_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures over active products, each product counted once."""
    return kpis.active_kpis(_products(spark, root), _sales(spark, root))


def active_kpis_as_reported(spark: SparkSession, root: str) -> DataFrame:
    """Active-product figures weighted by each product's sale lines."""
    return kpis.active_kpis(_products(spark, root), _sales(spark, root), fanout=True)


def sales_profile(spark: SparkSession, root: str) -> DataFrame:
    """One-row profile of the sales and catalog tables."""
    return kpis.sales_profile(_sales(spark, root), _products(spark, root))


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per category of known products."""
    return kpis.category_revenue(_sales(spark, root), _products(spark, root))


def category_product_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every category with its active product count."""
    return kpis.category_product_counts(read_table(spark, root, "product_categories"), _products(spark, root))


def category_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Every category with active product count, revenue and revenue share."""
    return kpis.category_distribution(read_table(spark, root, "product_categories"),
                                      _products(spark, root), _sales(spark, root))


def product_performance(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units, cost, gross profit and stock value per active product."""
    return kpis.product_performance(_products(spark, root), read_table(spark, root, "product_categories"),
                                    _sales(spark, root))


def top_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Top 5 products by revenue, unknown products dropped after the cut."""
    return reports.top_sellers(_sales(spark, root), _products(spark, root), 5)


def top_products_report(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 catalog products by revenue for the printed report."""
    return reports.top_products_report(_sales(spark, root), _products(spark, root), 10)


def lowest_stock_report(spark: SparkSession, root: str) -> DataFrame:
    """The 15 active low-stock products with the least stock."""
    return reports.lowest_stock_report(_products(spark, root), 15)


def daily_demand(spark: SparkSession, root: str) -> DataFrame:
    """Units per product and selling day with the day number."""
    return forecast.daily_demand(_sales(spark, root))


def demand_model_fit(spark: SparkSession, root: str) -> DataFrame:
    """Quadratic demand trend per product with at least 14 selling days."""
    return forecast.fit_demand_model(_sales(spark, root), 14)


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """30-day daily forecasts of every fitted product."""
    return forecast.demand_forecast(forecast.fit_demand_model(_sales(spark, root), 14), 30)


def forecast_summary(spark: SparkSession, root: str) -> DataFrame:
    """Forecast summary (or short-history error) of every sold product."""
    return forecast.forecast_summary(_sales(spark, root), 30)


def top_product_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Forecast summaries of the 5 highest-revenue products."""
    return forecast.top_product_forecasts(_sales(spark, root), 5, 30)


def restock_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Restocking quantity, priority and reason for short products."""
    # Classes, supply and forecasts each need the sales: the lines are scanned once, for their totals per product and day.
    daily = saved(product_day(_sales(spark, root)), f"{new_work_dir(spark, 'restock')}/daily.parquet")
    return restock.restock_recommendations(_products(spark, root), daily)


def dashboard_restock_head(spark: SparkSession, root: str) -> DataFrame:
    """The first five restocking recommendations."""
    return restock.restock_head(restock_recommendations(spark, root), 5)


def recent_product_sales(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Daily units and revenue per product over the 30 days up to ``as_of`` and after."""
    return catalog.recent_product_sales(_sales(spark, root), as_of, 30)
