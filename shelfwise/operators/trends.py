"""Revenue and unit trends by day, week and month, and the weekly heatmap.

Periods without sales are never filled in: a trend has one row per period
that has at least one sale line."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import monday_of, sunday_of, week_label, yearweek
from shelfwise.functions.frames import attach_scalars
from shelfwise.functions.numbers import half_even, safe_div
from shelfwise.operators.facts import facts

# Heatmap row labels (positional by default) and column labels.
WEEKDAY_LABELS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
WEEK_LABELS = ["W1", "W2", "W3", "W4"]


def _sums(f: DataFrame, *keys: Column) -> DataFrame:
    return f.groupBy(*keys).agg(F.sum("revenue").cast("decimal(24,2)").alias("revenue_inr"),
                                F.sum("units").cast("bigint").alias("units"))


def _latest(df: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` rows with the greatest ``key``, oldest first (a top-n, not a full sort)."""
    return df.orderBy(F.col(key).desc()).limit(n).orderBy(key)


def daily_totals(sales: DataFrame) -> DataFrame:
    """Revenue and units per date with sales."""
    return _sums(facts(sales), F.col("sale_date"))


def daily_trend(sales: DataFrame, last: int = 90) -> DataFrame:
    """The ``last`` latest dates that have sales, oldest first."""
    return _latest(daily_totals(sales), "sale_date", last)


def weekly_trend(sales: DataFrame, last: int = 52) -> DataFrame:
    """The ``last`` latest Monday-to-Sunday weeks with sales, labelled
    'yyyy-MM-dd/yyyy-MM-dd' by their Monday and Sunday."""
    weeks = _sums(facts(sales), monday_of(F.col("sale_date")).alias("week_start"))
    return (_latest(weeks, "week_start", last)
            .select("week_start", week_label(F.col("week_start")).alias("week_label"),
                    "revenue_inr", "units"))


def monthly_trend(sales: DataFrame) -> DataFrame:
    """Every calendar month with sales, labelled 'yyyy-MM', oldest first."""
    return (_sums(facts(sales), F.date_format("sale_date", "yyyy-MM").alias("month"))
            .orderBy("month"))


def yearweek_trend(sales: DataFrame) -> DataFrame:
    """Every Sunday-to-Saturday week with sales, keyed year * 100 + week."""
    return _sums(facts(sales), yearweek(F.col("sale_date")).alias("yearweek")).orderBy("yearweek")


def daily_trend_since(sales: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Dates from ``as_of`` - ``days`` onward, with no upper bound."""
    since = as_of - dt.timedelta(days=days)
    recent = facts(sales).filter(F.col("sale_date") >= F.lit(since))
    return _sums(recent, F.col("sale_date")).orderBy("sale_date")


def monthly_growth(sales: DataFrame) -> DataFrame:
    """Monthly trend plus growth over the previous month **with sales**, in
    percent to 2 places (halves to even); NULL for the first month and on a
    zero base. Months number a few hundred, so the window is small."""
    months = monthly_trend(sales)
    prev = F.lag("revenue_inr").over(Window.orderBy("month"))
    growth = safe_div((F.col("revenue_inr") - prev).cast("double"), F.nullif(prev, F.lit(0)).cast("double")) * 100
    return months.select("month", "revenue_inr", "units", half_even(growth, 2).alias("mom_growth_pct"))


def month_over_month(sales: DataFrame) -> DataFrame:
    """Revenue of the calendar month of the latest sale (even if partial) and
    its growth over the previous **calendar** month; NULL growth when that
    month has no revenue."""
    f = facts(sales)
    monthly = f.groupBy(F.trunc("sale_date", "month").alias("m")).agg(F.sum("revenue").alias("rev"))
    # The latest sale falls in the latest month that has sales.
    latest = monthly.agg(F.max("m").alias("this_m"))
    joined = attach_scalars(monthly, latest)
    this_rev = F.sum(F.when(F.col("m") == F.col("this_m"), F.col("rev")))
    prev_rev = F.sum(F.when(F.col("m") == F.add_months(F.col("this_m"), -1), F.col("rev")))
    one = joined.agg(F.max("this_m").alias("this_m"), F.coalesce(this_rev, F.lit(0)).cast("decimal(24,2)").alias("this_month_revenue"),
                                       F.coalesce(prev_rev, F.lit(0)).cast("decimal(24,2)").alias("prev_month_revenue"))
    growth = safe_div((F.col("this_month_revenue") - F.col("prev_month_revenue")).cast("double"),
                      F.nullif(F.col("prev_month_revenue"), F.lit(0)).cast("double")) * 100
    return one.select(F.date_format("this_m", "yyyy-MM").alias("month"), "this_month_revenue",
                      "prev_month_revenue", half_even(growth, 2).alias("mom_growth_pct"))


def _banded(cells: DataFrame) -> DataFrame:
    """Add intensity = value / max(largest value, 1) and its band 0-4."""
    top = cells.agg(F.max("value").alias("_top"))
    intensity = (F.col("value").cast("double") /
                 F.greatest(F.coalesce(F.col("_top").cast("double"), F.lit(1.0)), F.lit(1.0)))
    band = (F.when(F.col("intensity") > 0.75, 4).when(F.col("intensity") > 0.5, 3)
            .when(F.col("intensity") > 0.25, 2).when(F.col("intensity") > 0, 1).otherwise(0))
    return (attach_scalars(cells, top).withColumn("intensity", intensity)
            .orderBy("cell")
            .select("day", "week", "value", "intensity", band.cast("int").alias("band")))


def _grid(spark) -> DataFrame:
    rows = [(r * 4 + c, r, c, WEEKDAY_LABELS[r], WEEK_LABELS[c]) for r in range(7) for c in range(4)]
    return spark.createDataFrame(rows, "cell int, r int, c int, day string, week string")


def demand_heatmap(sales: DataFrame, weeks: int = 28) -> DataFrame:
    """The latest 28 Sunday-based weekly revenues laid out by position in a
    7 x 4 grid: week i (oldest first) sits in row i div 4, column i mod 4.
    The row names are positional labels, not true weekdays."""
    latest = yearweek_trend(sales).orderBy(F.col("yearweek").desc()).limit(weeks)
    numbered = latest.select((F.row_number().over(Window.orderBy("yearweek")) - 1).alias("cell"),
                             F.col("revenue_inr").alias("value"))
    cells = (_grid(sales.sparkSession).join(F.broadcast(numbered), "cell", "left")
             .select("cell", "day", "week",
                     F.coalesce("value", F.lit(0)).cast("decimal(24,2)").alias("value")))
    return _banded(cells)


def demand_heatmap_calendar(sales: DataFrame, weeks: int = 28) -> DataFrame:
    """Revenue by true weekday and week of month (days 1-7 W1, 8-14 W2,
    15-21 W3, 22-31 W4) from the Sunday that starts the oldest of the latest
    28 Sunday-based weeks through the latest sale."""
    f = facts(sales)
    # Year-week keys grow with their Sunday, so the latest 28 weeks are the
    # 28 latest Sundays that start a week with sales.
    sundays = f.select(sunday_of(F.col("sale_date")).alias("sun")).distinct()
    week_start = (sundays.orderBy(F.col("sun").desc()).limit(weeks)
                  .agg(F.min("sun").alias("_from")))
    period = attach_scalars(f, week_start).filter(F.col("sale_date") >= F.col("_from"))
    day_idx = F.weekday("sale_date")
    week_idx = F.least(F.floor((F.dayofmonth("sale_date") - 1) / 7), F.lit(3))
    sums = (period.groupBy(day_idx.alias("r"), week_idx.cast("int").alias("c"))
            .agg(F.sum("revenue").alias("value")))
    grid = _grid(sales.sparkSession)
    cells = (grid.join(F.broadcast(sums), ["r", "c"], "left")
             .select("cell", "day", "week", F.coalesce("value", F.lit(0)).cast("decimal(24,2)").alias("value")))
    return _banded(cells)


def daily_category_sales(sales: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Revenue, units and distinct invoices per sale date and category.

    Sales join their product (inactive included) and its category; unknown
    products and categories drop out. Repeated lines add to revenue and units
    but count once as a transaction."""
    lines = (sales.select("product_id", "sale_date", "invoice_no", "quantity_sold", "total_amount")
             .join(products.select(F.col("id").alias("product_id"), "category_id"), "product_id")
             .join(categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name")),
                   "category_id"))
    return (lines.groupBy("sale_date", "category_id", "category_name")
            .agg(F.sum("total_amount").cast("decimal(24,2)").alias("revenue_inr"),
                 F.sum("quantity_sold").cast("bigint").alias("units"),
                 F.countDistinct("invoice_no").cast("bigint").alias("transactions")))
