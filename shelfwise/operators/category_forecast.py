"""Daily demand per category from its own yearly and weekly pattern.

A day's forecast is the category's mean of the last 52 weeks, times how the same
weeks of earlier years stood against the 52 weeks before them (season and growth
in one), times the share of its weekday. A category with few sales leans on the
pattern of all categories together. Everything is one aggregation over daily
totals, so the work does not grow with the number of forecast days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.frames import attach_scalars
from shelfwise.operators.facts import product_day

YEAR = 364  # whole weeks, so that weekdays line up
PAST_YEARS = 3
AROUND = 17  # days on each side that tell how a time of year sells
TRUST = 100.0  # daily units at which a category's own pattern weighs as much as everyone's


def category_days(sales: DataFrame, products: DataFrame) -> DataFrame:
    """(category_id, sale_date, units) over all sales of products that have a category."""
    known = products.where(F.col("category_id").isNotNull()).select(F.col("id").alias("product_id"), "category_id")
    return product_day(sales).join(known, "product_id").groupBy("category_id", "sale_date").agg(F.sum("units").alias("units"))


def _patterns(days: DataFrame, horizon: int) -> DataFrame:
    """Per category and ``origin``, the first day to forecast: what the days before it say, and the units since."""
    lag = F.datediff("origin", "sale_date")
    since = F.datediff("origin", "first_date")
    years = F.least(F.lit(PAST_YEARS), F.floor(since / YEAR) - 1)  # earlier years with a whole year before them
    # How far the day lies from the origin's place in its own year, and how many years back that is.
    off = F.pmod(YEAR // 2 - lag, F.lit(YEAR)) - YEAR // 2
    back = (lag + off) / YEAR

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("units")).otherwise(0))

    def listed(condition: Column, at: Column) -> Column:
        return F.collect_list(F.when(condition, F.struct(at.alias("at"), "units")))

    weekday = [total(lag.between(1, PAST_YEARS * YEAR) & (F.pmod(-lag, F.lit(7)) == k)).cast("double") for k in range(7)]
    return days.groupBy("category_id", "origin", "last_date").agg(
        (total(lag.between(1, YEAR)) / F.least(F.lit(YEAR), F.max(since))).alias("level"),
        (total(lag.between(YEAR + 1, YEAR * (years + 1))) / YEAR).alias("before"),
        F.array(*weekday).alias("weekday"),
        # A few weeks of each earlier year, and the days from the origin on.
        listed(off.between(-AROUND, horizon - 1 + AROUND) & back.between(1, years), off).alias("season"),
        listed(lag <= 0, -lag).alias("actual"))


def _sum_near(days: str, reach: int) -> Column:
    """Units of the listed days that lie within ``reach`` of the day ``ahead``."""
    return F.aggregate(days, F.lit(0).cast("bigint"),
                       lambda a, x: a + F.when(F.abs(x["at"] - F.col("ahead")) <= reach, x["units"]).otherwise(0))


def category_demand_forecast(sales: DataFrame, products: DataFrame, horizon: int = 30) -> DataFrame:
    """Forecast units per category for the ``horizon`` days after the last sale and, as a check, for the last ones.

    (category_id, forecast_date, predicted_units, actual_units): the check days are
    predicted from the sales before them alone, future days from all sales and
    without ``actual_units``. Categories first sold in the check days are left out."""
    if not 1 <= horizon <= YEAR // 2 - AROUND:
        raise ValueError(f"horizon must be from 1 to {YEAR // 2 - AROUND} days")
    days = attach_scalars(category_days(sales, products), sales.agg(F.max("sale_date").alias("last_date")))
    days = days.withColumn("first_date", F.min("sale_date").over(Window.partitionBy("category_id")))
    check, future = F.date_sub("last_date", horizon - 1), F.date_add("last_date", 1)
    days = days.where(F.col("first_date") < check).withColumn("origin", F.explode(F.array(check, future)))

    rows = _patterns(days, horizon).select("*", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("ahead"))
    rows = rows.select(
        "category_id", "origin", "ahead", "last_date", "level", "before",
        (_sum_near("season", AROUND) / (2 * AROUND + 1)).alias("season"), _sum_near("actual", 0).alias("actual"),
        F.get("weekday", F.col("ahead") % 7).alias("weekday"),
        (F.aggregate("weekday", F.lit(0.0), lambda a, x: a + x) / 7).alias("any_day"))
    everyone = Window.partitionBy("origin", "ahead")

    def ratio(part: str, whole: str, trust: float) -> Column:
        pooled = F.coalesce(F.try_divide(F.sum(part).over(everyone), F.sum(whole).over(everyone)), F.lit(1.0))
        return (F.col(part) + trust * pooled) / (F.col(whole) + trust)

    predicted = F.col("level") * ratio("season", "before", TRUST) * ratio("weekday", "any_day", TRUST * PAST_YEARS * YEAR / 7)
    return rows.select("category_id", F.date_add("origin", F.col("ahead")).alias("forecast_date"), predicted.alias("predicted_units"),
                       F.when(F.col("origin") <= F.col("last_date"), F.col("actual")).alias("actual_units"))
