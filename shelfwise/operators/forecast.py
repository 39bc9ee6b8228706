"""Per-product demand models and forecasts for a whole catalog in one job.

Each product's daily units are fitted with a quadratic trend in its day
number by least squares. Instead of a solver call per product, the fit uses
polynomials orthogonal over each product's own days (Forsythe's method): the
few per-product means and sums it needs are window and group aggregates, so
all products are fitted together, with no Python in the plan and no loss of
precision from raw normal equations in x^4.

A product's daily rows number at most its selling days, so the per-product
windows stay small even for a product that carries many sale lines: sale
lines are first reduced to one row per product and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.numbers import half_even, safe_div
from shelfwise.operators.facts import product_day

MODEL_NAME = "polynomial_linear_regression"
SHORT_HISTORY_ERROR = "Insufficient data for forecasting (< 14 days)"

FORECAST_STRUCT = "array<struct<forecast_date:date,predicted:double,lower_bound:double,upper_bound:double>>"


def daily_demand(sales: DataFrame) -> DataFrame:
    """Units and sale lines per product and selling day, with ``day_num`` the
    days since that product's first sale (0 on the first day). Days without
    sales get no row."""
    daily = product_day(sales)
    first = F.min("sale_date").over(Window.partitionBy("product_id"))
    return daily.select("product_id", "sale_date", "units", "sale_count",
                        F.datediff("sale_date", first).cast("int").alias("day_num"))


def fit_demand_model(sales: DataFrame, min_days: int = 14) -> DataFrame:
    """Quadratic least-squares trend ``units ~ c0 + c1 x + c2 x^2`` per product
    with at least ``min_days`` selling days (``x`` = day number).

    ``mae`` is the in-sample mean absolute residual and ``confidence_pct`` =
    clamp(100 - 100 * mae / mean_units, 0, 95), a heuristic score."""
    if min_days < 3:
        raise ValueError("a quadratic fit needs min_days >= 3")
    d = daily_demand(sales).select("product_id", "sale_date", F.col("units").cast("double").alias("y"),
                                   F.col("day_num").cast("double").alias("x"))
    w = Window.partitionBy("product_id")
    d = d.withColumn("n", F.count(F.lit(1)).over(w)).filter(F.col("n") >= min_days)
    d = d.withColumn("mx", F.avg("x").over(w)).withColumn("my", F.avg("y").over(w))
    d = d.withColumn("u", F.col("x") - F.col("mx"))
    d = d.withColumn("m2", F.avg(F.col("u") * F.col("u")).over(w)) \
         .withColumn("m3", F.avg(F.col("u") * F.col("u") * F.col("u")).over(w))
    d = d.withColumn("k", safe_div(F.col("m3"), F.col("m2")))
    d = d.withColumn("v", F.col("u") * F.col("u") - F.col("k") * F.col("u") - F.col("m2"))
    d = (d.withColumn("b1", safe_div(F.sum(F.col("u") * F.col("y")).over(w), F.sum(F.col("u") * F.col("u")).over(w)))
          .withColumn("b2", F.coalesce(safe_div(F.sum(F.col("v") * F.col("y")).over(w),
                                                F.sum(F.col("v") * F.col("v")).over(w)), F.lit(0.0))))
    fitted = F.col("my") + F.col("b1") * F.col("u") + F.col("b2") * F.col("v")
    d = d.withColumn("abs_res", F.abs(F.col("y") - fitted))
    # The rows are already partitioned by product for the windows, so this
    # grouping reuses that partitioning instead of shuffling again.
    per = d.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_days"), F.max("x").cast("int").alias("last_day"),
        F.max("sale_date").alias("last_sale_date"),
        F.first("mx").alias("mx"), F.first("my").alias("mean_units"), F.first("m2").alias("m2"),
        F.first("k").alias("k"), F.first("b1").alias("b1"), F.first("b2").alias("b2"),
        F.avg("abs_res").alias("mae"))
    mx, k, m2, b1, b2 = (F.col(c) for c in ("mx", "k", "m2", "b1", "b2"))
    c2 = b2
    c1 = b1 - b2 * (2 * mx + k)
    c0 = F.col("mean_units") - b1 * mx + b2 * (mx * mx + k * mx - m2)
    conf = F.least(F.greatest(100 - 100 * F.col("mae") / (F.col("mean_units") + 1e-9), F.lit(0.0)), F.lit(95.0))
    return per.select(F.col("product_id").cast("bigint"), F.col("n_days").cast("bigint"), "last_day",
                      "last_sale_date", c0.alias("c0"), c1.alias("c1"), c2.alias("c2"),
                      "mean_units", "mae", conf.alias("confidence_pct"))


def _p(i: Column) -> Column:
    """Clamped model value on horizon day ``i`` (a column or lambda variable)."""
    x = F.col("last_day") + i
    return F.greatest(F.col("c0") + F.col("c1") * x + F.col("c2") * x * x, F.lit(0.0))


def demand_forecast(model: DataFrame, horizon_days: int = 30) -> DataFrame:
    """One row per fitted product and future day ``i = 1..horizon_days``, dated
    ``i`` days after that product's last sale. Bounds are predicted -/+ mae,
    floored at 0; all three rounded to one decimal."""
    if horizon_days < 1:
        raise ValueError("horizon_days must be at least 1")
    rows = model.select("product_id", "last_day", "last_sale_date", "c0", "c1", "c2", "mae",
                        F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("horizon_day"))
    p = _p(F.col("horizon_day"))
    return rows.select(
        "product_id", F.col("horizon_day").cast("int"),
        F.date_add("last_sale_date", F.col("horizon_day")).alias("forecast_date"),
        half_even(p, 1).alias("predicted"),
        half_even(F.greatest(p - F.col("mae"), F.lit(0.0)), 1).alias("lower_bound"),
        half_even(p + F.col("mae"), 1).alias("upper_bound"))


def _summary_columns(horizon_days: int) -> list[Column]:
    days = F.sequence(F.lit(1), F.lit(horizon_days))
    forecasts = F.transform(days, lambda i: F.struct(
        F.date_add(F.col("last_sale_date"), i).alias("forecast_date"),
        half_even(_p(i), 1).alias("predicted"),
        half_even(F.greatest(_p(i) - F.col("mae"), F.lit(0.0)), 1).alias("lower_bound"),
        half_even(_p(i) + F.col("mae"), 1).alias("upper_bound")))
    total = F.aggregate(F.transform(days, lambda i: _p(i)), F.lit(0.0), lambda acc, v: acc + v)
    fitted = F.col("c0").isNotNull()
    return [
        F.when(fitted, F.lit(MODEL_NAME)).alias("model"),
        half_even(F.col("mae"), 2).alias("mae"),
        half_even(F.col("confidence_pct"), 1).alias("confidence_pct"),
        F.when(fitted, F.lit(horizon_days)).cast("int").alias("horizon_days"),
        F.when(fitted, F.rint(total)).cast("bigint").alias("total_forecast_qty"),
        F.when(fitted, forecasts).cast(FORECAST_STRUCT).alias("forecasts"),
        F.when(~fitted, F.lit(SHORT_HISTORY_ERROR)).alias("error"),
    ]


def forecast_summary(sales: DataFrame, horizon_days: int = 30, min_days: int = 14,
                     products: DataFrame | None = None, model: DataFrame | None = None) -> DataFrame:
    """Per sold product: model name, mae, confidence, horizon, total forecast
    (sum of the unrounded daily values, rounded) and the nested daily
    forecasts; or an error for a history shorter than ``min_days`` days.

    ``products`` (a frame with ``product_id``) restricts the work to those
    products: the daily aggregate is semi-joined before any model is fitted.
    A ``model`` already fitted (by :func:`fit_demand_model`, covering at
    least those products) is used as it is."""
    if horizon_days < 1:
        raise ValueError("horizon_days must be at least 1")
    daily = product_day(sales)
    if products is not None:
        daily = daily.join(products.select("product_id"), "product_id", "left_semi")
    ids = daily.select("product_id").distinct()
    if model is None:
        model = fit_demand_model(daily, min_days)
    rows = ids.join(model, "product_id", "left")
    return rows.select(F.col("product_id").cast("bigint"), *_summary_columns(horizon_days))


def forecast_totals(sales: DataFrame, horizon_days: int = 30, min_days: int = 14,
                    products: DataFrame | None = None, model: DataFrame | None = None) -> DataFrame:
    """(product_id, total_forecast_qty) of every fitted product: the sum of
    its unrounded daily forecasts over the horizon, rounded (halves to even).
    ``products`` restricts the fit to those products; a ``model`` already
    fitted is used as it is (restricted to ``products`` when given)."""
    if horizon_days < 1:
        raise ValueError("horizon_days must be at least 1")
    if model is None:
        daily = product_day(sales)
        if products is not None:
            daily = daily.join(products.select("product_id"), "product_id", "left_semi")
        model = fit_demand_model(daily, min_days)
    elif products is not None:
        model = model.join(products.select("product_id"), "product_id", "left_semi")
    days = F.sequence(F.lit(1), F.lit(horizon_days))
    total = F.aggregate(F.transform(days, lambda i: _p(i)), F.lit(0.0), lambda acc, v: acc + v)
    return model.select("product_id", F.rint(total).cast("bigint").alias("total_forecast_qty"))


def top_product_forecasts(sales: DataFrame, k: int = 5, horizon_days: int = 30,
                          model: DataFrame | None = None) -> DataFrame:
    """Forecast summaries of the ``k`` highest-revenue product ids (ties by id),
    catalog membership not checked. Only those products are fitted (or taken
    from ``model``)."""
    from shelfwise.operators.reports import top_by_revenue

    top = top_by_revenue(sales, k).select("rank", "product_id")
    summary = forecast_summary(sales, horizon_days, products=F.broadcast(top), model=model)
    return top.join(summary, "product_id").select("rank", "product_id", *[
        c for c in summary.columns if c != "product_id"]).orderBy("rank")
