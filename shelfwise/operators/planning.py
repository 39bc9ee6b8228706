"""Purchase planning from demand forecasts: supplier orders, stock-out days, and how good the forecasts are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.frames import attach_scalars
from shelfwise.operators.facts import product_day
from shelfwise.operators.forecast import demand_forecast, fit_demand_model
from shelfwise.operators.restock import PRIORITY_ORDER

STORED_MODEL_TYPE = "polynomial_linear_regression"
# Days a supplier without a known lead time is taken to need.
DEFAULT_LEAD_DAYS = 7


def supplier_reorder_plan(recommendations: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """One row per supplier with restocking to order: totals, cost at current cost prices, and the order lines.

    Products without a known supplier form one row with a NULL supplier. Lines
    run by priority (HIGH first), then product id."""
    items = products.select(F.col("id").alias("product_id"), "sku", "cost_price", F.col("supplier_id").alias("_sid"))
    partners = suppliers.select(F.col("id").alias("supplier_id"), F.col("name").alias("supplier_name"), "lead_time_days")
    rank = F.array_position(F.array(*map(F.lit, PRIORITY_ORDER)), F.col("priority"))
    rows = (recommendations.select("product_id", "restock_qty", "priority").join(items, "product_id")
            .join(partners, F.col("_sid") == F.col("supplier_id"), "left"))
    line = F.struct(rank.alias("rank"), "product_id", "sku", "restock_qty", "priority")
    plan = rows.groupBy("supplier_id", "supplier_name", "lead_time_days").agg(
        F.count(F.lit(1)).alias("products"), F.sum("restock_qty").cast("bigint").alias("total_restock_qty"),
        F.sum(F.col("restock_qty") * F.col("cost_price")).cast("decimal(38,2)").alias("order_cost_inr"),
        F.sort_array(F.collect_list(line)).alias("lines"))
    return plan.withColumn("lines", F.transform("lines", lambda x: F.struct(
        x["product_id"].alias("product_id"), x["sku"].alias("sku"), x["restock_qty"].alias("restock_qty"),
        x["priority"].alias("priority"))))


def stockout_projection(products: DataFrame, sales: DataFrame, suppliers: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Per active product with a forecast: the first forecast day on which its stock is used up (NULL if
    the horizon doesn't use it up), and the days left to order before that, given the supplier's lead time."""
    active = products.where("is_active").select(
        F.col("id").alias("product_id"), "quantity_in_stock", "supplier_id")
    daily = product_day(sales).join(active.select("product_id"), "product_id", "left_semi")
    forecast = demand_forecast(fit_demand_model(daily), horizon_days)
    # Forecasts have one decimal: sums of whole tenths are exact.
    tenths = F.rint(F.col("predicted") * 10).cast("decimal(28,0)")
    so_far = Window.partitionBy("product_id").orderBy("horizon_day")
    running = forecast.select("product_id", "horizon_day", F.sum(tenths).over(so_far).alias("_used"))
    used_up = F.when(F.col("_used") >= F.col("quantity_in_stock").cast("bigint") * 10, F.col("horizon_day"))
    lead = suppliers.select(F.col("id").alias("supplier_id"), "lead_time_days")
    per_product = (running.join(active, "product_id").groupBy("product_id", "quantity_in_stock", "supplier_id")
                   .agg(F.min(used_up).alias("stockout_day")).join(lead, "supplier_id", "left")
                   .withColumn("lead_time_days", F.coalesce("lead_time_days", F.lit(DEFAULT_LEAD_DAYS))))
    return per_product.select("product_id", "quantity_in_stock", "lead_time_days", "stockout_day",
                              (F.col("stockout_day") - F.col("lead_time_days")).alias("days_to_order"))


def forecast_backtest(sales: DataFrame, test_days: int = 30) -> DataFrame:
    """Per product, the demand model's error on its selling days in the last ``test_days`` days.

    The model is fitted on the days before those. ``baseline_mae`` is the error of always
    expecting the fitted days' mean demand. Products without a model or a test day are left out."""
    daily = product_day(sales)
    cutoff = daily.agg(F.date_sub(F.max("sale_date"), test_days).alias("_cutoff"))
    dated = attach_scalars(daily, cutoff)
    fitted_days, held_out = (dated.where(c).drop("_cutoff") for c in ("sale_date <= _cutoff", "sale_date > _cutoff"))
    rows = held_out.select("product_id", "sale_date", "units").join(fit_demand_model(fitted_days).drop("mae"), "product_id")
    x = F.datediff("sale_date", "last_sale_date") + F.col("last_day")
    expected = F.greatest(F.col("c0") + F.col("c1") * x + F.col("c2") * x * x, F.lit(0.0))
    return rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("test_days"), F.sum("units").cast("bigint").alias("actual_units"),
        F.sum(expected).alias("predicted_units"), F.avg(F.abs(F.col("units") - expected)).alias("mae"),
        F.avg(F.abs(F.col("units") - F.col("mean_units"))).alias("baseline_mae"))


def forecast_records(products: DataFrame, sales: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Forecasts of catalog products as rows of the stored forecast table.

    A product with a value too large for its column is left out whole."""
    known = products.select(F.col("id").alias("product_id"))
    model = fit_demand_model(product_day(sales).join(known, "product_id", "left_semi"))
    confidence = model.select("product_id", F.bround("confidence_pct", 1).cast("decimal(5,2)").alias("confidence_pct"))
    stored = {"predicted_qty": "predicted", "lower_bound": "lower_bound", "upper_bound": "upper_bound"}
    rows = demand_forecast(model, horizon_days).select(
        "product_id", "forecast_date", *[F.col(c).try_cast("decimal(10,2)").alias(n) for n, c in stored.items()])
    fits = F.bool_and(F.col("upper_bound").isNotNull() & F.col("predicted_qty").isNotNull())
    return (rows.withColumn("_fits", fits.over(Window.partitionBy("product_id"))).where("_fits")
            .join(confidence, "product_id")
            .select("product_id", "forecast_date", *stored, F.lit(STORED_MODEL_TYPE).alias("model_type"), "confidence_pct"))
