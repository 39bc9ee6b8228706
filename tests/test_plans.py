"""Plan checks over the registered jobs: no Python in the plans, no
Cartesian products, filters and column pruning reach the Parquet scan."""

import pytest

from shelfwise.plans import dashboard, maintenance, storefront

JOBS = [getattr(dashboard, n) for n in (
    "abc_analysis", "stock_velocity_classes", "days_of_supply", "daily_trend", "weekly_trend", "monthly_growth",
    "demand_heatmap", "kpi_summary", "active_kpis", "sales_profile", "category_distribution",
    "product_performance", "top_sellers", "demand_model_fit", "forecast_summary", "restock_recommendations",
    "daily_trend_since")] + [storefront.product_search, storefront.product_page, storefront.alert_generation,
                             maintenance.product_patch_apply, maintenance.stock_adjustment_log,
                             maintenance.constraint_violations]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_or_cartesian_nodes(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct"):
        assert bad not in plan


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, data_dir):
    plan = _plan(dashboard.daily_trend_since(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<quantity_sold:int,total_amount:decimal(14,2),sale_date:date>" in plan
    assert "PushedFilters: [IsNotNull(sale_date), GreaterThanOrEqual(sale_date,2024-10-02)]" in plan


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    from shelfwise.operators import classify
    from shelfwise.sources.tables import read_table
    root = f"{data_dir}/sf0.001"
    sales, products = read_table(spark, root, "sale_records"), read_table(spark, root, "catalog_products")
    one = sorted(tuple(r) for r in classify.abc_analysis(sales.coalesce(1), products).collect())
    many = sorted(tuple(r) for r in classify.abc_analysis(sales.repartition(13, "sale_date"), products).collect())
    assert one == many
