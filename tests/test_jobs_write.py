"""Jobs that write new table versions: replays change nothing."""

import tempfile

from shelfwise.plans import imports, maintenance, storefront
from shelfwise.sources.tables import read_table


def _copy_tables(spark, src, dst, names):
    for name in names:
        read_table(spark, src, name).write.parquet(f"{dst}/{name}.parquet")


def test_sales_upload_rerun_appends_nothing(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    first = tempfile.mkdtemp(prefix="shelfwise-v1-")
    report = {r.upload_batch: r for r in imports.run_sales_upload_import(spark, src, first).collect()}
    assert sum(r.inserted for r in report.values()) > 0
    assert all(r.inserted + r.duplicates + r.skipped == r.total_rows for r in report.values())
    _copy_tables(spark, src, first, ["sales_uploads", "catalog_products"])
    second = tempfile.mkdtemp(prefix="shelfwise-v2-")
    again = imports.run_sales_upload_import(spark, first, second).collect()
    assert sum(r.inserted for r in again) == 0
    before = read_table(spark, first, "sale_records").count()
    assert read_table(spark, second, "sale_records").count() == before


def test_alert_generation_second_run_adds_nothing(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    first = tempfile.mkdtemp(prefix="shelfwise-a1-")
    created = storefront.run_alert_generation(spark, src, first).collect()[0].alerts_created
    assert created == storefront.alert_generation(spark, src).count()
    _copy_tables(spark, src, first, ["catalog_products"])
    second = tempfile.mkdtemp(prefix="shelfwise-a2-")
    assert storefront.run_alert_generation(spark, first, second).collect()[0].alerts_created == 0


def test_patch_replay_changes_nothing(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    first = tempfile.mkdtemp(prefix="shelfwise-p1-")
    maintenance.run_product_patches(spark, src, first)
    _copy_tables(spark, src, first, ["product_patches"])
    second = tempfile.mkdtemp(prefix="shelfwise-p2-")
    maintenance.run_product_patches(spark, first, second)
    a = sorted(map(tuple, read_table(spark, first, "catalog_products").collect()))
    b = sorted(map(tuple, read_table(spark, second, "catalog_products").collect()))
    assert a == b


def test_seed_replay_changes_nothing(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    first = tempfile.mkdtemp(prefix="shelfwise-s1-")
    report = {r.step: r.rows for r in imports.run_store_seed(spark, src, first).collect()}
    assert set(report) == {"products_seeded", "sales_loaded", "classes_written"}
    _copy_tables(spark, src, first, ["product_uploads"])
    replay = imports.catalog_seed_upsert(spark, first).collect()
    stored = read_table(spark, first, "catalog_products").select(*imports.SEED_COLUMNS).collect()
    assert sorted(map(tuple, replay)) == sorted(map(tuple, stored))


def test_refresh_sections_hold_the_rows_of_their_queries(spark, data_dir):
    from shelfwise.plans import dashboard, refresh
    from shelfwise.sources.results import read_results
    src = f"{data_dir}/sf0.001"
    out = tempfile.mkdtemp(prefix="shelfwise-r-")
    counts = {r.section: r.rows for r in refresh.full_analysis_refresh(spark, src, out).collect()}
    expected = {
        "kpis": dashboard.kpi_summary, "abc_analysis": dashboard.abc_analysis,
        "stock_classification": dashboard.stock_velocity_classes, "days_of_supply": dashboard.days_of_supply,
        "daily_trend": dashboard.daily_trend, "weekly_trend": dashboard.weekly_trend,
        "monthly_trend": dashboard.monthly_growth, "restock_recommendations": dashboard.restock_recommendations,
        "forecasts": dashboard.top_product_forecasts, "category_revenue": dashboard.category_revenue,
    }
    assert set(counts) == set(expected)
    for section, job in expected.items():
        live = job(spark, src)
        saved = read_results(spark, out, section)
        assert counts[section] == live.count()
        assert sorted(map(str, saved.collect())) == sorted(map(str, live.select(*saved.columns).collect())), section
    # A second run saves an identical, newer result set.
    refresh.full_analysis_refresh(spark, src, out)
    from shelfwise.sources.results import SECTION_SCHEMAS
    for section in ("abc_analysis", "forecasts", "kpis"):
        first, second = (sorted(map(str, spark.read.schema(SECTION_SCHEMAS[section]).json(f"{out}/v00000{v}/{section}")
                                    .collect())) for v in (1, 2))
        assert first == second


def test_till_refresh_saves_the_analysis_of_the_cleaned_files(spark, data_dir):
    from shelfwise.plans import refresh
    from shelfwise.plans.refresh import analysis_sections
    from shelfwise.sources.files import read_products_csv, read_sales_csv
    from shelfwise.sources.results import read_results
    src = f"{data_dir}/sf0.001"
    out = tempfile.mkdtemp(prefix="shelfwise-t-")
    counts = {r.section: r.rows for r in refresh.till_export_full_refresh(spark, src, out).collect()}
    sales = read_sales_csv(spark, f"{out}/clean/sales_history.csv")
    products = read_products_csv(spark, f"{out}/clean/products.csv")
    assert sales.count() == refresh.till_export_cleaning(spark, src).count()
    assert products.count() == refresh.till_derived_products(spark, src).count()
    live = analysis_sections(products, sales)
    for section, df in live.items():
        saved = read_results(spark, f"{out}/results", section)
        assert counts[section] == df.count(), section
        assert sorted(map(str, saved.collect())) == sorted(map(str, df.select(*saved.columns).collect())), section
