"""Purchase planning, statements and the hourly stock history on small made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest

from shelfwise.operators import planning, statements
from shelfwise.operators.ingest import bulk_load_sales
from shelfwise.streaming.stock_history import low_stock_history, newest_per_hour
from tests.builders import categories, daily_units, products, sales, suppliers, updates


@pytest.mark.parametrize("stock, day, lead, left", [(0, 1, 7, -6), (100, 10, 7, 3), (101, 11, 7, 4), (1000, None, 7, None)])
def test_stock_lasts_as_long_as_forecast_demand_allows(spark, stock, day, lead, left):
    catalog = products(spark, [dict(id=1, quantity_in_stock=stock, supplier_id=None), dict(id=2, is_active=False)])
    row, = planning.stockout_projection(catalog, daily_units(spark, 1, [10] * 14), suppliers(spark, [])).collect()
    assert (row.stockout_day, row.lead_time_days, row.days_to_order) == (day, lead, left)


def test_backtest_of_steady_demand_has_no_error(spark):
    row, = planning.forecast_backtest(daily_units(spark, 1, [10] * 60)).collect()
    assert (row.test_days, row.actual_units) == (30, 300)
    assert row.mae == pytest.approx(0, abs=1e-6) and row.baseline_mae == pytest.approx(0, abs=1e-6)


def test_forecast_too_large_for_its_column_leaves_the_product_out(spark):
    lines = daily_units(spark, 1, [2_000_000_000] * 14).unionByName(daily_units(spark, 2, [3] * 14))
    rows = planning.forecast_records(products(spark, [dict(id=1), dict(id=2)]), lines).collect()
    assert {r.product_id for r in rows} == {2} and len(rows) == 30


def test_orders_of_one_supplier_run_by_priority_and_unknown_suppliers_share_a_row(spark):
    short = spark.createDataFrame([(1, 5, "LOW"), (2, 7, "HIGH"), (3, 1, "MEDIUM"), (4, 2, "LOW")],
                                  "product_id bigint, restock_qty bigint, priority string")
    catalog = products(spark, [dict(id=1), dict(id=2), dict(id=3, supplier_id=None), dict(id=4, supplier_id=99)])
    plan = {r.supplier_id: r for r in planning.supplier_reorder_plan(
        short, catalog, suppliers(spark, [dict(id=1, name="Acme")])).collect()}
    assert [x.product_id for x in plan[1].lines] == [2, 1] and plan[1].order_cost_inr == Decimal("72.00")
    assert (plan[None].products, plan[None].total_restock_qty) == (2, 3)


def test_regional_subtotals_add_up(spark):
    lines = sales(spark, [dict(product_id=1, region="North", city="Goa "), dict(product_id=1, region="north", city="goa"),
                          dict(product_id=1, region="South", city="Goa"), dict(product_id=7)])
    rows = {(r.region, r.city, r.customer_type): r for r in statements.regional_sales(
        bulk_load_sales(lines, products(spark, [dict(id=1)]))).collect()}
    assert rows["north", "goa", "retail"].invoices == 2 and rows["south", None, None].invoices == 1
    assert rows[None, None, None].revenue_inr == Decimal("30.00") and rows[None, None, None].revenue_pct == 100
    assert statements.regional_sales(bulk_load_sales(sales(spark, []), products(spark, []))).count() == 0


def test_category_profit_keeps_empty_categories_and_products_without_one(spark):
    catalog = products(spark, [dict(id=1, quantity_in_stock=4), dict(id=2, category_id=77), dict(id=3, is_active=False)])
    rows = {r.category_id: r for r in statements.category_profit(
        catalog, categories(spark, [dict(id=1, name="A"), dict(id=2, name="A")]),
        sales(spark, [dict(product_id=1), dict(product_id=1), dict(product_id=3)])).collect()}
    assert set(rows) == {1, 2, None}
    assert (rows[1].revenue_inr, rows[1].margin_pct, rows[1].shortage_qty) == (Decimal(20), 40.0, 6)
    assert (rows[2].revenue_inr, rows[2].margin_pct, rows[2].low_stock_products) == (0, None, 0)


def test_late_changes_correct_their_hours(spark):
    at = lambda hour, minute: dt.datetime(2024, 5, 1, hour, minute)
    changes = updates(spark, [dict(id=1, seq=9, quantity_in_stock=1, reorder_level=5, updated_at=at(3, 59)),
                              dict(id=1, seq=2, quantity_in_stock=90, reorder_level=5, updated_at=at(4, 0)),
                              dict(id=8, seq=1, quantity_in_stock=0, reorder_level=5, updated_at=at(6, 1)),
                              dict(id=2, seq=1, quantity_in_stock=70, reorder_level=5, updated_at=at(2, 30))])
    catalog = products(spark, [dict(id=1), dict(id=2, quantity_in_stock=0)])
    rows = low_stock_history(catalog, newest_per_hour(changes.unionByName(changes))).orderBy("hour").collect()
    assert [(r.hour.hour, r.low_stock_items) for r in rows] == [(2, 0), (3, 1), (4, 1), (6, 1)]
