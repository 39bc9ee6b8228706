import datetime as dt
from decimal import Decimal

from shelfwise.operators import alerts, catalog, kpis, reports
from tests.builders import alerts as alert_rows
from tests.builders import categories, products, sales, suppliers


def test_search_ignores_case_and_accents_and_wildcards(spark):
    cat = products(spark, [dict(id=1, name="Basmati RICE"), dict(id=2, name="Ríce Flour"), dict(id=3, name="Price%_ tag"),
                           dict(id=4, name="ri ce"), dict(id=5, name="rice", is_active=False),
                           dict(id=6, name="Oil", sku="SKU-RICE-6")])
    found = catalog.product_search(cat, categories(spark, [dict(id=1, name="Grains")]),
                                   suppliers(spark, [dict(id=1, name="Acme")]), search="rice")
    assert sorted(r.id for r in found.collect()) == [1, 2, 3, 6]
    wild = catalog.product_search(cat, categories(spark, []), suppliers(spark, []), search="%_")
    assert [r.id for r in wild.collect()] == [3]


def test_page_positions_total_and_pages(spark):
    cat = products(spark, [dict(id=i, unit_price=Decimal(100 - i % 7)) for i in range(1, 46)])
    found = catalog.product_search(cat, categories(spark, []), suppliers(spark, []))
    page = catalog.page_products(found, "unit_price", "DESC", page=2, limit=20).collect()
    everything = sorted(found.collect(), key=lambda r: (-r.unit_price, r.id))
    assert [r.id for r in page] == [r.id for r in everything[20:40]]
    assert [r.position for r in page] == list(range(21, 41))
    assert page[0].total == 45 and page[0].pages == 3
    last = catalog.page_products(found, "bogus", "ASC", page=3, limit=20).collect()
    assert len(last) == 5


def test_detail_nests_recent_sales_in_date_order(spark):
    cat = products(spark, [dict(id=1), dict(id=2)])
    rows = sales(spark, [dict(product_id=1, sale_date=dt.date(2024, 12, 20), quantity_sold=2),
                         dict(product_id=1, sale_date=dt.date(2024, 12, 5), quantity_sold=3),
                         dict(product_id=1, sale_date=dt.date(2024, 12, 5), quantity_sold=1),
                         dict(product_id=1, sale_date=dt.date(2024, 11, 30), quantity_sold=9)])
    out = {r.id: r for r in catalog.product_detail(cat, categories(spark, []), suppliers(spark, []), rows,
                                                  dt.date(2024, 12, 31)).collect()}
    assert [(s.sale_date.day, s.qty) for s in out[1].recent_sales] == [(5, 4), (20, 2)]
    assert out[2].recent_sales == []


def test_low_stock_and_overstock_alerts(spark):
    cat = products(spark, [dict(id=i, reorder_level=10, quantity_in_stock=s, name=f"P{i}")
                           for i, s in [(1, 0), (2, 10), (3, 11), (4, 50), (5, 51)]])
    none = alert_rows(spark, [])
    low = {r.product_id: r for r in alerts.low_stock_alerts(cat, none).collect()}
    assert {k: v.severity for k, v in low.items()} == {1: "critical", 2: "warning"}
    assert low[2].message == "P2: Only 10 units left (reorder level: 10)"
    over = alerts.overstock_alerts(cat, none).collect()
    assert [(r.product_id, r.message) for r in over] == [(5, "P5: Overstock detected (51 units, 5× above reorder level)")]


def test_open_alerts_suppress_and_resolved_do_not(spark):
    cat = products(spark, [dict(id=1, quantity_in_stock=0), dict(id=2, quantity_in_stock=0)])
    stored = alert_rows(spark, [dict(id=1, product_id=1, alert_type="low_stock", is_read=True),
                                dict(id=2, product_id=2, alert_type="low_stock", is_resolved=True),
                                dict(id=3, product_id=None, alert_type="low_stock")])
    assert [r.product_id for r in alerts.low_stock_alerts(cat, stored).collect()] == [2]


def test_alert_generation_ids_and_idempotence(spark):
    cat = products(spark, [dict(id=5, quantity_in_stock=0), dict(id=3, quantity_in_stock=100),
                           dict(id=4, quantity_in_stock=2)])
    stored = alert_rows(spark, [dict(id=40, product_id=9, alert_type="expiry")])
    new = alerts.generate_alerts(cat, stored, dt.datetime(2024, 12, 31))
    got = [(r.id, r.product_id, r.alert_type) for r in new.orderBy("id").collect()]
    assert got == [(41, 4, "low_stock"), (42, 5, "low_stock"), (43, 3, "overstock")]
    again = alerts.generate_alerts(cat, stored.unionByName(new), dt.datetime(2024, 12, 31))
    assert again.count() == 0


def test_alert_summary_and_marking(spark):
    stored = alert_rows(spark, [dict(id=1, product_id=1, alert_type="low_stock", severity="critical"),
                                dict(id=2, product_id=1, alert_type="overstock", severity="info", is_read=True),
                                dict(id=3, product_id=1, alert_type="low_stock", is_resolved=True)])
    s = alerts.alert_summary(stored).collect()[0]
    assert (s.total, s.unread, s.critical, s.warning, s.low_stock) == (2, 1, 1, 0, 1)
    empty = alerts.alert_summary(alert_rows(spark, [])).collect()[0]
    assert (empty.total, empty.unread) == (0, 0)
    ids = spark.createDataFrame([(1,), (99,), (1,)], "alert_id bigint")
    marked = {r.id: r.is_read for r in alerts.mark_alerts_read(stored, ids).collect()}
    assert marked == {1: True, 2: True, 3: False}
    twice = {r.id: r.is_read for r in alerts.mark_alerts_read(alerts.mark_alerts_read(stored, ids), ids).collect()}
    assert twice == marked


def test_active_kpis_count_each_product_once_or_per_sale(spark):
    cat = products(spark, [dict(id=1, quantity_in_stock=2, cost_price=Decimal("10"), reorder_level=5)])
    rows = sales(spark, [dict(product_id=1)] * 3)
    once = kpis.active_kpis(cat, rows).collect()[0]
    fan = kpis.active_kpis(cat, rows, fanout=True).collect()[0]
    assert (once.inventory_value_inr, once.low_stock_items) == (Decimal("20.00"), 1)
    assert (fan.inventory_value_inr, fan.low_stock_items) == (Decimal("60.00"), 3)


def test_top_sellers_drop_unknown_after_cut(spark):
    cat = products(spark, [dict(id=i) for i in range(2, 7)])
    rows = sales(spark, [dict(product_id=1, unit_price=Decimal("1000"))] +
                 [dict(product_id=i, unit_price=Decimal(100 - i)) for i in range(2, 7)])
    top = reports.top_sellers(rows, cat, 5).collect()
    assert [(r.rank, r.product_id) for r in top] == [(2, 2), (3, 3), (4, 4), (5, 5)]
    report = reports.top_products_report(rows, cat, 5).collect()
    assert [r.product_id for r in report] == [2, 3, 4, 5, 6]


def test_kpi_summary_headline_row(spark):
    cat = products(spark, [dict(id=1, quantity_in_stock=3, cost_price=Decimal("2"), reorder_level=5),
                           dict(id=2, quantity_in_stock=100, cost_price=Decimal("1"))])
    rows = sales(spark, [dict(product_id=1, unit_price=Decimal("100"), sale_date=dt.date(2024, 1, 10)),
                         dict(product_id=2, unit_price=Decimal("150"), sale_date=dt.date(2024, 2, 10)),
                         dict(product_id=9, unit_price=Decimal("999"), sale_date=dt.date(2023, 1, 10))])
    k = kpis.kpi_summary(cat, rows).collect()[0]
    assert k.total_revenue_inr == Decimal("1249.00") and k.inventory_value_inr == Decimal("106.00")
    assert (k.low_stock_items, k.total_products, k.total_sales_records) == (1, 2, 3)
    assert k.this_month_revenue == Decimal("150.00") and k.mom_growth_pct == 50.0
    assert [(t.product_id, t.revenue_inr) for t in k.top_sellers] == [(2, Decimal("150.00")), (1, Decimal("100.00"))]
    assert k.dead_stock_items == 3
