import datetime as dt
from decimal import Decimal

from shelfwise.operators import classify
from tests.builders import daily_units, products, sales


def _abc(spark, revenues):
    rows = [dict(product_id=i + 1, quantity_sold=1, unit_price=Decimal(r)) for i, r in enumerate(revenues)]
    cat = products(spark, [dict(id=i + 1) for i in range(len(revenues))])
    out = classify.abc_analysis(sales(spark, rows), cat).orderBy("product_id").collect()
    return [r.abc_class for r in out], out


def test_abc_limits_are_inclusive(spark):
    classes, rows = _abc(spark, ["80", "15", "5"])
    assert classes == ["A", "B", "C"]
    assert [round(r.cumulative_pct, 9) for r in rows] == [80.0, 95.0, 100.0]


def test_abc_dominant_product_is_b(spark):
    classes, _ = _abc(spark, ["90", "10"])
    assert classes == ["B", "C"]


def test_abc_keeps_unknown_products_and_ties_by_id(spark):
    cat = products(spark, [dict(id=2, name="Known")])
    rows = sales(spark, [dict(product_id=7, unit_price=Decimal("5")), dict(product_id=2, unit_price=Decimal("5"))])
    out = classify.abc_analysis(rows, cat).collect()
    by_id = {r.product_id: r for r in out}
    assert by_id[7].name is None and by_id[2].name == "Known"
    assert by_id[2].cumulative_pct == 50.0 and by_id[7].cumulative_pct == 100.0


def test_abc_zero_total(spark):
    cat = products(spark, [dict(id=1)])
    rows = sales(spark, [dict(product_id=1, unit_price=Decimal("0"), total_amount=Decimal("0"))])
    out = classify.abc_analysis(rows, cat).collect()[0]
    assert out.revenue_pct is None and out.cumulative_pct is None and out.abc_class == "C"


def test_abc_running_share_over_many_chunks_matches_single_window(spark):
    # Revenues spread over many orders of magnitude land in many chunks.
    revenues = [str(3 ** (i % 17) + i) for i in range(300)] + ["7"] * 20
    classes, rows = _abc(spark, revenues)
    values = [(Decimal(r), i + 1) for i, r in enumerate(revenues)]
    ordered = sorted(values, key=lambda v: (-v[0], v[1]))
    total = sum(v for v, _ in values)
    running, expect = Decimal(0), {}
    for v, pid in ordered:
        running += v
        expect[pid] = "A" if running * 100 <= total * 80 else "B" if running * 100 <= total * 95 else "C"
    assert {r.product_id: r.abc_class for r in rows} == expect


def test_velocity_thresholds(spark):
    latest = dt.date(2024, 6, 30)
    rows = []
    for pid, units in [(1, 30), (2, 29.5), (3, 5), (4, 4.5)]:
        # Two months of sales whose mean is `units`.
        rows.append(dict(product_id=pid, quantity_sold=int(units * 2) - int(units), sale_date=dt.date(2024, 5, 10)))
        rows.append(dict(product_id=pid, quantity_sold=int(units), sale_date=latest))
    rows[2]["quantity_sold"] = 30  # product 2: 30 and 29 -> 29.5
    rows[3]["quantity_sold"] = 29
    rows[6]["quantity_sold"] = 5  # product 4: 5 and 4 -> 4.5
    rows[7]["quantity_sold"] = 4
    out = {r.product_id: (r.avg_monthly_units, r.stock_classification)
           for r in classify.stock_velocity_classes(sales(spark, rows)).collect()}
    assert out[1] == (30.0, "fast")
    assert out[2] == (29.5, "slow")
    assert out[3] == (5.0, "slow")
    assert out[4] == (4.5, "dead")


def test_velocity_mean_skips_empty_months_and_idle_cutoff(spark):
    latest = dt.date(2024, 12, 31)
    rows = [dict(product_id=1, quantity_sold=40, sale_date=dt.date(2024, 10, 5)),
            dict(product_id=1, quantity_sold=20, sale_date=dt.date(2024, 12, 5)),
            dict(product_id=2, quantity_sold=100, sale_date=latest - dt.timedelta(days=90)),
            dict(product_id=3, quantity_sold=100, sale_date=latest - dt.timedelta(days=91)),
            dict(product_id=4, quantity_sold=1, sale_date=latest)]
    out = {r.product_id: (r.avg_monthly_units, r.stock_classification)
           for r in classify.stock_velocity_classes(sales(spark, rows)).collect()}
    assert out[1] == (30.0, "fast")
    assert out[2][1] == "fast"
    assert out[3][1] == "dead"


def test_days_of_supply_bands(spark):
    stocks = [69, 70, 299, 300, 900, 901]
    cat = products(spark, [dict(id=i + 1, quantity_in_stock=s) for i, s in enumerate(stocks)] +
                   [dict(id=20, quantity_in_stock=1801), dict(id=30, quantity_in_stock=0),
                    dict(id=31, quantity_in_stock=2), dict(id=32, quantity_in_stock=3), dict(id=40, quantity_in_stock=9)])
    rows = [dict(product_id=i + 1, quantity_sold=10) for i in range(len(stocks))]
    rows += [dict(product_id=20, quantity_sold=20), dict(product_id=40, quantity_sold=2),
             dict(product_id=40, quantity_sold=4)]
    out = {r.id: r for r in classify.days_of_supply(cat, sales(spark, rows)).collect()}
    assert [out[i + 1].dos_status for i in range(6)] == ["critical", "low", "low", "normal", "normal", "overstock"]
    assert (out[20].days_of_supply, out[20].dos_status) == (90.0, "normal")
    assert [(out[i].days_of_supply, out[i].dos_status) for i in (30, 31, 32)] == [
        (0.0, "critical"), (20.0, "low"), (30.0, "normal")]
    assert out[40].avg_daily_demand == 3.0


def test_class_counts_keep_empty_classes(spark):
    cat = products(spark, [dict(id=1)])
    abc = classify.abc_analysis(sales(spark, [dict(product_id=1)]), cat)
    assert [(r.abc_class, r.products) for r in classify.abc_summary(abc).collect()] == [("A", 0), ("B", 0), ("C", 1)]
    vel = classify.stock_velocity_classes(daily_units(spark, 1, [1]))
    assert [r.products for r in classify.stock_class_counts(vel).collect()] == [0, 0, 1]


def test_revenue_shares_sum_to_one_hundred(spark, data_dir):
    from shelfwise.sources.tables import read_table
    root = f"{data_dir}/sf0.001"
    rows = classify.abc_analysis(read_table(spark, root, "sale_records"), read_table(spark, root, "catalog_products")).collect()
    assert abs(sum(r.revenue_pct for r in rows) - 100) < 1e-6
    assert abs(max(r.cumulative_pct for r in rows) - 100) < 1e-9
    ordered = sorted(rows, key=lambda r: (-r.total_revenue_inr, r.product_id))
    assert all(a.cumulative_pct <= b.cumulative_pct for a, b in zip(ordered, ordered[1:]))
