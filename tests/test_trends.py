import datetime as dt
from decimal import Decimal
from shelfwise.operators import trends
from tests.builders import sales


def test_week_keys(spark):
    rows = sales(spark, [dict(product_id=1, sale_date=dt.date(2024, 1, 1)),
                         dict(product_id=1, sale_date=dt.date(2024, 1, 7))])
    weekly = trends.weekly_trend(rows).collect()
    assert len(weekly) == 1
    assert weekly[0].week_label == "2024-01-01/2024-01-07"
    assert [r.yearweek for r in trends.yearweek_trend(rows).collect()] == [202353, 202401]


def test_growth_previous_row_versus_calendar_month(spark):
    rows = sales(spark, [dict(product_id=1, unit_price=Decimal("100"), sale_date=dt.date(2024, 1, 15)),
                         dict(product_id=1, unit_price=Decimal("150"), sale_date=dt.date(2024, 3, 15))])
    growth = [r.mom_growth_pct for r in trends.monthly_growth(rows).collect()]
    assert growth == [None, 50.0]
    mom = trends.month_over_month(rows).collect()[0]
    assert mom.month == "2024-03" and mom.prev_month_revenue == 0 and mom.mom_growth_pct is None


def test_trends_skip_empty_periods_and_keep_latest(spark):
    rows = sales(spark, [dict(product_id=1, sale_date=dt.date(2024, 1, 1) + dt.timedelta(days=2 * i)) for i in range(100)])
    daily = trends.daily_trend(rows, 90).collect()
    assert len(daily) == 90
    assert daily[-1].sale_date == dt.date(2024, 1, 1) + dt.timedelta(days=198)
    assert daily[0].sale_date == dt.date(2024, 1, 1) + dt.timedelta(days=20)


def test_monthly_totals_sum_to_grand_total(spark):
    rows = sales(spark, [dict(product_id=i % 3, unit_price=Decimal(i + 1), sale_date=dt.date(2023, 1, 1) + dt.timedelta(days=7 * i))
                         for i in range(60)])
    months = trends.monthly_trend(rows).collect()
    assert sum(r.revenue_inr for r in months) == sum(Decimal(i + 1) for i in range(60))


def test_heatmap_positions_and_bands(spark):
    # 30 Sunday-based weeks of revenue 1..30; the latest 28 are 3..30.
    start = dt.date(2024, 1, 7)
    rows = sales(spark, [dict(product_id=1, unit_price=Decimal(i + 1), sale_date=start + dt.timedelta(weeks=i))
                         for i in range(30)])
    cells = trends.demand_heatmap(rows).collect()
    assert len(cells) == 28
    assert (cells[0].day, cells[0].week, cells[0].value) == ("Mon", "W1", Decimal("3.00"))
    assert (cells[-1].day, cells[-1].week, cells[-1].value) == ("Sun", "W4", Decimal("30.00"))
    assert cells[-1].band == 4 and cells[0].band == 1


def test_heatmap_empty_cells_are_zero(spark):
    rows = sales(spark, [dict(product_id=1, unit_price=Decimal("5"), sale_date=dt.date(2024, 3, 3))])
    cells = trends.demand_heatmap(rows).collect()
    assert len(cells) == 28 and cells[0].value == Decimal("5.00") and all(c.band == 0 for c in cells[1:])


def test_calendar_heatmap_uses_true_weekday_and_week_of_month(spark):
    rows = sales(spark, [dict(product_id=1, unit_price=Decimal("10"), sale_date=dt.date(2024, 6, 3)),
                         dict(product_id=1, unit_price=Decimal("20"), sale_date=dt.date(2024, 6, 30))])
    cells = {(c.day, c.week): c.value for c in trends.demand_heatmap_calendar(rows).collect()}
    assert cells[("Mon", "W1")] == Decimal("10.00")
    assert cells[("Sun", "W4")] == Decimal("20.00")
    assert sum(cells.values()) == Decimal("30.00")
