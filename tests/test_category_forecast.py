"""Category forecasts on made-up sales with a known yearly and weekly pattern."""

import datetime as dt

import pytest

from shelfwise.operators.category_forecast import category_demand_forecast
from tests.builders import daily_units, products, sales

START, DAYS = dt.date(2019, 1, 1), 5 * 365


def demand(day: dt.date) -> int:
    return 1000 * (2 if day.month in (11, 12) else 1) * (3 if day.weekday() == 5 else 1)


def test_forecast_follows_season_and_weekday(spark):
    series = [demand(START + dt.timedelta(days=i)) for i in range(DAYS)]
    catalog = products(spark, [dict(id=1, category_id=7), dict(id=2, category_id=None), dict(id=3, category_id=8), dict(id=4, category_id=9)])
    last = START + dt.timedelta(days=DAYS - 1)
    lines = (daily_units(spark, 1, series, START).unionByName(daily_units(spark, 2, [5], last))
             .unionByName(daily_units(spark, 3, [4], START)).unionByName(daily_units(spark, 4, [4], last)))
    rows = category_demand_forecast(lines, catalog).collect()
    assert {(r.category_id, r.forecast_date) for r in rows} == {(c, last + dt.timedelta(days=i)) for c in (7, 8) for i in range(-29, 31)}
    for r in rows:
        assert r.actual_units == (None if r.forecast_date > last else demand(r.forecast_date) if r.category_id == 7 else 0)
        if r.category_id == 8:
            assert r.predicted_units == 0
        elif r.forecast_date <= dt.date(2023, 12, 14):  # the season's end is smoothed
            assert r.predicted_units == pytest.approx(demand(r.forecast_date), rel=0.15)


def test_check_days_learn_nothing_from_later_sales(spark):
    catalog = products(spark, [dict(id=1)])
    steady = daily_units(spark, 1, [50] * 900, START)
    changed = daily_units(spark, 1, [50] * 870 + [900] * 30, START)
    checked = [sorted((r.forecast_date, r.predicted_units) for r in category_demand_forecast(x, catalog).collect() if r.actual_units is not None)
               for x in (steady, changed)]
    assert checked[0] == checked[1] and len(checked[0]) == 30
    assert all(units == pytest.approx(50, rel=0.02) for _, units in checked[0])
    assert category_demand_forecast(sales(spark, []), catalog).count() == 0
