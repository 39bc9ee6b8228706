import datetime as dt

import numpy as np
import pytest

from shelfwise.operators import forecast, restock
from tests.builders import daily_units, products, sales


def test_constant_series_fits_exactly(spark):
    rows = daily_units(spark, 1, [10] * 14)
    model = forecast.fit_demand_model(rows).collect()[0]
    assert model.mae == pytest.approx(0, abs=1e-9) and model.confidence_pct == 95.0
    summary = forecast.forecast_summary(rows).collect()[0]
    assert summary.total_forecast_qty == 300 and summary.model == "polynomial_linear_regression"
    assert summary.forecasts[0].predicted == 10.0


def test_quadratic_series(spark):
    rows = daily_units(spark, 1, [x * x + 1 for x in range(14)])
    summary = forecast.forecast_summary(rows).collect()[0]
    assert summary.forecasts[0].predicted == 197.0
    assert summary.total_forecast_qty == 26645
    assert summary.forecasts[0].forecast_date == dt.date(2024, 1, 15)


def test_falling_series_clamps_at_zero(spark):
    rows = daily_units(spark, 1, [14 - x for x in range(14)])
    fc = forecast.demand_forecast(forecast.fit_demand_model(rows)).collect()
    assert len(fc) == 30 and all(r.predicted == 0 and r.lower_bound == 0 for r in fc)


def test_short_history_is_an_error(spark):
    # 20 sale lines on 13 distinct days.
    rows = sales(spark, [dict(product_id=1, quantity_sold=2, sale_date=dt.date(2024, 1, 1) + dt.timedelta(days=i % 13))
                         for i in range(20)])
    summary = forecast.forecast_summary(rows).collect()[0]
    assert summary.error == "Insufficient data for forecasting (< 14 days)"
    assert summary.model is None and summary.forecasts is None and summary.total_forecast_qty is None


def test_fit_agrees_with_numpy_on_irregular_days(spark):
    rng = np.random.default_rng(7)
    series = {}
    frames = []
    for pid in range(1, 6):
        days = np.sort(rng.choice(np.arange(0, 900), size=40 + pid * 7, replace=False))
        units = rng.integers(1, 40, size=len(days))
        series[pid] = (days - days[0], units)
        frames += [dict(product_id=pid, quantity_sold=int(u), sale_date=dt.date(2020, 1, 1) + dt.timedelta(days=int(d)))
                   for d, u in zip(days, units)]
    got = {r.product_id: r for r in forecast.fit_demand_model(sales(spark, frames)).collect()}
    for pid, (x, y) in series.items():
        c2, c1, c0 = np.polyfit(x.astype(float), y.astype(float), 2)
        r = got[pid]
        assert r.c0 == pytest.approx(c0, rel=1e-8, abs=1e-8)
        assert r.c1 == pytest.approx(c1, rel=1e-8, abs=1e-10)
        assert r.c2 == pytest.approx(c2, rel=1e-8, abs=1e-12)
        fitted = np.polyval([c2, c1, c0], x)
        assert r.mae == pytest.approx(np.mean(np.abs(y - fitted)), rel=1e-8)
        assert r.last_day == int(x[-1]) and r.n_days == len(x)


def test_bounds_order(spark):
    rows = daily_units(spark, 3, [5, 9, 2, 7, 11, 3, 8, 6, 10, 4, 9, 12, 5, 7, 8])
    for r in forecast.demand_forecast(forecast.fit_demand_model(rows)).collect():
        assert r.lower_bound <= r.predicted <= r.upper_bound


def test_restock_for_never_sold_product(spark):
    cat = products(spark, [dict(id=1, quantity_in_stock=1, reorder_level=10),
                           dict(id=2, quantity_in_stock=1, reorder_level=30),
                           dict(id=3, quantity_in_stock=500)])
    rows = sales(spark, [dict(product_id=3, quantity_sold=1)])
    out = {r.product_id: r for r in restock.restock_recommendations(cat, rows).collect()}
    assert set(out) == {1, 2}
    assert (out[1].forecast_30d_qty, out[1].priority, out[1].restock_qty) == (50, "LOW", 60)
    assert out[2].restock_qty == 90
    assert out[1].abc_class is None and out[1].stock_class is None
    assert out[1].reason == "Only 10 days of stock remaining. Forecast demand: 50 units/30 days."


def test_top_product_forecasts_do_not_check_catalog(spark):
    rows = daily_units(spark, 99, [3] * 20)
    out = forecast.top_product_forecasts(rows, k=5).collect()
    assert [(r.rank, r.product_id) for r in out] == [(1, 99)]


def test_sections_with_a_shared_model_match_separate_fits(spark, data_dir):
    from shelfwise.operators.forecast import fit_demand_model
    from shelfwise.plans.refresh import analysis_sections
    from shelfwise.sources.tables import read_table
    root = f"{data_dir}/sf0.001"
    products, lines = read_table(spark, root, "catalog_products"), read_table(spark, root, "sale_records")
    alone = analysis_sections(products, lines)
    shared = analysis_sections(products, lines, model=fit_demand_model(lines))
    for section in ("restock_recommendations", "forecasts"):
        assert sorted(map(str, alone[section].collect())) == sorted(map(str, shared[section].collect()))
