"""Jobs that follow each other and that are started again after a stop."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import imports, maintenance, monthly, refresh, stock_control
from shelfwise.schemas import TABLES
from shelfwise.sources import results, versions
from shelfwise.sources.tables import read_table


def files_in(folder):
    return {os.path.relpath(os.path.join(d, f), folder) for d, _, names in os.walk(folder) for f in names
            if not f.startswith((".", "_")) and "_attempt-" not in d}


class Stopped(Exception):
    pass


def stop_at(monkeypatch, name):
    """Make the job fail when it is about to write ``name``."""
    real = versions.write_once

    def write_once(spark, path, write):
        if path.endswith(f"/{name}"):
            raise Stopped(path)
        return real(spark, path, write)
    for module in (versions, results):
        monkeypatch.setattr(module, "write_once", write_once)


def test_stopped_refresh_completes_its_set(spark, data_dir, monkeypatch):
    src, out = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="shelfwise-stop-")
    with monkeypatch.context() as m:
        stop_at(m, "forecasts")
        with pytest.raises(Stopped):
            refresh.full_analysis_refresh(spark, src, out)
    assert results.latest_complete(spark, out) is None
    before = files_in(out)
    assert any("abc_analysis" in f for f in before) and not any("forecasts" in f for f in before)
    counts = refresh.full_analysis_refresh(spark, src, out).collect()
    assert len(counts) == 10 and before < files_in(out)
    assert results.latest_complete(spark, out).endswith("v000001") and versions.list_versions(spark, out) == [1]


def test_till_refresh_started_again_keeps_finished_files(spark, data_dir, monkeypatch):
    src, out = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="shelfwise-till-")
    with monkeypatch.context() as m:
        stop_at(m, "kpis")
        with pytest.raises(Stopped):
            refresh.till_export_full_refresh(spark, src, out)
    before = files_in(out)
    rows = sorted(map(tuple, refresh.till_export_full_refresh(spark, src, out).collect()))
    assert before < files_in(out)
    other = tempfile.mkdtemp(prefix="shelfwise-till-")
    assert rows == sorted(map(tuple, refresh.till_export_full_refresh(spark, src, other).collect()))


def test_runs_follow_each_other_with_one_log(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    first, second, third = (tempfile.mkdtemp(prefix=f"shelfwise-run{k}-") for k in (1, 2, 3))
    maintenance.catalog_maintenance_run(spark, src, first)
    entries = maintenance.stored_log(spark, first).count()
    patches = read_table(spark, src, "product_patches")
    known = read_table(spark, src, "catalog_products").first().id
    # A made-up edit of a later day.
    late = spark.createDataFrame([(10**9, known, 10**9, 1, ["quantity_in_stock"], 4321)],
                                 "patch_id long, id long, seq long, created_by long, set_fields array<string>, quantity_in_stock int")
    result = maintenance.catalog_maintenance_run(spark, first, second, patches=patches.limit(0).unionByName(late, allowMissingColumns=True))
    assert result.where(f"id = {known}").first().quantity_in_stock == 4321
    log = maintenance.stored_log(spark, second)
    assert log.count() == entries + 1 == log.select("patch_id").distinct().count()
    assert read_table(spark, second, "catalog_products").where("created_at IS NULL").count() == 0
    added = imports.product_upload_import(spark, second, third).count()
    assert read_table(spark, third, "catalog_products").count() == read_table(spark, second, "catalog_products").count() + added
    assert set(TABLES) <= set(versions.table_locations(spark, third))
    with pytest.raises(ValueError):
        maintenance.catalog_maintenance_run(spark, src, second)


def test_monthly_runs_survive_a_stop_and_are_known_by_name(spark, data_dir, monkeypatch):
    src, store, other = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="shelfwise-m-"), tempfile.mkdtemp(prefix="shelfwise-m-")
    with monkeypatch.context() as m:
        stop_at(m, "marked_alerts.parquet")
        with pytest.raises(Stopped):
            monthly.store_monthly_runs(spark, src, store)
    rows = sorted(map(tuple, monthly.store_monthly_runs(spark, src, store).collect()))
    assert rows == sorted(map(tuple, monthly.store_monthly_runs(spark, src, other).collect()))
    session = spark.newSession()
    assert session.table("shelfwise.catalog_products").count() == len(rows) == len({r[0] for r in rows})
    assert session.table("shelfwise.inventory_transactions").count() > 0
    active = sum(r[4] for r in rows)
    assert session.table("shelfwise.vw_product_performance").count() == active
    assert session.table("shelfwise.vw_daily_sales").count() > 0 and session.table("shelfwise.vw_low_stock_alerts").count() > 0


def test_ledger_gets_only_new_movements(spark, data_dir):
    src, first, second = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="shelfwise-l1-"), tempfile.mkdtemp(prefix="shelfwise-l2-")
    before = {tuple(r) for r in stock_control.inventory_ledger(spark, src, first).collect()}
    [old] = read_table(spark, first, "sale_records").orderBy("invoice_no").limit(1).collect()
    sales = read_table(spark, first, "sale_records").where(f"invoice_no = '{old.invoice_no}'").limit(1)
    corrected = tempfile.mkdtemp(prefix="shelfwise-l3-")
    versions.write_version({}, corrected, first, {"sale_records": sales.withColumns(
        {"quantity_sold": sales.quantity_sold + 2, "created_at": sales.created_at + F.expr("INTERVAL 900 DAYS")})})
    after = {tuple(r) for r in stock_control.inventory_ledger(spark, corrected, second).collect()}
    new = after - before
    assert before <= after and sorted((r[0], r[1]) for r in new) == [("return", old.invoice_no), ("sale", old.invoice_no)]
    assert sum(r[4] for r in new) == -2
    assert [p for p in versions.table_locations(spark, second)["stock_ledger"] if p.startswith(first)]
