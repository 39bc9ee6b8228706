import datetime as dt
import random
from decimal import Decimal

from shelfwise.operators import ingest, seeding
from tests.builders import T0, product_uploads, products, sales, sales_uploads


def _sales_outcomes(spark, rows, stored=None, catalog=None):
    cat = catalog or products(spark, [dict(id=1, sku="SKU-1", name="Green Tea"), dict(id=2, sku="SKU-2", name="green tea "),
                                      dict(id=3, sku="SKU-3", name="Coffee", is_active=False)])
    base = stored or sales(spark, [dict(product_id=1, invoice_no="OLD-1")])
    up = sales_uploads(spark, rows)
    return {(r.upload_batch, r.row_no): r for r in ingest.sales_upload_outcomes(up, base, cat).collect()}


def test_currency_guess_and_conversion(spark):
    out = _sales_outcomes(spark, [
        dict(upload_batch="b1", row_no=1, invoice_no="N1", sku="SKU-1", total_amount="499", currency="INR"),
        dict(upload_batch="b1", row_no=2, invoice_no="N2", sku="SKU-1", total_amount="500", currency="INR"),
        dict(upload_batch="b1", row_no=3, invoice_no="N3", sku="SKU-1", total_amount="500", currency="USD", unit_price="2"),
        dict(upload_batch="b1", row_no=4, invoice_no="N4", sku="SKU-1", total_amount="600", currency="usd", unit_price="2"),
    ])
    assert (out[("b1", 1)].total_amount, out[("b1", 1)].currency_guessed) == (Decimal("41666.50"), True)
    assert (out[("b1", 2)].total_amount, out[("b1", 2)].currency_guessed) == (Decimal("500.00"), False)
    assert (out[("b1", 3)].total_amount, out[("b1", 3)].unit_price) == (Decimal("41750.00"), Decimal("167.00"))
    assert (out[("b1", 4)].total_amount, out[("b1", 4)].unit_price) == (Decimal("600.00"), Decimal("2.00"))


def test_numbers_defaults_and_skips(spark):
    out = _sales_outcomes(spark, [
        dict(upload_batch="b", row_no=1, invoice_no="Q1", sku="SKU-1", quantity="12 pcs", total_amount="1,250.00"),
        dict(upload_batch="b", row_no=2, invoice_no="Q2", sku="SKU-1", quantity="0", total_amount="900"),
        dict(upload_batch="b", row_no=3, invoice_no="Q3", sku="SKU-1", total_amount="900"),
        dict(upload_batch="b", row_no=4, invoice_no="Q4", sku="SKU-1", qty="2.5", total="₹999"),
        dict(upload_batch="b", row_no=5, invoice_no="Q5", sku="SKU-1", quantity="x", total_amount="900"),
        dict(upload_batch="b", row_no=6, invoice_no="Q6", sku="SKU-1", total_amount="900", sale_date="2024-02-30"),
        dict(upload_batch="b", row_no=7, invoice_no="", sku="nope", product_name="GREEN TEA", total_amount="900"),
        dict(upload_batch="b", row_no=8, invoice_no="Q8", sku="", product="nothing", total_amount="900"),
        dict(upload_batch="b", row_no=9, invoice_no="Q9", sku="sku-3 ", total_amount="900"),
    ])
    assert out[("b", 1)].quantity_sold == 12 and out[("b", 1)].total_amount == Decimal("83.50")
    assert out[("b", 2)].quantity_sold == 0 and out[("b", 3)].quantity_sold == 1
    assert out[("b", 3)].sale_date == dt.date(2024, 12, 31)
    assert [out[("b", i)].status for i in (4, 5, 6, 8)] == ["skipped"] * 4
    assert (out[("b", 7)].invoice_no, out[("b", 7)].product_id, out[("b", 7)].status) == ("b-7", 1, "inserted")
    assert out[("b", 9)].product_id == 3


def test_duplicates_first_row_wins_and_rerun_appends_nothing(spark):
    rows = [dict(upload_batch="b2", row_no=1, invoice_no="D1", sku="SKU-2", total_amount="700", uploaded_at=T0),
            dict(upload_batch="b1", row_no=5, invoice_no="D1", sku="SKU-1", total_amount="800", uploaded_at=T0),
            dict(upload_batch="b1", row_no=6, invoice_no="OLD-1", sku="SKU-1", total_amount="800", uploaded_at=T0)]
    out = _sales_outcomes(spark, rows)
    assert [out[k].status for k in [("b1", 5), ("b2", 1), ("b1", 6)]] == ["inserted", "duplicate", "duplicate"]
    cat = products(spark, [dict(id=1, sku="SKU-1"), dict(id=2, sku="SKU-2")])
    stored = sales(spark, [dict(product_id=1, invoice_no="OLD-1")])
    outcomes = ingest.sales_upload_outcomes(sales_uploads(spark, rows), stored, cat)
    report = {r.upload_batch: (r.total_rows, r.inserted, r.duplicates, r.skipped)
              for r in ingest.import_report(outcomes).collect()}
    assert report == {"b1": (2, 1, 1, 0), "b2": (1, 0, 1, 0)}
    appended = ingest.as_sale_records(ingest.appended_sales(outcomes).withColumn("uploaded_at", __import__(
        "pyspark.sql.functions", fromlist=["lit"]).lit(T0)), stored)
    rerun = ingest.sales_upload_outcomes(sales_uploads(spark, rows), stored.unionByName(appended), cat)
    assert rerun.filter("status = 'inserted'").count() == 0


def test_product_upload_conversion_cost_and_duplicates(spark):
    cat = products(spark, [dict(id=7, sku="OLD")])
    up = product_uploads(spark, [
        dict(upload_batch="p", row_no=1, sku="N1", name="A", price="10", currency="USD"),
        dict(upload_batch="p", row_no=2, sku="N2", product="B", unit_price="10", cost="6", currency="USD"),
        dict(upload_batch="p", row_no=3, sku="old ", name="C", unit_price="5"),
        dict(upload_batch="p", row_no=4, sku="n1", name="D", unit_price="5"),
        dict(upload_batch="p", row_no=5, sku="N5", name="E", unit_price="free"),
        dict(upload_batch="p", row_no=6, sku="", product_name="F", unit_price="5", cost="0", stock="12 units",
             reorder_level="3"),
    ])
    out = {r.row_no: r for r in ingest.product_upload_outcomes(up, cat).collect()}
    assert (out[1].unit_price, out[1].cost_price, out[1].id) == (Decimal("835.00"), Decimal("501.00"), 8)
    assert (out[2].unit_price, out[2].cost_price, out[2].name) == (Decimal("835.00"), Decimal("6.00"), "B")
    assert [out[i].status for i in (3, 4, 5)] == ["duplicate", "duplicate", "skipped"]
    assert (out[6].sku, out[6].cost_price, out[6].quantity_in_stock, out[6].reorder_level, out[6].id) == (
        "p-6", Decimal("0.00"), 12, 3, 10)


def _sequential_upsert(catalog, rows):
    """Row-by-row model: each row applies to the table the earlier rows left."""
    table = {p["id"]: dict(p) for p in catalog}
    for r in rows:
        target = r["id"] if r["id"] in table else next(
            (pid for pid in sorted(table) if r["sku"] is not None and table[pid]["sku"] is not None
             and table[pid]["sku"].lower() == r["sku"].lower()), None)
        if target is None:
            table[r["id"]] = dict(id=r["id"], sku=r["sku"], name=r["name"], quantity_in_stock=r["stock"])
        else:
            table[target]["name"] = r["name"]
            table[target]["quantity_in_stock"] = r["stock"]
    return {pid: (p["sku"], p["name"], p["quantity_in_stock"]) for pid, p in table.items()}


def test_upsert_matches_row_by_row_application(spark):
    rng = random.Random(11)
    catalog = [dict(id=i, sku=f"S{i}", name=f"P{i}", quantity_in_stock=1) for i in range(1, 6)]
    rows = []
    for n in range(120):
        pid = rng.choice([1, 2, 3, 100, 101, 102, 103])
        sku = rng.choice(["S1", "s2", "S9", "S10", "s10", "S11", "S12", None])
        rows.append(dict(id=pid, sku=sku, name=f"N{n}", stock=n))
    cat = products(spark, [dict(c) for c in catalog])
    up = product_uploads(spark, [dict(upload_batch="seed", row_no=n + 1, id=str(r["id"]), sku=r["sku"], name=r["name"],
                                      quantity_in_stock=str(r["stock"])) for n, r in enumerate(rows)] +
                         [dict(upload_batch="seed", row_no=999, id="", sku="S1", name="skipped")])
    table, applied = seeding.upsert_products(cat, up)
    got = {r.id: (r.sku, r.name, r.quantity_in_stock) for r in table.collect()}
    expect = _sequential_upsert(catalog, rows)
    assert {k: v[1:] for k, v in got.items()} == {k: v[1:] for k, v in expect.items()}
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in expect.items()}
    assert applied.count() == 120


def test_upsert_updates_only_name_prices_and_stock(spark):
    cat = products(spark, [dict(id=1, sku="K1", reorder_level=15, quantity_in_stock=4)])
    up = product_uploads(spark, [dict(upload_batch="s", row_no=1, id="500", sku="k1", name="Renamed",
                                      quantity_in_stock="40", reorder_level="99", unit_price="12.345")])
    table, _ = seeding.upsert_products(cat, up)
    row = table.collect()[0]
    assert (row.id, row.name, row.quantity_in_stock, row.reorder_level, row.unit_price) == (
        1, "Renamed", 40, 15, Decimal("12.35"))
    replay, _ = seeding.upsert_products(table, up)
    assert sorted(map(tuple, replay.collect())) == sorted(map(tuple, table.collect()))


def test_bulk_load_defaults_and_first_loaded_line(spark):
    cat = products(spark, [dict(id=1)])
    rows = sales(spark, [
        dict(product_id=1, invoice_no=" A1 ", quantity_sold=0, customer_type=" Wholesale", region="", city=None,
             discount_pct=None, created_at=T0),
        dict(product_id=1, invoice_no="A1", quantity_sold=5, created_at=T0 + dt.timedelta(days=3)),
        dict(product_id=9, invoice_no="A2", created_at=T0),
        dict(product_id=1, invoice_no="A3", customer_type="b2b", created_at=T0),
    ])
    out = {r.invoice_no: r for r in ingest.bulk_load_sales(rows, cat).collect()}
    assert set(out) == {"A1", "A3"}
    a1 = out["A1"]
    assert (a1.quantity_sold, a1.customer_type, a1.region, a1.city, a1.discount_pct) == (
        1, "wholesale", "India", "Mumbai", Decimal("0.00"))
    assert out["A3"].customer_type == ""


def test_oversize_numbers_do_not_stop_an_import(spark):
    from shelfwise.operators.ingest import normalize_sales_upload
    from shelfwise.operators.seeding import seed_rows
    from tests.builders import product_uploads, sales_uploads

    barcode = "8901234567890"
    sale = normalize_sales_upload(sales_uploads(spark, [dict(upload_batch="b", row_no=1, sku="A", unit_price=barcode)])).collect()[0]
    assert sale.unit_price is None
    rows = seed_rows(product_uploads(spark, [dict(upload_batch="b", row_no=1, id="1", sku="A", quantity_in_stock=barcode),
                                             dict(upload_batch="b", row_no=2, id="9" * 20, sku="B")])).collect()
    assert [(r.id, r.quantity_in_stock) for r in rows] == [(1, None)]
