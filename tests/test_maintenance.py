import datetime as dt
from decimal import Decimal

from shelfwise.operators import maintenance
from tests.builders import T0, alerts, categories, patches, products, requests, sales, suppliers


def test_create_products_reasons_defaults_and_ids(spark):
    cat = products(spark, [dict(id=10, sku="ABC-1")])
    reqs = requests(spark, [
        dict(request_id=1, action="create_product", sku="new-1", name="A", unit_price=Decimal("5"), cost_price=Decimal("3"),
             requested_at=T0 + dt.timedelta(hours=2)),
        dict(request_id=2, action="create_product", sku="abc-1 ", name="B", unit_price=Decimal("5"), cost_price=Decimal("3")),
        dict(request_id=3, action="create_product", sku="NEW-1", name="C", unit_price=Decimal("5"), cost_price=Decimal("3"),
             requested_at=T0 + dt.timedelta(hours=3)),
        dict(request_id=4, action="create_product", sku="x", name="", unit_price=Decimal("5"), cost_price=Decimal("3")),
        dict(request_id=5, action="create_product", sku="y", name="D", unit_price=Decimal("0"), cost_price=Decimal("3")),
        dict(request_id=6, action="create_product", sku="z", name="E", unit_price=Decimal("7"), cost_price=Decimal("4"),
             quantity_in_stock=0, reorder_level=None, unit_of_measure="", category_id=0, weight_kg=Decimal("0"),
             requested_at=T0 + dt.timedelta(hours=1)),
        dict(request_id=7, action="deactivate_product", product_id=10),
    ])
    new, rejected = maintenance.create_products(cat, reqs)
    got = {r.request_id: r for r in new.collect()}
    assert {r.request_id: r.reason for r in rejected.collect()} == {
        2: "sku_taken", 3: "sku_taken", 4: "missing_fields", 5: "missing_fields"}
    assert (got[6].id, got[1].id) == (11, 12)
    z = got[6]
    assert (z.quantity_in_stock, z.reorder_level, z.reorder_quantity, z.unit_of_measure) == (0, 10, 50, "units")
    assert z.category_id is None and z.weight_kg is None and z.is_active


def test_patches_latest_wins_explicit_null_and_rejections(spark):
    cat = products(spark, [dict(id=1, description="old", quantity_in_stock=40), dict(id=2, name="Two")])
    p = patches(spark, [
        dict(patch_id=1, id=1, seq=10, set_fields=["description", "quantity_in_stock"], description="new", quantity_in_stock=30),
        dict(patch_id=2, id=1, seq=20, set_fields=["quantity_in_stock"], quantity_in_stock=25),
        dict(patch_id=2, id=1, seq=20, set_fields=["quantity_in_stock"], quantity_in_stock=25),
        dict(patch_id=3, id=1, seq=15, set_fields=["description"], description=None),
        dict(patch_id=4, id=99, seq=1, set_fields=["name"], name="x"),
        dict(patch_id=5, id=2, seq=2, set_fields=["sku", "abc_class"]),
        dict(patch_id=6, id=2, seq=3, set_fields=["name"], name=None),
        dict(patch_id=7, id=2, seq=1, set_fields=[]),
    ])
    patched, rejected = maintenance.patch_products(cat, p)
    rows = {r.id: r for r in patched.collect()}
    assert rows[1].description is None and rows[1].quantity_in_stock == 25
    assert rows[2].name == "Two"
    assert {r.patch_id: r.reason for r in rejected.collect()} == {
        4: "not_found", 5: "no_fields", 6: "null_required", 7: "no_fields"}
    again, _ = maintenance.patch_products(patched, p)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, patched.collect()))
    log = {r.patch_id: (r.quantity, r.quantity_delta) for r in maintenance.stock_adjustment_log(cat, p).collect()}
    assert log == {1: (30, -10), 2: (25, -5)}


def test_stock_log_lag_matches_plain_window_with_hot_product(spark):
    # Many edits of one product spread over the whole seq range.
    rows = [dict(patch_id=i, id=1 if i % 3 else 2, seq=i * 7919 % 100003, set_fields=["quantity_in_stock"],
                 quantity_in_stock=i) for i in range(1, 2000)]
    cat = products(spark, [dict(id=1, quantity_in_stock=5), dict(id=2, quantity_in_stock=7)])
    log = {r.patch_id: r.quantity_delta for r in maintenance.stock_adjustment_log(cat, patches(spark, rows)).collect()}
    expect = {}
    for pid, start in ((1, 5), (2, 7)):
        level = start
        for r in sorted((r for r in rows if r["id"] == pid), key=lambda r: r["seq"]):
            expect[r["patch_id"]] = r["quantity_in_stock"] - level
            level = r["quantity_in_stock"]
    assert log == expect


def test_deactivation_keeps_unknown_apart(spark):
    cat = products(spark, [dict(id=1), dict(id=2)])
    ids = spark.createDataFrame([(1,), (7,), (1,)], "product_id bigint")
    updated, unknown = maintenance.deactivate_products(cat, ids)
    assert {r.id: r.is_active for r in updated.collect()} == {1: False, 2: True}
    assert [(r.product_id, r.reason) for r in unknown.collect()] == [(7, "not_found")]


def test_constraint_counts(spark):
    cat = products(spark, [dict(id=1, sku="A"), dict(id=2, sku="a "), dict(id=3, sku="B", abc_class="D", category_id=9),
                           dict(id=3, sku="C", stock_classification="Fast", supplier_id=None)])
    cats = categories(spark, [dict(id=1, name="Food"), dict(id=2, name="FOOD")])
    sups = suppliers(spark, [dict(id=1, name="S")])
    rows = sales(spark, [dict(product_id=1, invoice_no="I1", customer_type="Retail"),
                         dict(product_id=1, invoice_no="i1", customer_type=" wholesale"),
                         dict(product_id=5, invoice_no="I2", customer_type=None)])
    al = alerts(spark, [dict(id=1, product_id=8, alert_type="low_stock", severity="urgent")])
    got = {(r.table_name, r.column_name, r.rule): r.violations
           for r in maintenance.check_constraints(cat, cats, sups, rows, al).collect()}
    assert len(got) == 17
    assert got[("catalog_products", "id", "unique")] == 2
    assert got[("catalog_products", "sku", "unique")] == 2
    assert got[("catalog_products", "abc_class", "enum")] == 1
    assert got[("catalog_products", "stock_classification", "enum")] == 0
    assert got[("catalog_products", "category_id", "foreign_key")] == 1
    assert got[("catalog_products", "supplier_id", "foreign_key")] == 0
    assert got[("product_categories", "name", "unique")] == 2
    assert got[("sale_records", "invoice_no", "unique")] == 2
    assert got[("sale_records", "customer_type", "enum")] == 1
    assert got[("sale_records", "product_id", "foreign_key")] == 1
    assert got[("stock_alerts", "severity", "enum")] == 1
    assert got[("stock_alerts", "product_id", "foreign_key")] == 1


def test_rejected_deactivations_keep_their_request(spark):
    cat = products(spark, [dict(id=1)])
    asked = spark.createDataFrame([(10, 1), (11, 7), (12, 7), (13, None)], "request_id bigint, product_id bigint")
    _, unknown = maintenance.deactivate_products(cat, asked)
    assert sorted((r.request_id, r.product_id) for r in unknown.collect()) == [(11, 7), (12, 7)]
