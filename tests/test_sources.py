import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from shelfwise.plans import exports
from shelfwise.sources import files, results
from tests.builders import categories, products, sales, suppliers


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="shelfwise-test-")


def test_quoted_csv_round_trip(spark, scratch):
    cat = products(spark, [dict(id=1, name='Tea "gold", 1kg', sku="A1"), dict(id=2, name="ábc\nline", sku="A2"),
                           dict(id=3, name="zeta", sku="A3", is_active=False)])
    rows = exports.export_products(cat, categories(spark, [dict(id=1, name="Drinks")]), suppliers(spark, []))
    path = files.write_csv(rows, f"{scratch}/products.csv", quote_all=True)
    text = open([os.path.join(path, f) for f in os.listdir(path) if f.startswith("part-")][0]).read()
    assert text.startswith('"sku","name","category"')
    assert '"Tea ""gold"", 1kg"' in text and '"Drinks",""' in text
    back = exports.read_export(spark, path, exports.PRODUCTS_EXPORT).collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in rows.collect()]


def test_sales_export_newest_first(spark, scratch):
    cat = products(spark, [dict(id=1)])
    s = sales(spark, [dict(product_id=1, sale_date=dt.date(2024, 1, d), invoice_no=f"I{d}") for d in (3, 9, 5)] +
              [dict(product_id=2, invoice_no="X")])
    rows = exports.export_sales(s, cat)
    path = files.write_csv(rows, f"{scratch}/sales.csv", quote_all=True)
    back = exports.read_export(spark, path, exports.SALES_EXPORT).collect()
    assert [r.invoice_no for r in back] == ["I9", "I5", "I3"]


@pytest.mark.parametrize("extra", [[], ['"\n"', 'a"\n"b"\n"c', '\n"', '"\n', "\n"]])
def test_exports_are_read_back_in_parts(spark, scratch, extra):
    # Made-up names with everything that could be taken for the end of a value or record.
    names = ["plain", 'say "hi"', '"', "\nx", "two\nlines", "\r\n", "a\rb", " padded ", '","', "\\", '\\"', "#x", "ábc", '"\n,"', *extra]
    cat = products(spark, [dict(id=i, name=n) for i, n in enumerate(names)])
    rows = exports.export_sales(sales(spark, [dict(product_id=i % len(names), city=names[i % 7], region="", invoice_no=f"I{i:04}") for i in range(200)]), cat)
    path = files.write_csv(rows, f"{scratch}/sales.csv", quote_all=True)
    expected = [tuple(None if v == "" else v for v in r) for r in rows.collect()]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("128m", "997", "411"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            back = exports.read_export(spark, path, exports.SALES_EXPORT)
            assert [tuple(r) for r in back.collect()] == expected
            assert extra or size == "128m" or back.rdd.getNumPartitions() > 10
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    empty = files.write_csv(rows.limit(0), f"{scratch}/none.csv", quote_all=True)
    assert exports.read_export(spark, empty, exports.SALES_EXPORT).collect() == []


def test_typed_csv_picks_columns_by_name(spark, scratch):
    raw = spark.createDataFrame([("x", "3", "INV1", "2024-01-02", "7.5", "15.00", "1")],
                                "extra string, quantity_sold string, invoice_no string, sale_date string, "
                                "unit_price string, total_amount string, product_id string")
    raw.write.option("header", "true").csv(f"{scratch}/in.csv")
    got = files.read_sales_csv(spark, f"{scratch}/in.csv").collect()[0]
    assert (got.invoice_no, got.product_id, got.quantity_sold, got.sale_date) == ("INV1", 1, 3, dt.date(2024, 1, 2))
    assert got.discount_pct == Decimal("0.00") and got.customer_type == "retail"


def test_results_visible_only_when_complete(spark, scratch):
    df = spark.createDataFrame([(1, None, Decimal("2.50"))], "category_id bigint, x string, revenue_inr decimal(24,2)")
    with pytest.raises(results.MissingResults):
        results.read_results(spark, scratch, "category_revenue")
    folder = results.write_results(spark, {"category_revenue": df.select("category_id", "revenue_inr")}, scratch)
    assert folder.endswith("v000001")
    back = results.read_results(spark, scratch, "category_revenue").collect()
    assert [tuple(r) for r in back] == [(1, Decimal("2.50"))]
    # An unfinished set (no marker) is never served.
    os.makedirs(f"{scratch}/v000002/category_revenue")
    assert results.latest_complete(spark, scratch).endswith("v000001")


def test_saved_json_keeps_nulls_and_iso_dates(spark, scratch):
    df = spark.createDataFrame([(dt.date(2024, 3, 1), None)], "sale_date date, units bigint")
    df.write.options(**results.JSON_OPTIONS).json(f"{scratch}/j")
    text = "".join(open(os.path.join(f"{scratch}/j", f)).read() for f in os.listdir(f"{scratch}/j") if f.startswith("part-"))
    assert '"sale_date":"2024-03-01"' in text and '"units":null' in text
