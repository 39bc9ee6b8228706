"""Small tables built by the tests, with the stored schemas and defaults for
columns a test does not care about. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql.types import StructType

from shelfwise.schemas import (CATALOG_PRODUCTS, CATALOG_REQUESTS, PRODUCT_CATEGORIES, PRODUCT_PATCHES,
                               PRODUCT_UPLOADS, SALE_RECORDS, SALES_UPLOADS, STOCK_ALERTS, STOCK_UPDATES,
                               SUPPLY_PARTNERS, TILL_EXPORTS)

T0 = dt.datetime(2024, 1, 1, 9, 0, 0)

PRODUCT_DEFAULTS = dict(sku=None, name="Item", description=None, category_id=1, supplier_id=1,
                        unit_price=Decimal("10.00"), cost_price=Decimal("6.00"), quantity_in_stock=50,
                        reorder_level=10, reorder_quantity=50, unit_of_measure="units", weight_kg=None,
                        is_active=True, abc_class=None, stock_classification=None, created_at=T0, updated_at=None)

SALE_DEFAULTS = dict(invoice_no=None, quantity_sold=1, unit_price=Decimal("10.00"), total_amount=None,
                     discount_pct=Decimal("0.00"), customer_type="retail", region=None, city=None,
                     sale_date=dt.date(2024, 1, 1), created_at=T0)


def frame(spark, ddl: str, rows: list[dict], defaults: dict | None = None):
    schema = StructType.fromDDL(ddl)
    names = [f.name for f in schema.fields]
    full = []
    for r in rows:
        merged = dict(defaults or {})
        merged.update(r)
        full.append(tuple(merged.get(n) for n in names))
    return spark.createDataFrame(full, schema)


def products(spark, rows: list[dict]):
    out = []
    for r in rows:
        r = dict(r)
        r.setdefault("sku", f"SKU{r['id']:04d}")
        r.setdefault("name", f"Item {r['id']}")
        out.append(r)
    return frame(spark, CATALOG_PRODUCTS, out, PRODUCT_DEFAULTS)


def sales(spark, rows: list[dict]):
    out = []
    for i, r in enumerate(rows):
        r = dict(r)
        r.setdefault("invoice_no", f"INV{i:06d}")
        qty = r.get("quantity_sold", 1)
        r.setdefault("total_amount", Decimal(r.get("unit_price", Decimal("10.00"))) * qty)
        out.append(r)
    return frame(spark, SALE_RECORDS, out, SALE_DEFAULTS)


def categories(spark, rows):
    return frame(spark, PRODUCT_CATEGORIES, rows, {"description": None})


def suppliers(spark, rows):
    return frame(spark, SUPPLY_PARTNERS, rows, {"is_active": True, "city": "Town", "lead_time_days": 7})


def alerts(spark, rows):
    return frame(spark, STOCK_ALERTS, rows, dict(severity="warning", message="m", is_read=False,
                                                 is_resolved=False, created_at=T0, resolved_at=None))


def requests(spark, rows):
    return frame(spark, CATALOG_REQUESTS, rows, dict(requested_at=T0, requested_by=1))


def patches(spark, rows):
    return frame(spark, PRODUCT_PATCHES, rows, dict(created_by=1))


def updates(spark, rows):
    return frame(spark, STOCK_UPDATES, rows, dict(is_active=True, updated_at=T0))


def sales_uploads(spark, rows):
    return frame(spark, SALES_UPLOADS, rows, dict(uploaded_at=T0))


def product_uploads(spark, rows):
    return frame(spark, PRODUCT_UPLOADS, rows, dict(uploaded_at=T0))


def till(spark, rows):
    return frame(spark, TILL_EXPORTS, rows, dict(source_file="till_a.csv"))


def daily_units(spark, product_id: int, units: list[float], start=dt.date(2024, 1, 1), step: int = 1):
    """One sale line per day with the given units (made-up demand series)."""
    return sales(spark, [dict(product_id=product_id, quantity_sold=int(u), sale_date=start + dt.timedelta(days=i * step))
                         for i, u in enumerate(units)])
