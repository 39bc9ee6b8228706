"""Catalog queries: product search and paging, product detail, suppliers and
low-stock lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.frames import attach_scalars
from shelfwise.functions.text import contains_folded, folded

# Columns a product list may be sorted by; anything else sorts by name.
SORTABLE = ("name", "sku", "unit_price", "quantity_in_stock", "abc_class")

RECENT_SALES_TYPE = "array<struct<sale_date:date,qty:bigint,revenue_inr:decimal(24,2)>>"


def _names(products: DataFrame, categories: DataFrame, suppliers: DataFrame) -> DataFrame:
    cats = categories.select(F.col("id").alias("_cat_id"), F.col("name").alias("category"))
    sups = suppliers.select(F.col("id").alias("_sup_id"), F.col("name").alias("supplier"))
    return (products.join(cats, products["category_id"] == cats["_cat_id"], "left")
            .join(sups, products["supplier_id"] == sups["_sup_id"], "left"))


def product_search(products: DataFrame, categories: DataFrame, suppliers: DataFrame,
                   search: str | None = None, category_id: int | None = None,
                   abc_class: str | None = None, stock_status: str | None = None) -> DataFrame:
    """Active products matching every given filter, with category and supplier
    names, a low-stock flag and stock value.

    ``search`` is a literal substring of the name or SKU, compared ignoring
    case and accents ('%' and '_' are ordinary characters). ``stock_status``
    'low' keeps stock <= reorder level, 'dead' keeps dead-moving products."""
    cond = F.col("is_active")
    if search:
        cond = cond & (contains_folded(F.col("name"), search) | contains_folded(F.col("sku"), search))
    if category_id is not None:
        cond = cond & (F.col("category_id") == F.lit(category_id))
    if abc_class:
        cond = cond & (F.col("abc_class") == F.lit(abc_class))
    if stock_status == "low":
        cond = cond & (F.col("quantity_in_stock") <= F.col("reorder_level"))
    elif stock_status == "dead":
        cond = cond & (F.col("stock_classification") == F.lit("dead"))
    found = products.filter(cond)
    return _names(found, categories, suppliers).select(
        F.col("id").cast("bigint"), "sku", "name", "unit_price", "cost_price", "quantity_in_stock",
        "reorder_level", "abc_class", "stock_classification", "category", "supplier",
        (F.col("quantity_in_stock") <= F.col("reorder_level")).alias("is_low_stock"),
        (F.col("quantity_in_stock") * F.col("cost_price")).cast("decimal(23,2)").alias("inventory_value_inr"))


def page_products(found: DataFrame, sort_by: str = "name", order: str = "ASC", page: int = 1,
                  limit: int = 20) -> DataFrame:
    """One page of a product list with its 1-based ``position`` in the whole
    sorted list, the number of matches ``total`` and ``pages``.

    Only the first ``page * limit`` rows are ever sorted together, so a page
    costs a top-k, not a full sort; names sort ignoring case and accents."""
    if page < 1 or limit < 1:
        raise ValueError("page and limit must be positive")
    key = sort_by if sort_by in SORTABLE else "name"
    col = folded(F.col(key)) if key in ("name", "sku") else F.col(key)
    col = col.desc() if str(order).upper() == "DESC" else col.asc()
    keys = [col, F.col("id").asc()]
    head = found.orderBy(*keys).limit(page * limit)
    # At most page * limit rows: a single small window numbers them.
    numbered = head.withColumn("position", F.row_number().over(Window.orderBy(*keys)).cast("bigint"))
    rows = numbered.filter(F.col("position") > (page - 1) * limit)
    total = found.agg(F.count(F.lit(1)).cast("bigint").alias("total"))
    pages = F.ceil(F.col("total") / F.lit(limit)).cast("bigint")
    return (attach_scalars(rows, total).withColumn("pages", pages)
            .select("position", *[c for c in found.columns], "total", "pages")
            .orderBy("position"))


def recent_product_sales(sales: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Daily units and revenue per product from ``as_of`` - ``days`` onward
    (no upper bound), every sale line counted, unknown products included."""
    since = as_of - dt.timedelta(days=days)
    return (sales.filter(F.col("sale_date") >= F.lit(since))
            .groupBy("product_id", "sale_date")
            .agg(F.sum("quantity_sold").cast("bigint").alias("qty"),
                 F.sum("total_amount").cast("decimal(24,2)").alias("revenue_inr")))


def product_detail(products: DataFrame, categories: DataFrame, suppliers: DataFrame,
                   sales: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Every product, active or not, with category, supplier contact, lead
    time, stock value and its recent daily sales nested in date order.

    The nested list holds one entry per day since ``as_of`` - ``days``, so its
    size is bounded by the calendar, not by the number of sale lines."""
    recent = (recent_product_sales(sales, as_of, days)
              .groupBy("product_id")
              .agg(F.sort_array(F.collect_list(F.struct("sale_date", "qty", "revenue_inr"))).alias("recent_sales")))
    cats = categories.select(F.col("id").alias("_cat_id"), F.col("name").alias("category"))
    sups = suppliers.select(F.col("id").alias("_sup_id"), F.col("name").alias("supplier"),
                            F.col("contact_name").alias("supplier_contact"),
                            F.col("phone").alias("supplier_phone"), "lead_time_days")
    rows = (products.join(cats, products["category_id"] == cats["_cat_id"], "left")
            .join(sups, products["supplier_id"] == sups["_sup_id"], "left")
            .join(recent, products["id"] == recent["product_id"], "left"))
    empty = F.array().cast(RECENT_SALES_TYPE)
    return rows.select(
        F.col("id").cast("bigint"), "sku", "name", "unit_price", "cost_price", "quantity_in_stock",
        "reorder_level", "is_active", "category", "supplier", "supplier_contact", "supplier_phone",
        "lead_time_days",
        (F.col("quantity_in_stock") * F.col("cost_price")).cast("decimal(23,2)").alias("inventory_value_inr"),
        F.coalesce(F.col("recent_sales").cast(RECENT_SALES_TYPE), empty).alias("recent_sales"))


def active_suppliers(suppliers: DataFrame) -> DataFrame:
    """Active suppliers with contact details and lead time, by name (ignoring
    case and accents), then id."""
    return (suppliers.filter(F.col("is_active"))
            .select("id", "name", "contact_name", "email", "phone", "city", "state", "lead_time_days")
            .orderBy(folded(F.col("name")), F.col("id")))


def _low_stock(products: DataFrame) -> DataFrame:
    return products.filter(F.col("is_active") & (F.col("quantity_in_stock") <= F.col("reorder_level")))


def low_stock_shortage(products: DataFrame, suppliers: DataFrame, categories: DataFrame) -> DataFrame:
    """Active products at or below reorder level with the shortage, supplier,
    lead time and category; largest shortage first, then id."""
    sups = suppliers.select(F.col("id").alias("_sup_id"), F.col("name").alias("supplier_name"), "lead_time_days")
    cats = categories.select(F.col("id").alias("_cat_id"), F.col("name").alias("category"))
    low = _low_stock(products)
    return (low.join(sups, low["supplier_id"] == sups["_sup_id"], "left")
            .join(cats, low["category_id"] == cats["_cat_id"], "left")
            .select(F.col("id").cast("bigint"), "sku", "name", "quantity_in_stock", "reorder_level",
                    (F.col("reorder_level") - F.col("quantity_in_stock")).cast("int").alias("shortage_qty"),
                    "supplier_name", "lead_time_days", "category")
            .orderBy(F.col("shortage_qty").desc(), F.col("id")))


def low_stock_count(products: DataFrame) -> DataFrame:
    """One row: the number of active products at or below reorder level."""
    return _low_stock(products).agg(F.count(F.lit(1)).cast("bigint").alias("low_stock_items"))
