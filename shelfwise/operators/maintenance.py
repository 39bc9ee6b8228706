"""Catalog maintenance as set operations: create, patch, deactivate products,
log stock adjustments and check the stored schema's rules.

Each operator applies a whole table of changes and returns the new table (or
the new rows) plus the rejected changes with a reason, instead of editing
one row per request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.frames import attach_scalars
from shelfwise.functions.ordering import chunked_lag, global_row_number, with_linear_band
from shelfwise.functions.text import folded_rtrim, sku_key
from shelfwise.schemas import ABC_CLASSES, ALERT_TYPES, CUSTOMER_TYPES, SEVERITIES, STOCK_CLASSES

# Product fields an edit may set.
EDITABLE_FIELDS = ["name", "description", "category_id", "supplier_id", "unit_price", "cost_price",
                   "quantity_in_stock", "reorder_level", "reorder_quantity", "unit_of_measure",
                   "weight_kg", "is_active"]
# Editable fields that may not be set to NULL.
REQUIRED_FIELDS = ["name", "unit_price", "cost_price", "quantity_in_stock", "reorder_level",
                   "reorder_quantity"]

PRODUCT_COLUMNS = ["id", "sku", "name", "description", "category_id", "supplier_id", "unit_price",
                   "cost_price", "quantity_in_stock", "reorder_level", "reorder_quantity",
                   "unit_of_measure", "weight_kg", "is_active", "abc_class", "stock_classification",
                   "created_at", "updated_at"]


def _blank_or_zero(c: Column, numeric: bool) -> Column:
    return c.isNull() | ((c == 0) if numeric else (c == ""))


def create_products(products: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted new products and rejected creation requests.

    Requests apply in (requested_at, request_id) order. A request missing its
    SKU or name, or with a NULL or 0 price, is rejected as ``missing_fields``;
    one whose SKU (ignoring case and trailing spaces) is in the
    catalog or was taken by an earlier accepted request as ``sku_taken``.
    Accepted requests get ids after the greatest catalog id, in order."""
    reqs = requests.filter(F.col("action") == "create_product")
    missing = (_blank_or_zero(F.col("sku"), False) | _blank_or_zero(F.col("name"), False)
               | _blank_or_zero(F.col("unit_price"), True) | _blank_or_zero(F.col("cost_price"), True))
    valid = reqs.filter(~missing).withColumn("_sku_key", sku_key(F.col("sku")))
    catalog_skus = products.select(sku_key(F.col("sku")).alias("_sku_key")).distinct()
    fresh = valid.join(catalog_skus, "_sku_key", "left_anti")
    # First request per SKU wins; a partial min per key keeps a popular SKU off one task.
    winners = (fresh.groupBy("_sku_key")
               .agg(F.min(F.struct("requested_at", "request_id")).alias("_first"))
               .select(F.col("_first.request_id").alias("request_id")))
    accepted = reqs.join(winners, "request_id", "left_semi")
    rejected = (reqs.join(winners, "request_id", "left_anti")
                .select("request_id", F.when(missing, "missing_fields").otherwise("sku_taken").alias("reason")))
    banded = with_linear_band(accepted, F.col("requested_at"), "_band")
    numbered = global_row_number(banded, [F.col("requested_at"), F.col("request_id")],
                                 chunk=F.col("_band"), out="_n")
    top = products.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max_id"))
    nz = lambda c, numeric: F.when(~_blank_or_zero(F.col(c), numeric), F.col(c))
    new = attach_scalars(numbered, top).select(
        "request_id", (F.col("_max_id") + F.col("_n")).cast("bigint").alias("id"), "sku", "name",
        nz("description", False).alias("description"),
        nz("category_id", True).cast("bigint").alias("category_id"),
        nz("supplier_id", True).cast("bigint").alias("supplier_id"),
        "unit_price", "cost_price",
        F.coalesce(nz("quantity_in_stock", True), F.lit(0)).cast("int").alias("quantity_in_stock"),
        F.coalesce(nz("reorder_level", True), F.lit(10)).cast("int").alias("reorder_level"),
        F.coalesce(nz("reorder_quantity", True), F.lit(50)).cast("int").alias("reorder_quantity"),
        F.coalesce(nz("unit_of_measure", False), F.lit("units")).alias("unit_of_measure"),
        nz("weight_kg", True).cast("decimal(8,3)").alias("weight_kg"),
        F.lit(True).alias("is_active"))
    return new, rejected


def as_products(new: DataFrame, products: DataFrame) -> DataFrame:
    """``new`` rows shaped as stored products (missing columns NULL)."""
    return new.select(*[(F.col(name) if name in new.columns else F.lit(None)).cast(dtype).alias(name)
                        for name, dtype in products.dtypes])


def append_products(products: DataFrame, new: DataFrame) -> DataFrame:
    """The product table with ``new`` rows appended."""
    return products.unionByName(as_products(new, products))


def _accepted_patches(products: DataFrame, patches: DataFrame) -> tuple[DataFrame, DataFrame]:
    unique = patches.dropDuplicates(["patch_id"])
    known = products.select("id", F.lit(True).alias("_known"))
    editable = F.array(*[F.lit(f) for f in EDITABLE_FIELDS])
    lists_editable = F.size(F.array_intersect(F.col("set_fields"), editable)) > 0
    nulls_required = F.lit(False)
    for f in REQUIRED_FIELDS:
        nulls_required = nulls_required | (F.array_contains("set_fields", f) & F.col(f).isNull())
    rows = unique.join(known, "id", "left")
    reason = (F.when(F.col("_known").isNull(), "not_found")
              .when(~lists_editable, "no_fields")
              .when(nulls_required, "null_required"))
    rows = rows.withColumn("reason", reason).drop("_known")
    return rows.filter(F.col("reason").isNull()).drop("reason"), \
        rows.filter(F.col("reason").isNotNull()).select("patch_id", "id", "seq", "reason")


def patch_products(products: DataFrame, patches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The product table after applying the edit patches, and the rejected
    patches with a reason (not_found, no_fields or null_required).

    Copies of one patch_id count once. For each product and editable field,
    the accepted patch with the highest seq that lists the field sets it,
    NULL included; unlisted fields keep their value. Applying the same
    patches again changes nothing."""
    accepted, rejected = _accepted_patches(products, patches)
    order = F.struct("seq", "patch_id")
    aggs = [F.max_by(F.struct(F.col(f).alias("v")),
                     F.when(F.array_contains("set_fields", f), order)).alias(f"_set_{f}")
            for f in EDITABLE_FIELDS]
    # Partial aggregation per product: a much-edited product does not land on one task.
    latest = accepted.groupBy("id").agg(*aggs)
    merged = products.join(latest, "id", "left")
    out = []
    for name in products.columns:
        if name in EDITABLE_FIELDS:
            out.append(F.when(F.col(f"_set_{name}").isNotNull(), F.col(f"_set_{name}.v"))
                       .otherwise(F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return merged.select(*out), rejected


def stock_adjustment_log(products: DataFrame, patches: DataFrame) -> DataFrame:
    """One 'adjustment' row per accepted patch that lists quantity_in_stock,
    even if unchanged: ``quantity`` is the new level and ``quantity_delta``
    its change from the level before, where earlier accepted stock edits of
    the product apply in seq order on top of the catalog value."""
    accepted, _ = _accepted_patches(products, patches)
    stock = accepted.filter(F.array_contains("set_fields", "quantity_in_stock")).select(
        "patch_id", "id", "seq", "created_by", "quantity_in_stock")
    with_prev = chunked_lag(stock, "id", "seq", "quantity_in_stock", "_before")
    base = products.select("id", F.col("quantity_in_stock").alias("_catalog_stock"))
    before = F.coalesce(F.col("_before"), F.col("_catalog_stock"))
    return (with_prev.join(base, "id").select(
        "patch_id", F.col("id").alias("product_id"), F.lit("adjustment").alias("transaction_type"),
        F.col("quantity_in_stock").cast("int").alias("quantity"),
        (F.col("quantity_in_stock") - before).cast("int").alias("quantity_delta"),
        F.lit("Manual stock adjustment via admin").alias("notes"), "created_by", "seq"))


def deactivate_products(products: DataFrame, product_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Soft delete: the product table with ``is_active`` false for every id in
    ``product_ids`` (column ``product_id``), and the requests that name ids not
    in the catalog with reason ``not_found`` (and their ``request_id``, if given). Sales history is untouched."""
    named = product_ids.select(F.col("product_id").alias("id")).filter(F.col("id").isNotNull()).distinct()
    hit = named.withColumn("_named", F.lit(True))
    updated = (products.join(hit, "id", "left")
               .withColumn("is_active", F.when(F.col("_named"), F.lit(False)).otherwise(F.col("is_active")))
               .select(*products.columns))
    request = [c for c in product_ids.columns if c == "request_id"]
    unknown = (product_ids.select(*request, "product_id").filter(F.col("product_id").isNotNull()).distinct()
               .join(products.select(F.col("id").alias("product_id")), "product_id", "left_anti")
               .select(*request, "product_id", F.lit("not_found").alias("reason")))
    return updated, unknown


def _rows_from_counts(one_row: DataFrame, table: str, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Turn a one-row frame of counts (one column per rule) into one row per
    rule: (table_name, column_name, rule, violations)."""
    entries = [F.struct(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), F.lit(rule).alias("rule"),
                        F.col(alias).cast("bigint").alias("violations")) for col, rule, alias in rules]
    return one_row.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def _allowed(column: str, values: list[str]) -> Column:
    ok = F.lit(False)
    for v in values:
        ok = ok | (folded_rtrim(F.col(column)) == F.lit(v))
    return F.col(column).isNotNull() & ~ok


def _repeated_rows(df: DataFrame, column: str, text: bool) -> DataFrame:
    """One-row count of the rows whose value occurs more than once."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    if text:  # comparing as the database does is slow, so only distinct values are
        counts = counts.groupBy(folded_rtrim(F.col("_k")).alias("_k")).agg(F.sum("_n").alias("_n"))
    return counts.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("v"))


def _flag_known(df: DataFrame, column: str, parent: DataFrame, flag: str) -> DataFrame:
    keys = parent.select(F.col("id").alias(column)).distinct().withColumn(flag, F.lit(True))
    return df.join(keys, column, "left")


def check_constraints(products: DataFrame, categories: DataFrame, suppliers: DataFrame,
                      sales: DataFrame, alerts: DataFrame) -> DataFrame:
    """Rows breaking the stored schema's not-null, unique, enumeration and
    foreign-key rules, one row per rule (zeros included). Text compares
    ignore case, accents and trailing spaces; NULL passes every rule but
    not-null. For a unique rule every row of a repeated value counts.

    Each table is scanned once for its row-level rules (foreign keys as left
    joins to the distinct parent keys), plus one grouping per unique rule."""
    p = _flag_known(_flag_known(products, "category_id", categories, "_cat_ok"), "supplier_id", suppliers, "_sup_ok")
    product_counts = p.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"nn_{c}") for c in ("sku", "name", "unit_price", "cost_price")],
        F.count_if(_allowed("abc_class", ABC_CLASSES)).alias("enum_abc"),
        F.count_if(_allowed("stock_classification", STOCK_CLASSES)).alias("enum_stock"),
        F.count_if(F.col("category_id").isNotNull() & F.col("_cat_ok").isNull()).alias("fk_cat"),
        F.count_if(F.col("supplier_id").isNotNull() & F.col("_sup_ok").isNull()).alias("fk_sup"))
    s = _flag_known(sales.select("product_id", "customer_type"), "product_id", products, "_known")
    orphan = F.count_if(F.col("product_id").isNotNull() & F.col("_known").isNull()).alias("fk_product")
    per_type = s.groupBy("customer_type").agg(F.count(F.lit(1)).alias("_n"), orphan)
    sales_counts = per_type.agg(F.coalesce(F.sum(F.when(_allowed("customer_type", CUSTOMER_TYPES), F.col("_n"))), F.lit(0)).alias("enum_ctype"),
                                F.coalesce(F.sum("fk_product"), F.lit(0)).alias("fk_product"))
    a = _flag_known(alerts.select("product_id", "alert_type", "severity"), "product_id", products, "_known")
    alert_counts = a.agg(F.count_if(_allowed("alert_type", ALERT_TYPES)).alias("enum_type"),
                         F.count_if(_allowed("severity", SEVERITIES)).alias("enum_severity"),
                         F.count_if(F.col("product_id").isNotNull() & F.col("_known").isNull()).alias("fk_product"))
    unique = lambda df, table, column, text: _rows_from_counts(_repeated_rows(df, column, text), table,
                                                               [(column, "unique", "v")])
    parts = [
        _rows_from_counts(product_counts, "catalog_products",
                          [(c, "not_null", f"nn_{c}") for c in ("sku", "name", "unit_price", "cost_price")]),
        unique(products, "catalog_products", "id", False),
        unique(products, "catalog_products", "sku", True),
        _rows_from_counts(product_counts, "catalog_products",
                          [("abc_class", "enum", "enum_abc"), ("stock_classification", "enum", "enum_stock"),
                           ("category_id", "foreign_key", "fk_cat"), ("supplier_id", "foreign_key", "fk_sup")]),
        unique(categories, "product_categories", "name", True),
        unique(sales, "sale_records", "invoice_no", True),
        _rows_from_counts(sales_counts, "sale_records",
                          [("customer_type", "enum", "enum_ctype"), ("product_id", "foreign_key", "fk_product")]),
        _rows_from_counts(alert_counts, "stock_alerts",
                          [("alert_type", "enum", "enum_type"), ("severity", "enum", "enum_severity"),
                           ("product_id", "foreign_key", "fk_product")]),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
