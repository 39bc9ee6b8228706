"""Imports: uploaded sales and catalog files, catalog seeding, bulk sales
loading and writing analysis classes back onto the catalog.

Uploaded files arrive as text rows (``upload_batch``, ``row_no``,
``uploaded_at`` plus the header columns of their layout). Every import is one
set-based plan: normalise fields, resolve products with equi-joins, decide
new versus duplicate keys with per-key minimums (partial aggregation, so a
hot key never lands on one task), and number new rows over ranges sampled from
the data.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.frames import attach_scalars
from shelfwise.functions.numbers import USD_TO_INR, leading_decimal, leading_integer, money
from shelfwise.functions.ordering import number_rows
from shelfwise.functions.text import first_nonempty, folded_rtrim, sku_key
from shelfwise.operators.classify import abc_analysis, stock_velocity_classes
from shelfwise.schemas import CUSTOMER_TYPES

UPLOAD_ORDER = ["uploaded_at", "upload_batch", "row_no"]
# Sale date given to uploaded rows that carry none.
DEFAULT_UPLOAD_DATE = dt.date(2024, 12, 31)


def _has(raw: DataFrame, name: str) -> Column:
    return F.col(name) if name in raw.columns else F.lit(None).cast("string")


def _pick(raw: DataFrame, *names: str) -> Column:
    return first_nonempty(*[_has(raw, n) for n in names])


def _number_or(text: Column, default, parse) -> Column:
    """``default`` when no text was given, else the parsed number (NULL if
    the text is not a number, which marks the row as skipped)."""
    return F.when(text.isNull(), F.lit(default)).otherwise(parse(text))


def _numbered(rows: DataFrame, out: str) -> DataFrame:
    """Number ``rows`` 1, 2, ... in upload order over the whole frame."""
    return number_rows(rows, [F.col(c) for c in UPLOAD_ORDER], out)


def normalize_sales_upload(raw: DataFrame, default_date: dt.date = DEFAULT_UPLOAD_DATE,
                           rate: float = USD_TO_INR, usd_below: float | None = 500) -> DataFrame:
    """Per-row fields of uploaded sales: for each field the first non-empty
    string among its header aliases wins, then defaults apply.

    The amount is converted to INR when the currency is exactly 'USD' or,
    as a guess, when it is below ``usd_below`` (``currency_guessed`` flags
    the guess; ``None`` turns it off); the unit price only for 'USD'. A
    number is the text's leading decimal number; a text that has none leaves
    the field NULL."""
    amount = _number_or(_pick(raw, "total_amount", "total", "amount"), 0, leading_decimal)
    price = _number_or(_pick(raw, "unit_price", "price"), 0, leading_decimal)
    qty = _number_or(_pick(raw, "quantity", "qty"), 1, leading_integer)
    date_text = _pick(raw, "sale_date", "date")
    sale_date = F.when(date_text.isNull(), F.lit(default_date)).otherwise(F.try_to_date(F.trim(date_text), "yyyy-MM-dd"))
    is_usd = F.coalesce(_has(raw, "currency") == "USD", F.lit(False))
    guessed = (~is_usd & (amount < F.lit(Decimal(str(usd_below))))) if usd_below is not None else F.lit(False)
    rate = F.lit(Decimal(str(rate)))
    invoice = F.coalesce(_pick(raw, "invoice_no"), F.concat_ws("-", F.col("upload_batch"), F.col("row_no").cast("string")))
    return raw.select(
        *UPLOAD_ORDER, invoice.alias("invoice_no"), _pick(raw, "sku").alias("sku"),
        _pick(raw, "product_name", "product").alias("product_name"),
        qty.try_cast("int").alias("quantity_sold"),
        money(F.when(is_usd, price * rate).otherwise(price), 12).alias("unit_price"),
        money(F.when(is_usd | guessed, amount * rate).otherwise(amount), 14).alias("total_amount"),
        sale_date.alias("sale_date"), F.coalesce(guessed, F.lit(False)).alias("currency_guessed"))


def resolve_products(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``product_id``: the least id whose SKU equals the row's SKU, else
    the least id whose name equals the row's product name, compared ignoring
    case, accents and trailing spaces; inactive products count. Written as
    two equi-joins to per-key minimums, not one OR join.

    ``products`` may have ``added_by``, the (uploaded_at, upload_batch) of the
    upload that added a product: only later uploads find it. Ids must then
    rise in upload order, so that a key's least id is its earliest product."""
    added = F.col("added_by") if "added_by" in products.columns else \
        F.lit(None).cast(rows.select(F.struct("uploaded_at", "upload_batch").alias("_s")).schema["_s"].dataType)
    upload = F.struct("uploaded_at", "upload_batch")
    out = rows
    for column, key in (("sku", "sku"), ("product_name", "name")):
        least = (products.groupBy(folded_rtrim(F.col(key)).alias(f"_{key}_k"))
                 .agg(F.min(F.struct(F.col("id"), added.alias("added_by"))).alias(f"_{key}_p")))
        out = out.withColumn(f"_{key}_k", folded_rtrim(F.col(column))).join(least, f"_{key}_k", "left")
    found = [F.when(F.col(f"_{k}_p.added_by").isNull() | (F.col(f"_{k}_p.added_by") < upload), F.col(f"_{k}_p.id"))
             for k in ("sku", "name")]
    return (out.withColumn("product_id", F.coalesce(*found).cast("bigint"))
            .drop("_sku_k", "_name_k", "_sku_p", "_name_p"))


def sales_upload_outcomes(uploads: DataFrame, sales: DataFrame, products: DataFrame,
                          default_date: dt.date = DEFAULT_UPLOAD_DATE, rate: float = USD_TO_INR,
                          usd_below: float | None = 500) -> DataFrame:
    """Every uploaded sales row with its ``status``: 'inserted', 'duplicate'
    (valid, but its invoice is stored already or came earlier in the run) or
    'skipped' (no product, a field that is not a number, or an invalid date)."""
    rows = resolve_products(normalize_sales_upload(uploads, default_date, rate, usd_below), products)
    valid = (F.col("product_id").isNotNull() & F.col("quantity_sold").isNotNull()
             & F.col("unit_price").isNotNull() & F.col("total_amount").isNotNull() & F.col("sale_date").isNotNull())
    rows = rows.withColumn("_valid", valid)
    # Look up only the uploaded invoices in the stored sales: the small side
    # (the upload's invoice numbers) is the build side, so the sales table is
    # scanned, not shuffled.
    uploaded = rows.filter("_valid").select("invoice_no").distinct()
    stored = sales.select("invoice_no").join(uploaded, "invoice_no", "left_semi").distinct()
    fresh = rows.filter("_valid").join(stored, "invoice_no", "left_anti")
    # The first valid row of each new invoice wins; a partial min per invoice.
    winners = (fresh.groupBy("invoice_no").agg(F.min(F.struct(*UPLOAD_ORDER)).alias("_w"))
               .select("invoice_no", F.col("_w.upload_batch").alias("upload_batch"), F.col("_w.row_no").alias("row_no"),
                       F.lit(True).alias("_won")))
    status = (F.when(~F.col("_valid"), "skipped").when(F.col("_won"), "inserted").otherwise("duplicate"))
    return (rows.join(winners, ["invoice_no", "upload_batch", "row_no"], "left")
            .withColumn("status", status).drop("_valid", "_won"))


def appended_sales(outcomes: DataFrame) -> DataFrame:
    """The sale rows an upload run appends."""
    return outcomes.filter(F.col("status") == "inserted").select(
        "invoice_no", "product_id", "quantity_sold", "unit_price", "total_amount", "sale_date",
        "upload_batch", "row_no", "currency_guessed")


def import_report(outcomes: DataFrame) -> DataFrame:
    """Per upload batch: rows read, appended, ignored as duplicates, skipped.
    A report that counts duplicates as inserted would show inserted + duplicates."""
    return outcomes.groupBy("upload_batch").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        F.count_if(F.col("status") == "inserted").cast("bigint").alias("inserted"),
        F.count_if(F.col("status") == "duplicate").cast("bigint").alias("duplicates"),
        F.count_if(F.col("status") == "skipped").cast("bigint").alias("skipped"))


def as_sale_records(appended: DataFrame, sales: DataFrame) -> DataFrame:
    """Appended upload rows shaped as stored sale lines (discount 0, retail,
    loaded at upload time)."""
    cols = {"discount_pct": F.lit(0), "customer_type": F.lit("retail"), "region": F.lit(None),
            "city": F.lit(None), "created_at": F.col("uploaded_at")}
    out = []
    for name, dtype in sales.dtypes:
        expr = F.col(name) if name in appended.columns else cols.get(name, F.lit(None))
        out.append(expr.cast(dtype).alias(name))
    return appended.select(*out)


def product_upload_outcomes(uploads: DataFrame, products: DataFrame, rate: float = USD_TO_INR) -> DataFrame:
    """Every uploaded catalog row with its new product fields and ``status``:
    'inserted', 'duplicate' (its SKU, ignoring case and trailing spaces, is in
    the catalog or was added earlier in the run) or 'skipped' (price, cost,
    stock or level is not a number). Added rows get ids after the greatest
    catalog id, in upload order."""
    price = _number_or(_pick(uploads, "unit_price", "price"), 0, leading_decimal)
    is_usd = F.coalesce(_has(uploads, "currency") == "USD", F.lit(False))
    price_inr = F.when(is_usd, price * F.lit(Decimal(str(rate)))).otherwise(price)
    cost_text = _pick(uploads, "cost_price", "cost")
    cost = F.when(cost_text.isNull(), price_inr * F.lit(Decimal("0.6"))).otherwise(leading_decimal(cost_text))
    rows = uploads.select(
        *UPLOAD_ORDER,
        F.coalesce(_pick(uploads, "sku"), F.concat_ws("-", F.col("upload_batch"), F.col("row_no").cast("string"))).alias("sku"),
        F.coalesce(_pick(uploads, "name", "product", "product_name"), F.lit("Unknown")).alias("name"),
        money(price_inr, 12).alias("unit_price"), money(cost, 12).alias("cost_price"),
        _number_or(_pick(uploads, "quantity", "stock"), 0, leading_integer).try_cast("int").alias("quantity_in_stock"),
        _number_or(_pick(uploads, "reorder_level"), 10, leading_integer).try_cast("int").alias("reorder_level"))
    valid = (F.col("unit_price").isNotNull() & F.col("cost_price").isNotNull()
             & F.col("quantity_in_stock").isNotNull() & F.col("reorder_level").isNotNull())
    rows = rows.withColumn("_valid", valid).withColumn("_key", sku_key(F.col("sku")))
    taken = products.select(sku_key(F.col("sku")).alias("_key")).distinct()
    fresh = rows.filter("_valid").join(taken, "_key", "left_anti")
    winners = (fresh.groupBy("_key").agg(F.min(F.struct(*UPLOAD_ORDER)).alias("_w"))
               .select(F.col("_w.upload_batch").alias("upload_batch"), F.col("_w.row_no").alias("row_no"),
                       F.lit(True).alias("_won")))
    rows = rows.join(winners, ["upload_batch", "row_no"], "left")
    status = F.when(~F.col("_valid"), "skipped").when(F.col("_won"), "inserted").otherwise("duplicate")
    rows = rows.withColumn("status", status).drop("_valid", "_won", "_key")
    added = _numbered(rows.filter(F.col("status") == "inserted").select(*UPLOAD_ORDER), "_n")
    top = products.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max_id"))
    added = attach_scalars(added, top).select(
        "upload_batch", "row_no", (F.col("_max_id") + F.col("_n")).cast("bigint").alias("id"))
    return rows.join(added, ["upload_batch", "row_no"], "left").select(
        "id", "sku", "name", "unit_price", "cost_price", "quantity_in_stock", "reorder_level",
        F.lit(50).alias("reorder_quantity"), F.lit(True).alias("is_active"), "upload_batch", "row_no",
        "uploaded_at", "status")


def as_catalog_products(added: DataFrame, products: DataFrame) -> DataFrame:
    """Products added by uploads shaped as stored products (sold by the unit, created at upload time)."""
    defaults = {"unit_of_measure": F.lit("units"), "created_at": F.col("uploaded_at")}
    return added.select(*[(F.col(name) if name in added.columns else defaults.get(name, F.lit(None)))
                          .cast(dtype).alias(name) for name, dtype in products.dtypes])


def bulk_load_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sale lines as the stored sales table keeps them: text trimmed; NULL,
    empty and numeric 0 replaced by defaults (quantity 1, discount 0, type
    'retail', region 'India', city 'Mumbai'); customer type lower-cased and
    blanked when not a known type; lines of unknown products dropped; and,
    per invoice, only the line loaded first (earliest created_at)."""
    trimmed = {c: F.trim(F.col(c)) for c in ("invoice_no", "customer_type", "region", "city")}
    text_default = lambda c, d: F.coalesce(F.when(trimmed[c] != "", trimmed[c]), F.lit(d))
    ctype = F.lower(text_default("customer_type", "retail"))
    rows = lines.select(
        trimmed["invoice_no"].alias("invoice_no"), "product_id",
        F.coalesce(F.when(F.col("quantity_sold") != 0, F.col("quantity_sold")), F.lit(1)).cast("int").alias("quantity_sold"),
        "unit_price", "total_amount",
        F.coalesce(F.when(F.col("discount_pct") != 0, F.col("discount_pct")), F.lit(0)).cast("decimal(5,2)").alias("discount_pct"),
        F.when(ctype.isin(*CUSTOMER_TYPES), ctype).otherwise(F.lit("")).alias("customer_type"),
        text_default("region", "India").alias("region"), text_default("city", "Mumbai").alias("city"),
        "sale_date", "created_at")
    known = rows.join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    data = ["product_id", "quantity_sold", "unit_price", "total_amount", "discount_pct", "customer_type",
            "region", "city", "sale_date"]
    # Earliest line per invoice; partial aggregation keeps a hot invoice off one task.
    first = known.groupBy("invoice_no").agg(F.min(F.struct("created_at", *data)).alias("_r"))
    return first.select("invoice_no", *[F.col(f"_r.{c}").alias(c) for c in data])


def apply_classifications(products: DataFrame, abc: DataFrame, velocity: DataFrame) -> DataFrame:
    """Products with both classes written back: a product in ``abc`` gets its
    ABC class and its velocity class (NULL if it has none); others keep
    their stored classes. Returns the whole product table."""
    a = abc.select(F.col("product_id").alias("id"), F.col("abc_class").alias("_abc"), F.lit(True).alias("_in_abc"))
    v = velocity.select(F.col("product_id").alias("id"), F.col("stock_classification").alias("_vel"))
    rows = products.join(a, "id", "left").join(v, "id", "left")
    out = []
    for name in products.columns:
        if name == "abc_class":
            out.append(F.when(F.col("_in_abc"), F.col("_abc")).otherwise(F.col(name)).alias(name))
        elif name == "stock_classification":
            out.append(F.when(F.col("_in_abc"), F.col("_vel")).otherwise(F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return rows.select(*out)


def classification_writeback(products: DataFrame, sales: DataFrame) -> DataFrame:
    """The product table with classes from a fresh ABC and velocity analysis."""
    return apply_classifications(products, abc_analysis(sales, products), stock_velocity_classes(sales))
