"""CSV exports of the catalog and the sales history.

Each export writes one CSV file with a header row, every value and header
quoted, quotes inside values doubled, NULL as an empty quoted value and ISO
dates, then returns the rows read back from the file with the fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.functions.text import folded
from shelfwise.session import new_work_dir
from shelfwise.sources.files import CSV_OPTIONS, write_csv
from shelfwise.sources.tables import read_table

PRODUCTS_EXPORT = ("sku string, name string, category string, supplier string, unit_price decimal(12,2), "
                   "cost_price decimal(12,2), quantity_in_stock int, reorder_level int, abc_class string, "
                   "stock_classification string, inventory_value_inr decimal(23,2)")
SALES_EXPORT = ("invoice_no string, sku string, product string, quantity_sold int, unit_price decimal(12,2), "
                "total_amount decimal(14,2), discount_pct decimal(5,2), customer_type string, region string, "
                "city string, sale_date date")


def export_products(products: DataFrame, categories: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Active products with category and supplier names, classes and stock
    value, ordered by name (ignoring case and accents), then id."""
    cats = categories.select(F.col("id").alias("_cat_id"), F.col("name").alias("category"))
    sups = suppliers.select(F.col("id").alias("_sup_id"), F.col("name").alias("supplier"))
    active = products.filter(F.col("is_active"))
    rows = (active.join(cats, active["category_id"] == cats["_cat_id"], "left")
            .join(sups, active["supplier_id"] == sups["_sup_id"], "left"))
    return rows.orderBy(folded(F.col("name")), F.col("id")).select(
        "sku", "name", "category", "supplier", "unit_price", "cost_price", "quantity_in_stock", "reorder_level",
        "abc_class", "stock_classification",
        (F.col("quantity_in_stock") * F.col("cost_price")).cast("decimal(23,2)").alias("inventory_value_inr"))


def export_sales(sales: DataFrame, products: DataFrame, start=None, end=None) -> DataFrame:
    """Sale lines of catalog products (inactive included) within the optional
    inclusive dates, newest first, then invoice and load time."""
    rows = sales
    if start is not None:
        rows = rows.filter(F.col("sale_date") >= F.lit(start))
    if end is not None:
        rows = rows.filter(F.col("sale_date") <= F.lit(end))
    names = products.select(F.col("id").alias("product_id"), "sku", F.col("name").alias("product"))
    return (rows.join(names, "product_id")
            .orderBy(F.col("sale_date").desc(), F.col("invoice_no"), F.col("created_at"))
            .select("invoice_no", "sku", "product", "quantity_sold", "unit_price", "total_amount", "discount_pct",
                    "customer_type", "region", "city", "sale_date"))


def read_export(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Rows of an exported CSV file in its order, read with the export's fixed schema.

    As every value is quoted, a record ends where a line break stands between
    two quotes. Cut there, a large file is read by many tasks, line breaks in
    values or not. Only a line break that has a quote or an end of its value on
    both sides looks the same; it leaves a piece with an odd number of quotes,
    and such a file is read by one task."""
    options = {**CSV_OPTIONS, "nullValue": "", "multiLine": "true"}
    pieces = spark.read.text(path, lineSep='"\n"')
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    # The first piece keeps the file's first quote, the last one its last quote and line break.
    outer = F.startswith("value", F.lit(_header(ddl))).cast("int") + F.endswith("value", F.lit('"\n')).cast("int")
    if pieces.where((quotes - outer) % 2 != 0).agg(F.count(F.lit(1))).first()[0]:
        return spark.read.schema(ddl).options(**options).csv(path)
    record = F.regexp_replace("value", '"\n\\z', "")
    return (pieces.select(record.alias("record")).where(F.col("record") != _header(ddl))
            .select(F.from_csv(F.concat(F.lit('"'), "record", F.lit('"')), ddl, {**options, "lineSep": "\n"}).alias("row"))
            .select("row.*"))


def _header(ddl: str) -> str:
    """An export's header row without its last quote; no other record begins with a single quote before a name."""
    return '"' + '","'.join(StructType.fromDDL(ddl).names)


def products_csv_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export active products to one CSV file and return the rows read back."""
    path = out or f"{new_work_dir(spark, 'export')}/products.csv"
    write_csv(export_products(read_table(spark, root, "catalog_products"),
                              read_table(spark, root, "product_categories"),
                              read_table(spark, root, "supply_partners")), path, quote_all=True)
    return read_export(spark, path, PRODUCTS_EXPORT)


def sales_csv_export(spark: SparkSession, root: str, out: str | None = None, start=None, end=None) -> DataFrame:
    """Export sales (newest first) to one CSV file and return the rows read back."""
    path = out or f"{new_work_dir(spark, 'export')}/sales.csv"
    write_csv(export_sales(read_table(spark, root, "sale_records"), read_table(spark, root, "catalog_products"),
                           start, end), path, quote_all=True)
    return read_export(spark, path, SALES_EXPORT)
