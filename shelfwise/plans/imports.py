"""Import jobs: uploaded sales and catalog files, catalog seeding, bulk sales
loading and class write-back.

The query functions return the rows an import produces; the ``run_*``
functions also write the new table versions into a fresh folder
``out_root`` (never the folder read from)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import ingest, seeding
from shelfwise.operators.classify import abc_analysis
from shelfwise.session import new_work_dir
from shelfwise.sources.tables import read_table
from shelfwise.sources.versions import begin_version, saved, write_version

SEED_COLUMNS = ["id", "sku", "name", "category_id", "supplier_id", "unit_price", "cost_price",
                "quantity_in_stock", "reorder_level", "reorder_quantity", "is_active"]


def _sales_outcomes(spark, root):
    return ingest.sales_upload_outcomes(read_table(spark, root, "sales_uploads"),
                                        read_table(spark, root, "sale_records"),
                                        read_table(spark, root, "catalog_products"))


def sales_upload_import(spark: SparkSession, root: str) -> DataFrame:
    """Sale rows appended by importing the uploaded sales files."""
    return ingest.appended_sales(_sales_outcomes(spark, root)).drop("currency_guessed")


def upload_import_report(spark: SparkSession, root: str) -> DataFrame:
    """Per uploaded sales file: rows read, appended, duplicates, skipped."""
    return ingest.import_report(_sales_outcomes(spark, root))


def run_sales_upload_import(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Add the new upload rows to the sales table; ``out_root`` then has the
    grown table. Returns the per-batch report."""
    sales = read_table(spark, root, "sale_records")
    outcomes = ingest.sales_upload_outcomes(read_table(spark, root, "sales_uploads"), sales,
                                            read_table(spark, root, "catalog_products"))
    begin_version(spark, out_root, root)
    outcomes = saved(outcomes, f"{out_root}/work/upload_outcomes.parquet")
    appended = ingest.as_sale_records(ingest.appended_sales(outcomes).join(
        outcomes.select("upload_batch", "row_no", "uploaded_at"), ["upload_batch", "row_no"]), sales)
    write_version({}, out_root, root, {"sale_records": appended})
    return ingest.import_report(outcomes)


def _product_outcomes(spark, root):
    return ingest.product_upload_outcomes(read_table(spark, root, "product_uploads"),
                                          read_table(spark, root, "catalog_products"))


def product_upload_import(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """New products added from the uploaded catalog files.

    ``out_root`` then has the grown product table, and ``import_report`` with
    the rows inserted, duplicate and skipped per file."""
    out_root = out_root or new_work_dir(spark, "product-import")
    begin_version(spark, out_root, root)
    outcomes = saved(_product_outcomes(spark, root), f"{out_root}/work/outcomes.parquet")
    added = outcomes.filter(F.col("status") == "inserted")
    write_version({"import_report": ingest.import_report(outcomes)}, out_root, root,
                  {"catalog_products": ingest.as_catalog_products(added, read_table(spark, root, "catalog_products"))})
    return added.drop("status", "uploaded_at")


def product_upload_report(spark: SparkSession, root: str) -> DataFrame:
    """Per uploaded catalog file: rows inserted, duplicate and skipped."""
    return _product_outcomes(spark, root).groupBy("upload_batch").agg(
        F.count_if(F.col("status") == "inserted").cast("bigint").alias("inserted"),
        F.count_if(F.col("status") == "duplicate").cast("bigint").alias("duplicates"),
        F.count_if(F.col("status") == "skipped").cast("bigint").alias("skipped"))


def catalog_seed_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The whole catalog after seeding from the uploaded catalog files."""
    table, _ = seeding.upsert_products(read_table(spark, root, "catalog_products"),
                                       read_table(spark, root, "product_uploads"))
    return table.select(*SEED_COLUMNS)


def bulk_load_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sale lines as loaded into the stored sales table."""
    return ingest.bulk_load_sales(read_table(spark, root, "sale_records"), read_table(spark, root, "catalog_products"))


def classification_writeback(spark: SparkSession, root: str) -> DataFrame:
    """Product classes after writing back a fresh analysis."""
    return ingest.classification_writeback(read_table(spark, root, "catalog_products"),
                                           read_table(spark, root, "sale_records")).select(
        "id", "abc_class", "stock_classification")


def run_classification_writeback(spark: SparkSession, root: str, out_root: str) -> None:
    """Write the product table with freshly computed classes to ``out_root``."""
    write_version({"catalog_products": ingest.classification_writeback(read_table(spark, root, "catalog_products"),
                                                                       read_table(spark, root, "sale_records"))}, out_root, root)


def store_seed(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The seeding run's tables and its per-step report: upsert the catalog,
    bulk-load sales against it, write classes computed from the loaded sales."""
    catalog, applied = seeding.upsert_products(read_table(spark, root, "catalog_products"),
                                               read_table(spark, root, "product_uploads"))
    # The seeded catalog feeds three later steps: keep one written copy.
    seeded = f"{new_work_dir(spark, 'seeded')}/catalog_products.parquet"
    catalog.write.parquet(seeded)
    catalog = spark.read.parquet(seeded)
    loaded = ingest.bulk_load_sales(read_table(spark, root, "sale_records"), catalog)
    abc = abc_analysis(loaded, catalog)
    classed = ingest.classification_writeback(catalog, loaded)
    counts = (applied.agg(F.count(F.lit(1)).alias("n")).select(F.lit("products_seeded").alias("step"), "n")
              .unionByName(loaded.agg(F.count(F.lit(1)).alias("n")).select(F.lit("sales_loaded").alias("step"), "n"))
              .unionByName(abc.join(catalog.select(F.col("id").alias("product_id")), "product_id", "left_semi")
                           .agg(F.count(F.lit(1)).alias("n")).select(F.lit("classes_written").alias("step"), "n")))
    report = counts.select("step", F.col("n").cast("bigint").alias("rows"))
    return {"catalog_products": classed, "sale_records": loaded, "report": report}


def store_seed_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows touched by each step of the seeding run."""
    return store_seed(spark, root)["report"]


def run_store_seed(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Write the seeded product table (with classes) and the loaded sales
    table to ``out_root``; return the per-step report."""
    parts = store_seed(spark, root)
    write_version({"catalog_products": parts["catalog_products"], "sale_records": parts["sale_records"]},
                  out_root, root)
    return parts["report"]
