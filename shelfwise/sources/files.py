"""CSV sources and sinks.

Clean CSV files are read as text, columns are picked **by name** and cast to
the fixed schema; nothing is inferred. Spark applies a CSV schema by
position, so a header-name mapping is what lets files with extra or
reordered columns load correctly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.schemas import CLEAN_PRODUCTS_CSV, CLEAN_SALES_CSV
from shelfwise.sources.uploads import csv_records, value_under
from shelfwise.sources.versions import _fs, write_once

# CSV dialect of the files this library writes and reads: values quoted with
# '"', a quote inside a value doubled, ISO dates.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "dateFormat": "yyyy-MM-dd",
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
               # Spark's writer trims values by default; spaces are data here.
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# Defaults of stored product and sales columns that a file may leave out.
PRODUCT_DEFAULTS = {"quantity_in_stock": 0, "reorder_level": 10, "reorder_quantity": 50,
                    "unit_of_measure": "units", "is_active": True}
SALES_DEFAULTS = {"discount_pct": 0, "customer_type": "retail"}


def read_raw_csv(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """Text lines of CSV files with unknown headers, each file read by its own
    one: every header of any file is a text column, NULL where a file lacks it.
    ``source_file`` and ``line_no`` (the record's place in its file; the header
    is 1) locate a line.

    Headers differ in few spellings, so their distinct names are gathered first."""
    files = (spark.read.text(path, wholetext=True, pathGlobFilter=glob)
             .select(F.col("_metadata.file_path").alias("file_id"), F.lit("raw").alias("kind"),
                     F.lit(None).cast("timestamp_ntz").alias("uploaded_at"), F.col("value").alias("content")))
    records = csv_records(files)
    headers = records.select("file_id", F.posexplode("header")).groupBy("col").agg(F.min("pos").alias("pos")).orderBy("pos", "col").collect()
    return records.select(*[value_under(r["col"]).alias(r["col"]) for r in headers if r["col"]],
                          F.col("file_id").alias("source_file"), (F.col("row_no") + 1).alias("line_no"))


def read_typed_csv(spark: SparkSession, path: str, ddl: str, defaults: dict | None = None) -> DataFrame:
    """Read a CSV file with a header, picking columns by name and casting to
    ``ddl``; absent columns take ``defaults`` or NULL, extra columns are ignored."""
    # A value may hold line breaks, so a task reads a whole file; large tables come as many files.
    raw = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").option("multiLine", "true").csv(path)
    schema = StructType.fromDDL(ddl)
    cols = []
    for field in schema.fields:
        if field.name in raw.columns:
            cols.append(F.col(f"`{field.name}`").cast(field.dataType).alias(field.name))
        elif defaults and field.name in defaults:
            cols.append(F.lit(defaults[field.name]).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed clean sales file; ``region`` may be absent."""
    return read_typed_csv(spark, path, CLEAN_SALES_CSV, SALES_DEFAULTS)


def read_products_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed clean catalog file; extra columns are ignored."""
    return read_typed_csv(spark, path, CLEAN_PRODUCTS_CSV, PRODUCT_DEFAULTS)


def write_csv(df: DataFrame, path: str, quote_all: bool = False, single_file: bool = True) -> str:
    """Write ``df`` as CSV with a header row; a finished dataset at ``path`` is left as it is.

    Partitions are written in parallel, in their order. With ``single_file``
    their files are then joined byte by byte into one, with a single header;
    no row passes through a single task. NULL is written as an empty (quoted) value."""
    options = {**CSV_OPTIONS, "quoteAll": "true" if quote_all else "false", "nullValue": "", "emptyValue": ""}

    def write(folder: str) -> None:
        if not single_file:
            df.write.options(**options).csv(folder)
            return
        names = df.sparkSession.createDataFrame([], df.schema)
        names.coalesce(1).write.options(**options).csv(f"{folder}/_header")
        df.write.options(**options | {"header": "false"}).csv(f"{folder}/_parts")
        join_files(df.sparkSession, [f"{folder}/_header", f"{folder}/_parts"], f"{folder}/part-00000.csv")

    return write_once(df.sparkSession, path, write)


def join_files(spark: SparkSession, folders: list[str], path: str) -> None:
    """Join the part files of some folders, in order, into the file ``path``, in pieces of a few kilobytes."""
    fs, target = _fs(spark, path)
    out = fs.create(target, False)
    for folder in folders:
        for file in sorted((f.getPath() for f in fs.listStatus(_fs(spark, folder)[1])), key=lambda p: p.getName()):
            if file.getName().startswith("part-"):
                source = fs.open(file)
                spark.sparkContext._jvm.org.apache.hadoop.io.IOUtils.copyBytes(source, out, 1 << 16, False)
                source.close()
    out.close()


def write_clean_tables(sales: DataFrame, products: DataFrame, root: str) -> tuple[str, str]:
    """Save cleaned sales and products as folders of CSV part files with headers, written in parallel."""
    return (write_csv(sales, f"{root.rstrip('/')}/sales_history.csv", single_file=False),
            write_csv(products, f"{root.rstrip('/')}/products.csv", single_file=False))
