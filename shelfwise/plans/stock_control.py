"""Stock control jobs: the stored audit trail of movements and the comparison of stock levels with sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import ledger, maintenance
from shelfwise.session import new_work_dir
from shelfwise.sources.tables import read_table
from shelfwise.sources.versions import table_locations, write_version

LEDGER = "stock_ledger"
# Manual edits carry no time of their own.
ADJUSTED_AT = dt.datetime(2024, 12, 31)


def inventory_ledger(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Add the stock movements that the stored ledger lacks to it and return the whole ledger.

    Stored rows never change. ``out_root`` then has the grown ledger and serves as the next run's input."""
    products = read_table(spark, root, "catalog_products")
    edits = maintenance.stock_adjustment_log(products, read_table(spark, root, "product_patches"))
    moves = ledger.stock_movements(read_table(spark, root, "sale_records"), edits, products, ADJUSTED_AT)
    stored = table_locations(spark, root).get(LEDGER)
    if stored:
        moves = moves.join(spark.read.parquet(*stored).select(*ledger.MOVEMENT), ledger.MOVEMENT, "left_anti")
    out_root = write_version({}, out_root or new_work_dir(spark, "ledger"), root, {LEDGER: moves})
    return spark.read.schema(moves.schema).parquet(*table_locations(spark, out_root)[LEDGER])


def stock_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Goods received and goods missing, per product and day with stock changes."""
    return ledger.reconcile_stock(read_table(spark, root, "stock_updates"), read_table(spark, root, "sale_records"),
                                  read_table(spark, root, "catalog_products"))
