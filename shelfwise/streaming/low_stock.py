"""Keep the count of active low-stock products current as stock changes
stream in.

The state is a product snapshot (id, seq of the change that set it, stock,
reorder level, active flag), stored as one Parquet dataset per micro-batch
under ``state_root``. Each micro-batch keeps the highest-``seq`` change per
product, applies it where it is newer than the snapshot's, writes the next
snapshot version and the low-stock count. Arrival order never matters and a
replayed change is ignored (its ``seq`` is not newer). A batch that is
replayed after a failure writes its version again into a fresh attempt
folder with identical rows; readers take the newest complete attempt. With
the checkpoint, a restarted query resumes from the first unfinished batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.schemas import STOCK_UPDATES
from shelfwise.sources.versions import _fs

SNAPSHOT_COLUMNS = ["id", "seq", "quantity_in_stock", "reorder_level", "is_active"]


def initial_snapshot(products: DataFrame) -> DataFrame:
    """The catalog as the starting snapshot (no change applied yet)."""
    return products.select("id", F.lit(None).cast("bigint").alias("seq"), "quantity_in_stock",
                           "reorder_level", "is_active")


def apply_updates(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the newest change per product where it is newer than the
    snapshot's; changes for products not in the snapshot are ignored."""
    newest = updates.groupBy("id").agg(F.max_by(F.struct("seq", "quantity_in_stock", "reorder_level", "is_active"),
                                                F.col("seq")).alias("_u"))
    merged = snapshot.join(newest, "id", "left")
    newer = F.col("_u.seq").isNotNull() & (F.col("seq").isNull() | (F.col("_u.seq") > F.col("seq")))
    return merged.select("id", *[F.when(newer, F.col(f"_u.{c}")).otherwise(F.col(c)).alias(c)
                                 for c in SNAPSHOT_COLUMNS[1:]])


def low_stock_items(snapshot: DataFrame) -> DataFrame:
    """One row: active products with stock at or below reorder level."""
    return snapshot.agg(F.count_if(F.col("is_active") & (F.col("quantity_in_stock") <= F.col("reorder_level")))
                        .cast("bigint").alias("low_stock_items"))


def _complete_attempts(spark: SparkSession, state_root: str) -> dict[int, str]:
    """batch id -> folder of a complete snapshot attempt."""
    fs, p = _fs(spark, state_root)
    out: dict[int, str] = {}
    if not fs.exists(p):
        return out
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not name.startswith("batch="):
            continue
        batch = int(name.split("=")[1].split("-")[0])
        success = fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
            status.getPath(), "snapshot.parquet/_SUCCESS"))
        counts = fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "count.parquet/_SUCCESS"))
        if success and counts:
            out[batch] = status.getPath().toString()
    return out


def latest_snapshot(spark: SparkSession, state_root: str, products: DataFrame, before: int | None = None) -> DataFrame:
    """The newest complete snapshot (optionally of a batch before ``before``),
    else the initial snapshot from ``products``."""
    attempts = {b: f for b, f in _complete_attempts(spark, state_root).items() if before is None or b < before}
    if not attempts:
        return initial_snapshot(products)
    return spark.read.parquet(f"{attempts[max(attempts)]}/snapshot.parquet")


def _batch_writer(products: DataFrame, state_root: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = latest_snapshot(spark, state_root, products, before=batch_id)
        snapshot = apply_updates(previous, batch.select("id", "seq", "quantity_in_stock", "reorder_level", "is_active"))
        folder = f"{state_root.rstrip('/')}/batch={batch_id:09d}-{uuid.uuid4().hex[:8]}"
        snapshot.write.mode("errorifexists").parquet(f"{folder}/snapshot.parquet")
        written = spark.read.parquet(f"{folder}/snapshot.parquet")
        low_stock_items(written).withColumn("batch_id", F.lit(batch_id).cast("bigint")) \
            .write.mode("errorifexists").parquet(f"{folder}/count.parquet")
    return process


def start_low_stock_monitor(spark: SparkSession, updates_path: str, products: DataFrame, state_root: str,
                            checkpoint: str, trigger: dict | None = None):
    """Start the streaming query over the Parquet change files at
    ``updates_path`` (a folder or glob). ``trigger`` defaults to hourly
    processing; tests pass ``{"availableNow": True}``."""
    stream = spark.readStream.schema(STOCK_UPDATES).parquet(updates_path)
    writer = (stream.writeStream.foreachBatch(_batch_writer(products, state_root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(**(trigger or {"processingTime": "1 hour"}))
    return writer.start()


def current_low_stock(spark: SparkSession, state_root: str, products: DataFrame) -> DataFrame:
    """The low-stock count of the newest complete snapshot."""
    return low_stock_items(latest_snapshot(spark, state_root, products))


def count_history(spark: SparkSession, state_root: str) -> DataFrame:
    """(batch_id, low_stock_items) emitted after each trigger."""
    attempts = _complete_attempts(spark, state_root)
    if not attempts:
        return spark.createDataFrame([], "low_stock_items bigint, batch_id bigint")
    return spark.read.parquet(*[f"{f}/count.parquet" for f in attempts.values()])
