"""Keep an hourly history of the number of active low-stock products as stock changes stream in.

Each micro-batch adds the newest change per product and hour to ``changes``
and writes the whole history anew as the next version. Only the highest
``seq`` counts, so late changes correct the hours they belong to, and changes
that a restarted batch adds again alter nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.frames import attach_scalars
from shelfwise.schemas import STOCK_UPDATES
from shelfwise.sources.versions import latest_table, next_version_root
from shelfwise.streaming.low_stock import low_stock_items

STATE = ["seq", "quantity_in_stock", "reorder_level", "is_active"]


def newest_per_hour(updates: DataFrame) -> DataFrame:
    """The change with the highest ``seq`` per product and clock hour."""
    into_hour = F.make_dt_interval(mins=F.minute("updated_at"), secs=F.extract(F.lit("SECOND"), "updated_at"))
    return (updates.groupBy("id", (F.col("updated_at") - into_hour).alias("hour"))
            .agg(F.max(F.struct(*STATE)).alias("_s")).select("id", "hour", "_s.*"))


def low_stock_history(products: DataFrame, changes: DataFrame) -> DataFrame:
    """(hour, low_stock_items) for every hour with a change, from the catalog and the hours' changes."""
    low = lambda at: (F.col(f"{at}is_active") & (F.col(f"{at}quantity_in_stock") <= F.col(f"{at}reorder_level"))).cast("int")
    hourly = changes.groupBy("id", "hour").agg(F.max(F.struct(*STATE)).alias("_s"))
    by_hour = Window.partitionBy("id").orderBy("hour")
    start = products.select("id", low("").alias("_start"))
    state = hourly.withColumn("_s", F.max("_s").over(by_hour)).join(start, "id", "left")
    # A product adds to an hour only by how its own low-stock state changed; unknown products add nothing.
    step = F.when(F.col("_start").isNull(), 0).otherwise(
        low("_s.") - F.coalesce(F.lag(low("_s.")).over(by_hour), F.col("_start")))
    per_hour = state.withColumn("_step", step).groupBy("hour").agg(F.sum("_step").alias("_step"))
    # One row per hour from here on: a running sum over a few thousand rows a year.
    running = F.sum("_step").over(Window.orderBy("hour"))
    return attach_scalars(per_hour.withColumn("_change", running), low_stock_items(products)).select(
        "hour", (F.col("low_stock_items") + F.col("_change")).cast("bigint").alias("low_stock_items"))


def start_stock_history(spark: SparkSession, updates_path: str, products: DataFrame, state_root: str,
                        checkpoint: str, trigger: dict | None = None):
    """Start the streaming query over the Parquet change files at ``updates_path``; hourly unless ``trigger`` says otherwise."""
    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        newest_per_hour(batch).write.mode("append").parquet(f"{state_root}/changes")
        history = low_stock_history(products, session.read.parquet(f"{state_root}/changes"))
        history.write.parquet(f"{next_version_root(session, f'{state_root}/history')}/low_stock_history.parquet")

    stream = spark.readStream.schema(STOCK_UPDATES).parquet(updates_path)
    return (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 hour"})).start())


def saved_history(spark: SparkSession, state_root: str) -> DataFrame:
    """The newest complete history; empty before the first trigger."""
    saved = latest_table(spark, f"{state_root}/history", "low_stock_history")
    return saved if saved is not None else spark.createDataFrame([], "hour timestamp_ntz, low_stock_items bigint")
