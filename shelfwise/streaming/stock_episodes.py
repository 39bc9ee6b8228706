"""Keep a table of low-stock episodes current as stock changes stream in.

An episode is an unbroken run of changes that leave a product low, in ``seq``
order, so a late change may open, lengthen, split or join episodes. Each
micro-batch therefore adds its changes to the stored ones and works out anew the
episodes of just the products it names; their rows replace the earlier ones when
the table is read. Every file set carries its batch's number and appears only
when complete: a batch repeated after a stop finds its files and adds nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.frames import attach_scalars
from shelfwise.schemas import STOCK_UPDATES
from shelfwise.sources.versions import exists, saved

EPISODES = ("product_id bigint, opened_seq bigint, opened_at timestamp_ntz, resolved_at timestamp_ntz, "
            "lowest_stock int, severity string")
STRETCH_ROWS = 100_000


def episodes(changes: DataFrame, stretch_rows: int = STRETCH_ROWS) -> DataFrame:
    """All episodes in ``changes`` (id, seq, updated_at, stock, low), in any order and with repeats.

    Each product's changes are looked at in stretches of ``seq`` that hold about
    ``stretch_rows`` rows of the table, so one busy product is shared by many
    tasks. Per stretch one row tells how it begins and ends, which is all that
    the next ones need to know."""
    span = changes.agg(F.min("seq").alias("_from"), F.greatest(F.lit(1), F.ceil(
        (F.max("seq") - F.min("seq") + 1) * F.lit(float(stretch_rows)) / F.count("*"))).alias("_width"))
    rows = attach_scalars(changes.dropDuplicates(["id", "seq"]), span).withColumn(
        "stretch", F.floor((F.col("seq") - F.col("_from")) / F.col("_width"))).drop("_from", "_width")
    inside = Window.partitionBy("id", "stretch").orderBy("seq")
    rows = rows.withColumn("was_low", F.lag("low").over(inside))
    opens = F.when(F.col("low") & ~F.col("was_low"), F.col("seq"))

    ends = rows.groupBy("id", "stretch").agg(
        F.min_by("low", "seq").alias("first_low"), F.min("seq").alias("first_seq"), F.max_by("low", "seq").alias("last_low"),
        F.max(opens).alias("last_opened"))
    along = Window.partitionBy("id").orderBy("stretch")
    ends = ends.withColumn("low_before", F.coalesce(F.lag("last_low").over(along), F.lit(False)))
    ends = ends.withColumn("last_opened", F.coalesce("last_opened", F.when(F.col("first_low") & ~F.col("low_before"), F.col("first_seq"))))
    ends = ends.select("id", "stretch", "low_before", F.max("last_opened").over(
        along.rowsBetween(Window.unboundedPreceding, -1)).alias("opened_before"))

    rows = rows.join(ends, ["id", "stretch"]).withColumn("was_low", F.coalesce("was_low", "low_before"))
    opened = F.max(F.when(F.col("low") & ~F.col("was_low"), F.col("seq"))).over(inside)
    rows = rows.withColumn("opened_seq", F.coalesce(opened, "opened_before")).where(F.col("low") | F.col("was_low"))
    low = F.col("low")
    lowest = F.min(F.when(low, F.col("stock")))
    return rows.groupBy(F.col("id").alias("product_id"), "opened_seq").agg(
        F.min_by("updated_at", "seq").alias("opened_at"), F.max(F.when(~low, F.col("updated_at"))).alias("resolved_at"),
        lowest.alias("lowest_stock"), F.when(F.count_if(low & (F.col("stock") == 0)) > 0, "critical").otherwise("warning").alias("severity"))


def start_episodes(spark: SparkSession, updates_path: str, products: DataFrame, state_root: str,
                   checkpoint: str, trigger: dict | None = None):
    """Start the streaming query over the Parquet change files at ``updates_path``; hourly unless ``trigger`` says otherwise.

    Changes of products that are not in ``products`` are ignored. ``state_root`` and
    ``checkpoint`` belong together: start a new one of both or of neither."""
    def process(batch: DataFrame, batch_id: int) -> None:
        session, name = batch.sparkSession, f"batch-{batch_id:09d}"
        low = F.col("is_active") & (F.col("quantity_in_stock") <= F.col("reorder_level"))
        new = saved(batch.join(products.select("id"), "id", "left_semi").dropDuplicates(["id", "seq"]).select(
            "id", "seq", "updated_at", F.col("quantity_in_stock").alias("stock"), F.coalesce(low, F.lit(False)).alias("low")),
            f"{state_root}/changes/{name}")
        named, number = new.select("id").distinct(), F.lit(batch_id).cast("bigint").alias("batch")
        known = session.read.schema(new.schema).parquet(f"{state_root}/changes/batch-*")
        saved(episodes(known.join(named, "id", "left_semi")).select("*", number), f"{state_root}/episodes/{name}")
        # From here on readers take these products' episodes from this batch.
        saved(named.select("id", number), f"{state_root}/products/{name}")

    stream = spark.readStream.schema(STOCK_UPDATES).parquet(updates_path)
    return (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 hour"})).start())


def saved_episodes(spark: SparkSession, state_root: str) -> DataFrame:
    """The episodes table: for each product the rows of the last complete batch that named it."""
    if not exists(spark, f"{state_root}/products"):
        return spark.createDataFrame([], EPISODES)
    newest = (spark.read.schema("id bigint, batch bigint").parquet(f"{state_root}/products/batch-*")
              .groupBy(F.col("id").alias("product_id")).agg(F.max("batch").alias("batch")))
    found = spark.read.schema(f"{EPISODES}, batch bigint").parquet(f"{state_root}/episodes/batch-*")
    return found.join(newest, ["product_id", "batch"], "left_semi").drop("batch")
