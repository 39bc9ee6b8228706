"""Proportional stratified interleaving: training shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.frames import without

# Parts into which a stratum, and the interleaved order, are cut so that no window holds a whole one.
CHUNKS = 4096


def interleave(docs: DataFrame, shards: int, stratum: str = "source", key: str = "doc_id", seed: int = 17) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in the shard, from 0) to every row.

    Rows are shuffled within each stratum by a seeded hash of ``key``; the row
    of rank r among n gets the fraction (r - 1/2) / n. Sorted by that fraction
    the strata interleave in proportion, so equal cuts of the order all match
    the mixture, and shard sizes differ by one row at most.

    A null stratum is one of its own. Rows with equal keys are ordered by their
    other columns; fully equal rows take neighbouring places. An empty table
    gives an empty result. Columns named ``shard`` or ``slot`` are replaced."""
    docs = without(docs, ["shard", "slot"])
    columns = docs.columns
    others = [F.xxhash64(*[F.col(c) for c in columns if c != key])] if len(columns) > 1 else []
    mixed = docs.select(F.struct("*").alias("row"), F.col(stratum).cast("string").alias("stratum"),
                        F.xxhash64(F.lit(seed), F.col(key)).alias("order"), *(x.alias("tie") for x in others))
    mixed = (mixed.withColumn("stratum", F.coalesce(F.concat(F.lit("="), "stratum"), F.lit("null")))
             .withColumn("chunk", F.pmod("order", F.lit(CHUNKS))))

    # Rank within the stratum: place within its chunk, plus the rows of its earlier chunks.
    sizes = mixed.groupBy("stratum", "chunk").count()
    whole = Window.partitionBy("stratum")
    sizes = sizes.select("stratum", "chunk", F.sum("count").over(whole).alias("n"),
                         (F.sum("count").over(whole.orderBy("chunk")) - F.col("count")).alias("before"))
    local = Window.partitionBy("stratum", "chunk").orderBy("order", *(["tie"] if others else []))
    ranked = mixed.withColumn("rank", F.row_number().over(local)).join(sizes, ["stratum", "chunk"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("before"))
    # (2 rank - 1) / 2n as a part of the order; integers keep it the same on every machine.
    part = F.expr(f"((2 * rank - 1) * {CHUNKS}) div (2 * n)")
    ranked = ranked.withColumn("part", part).withColumn("fraction", (2 * F.col("rank") - 1) / (2 * F.col("n")))

    # Rows in each part follow from the strata's sizes alone; strata of one size count together.
    strata = sizes.select("stratum", "n").distinct().groupBy("n").agg(F.count("*").alias("strata"))
    edge = f"(2 * n * k + {CHUNKS} - 1) div (2 * {CHUNKS})"
    parts = (strata.select("n", "strata", F.explode(F.sequence(F.lit(0), F.lit(CHUNKS - 1))).alias("k"))
             .groupBy(F.col("k").cast("long").alias("part")).agg(F.sum(F.expr(f"strata * ({edge})")).alias("earlier")))
    total = strata.agg(F.sum(F.col("n") * F.col("strata")).alias("total"))
    parts = F.broadcast(parts.crossJoin(F.broadcast(total)))  # CHUNKS rows and one

    inside = Window.partitionBy("part").orderBy("fraction", "stratum", "order", *(["tie"] if others else []))
    place = ranked.withColumn("place", F.row_number().over(inside) - 1).join(parts, "part")
    place = place.withColumn("place", F.col("place") + F.col("earlier"))
    shard = F.expr(f"(place * {shards}) div total")
    first = F.expr(f"(shard * total + {shards} - 1) div {shards}")
    return place.withColumn("shard", shard).select(
        "row.*", F.col("shard").cast("int").alias("shard"), (F.col("place") - first).alias("slot"))
