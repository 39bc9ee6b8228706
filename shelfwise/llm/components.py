"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.frames import written


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: columns ``node``, ``root``.

    ``edges`` has two long columns ``a`` and ``b``; nodes without an edge to
    another node don't appear. Each round links every node's neighbours to the
    smallest of them, first the larger ones and then the smaller, until the
    links form stars. Rounds are few (about the logarithm of the longest path)
    and each is written to the shared folder, so no lineage builds up."""
    links = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                    "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = (larger.join(lowest, "a").select("a", "b", "low")
                   .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
                           .alias("x")).select("x.*"))
        links = written(smaller.where("a <> b").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            stars = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return stars.union(stars.select("root", "root").distinct())
        before = state
