"""Exact top-k search by inner product as a Voronoi join.

Vectors are grouped by the nearest of some pivots. A group's radius bounds the
score that any of its vectors can reach with a query, so a query only travels
to groups that may hold one of its best matches; blocks of a group then answer
their queries on their own."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 512  # about so many vectors of a group meet its queries in one task
MOST_PIVOTS = 1024
QUERY_BLOCK = 20_000


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows, filled up with zeros."""
    sizes = np.diff(np.asarray(column.offsets))
    out = np.zeros((len(sizes), width))
    out[np.arange(width)[None, :] < sizes[:, None]] = np.asarray(column.flatten(), float)
    return out


def top_matches(vectors: DataFrame, queries: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` best matches of each query by inner product: ``query_id``, ``rank`` (from 1), ``key``, ``score``.

    ``queries`` picks the rows that ask; every vector but the query's own can
    answer. Equal scores rank by smaller key. Fewer vectors give fewer rows.
    Integer components give exact scores. Rows with a null key or vector, or a
    null or non-finite component, take no part. A key counts once, with the
    smallest of its vectors. Missing components at the end count as zero."""
    value = F.transform(F.col(vector), lambda x: x.cast("double"))
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = (vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & F.coalesce(sound, F.lit(False)))
            .withColumn("asks", F.coalesce(queries, F.lit(False)))
            .groupBy(F.col(key).cast("long").alias("id")).agg(F.min(value).alias("v"), F.max("asks").alias("asks")))
    count, asking, width = rows.agg(F.count("*"), F.count_if("asks"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    number = int(min(MOST_PIVOTS, max(1, count // (4 * BLOCK))))
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(number).select("v").toArrow()["v"].combine_chunks()
    pivots = _matrix(chosen, width) if len(chosen) else np.zeros((1, width))

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch.column("v"), width)
            apart = (v ** 2).sum(1)[:, None] - 2 * v @ pivots.T + (pivots ** 2).sum(1)[None, :]
            group = np.argmin(apart, axis=1)
            distance = np.sqrt(((v - pivots[group]) ** 2).sum(1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(group), pa.array(distance)],
                                             names=["id", "v", "asks", "cell", "distance"])

    placed = rows.mapInArrow(assign, "id long, v array<double>, asks boolean, cell long, distance double")
    # One row for each pivot: a bounded summary.
    cells = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).orderBy("cell").toPandas()
    held, radius, centre = cells["n"].to_numpy(), cells["radius"].to_numpy() * (1 + 1e-9), pivots[cells["cell"].to_numpy(int)]
    blocks = np.ceil(held / BLOCK).astype(int)
    asked_blocks = -(-asking // QUERY_BLOCK) or 1

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            q = _matrix(batch.column("v"), width)
            middle, reach = q @ centre.T, np.linalg.norm(q, axis=1)[:, None] * radius[None, :] + 1e-6
            # Some groups surely hold k vectors besides the query that score at least this.
            order = np.argsort(reach - middle, axis=1)
            enough = np.minimum((np.cumsum(held[order], axis=1) <= k).sum(1), len(held) - 1)
            surely = np.take_along_axis(middle - reach, order, 1)[np.arange(len(q)), enough]
            surely[held.sum() <= k] = -np.inf
            row, cell = np.nonzero(middle + reach >= surely[:, None])
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(row)), batch.column("v").take(pa.array(row)),
                                              pa.array(cells["cell"].to_numpy()[cell]), pa.array(blocks[cell])],
                                             names=["id", "v", "cell", "blocks"])

    part = F.pmod(F.xxhash64("id"), F.lit(asked_blocks))
    sent = (placed.where("asks").select("id", "v").mapInArrow(send, "id long, v array<double>, cell long, blocks long")
            .withColumn("part", part).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    size = F.element_at(F.create_map(*[F.lit(int(x)) for pair in zip(cells["cell"], blocks) for x in pair]), F.col("cell").cast("int")) \
        if len(cells) else F.lit(1)
    answering = (placed.select("id", "v", "cell", F.pmod(F.xxhash64("id", F.lit(1)), size).cast("long").alias("block"))
                 .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(asked_blocks - 1)).cast("array<long>"))))

    def answer(data: pa.Table, asked: pa.Table) -> pa.Table:
        ids, query_ids = np.asarray(data["id"]), np.asarray(asked["id"])
        empty = not len(ids) or not len(query_ids)
        order = np.argsort(ids)
        v = np.zeros((0, width)) if empty else _matrix(data["v"].combine_chunks(), width)[order]
        ids, found = ids[order], []
        for first in range(0, 0 if empty else len(query_ids), 1024):
            names = query_ids[first:first + 1024]
            scores = _matrix(asked["v"].slice(first, 1024).combine_chunks(), width) @ v.T
            scores[names[:, None] == ids[None, :]] = -np.inf
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            found.append((np.repeat(names, best.shape[1]), ids[best].ravel(), np.take_along_axis(scores, best, 1).ravel()))
        query, other, score = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        real = np.isfinite(score)
        return pa.table({"query_id": query[real], "id": other[real], "score": score[real]})

    grouped = ["cell", "block", "part"]
    local = (answering.groupBy(*grouped).cogroup(sent.groupBy(*grouped))
             .applyInArrow(answer, "query_id long, id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (local.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
