"""Hard-negative mining with rotated one-bit codes.

Vectors are rotated and kept as the signs of their components, with how far
each vector points along its code. An anchor's inner product with a vector
then splits into a part that counting bits gives and a rest that the
Cauchy-Schwarz inequality bounds. Only vectors whose interval reaches into the
wanted range of scores are multiplied out, so no result depends on chance."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BLOCK = 8192  # vectors, and anchors, that meet in one task
PLANES = 8  # bits that an anchor's rotated components are rounded to


def rotation(width: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    return np.linalg.qr(np.random.default_rng(11).standard_normal((width, width)))[0]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of integers as rows, filled up with zeros."""
    lists = column.combine_chunks()
    sizes = np.diff(np.asarray(lists.offsets))
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width)[None, :] < sizes[:, None]] = np.asarray(lists.flatten())
    return out


class Codes:
    """Signs of rotated vectors, packed into 64-bit numbers, with the length of each vector along its code and across it."""

    def __init__(self, vectors: np.ndarray, turn: np.ndarray):
        turned = vectors @ turn
        width = turned.shape[1]
        bits = np.zeros((len(turned), -(-width // 64) * 64), np.uint8)
        bits[:, :width] = turned > 0
        self.words = np.packbits(bits, axis=1).view(np.uint64)
        self.along = np.abs(turned).sum(1) / np.sqrt(width)
        self.across = np.sqrt(np.maximum((turned ** 2).sum(1) - self.along ** 2, 0))
        self.ones = np.bitwise_count(self.words).sum(1)

    def interval(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds on the inner product of a rotated anchor with each vector."""
        width, low = len(anchor), anchor.min()
        step = (anchor.max() - low) / (2 ** PLANES - 1) or 1.0
        rounded = np.rint((anchor - low) / step).astype(np.int64)
        planes = np.zeros((PLANES, self.words.shape[1] * 64), np.uint8)
        planes[:, :width] = rounded >> np.arange(PLANES)[:, None] & 1
        counted = np.zeros(len(self.words))
        for k, plane in enumerate(np.packbits(planes, axis=1).view(np.uint64)):
            counted += np.bitwise_count(self.words & plane).sum(1) * float(1 << k)
        # The anchor along the code: components count as they are where a bit is set, else with the other sign.
        along = (2 * (low * self.ones + step * counted) - (low * width + step * rounded.sum())) / np.sqrt(width)
        length, off = np.linalg.norm(anchor), np.linalg.norm(anchor - low - step * rounded)
        rest = np.sqrt(np.maximum(length ** 2 - np.maximum(np.abs(along) - off, 0) ** 2, 0))
        reach = self.along * off + self.across * rest + 1e-9 * length * (self.along + self.across) + 1e-6
        return self.along * along - reach, self.along * along + reach


def _score(vectors: np.ndarray, wanted: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    return (vectors @ anchor)[wanted] if len(wanted) * 2 > len(vectors) else vectors[wanted] @ anchor


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, equal ones by smaller id."""
    if len(ids) > k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        near = np.arange(len(ids))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least: int = 80,
                        most: int = 100, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each anchor and each of its positives the vectors of other labels that score nearly as high.

    ``anchors`` picks the rows that ask. Scores are inner products of integer
    vectors. An anchor's positives are the ``positives`` best other vectors of
    its label; a negative's score lies between ``least`` and ``most`` percent of
    the positive's. Of those the ``negatives`` best are returned, ranked from 1;
    equal scores rank by smaller key. Result: ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Rows with a null key, label, vector or component take no part. A key counts
    once, with the smallest of its vectors. Missing components at the end count
    as zero. Anchors alone with their label have no positives and give no rows."""
    value = F.transform(vector, lambda x: x.cast("long"))
    rows = (vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.coalesce(F.forall(value, lambda x: x.isNotNull()), F.lit(False)))
            .groupBy(F.col(key).cast("long").alias("id"))
            .agg(F.min(F.struct(value.alias("v"), F.col(label).alias("label"))).alias("row"), F.max(F.coalesce(anchors, F.lit(False))).alias("asks"))
            .select("id", "row.v", "row.label", "asks"))
    count, asking, width = rows.agg(F.count("*"), F.count_if("asks"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    width, blocks, parts = max(1, width), max(1, -(-count // BLOCK)), max(1, -(-asking // BLOCK))
    own = F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")
    part = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(parts)).alias("part")
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>")).alias(name)
    # Both searches deal out the vectors alike, so Spark shuffles them once.
    answering = rows.select("id", "v", "label", own, every(parts, "part"))
    asked = rows.where("asks").select("id", "v", "label", part)

    def met(data: pa.Table, asking: pa.Table) -> Iterator[tuple]:
        """For each anchor: its id and row, its vector, the bounds on its scores, and whether labels are its own."""
        if not data.num_rows or not asking.num_rows:
            return
        turn = rotation(width)
        v, q = _matrix(data["v"], width), _matrix(asking["v"], width)
        codes, turned = Codes(v, turn), q @ turn
        ids, labels = np.asarray(data["id"]), data["label"].to_numpy()
        for i, (anchor, name) in enumerate(zip(np.asarray(asking["id"]), asking["label"].to_numpy())):
            yield i, anchor, ids, v, q[i], *codes.interval(turned[i]), labels == name

    def alike(data: pa.Table, asking: pa.Table) -> pa.Table:
        found = []
        for _, anchor, ids, v, q, low, high, same in met(data, asking):
            same &= ids != anchor
            sure = np.sort(low[same])[-positives:]
            wanted = np.flatnonzero(same & (high >= sure[0])) if len(sure) == positives else np.flatnonzero(same)
            scores = _score(v, wanted, q)
            best = _best(ids[wanted], scores, positives)
            found.append((np.full(len(best), anchor), ids[wanted[best]], scores[best]))
        return _table(found, ["anchor_id", "positive_id", "positive_score"])

    def unlike(data: pa.Table, asking: pa.Table) -> pa.Table:
        found = []
        for i, anchor, ids, v, q, low, high, same in met(data, asking):
            pairs = asking["positives"][i].as_py()
            top = [p["positive_score"] for p in pairs]
            floor, ceiling = min(least * s for s in top) / 100, max(most * s for s in top) / 100
            wanted = np.flatnonzero(~same & (high >= floor) & (low <= ceiling))
            scores = _score(v, wanted, q)
            for pair in pairs:
                fits = np.flatnonzero((100 * scores >= least * pair["positive_score"]) & (100 * scores <= most * pair["positive_score"]))
                best = fits[_best(ids[wanted[fits]], scores[fits], negatives)]
                found.append((np.full(len(best), anchor), np.full(len(best), pair["positive_id"]), ids[wanted[best]],
                              np.full(len(best), pair["positive_score"]), scores[best]))
        return _table(found, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    def search(asked: DataFrame, answer, columns: str) -> DataFrame:
        sent = asked.select(*[F.col(c).alias(c) for c in asked.columns], every(blocks, "block"))  # new names for a join with itself
        return answering.groupBy("block", "part").cogroup(sent.groupBy("block", "part")).applyInArrow(answer, StructType.fromDDL(columns))

    nearest = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    kept = (search(asked, alike, "anchor_id long, positive_id long, positive_score long")
            .withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= positives)
            .groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    hard = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (search(asked.join(kept, F.col("id") == F.col("anchor_id")).drop("anchor_id"), unlike,
                   "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
            .withColumn("rank", F.row_number().over(hard)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def _table(found: list[tuple], names: list[str]) -> pa.Table:
    columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * len(names)
    return pa.table({name: x.astype(np.int64) for name, x in zip(names, columns)})
