"""A Jaccard similarity join of whole texts on word n-grams.

MinHash bands find texts that may be alike and split the corpus into small
groups of them. Within a group, blocks of texts meet pairwise; a pair is given
up as soon as its MinHash values make the threshold improbable, and every
other pair is checked on its full n-gram sets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.llm.components import connected_components
from shelfwise.llm.frames import without, written
from shelfwise.llm.text import ALPHANUMERIC, Texts, mix, text_slices, words_of

# Texts of similarity 0.8 share none of these bands once in 10,000 pairs.
BANDS, ROWS = 40, 7
BLOCK = 64  # texts that meet another block in one task
STEP, COMPARED = 16, 128  # MinHash values looked at together, and at most


@cache
def _factors() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(3)
    size = BANDS * ROWS
    return rng.integers(0, 1 << 32, size, dtype=np.uint32) | np.uint32(1), rng.integers(0, 1 << 32, size, dtype=np.uint32)


def shingles(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of each row, one after the other, and the bounds of each row.

    A text of fewer words, but not none, has one n-gram: all of its words."""
    words = words_of(texts, ALPHANUMERIC)
    count = np.diff(words.bounds)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    grams = np.zeros(len(words.hashes), np.uint64)
    left = np.repeat(words.bounds[1:], count) - np.arange(len(grams))
    for j in range(size):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + np.where(left > j, padded[j:j + len(grams)], np.uint64(0))
    first = np.arange(len(grams)) == np.repeat(words.bounds[:-1], count)
    whole = (left >= size) | first
    grams, row = mix(grams[whole]), np.repeat(np.arange(len(count)), count)[whole]
    order = np.lexsort((grams, row))
    grams, row = grams[order], row[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])
    return grams[new], np.searchsorted(row[new], np.arange(len(count) + 1))


def minhashes(grams: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """``size`` MinHash values for each row that has n-grams."""
    factors, masks = _factors()
    narrow = (grams >> np.uint64(32)).astype(np.uint32)
    starts = bounds[:-1][np.diff(bounds) > 0]
    out = np.full((len(starts), size), 0xFFFFFFFF, np.uint32)
    block = 1 << 15
    for first in range(0, len(narrow), block):
        part = narrow[first:first + block]
        rows = slice(int(np.searchsorted(starts, first, side="right")) - 1, int(np.searchsorted(starts, first + len(part))))
        at = np.maximum(starts[rows] - first, 0)
        for k in range(size):
            out[rows, k] = np.minimum(out[rows, k], np.minimum.reduceat((part ^ masks[k]) * factors[k], at))
    return out


def set_number(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit number for each row's n-gram set; 0 for the empty set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams ^ np.uint64(0x5851F42D4C957F2D)))])
    sums = sums[bounds[1:]] - sums[bounds[:-1]]
    return np.where(np.diff(bounds) > 0, mix(sums + np.diff(bounds).astype(np.uint64)), 0).view(np.int64)


@cache
def least_matches(threshold: float, tolerance: float) -> dict[int, int]:
    """For each count of compared values, the fewest equal ones that keep a pair: with fewer, the posterior
    probability (even prior) that the similarity reaches ``threshold`` is below ``tolerance``."""
    s = (np.arange(4000) + 0.5) / 4000
    least = {}
    for n in range(STEP, COMPARED + 1, STEP):
        m = np.arange(n + 1)[:, None]
        log = m * np.log(s) + (n - m) * np.log1p(-s)
        weight = np.exp(log - log.max(1, keepdims=True))
        reach = weight[:, s >= threshold].sum(1) / weight.sum(1)
        least[n] = int(np.argmax(reach >= tolerance))
    return least


def _links(sets: list[np.ndarray], blocks: np.ndarray, i: int, j: int, threshold: float, tolerance: float) -> np.ndarray:
    """All pairs of texts from blocks i and j whose n-gram sets reach the threshold."""
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    grams = np.concatenate(sets)
    values = minhashes(grams, bounds, COMPARED)
    left, right = np.flatnonzero(blocks == i), np.flatnonzero(blocks == j)
    a, b = np.repeat(left, len(right)), np.tile(right, len(left))
    if i == j:
        a, b = a[a < b], b[a < b]
    equal = np.zeros(len(a), np.int64)
    for n, least in least_matches(threshold, tolerance).items():
        equal += (values[a, n - STEP:n] == values[b, n - STEP:n]).sum(1)
        a, b, equal = a[equal >= least], b[equal >= least], equal[equal >= least]
    _, numbers = np.unique(grams, return_inverse=True)
    marked, size = np.zeros(numbers.max() + 1, bool), np.diff(bounds)
    found = []
    for x in np.unique(a):
        own, others = numbers[bounds[x]:bounds[x + 1]], b[a == x]
        marked[own] = True
        common = np.array([marked[numbers[bounds[y]:bounds[y + 1]]].sum() for y in others])
        marked[own] = False
        alike = others[common >= threshold * (size[x] + size[others] - common) - 1e-9]
        found.append(np.stack([np.full(len(alike), x), alike]))
    return np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)


def _smallest_reached(n: int, pairs: np.ndarray) -> np.ndarray:
    """For each of n nodes the smallest one linked to it over any path."""
    low = np.arange(n)
    while True:
        new = low.copy()
        np.minimum.at(new, pairs[0], low[pairs[1]])
        np.minimum.at(new, pairs[1], new[pairs[0]])
        new = new[new]
        if (new == low).all():
            return low
        low = new


def _classes(docs: DataFrame, threshold: float, size: int, tolerance: float, text: str, key: str) -> DataFrame:
    """One row for each document: ``key``, ``version`` (a hash of its text), and what is known of its class."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches, "text"):
            grams, bounds = shingles(texts, size)
            values = minhashes(grams, bounds, BANDS * ROWS).reshape(-1, BANDS, ROWS)
            bands = np.zeros((len(bounds) - 1, BANDS), np.uint64)
            hashes = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2])
            for r in range(ROWS):
                hashes = mix(hashes * np.uint64(0x9E3779B97F4A7C15) + values[:, :, r])
            bands[np.diff(bounds) > 0] = hashes
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(bands) + 1) * BANDS, pa.int32()),
                                             pa.array(bands.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays([*texts.rows.select(["key", "version"]).columns, pa.array(set_number(grams, bounds)), lists],
                                             names=["key", "version", "text_id", "bands"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("version"))
    signed = written(rows.mapInArrow(sign, StructType([
        rows.schema["key"], rows.schema["version"], *StructType.fromDDL("text_id long, bands array<long>")])), "signatures")
    texts = signed.groupBy("text_id").agg(F.min("key").alias("key"), F.count("*").alias("copies"))

    # Texts that share a band link to the smallest of them; groups of such texts hold every pair worth checking.
    banded = signed.where("text_id <> 0").select("text_id", F.explode("bands").alias("band"))
    hubs = (banded.groupBy("band").agg(F.min("text_id").alias("hub"), F.max("text_id").alias("top"))
            .where("hub <> top").select("band", "hub"))
    maybe = connected_components(banded.join(hubs, "band").select(F.col("text_id").alias("a"), F.col("hub").alias("b")))
    checked = written(_check_groups(rows, texts, maybe, threshold, size, tolerance), "links")

    counted = checked.groupBy("text_id").agg(F.sum("n_texts").alias("n_texts"), F.sum("n_links").alias("n_links"))
    roots = connected_components(checked.select(F.col("text_id").alias("a"), F.col("root").alias("b")))
    known = (texts.join(counted, "text_id", "left")
             .join(roots.select(F.col("node").alias("text_id"), "root"), "text_id", "left")
             .withColumn("root", F.coalesce("root", "text_id")))
    classes = known.groupBy("root").agg(F.min("key").alias("class_id"))
    known = known.join(classes, "root").select(
        "text_id", "root", "class_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("n_texts", F.lit(0)).alias("n_texts"))
    return signed.select("key", "version", "text_id").join(known, "text_id")


def link_near_duplicates(docs: DataFrame, threshold: float = 0.8, size: int = 5, tolerance: float = 1e-4,
                         text: str = "text", key: str = "doc_id") -> DataFrame:
    """For each document its class of near duplicates and its number of links.

    Two texts are linked if the Jaccard similarity of their sets of ``size``-word
    n-grams is at least ``threshold``; a class is all that links connect. Result:
    ``key``, ``class_id`` (the smallest key in the class), ``n_links`` (other
    documents linked to this one, copies included), ``n_texts`` (other n-gram
    sets among them) and ``text_id``, a number that copies share.

    Every row stays. Texts without words (null, empty, only signs) are copies of
    each other. Repeated rows count as copies. n-gram sets are told apart by
    64-bit hashes. A pair at the threshold itself is missed with a probability
    of about ``tolerance`` twice, farther above it of practically none."""
    return _classes(docs, threshold, size, tolerance, text, key).select(
        F.col("key").alias(key), "class_id", "n_links", "n_texts", "text_id")


def _check_groups(rows: DataFrame, texts: DataFrame, groups: DataFrame, threshold: float, size: int,
                  tolerance: float) -> DataFrame:
    """Check all pairs inside each group. A large group is cut into blocks, and each two blocks meet in one task.
    Returns for each text and task: its links there and the smallest text they reach."""
    sizes = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = (groups.join(sizes, "root").join(texts, F.col("node") == F.col("text_id"))
               .select("text_id", F.col("key").alias("first_key"), "copies", F.col("root").alias("in_group"), "blocks"))

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            grams, bounds = shingles(part, size)
            right = set_number(grams, bounds) == np.asarray(part.rows.column("text_id"))
            sets = [grams[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            kept = pa.RecordBatch.from_arrays([*part.rows.select(["text_id", "copies", "in_group", "blocks"]).columns,
                                               pa.array(sets, pa.binary())], names=["text_id", "copies", "in_group", "blocks", "grams"])
            yield kept.filter(pa.array(right))  # other texts may have the same key

    sets = rows.join(members, F.col("key").eqNullSafe(F.col("first_key"))).mapInArrow(gather, "text_id long, copies long, in_group long, blocks int, grams binary")
    sets = sets.withColumn("block", F.pmod(F.xxhash64("text_id"), "blocks").cast("int"))
    met = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "text_id", "copies", "grams", "in_group", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))

    def check(table: pa.Table) -> pa.Table:
        ids, first = np.unique(np.asarray(table["text_id"]), return_index=True)
        table = table.take(pa.array(first))
        sets = [np.frombuffer(g.as_buffer(), np.uint64) for g in table["grams"]]
        pairs = _links(sets, np.asarray(table["block"]), table["i"][0].as_py(), table["j"][0].as_py(), threshold, tolerance)
        copies = np.asarray(table["copies"])
        ends, others = np.concatenate([pairs[0], pairs[1]]), np.concatenate([pairs[1], pairs[0]])
        n_texts = np.bincount(ends, minlength=len(ids))
        n_links = np.bincount(ends, copies[others], len(ids)).astype(np.int64)
        linked = n_texts > 0
        return pa.table({"text_id": ids[linked], "root": ids[_smallest_reached(len(ids), pairs)][linked],
                         "n_texts": n_texts[linked], "n_links": n_links[linked]})

    return met.groupBy("in_group", "i", "j").applyInArrow(check, "text_id long, root long, n_texts long, n_links long")


def keep_one_of_each(docs: DataFrame, threshold: float = 0.8, size: int = 5, tolerance: float = 1e-4,
                     text: str = "text", key: str = "doc_id") -> DataFrame:
    """One document of each class of :func:`link_near_duplicates`, the one with the smallest key, unchanged.

    Rows that share both key and text are one document, of which one row stays."""
    classes = _classes(docs, threshold, size, tolerance, text, key)
    kept = classes.groupBy("root").agg(F.min(F.struct("key", "version")).alias("kept")).select("kept.*")
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("own_key"), F.xxhash64(text).alias("own_version"))
    one = rows.join(kept, F.col("own_key").eqNullSafe(F.col("key")) & (F.col("own_version") == F.col("version")))
    return one.dropDuplicates(["own_key", "own_version"]).select("row.*")
