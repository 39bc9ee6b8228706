"""A text quality classifier: random-indexing word vectors, pooled per document, under a small network.

Each word has a fixed sparse random vector; its context vector is the sum of
its neighbours' random vectors over all documents. A document is the mean of
its words' context vectors, and a two-layer network learns from labelled ones."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from shelfwise.llm.frames import without
from shelfwise.llm.text import Texts, text_slices, words_of

WORDS = 1 << 13  # hashed word numbers
DIMENSIONS = 64
PART = 64  # word numbers whose vectors travel together
REACH = 2
EXTRA = 3  # features beside the pooled vector
HIDDEN = 32

# Case counts, and a run of signs is a word of its own.
_LETTERS = np.arange(256, dtype=np.uint8)
_KINDS = np.full(256, 2, np.uint8)
_KINDS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_KINDS[[0x20, *range(0x09, 0x0E), 0]] = 0


def _numbers(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    words = words_of(texts, _LETTERS, _KINDS)
    return (words.hashes >> np.uint64(51)).astype(np.int64), words.bounds


def _random_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Two places and two signs for each word number."""
    rng = np.random.default_rng(11)
    return rng.integers(0, DIMENSIONS, (2, WORDS)), rng.choice([-1.0, 1.0], (2, WORDS))


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Context vectors of all word numbers, summed over every document (a table of fixed size), at unit length."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = _random_vectors()
        table = np.zeros(WORDS * DIMENSIONS)
        for texts in text_slices(batches, text):
            numbers, bounds = _numbers(texts)
            row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            for step in range(1, REACH + 1):
                near = row[step:] == row[:-step]
                left, right = numbers[:-step][near], numbers[step:][near]
                for word, other in ((left, right), (right, left)):
                    for place, sign in zip(places, signs):
                        table += np.bincount(word * DIMENSIONS + place[other], sign[other], len(table))
        parts = table.reshape(-1, PART * DIMENSIONS)
        yield pa.record_batch({"part": np.arange(len(parts)), "sums": [p.astype(np.int32).tobytes() for p in parts]})

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, data in zip(batch.column("part").to_pylist(), batch.column("sums")):
                sums[part] = sums.get(part, 0.0) + np.frombuffer(data.as_buffer(), np.int32)
        yield pa.record_batch({"part": pa.array(list(sums), pa.int64()),
                               "sums": pa.array([s.astype(float).tobytes() for s in sums.values()], pa.binary())})

    schema = "part long, sums binary"
    tables = docs.select(text).mapInArrow(count, schema)
    table = np.zeros((WORDS // PART, PART * DIMENSIONS))
    for row in tables.repartition("part").mapInArrow(add, schema).collect():
        table[row.part] = np.frombuffer(row.sums)
    table = table.reshape(WORDS, DIMENSIONS)
    table = np.sign(table) * np.log1p(np.abs(table))
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pool(texts: Texts, vectors: np.ndarray) -> np.ndarray:
    """For each text the mean vector of its words, that vector's length, the log of its word count, and the share
    of words that repeat the one before."""
    numbers, bounds = _numbers(texts)
    sums = np.zeros((len(bounds) - 1, DIMENSIONS), np.float32)
    filled = np.flatnonzero(np.diff(bounds))
    block = 1 << 16
    for first in range(0, len(numbers), block):
        last = min(first + block, len(numbers))
        rows = filled[(bounds[filled] < last) & (bounds[filled + 1] > first)]
        sums[rows] += np.add.reduceat(vectors[numbers[first:last]], np.maximum(bounds[rows], first) - first)
    count = np.diff(bounds)[:, None]
    again = np.flatnonzero(numbers[1:] == numbers[:-1]) + 1
    again = again[~np.isin(again, bounds)]
    again = np.bincount(np.searchsorted(bounds, again, side="right") - 1, minlength=len(count))[:, None]
    mean = sums / np.maximum(count, 1)
    return np.hstack([mean, np.linalg.norm(mean, axis=1, keepdims=True), np.log1p(count) / 10,
                      again / np.maximum(count, 1)]).astype(np.float32)


@dataclass
class QualityModel:
    """Word vectors and network weights; :meth:`score` adds a probability to each document."""
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh((features - self.centre) / self.scale @ a + b) @ c + d

    def score(self, docs: DataFrame, text: str = "text", out: str = "score") -> DataFrame:
        """Add ``out``, the probability (0 to 1) of good quality. Null and empty texts are scored as texts without
        words. Every row stays; a column named ``out`` is replaced."""
        docs = without(docs, [out])
        columns, model = docs.columns, docs.sparkSession.sparkContext.broadcast(self)

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = model.value
            for texts in text_slices(batches, text):
                logits = own.logits(pool(texts, own.vectors)) / own.temperature
                scores = 1 / (1 + np.exp(-np.clip(logits, -60, 60)))
                yield pa.RecordBatch.from_arrays([*texts.rows.columns, pa.array(scores.astype(float))], names=[*columns, out])

        return docs.mapInArrow(run, StructType([*docs.schema, StructField(out, DoubleType())]))


def train_quality(docs: DataFrame, labelled: DataFrame, max_examples: int = 20_000, text: str = "text",
                  label: str = "quality", key: str = "doc_id") -> QualityModel:
    """Learn word vectors from all ``docs`` and quality from ``labelled`` (``key`` and a 0/1 ``label``).

    Of more than about ``max_examples`` labelled rows, those with the smallest key
    hashes are used, so the driver receives a bounded number of pooled vectors.
    Rows with null labels teach nothing; without any labels every score is 1/2."""
    vectors = word_vectors(docs, text)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)
    labelled = labelled.select(F.col(key).alias("key"), F.col(label).cast("double").alias("label")).where("label is not null")
    share = min(1.0, max_examples / max(labelled.count(), 1))
    chosen = labelled.where(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key").select("label", "text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches, "text"):
            yield pa.record_batch({"label": texts.rows.column("label"),
                                   "features": [x.tobytes() for x in pool(texts, shared.value)]})

    examples = rows.mapInArrow(run, "label double, features binary").collect()
    examples.sort(key=lambda r: (r.features, r.label))
    width = DIMENSIONS + EXTRA
    features = np.frombuffer(b"".join(r.features for r in examples), np.float32).reshape(-1, width).astype(float)
    return _fit(vectors, features, np.array([r.label for r in examples]))


def _fit(vectors: np.ndarray, x: np.ndarray, y: np.ndarray, epochs: int = 60, batch: int = 128) -> QualityModel:
    """Train on four fifths of the examples with Adam; the rest sets the temperature."""
    rng = np.random.default_rng(5)
    width = DIMENSIONS + EXTRA
    weights = [rng.normal(0, width ** -0.5, (width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
    if not len(x):
        return QualityModel(vectors, np.zeros(width), np.ones(width), weights)
    order = rng.permutation(len(x))
    held, used = order[:len(x) // 5], order[len(x) // 5:]
    model = QualityModel(vectors, x[used].mean(0), x[used].std(0) + 1e-4, weights)
    z = (x - model.centre) / model.scale
    means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        rng.shuffle(used)
        for first in range(0, len(used), batch):
            rows = used[first:first + batch]
            a, b, c, d = weights
            hidden = np.tanh(z[rows] @ a + b)
            error = (1 / (1 + np.exp(-np.clip(hidden @ c + d, -60, 60))) - y[rows]) / len(rows)
            back = np.outer(error, c) * (1 - hidden ** 2)
            step += 1
            for w, g, m, s in zip(weights, (z[rows].T @ back, back.sum(0), hidden.T @ error, error.sum(keepdims=True)),
                                  means, squares):
                g = g + 1e-4 * w
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= 0.003 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    if len(held):
        logits = model.logits(x[held])
        choices = np.geomspace(0.25, 8, 60)
        losses = [np.mean(np.logaddexp(0, logits / t) - y[held] * logits / t) for t in choices]
        model.temperature = float(choices[int(np.argmin(losses))])
    return model
