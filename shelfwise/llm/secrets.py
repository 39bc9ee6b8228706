"""Finds credentials in texts, with a random forest that removes false positives.

Candidates are long runs of key-like characters, and whatever is given as the
value of a password, token or key. The forest has learned from
labelled findings which of them are secrets: by length, character transitions,
how much of them consists of known words, the path, and the words around them."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.llm.frames import without
from shelfwise.llm.text import text_slices

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
# A value behind a sign or verb, in quotes or up to white space, and the names that make it a candidate at any length from 4.
VALUE = re.compile(r"(?:[:=]>?|(?<=[A-Za-z] )(?:is|was)\b:?)\s{0,3}(?:\"(?P<double>[^\"\n]{4,200})\"|'(?P<single>[^'\n]{4,200})'|(?P<bare>[^\s\"']{3,}[^\s\"'.,;)\]}]))")
NAMED = re.compile(r"(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|key|auth|credential)s?(?:[_-]\w{1,20})?[\"'\]]{0,2}\s{0,3}$", re.IGNORECASE)
NEAR = 60  # characters around a candidate in which neighbouring words are read
_WORD = re.compile(r"[^\W\d_]{2,}")
BINS, TREES, DEPTH, BAG = 32, 40, 8, 4000


def find_candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of each candidate, in order; where two overlap, the named value counts."""
    named = [m.span(m.lastgroup) for m in VALUE.finditer(text) if NAMED.search(text, max(0, m.start() - 40), m.start())]
    found, i = list(named), 0
    for m in CANDIDATE.finditer(text):
        while i < len(named) and named[i][1] <= m.start():
            i += 1
        if i == len(named) or named[i][0] >= m.end():
            found.append(m.span())
    return sorted(found)


def _classes(value: str) -> np.ndarray:
    """The class of each character: digit, small letter, capital, other."""
    codes = np.frombuffer(value.encode("ascii", "replace"), np.uint8)
    return np.select([(codes >= 48) & (codes < 58), (codes >= 97) & (codes < 123), (codes >= 65) & (codes < 91)], [0, 1, 2], 3)


@dataclass
class Forest:
    """Trees as flat arrays: feature to test (-1 at a leaf), highest value that goes left, children, share of ones."""
    trees: list[tuple[np.ndarray, ...]]

    def predict(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros(len(x))
        for feature, split, left, right, value in self.trees:
            at = np.zeros(len(x), int)
            for _ in range(DEPTH):
                goes_left = x[np.arange(len(x)), feature[at]] <= split[at]
                at = np.where(feature[at] < 0, at, np.where(goes_left, left[at], right[at]))
            total += value[at]
        return total / max(len(self.trees), 1)


def _grow(x: np.ndarray, y: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, ...]:
    """One tree on a bootstrap sample; each split sees a random few of the features."""
    nodes: list[list] = []

    def split(rows: np.ndarray, depth: int) -> int:
        node, ones = len(nodes), y[rows].mean()
        nodes.append([-1, 0.0, 0, 0, ones])
        if depth == DEPTH or len(rows) < 4 or ones in (0, 1):
            return node
        best = (2 * ones * (1 - ones) * len(rows) - 1e-9, -1, 0.0)
        for f in rng.choice(x.shape[1], max(2, int(x.shape[1] ** 0.5)), replace=False):
            values = x[rows, f]
            for cut in np.unique(np.quantile(values, np.linspace(0, 1, BINS))[:-1]):
                low = values <= cut
                n, a = low.sum(), y[rows[low]].sum()
                b, m = y[rows].sum() - a, len(rows) - n
                if m:
                    best = min(best, (2 * a * (1 - a / n) + 2 * b * (1 - b / m), f, cut))
        if best[1] >= 0:
            low = x[rows, best[1]] <= best[2]
            left, right = split(rows[low], depth + 1), split(rows[~low], depth + 1)
            nodes[node][:4] = [best[1], best[2], left, right]
        return node

    split(rng.integers(0, len(x), min(len(x), BAG)), 0)
    columns = list(zip(*nodes))
    return np.array(columns[0], int), np.array(columns[1], float), np.array(columns[2], int), np.array(columns[3], int), np.array(columns[4], float)


@dataclass
class SecretFilter:
    """What labelled findings teach: letter transitions, known words, the leaning of words and paths, and the forest."""
    transitions: np.ndarray
    words: frozenset
    leaning: dict[str, float]
    forest: Forest | None = None

    def features(self, value: str, before: str, after: str, path: str) -> list[float]:
        kinds, size = _classes(value), len(value)
        codes = np.minimum(np.frombuffer(value.lower().encode("ascii", "replace"), np.uint8), 127)
        covered = sum(len(w) for w in _WORD.findall(re.sub(r"(?<=[a-z])(?=[A-Z])", " ", value).replace("_", " ")) if w.lower() in self.words)
        near = [self.leaning.get(w.lower(), 0.0) for w in _WORD.findall(before)[-3:]]
        behind = [self.leaning.get(w.lower(), 0.0) for w in _WORD.findall(after)[:2]]
        where = [self.leaning.get("/" + w, 0.0) for w in re.split(r"\W+", path.lower()) if w]
        return [size, np.mean(kinds == 0), np.mean(kinds == 2), np.mean(kinds == 3), np.mean(kinds[1:] != kinds[:-1]),
                len(set(value)) / min(size, 64), self.transitions[codes[:-1], codes[1:]].mean(), covered / size,
                sum(near), near[-1] if near else 0.0, sum(behind), sum(where), float(before.rstrip(" \"'")[-1:] in (":", "=")),
                float(before[-1:] in "\"'" and before != "")]

    def score(self, findings: list[tuple[str, str, str, str]]) -> np.ndarray:
        """Probability of being a secret for each (value, text before, text after, path)."""
        if not findings or self.forest is None:
            return np.full(len(findings), 0.5)
        return self.forest.predict(np.array([self.features(*f) for f in findings]))


def train_secret_filter(labelled: DataFrame, max_examples: int = 10_000) -> SecretFilter:
    """Learn from labelled findings: ``value``, the text ``before`` and ``after`` it, its ``path``, and a 0/1 ``label``.

    Of more than about ``max_examples``, those with the smallest hashes are used.
    Null values and labels teach nothing, other nulls are empty. With only one
    label, or none, nothing can be told apart and every score is 1/2 or that label."""
    columns = ["value", "before", "after", "path"]
    rows = labelled.where("value <> '' and label is not null").select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in columns], F.col("label").cast("int").alias("label"))
    share = min(1.0, max_examples / max(rows.count(), 1))
    rows = sorted(tuple(r) for r in rows.where(F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) < int(share * (1 << 30))).collect())
    counts, seen, transitions = {0: Counter(), 1: Counter()}, Counter(), np.ones((128, 128))
    for value, before, after, path, label in rows:
        around = [w.lower() for w in _WORD.findall(before)[-3:] + _WORD.findall(after)[:2]]
        counts[label].update({*around, *("/" + w for w in re.split(r"\W+", path.lower()) if w)})
        for word in _WORD.findall(f"{before} {after}"):
            seen[word.lower()] += 1
            codes = np.minimum(np.frombuffer(word.lower().encode("ascii", "replace"), np.uint8), 127)
            np.add.at(transitions, (codes[:-1], codes[1:]), 1)
    number = Counter(r[4] for r in rows)
    leaning = {w: float(np.log((counts[1][w] + 1) / (number[1] + 2)) - np.log((counts[0][w] + 1) / (number[0] + 2)))
               for w in {*counts[0], *counts[1]} if counts[0][w] + counts[1][w] > 4}
    model = SecretFilter(np.log(transitions / transitions.sum(1, keepdims=True)), frozenset(w for w, n in seen.items() if n > 1 and len(w) > 2), leaning)
    if rows:
        rng, y = np.random.default_rng(7), np.array([r[4] for r in rows], float)
        x = np.array([model.features(*r[:4]) for r in rows])
        model.forest = Forest([_grow(x, y, rng) for _ in range(TREES)])
    return model


def find_secrets(docs: DataFrame, model: SecretFilter, text: str = "text", path: str | None = None, threshold: float = 0.5) -> DataFrame:
    """Add ``n_candidates`` and ``secrets``: start, end (in characters) and score of each candidate that the model
    gives ``threshold`` or more. Every row stays; null and empty texts have none, and repeated rows are treated
    alike. Columns named ``n_candidates`` or ``secrets`` are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = without(docs, ["n_candidates", "secrets"])
    columns = docs.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            texts = part.rows.column(text).to_pylist()
            paths = part.rows.column(path).to_pylist() if path else [""] * len(texts)
            places, findings = [], []
            for row, (t, where) in enumerate(zip(texts, paths)):
                for a, b in find_candidates(t or ""):
                    places.append((row, a, b))
                    findings.append((t[a:b], t[max(0, a - NEAR):a], t[b:b + NEAR], str(where or "")))
            lists, counts = [[] for _ in texts], [0] * len(texts)
            for (row, a, b), score in zip(places, shared.value.score(findings)):
                counts[row] += 1
                if score >= threshold:
                    lists[row].append({"start": a, "end": b, "score": float(score)})
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([*part.rows.columns, pa.array(counts, pa.int32()), pa.array(lists, kind)], names=[*columns, "n_candidates", "secrets"])

    added = StructType.fromDDL("n_candidates int, secrets array<struct<start int, end int, score double>>")
    return docs.mapInArrow(run, StructType([*docs.schema, *added]))
