"""Benchmark decontamination with suffix arrays over the training text.

Every task builds suffix arrays over its own slices of the documents and looks
up all benchmark suffixes in them by binary search, which gives each verbatim
match and its place. Documents never move between tasks; only the benchmark
does, in blocks of a bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.llm.frames import without, written
from shelfwise.llm.text import ALPHANUMERIC, Texts, mix, text_slices, words_of

BLOCK_BYTES = 8 << 20
_OPENING = 3
_FILTER_BITS = 22
MATCH = pa.struct([("item_id", pa.string()), ("item_word", pa.int64()), ("doc_word", pa.int64()),
                   ("n_words", pa.int64())])
FOUND = (
    "n_words long, n_hit long, matches array<struct<item_id string, item_word long, doc_word long, n_words long>>")


class TestBlock(NamedTuple):
    """Benchmark items ready for lookup. ``keys`` holds each distinct window once, as far as ``need`` words;
    ``items`` and ``offsets`` from ``first[k]`` up to ``first[k + 1]`` are the places of window k, and ``before`` and
    ``after`` the words next to it there, -1 where the item begins or ends."""
    ids: list[str]
    vocabulary: np.ndarray
    low: np.ndarray
    high: np.ndarray
    need: np.ndarray
    first: np.ndarray
    items: np.ndarray
    offsets: np.ndarray
    before: np.ndarray
    after: np.ndarray
    opening: int
    openings: np.ndarray


def _keys(windows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort in the same order."""
    return np.ascontiguousarray(windows.astype(">u4")).view(f"S{4 * windows.shape[1]}").ravel()


def _openings(words: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    h = np.zeros(len(at), np.uint64)
    for j in range(size):
        h = h * np.uint64(0x9E3779B97F4A7C15) + words[at + j].astype(np.uint64)
    return mix(h) >> np.uint64(64 - _FILTER_BITS)


def prepare(ids: list[str], texts: list[str], window: int) -> TestBlock | None:
    """Number the words of some benchmark items and list their windows; None if they hold no word."""
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    parts = [words_of(t, ALPHANUMERIC) for t in text_slices([batch], "text", 1 << 62)]
    if not parts or not len(parts[0].hashes):
        return None
    words = parts[0]
    vocabulary, numbers = np.unique(words.hashes, return_inverse=True)
    numbers = np.concatenate([numbers + 1, np.zeros(window, np.int64)])
    sizes = np.diff(words.bounds)
    need = np.minimum(sizes, window)
    count = np.where(sizes > 0, sizes - need + 1, 0)
    items = np.repeat(np.arange(len(ids)), count)
    offsets = np.arange(len(items)) - np.repeat(np.cumsum(count) - count, count)
    at, need = words.bounds[items] + offsets, need[items]
    used = np.arange(window)[None, :] < need[:, None]
    windows = numbers[at[:, None] + np.arange(window)[None, :]]
    low = _keys(np.where(used, windows, 0))
    _, one, which = np.unique(low, return_index=True, return_inverse=True)
    order = np.argsort(which, kind="stable")
    opening = int(min(_OPENING, need.min()))
    known = np.zeros(1 << _FILTER_BITS, bool)
    known[_openings(numbers, at, opening)] = True
    before = np.where(offsets > 0, numbers[at - 1], -1)
    after = np.where(offsets + need < sizes[items], numbers[at + need], -1)
    return TestBlock(ids, vocabulary, low[one], _keys(np.where(used, windows, 0xFFFFFFFF))[one], need[one],
                     np.concatenate([[0], np.cumsum(np.bincount(which))]), items[order], offsets[order],
                     before[order], after[order], opening, known)


def _spread(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of some ranges, and the range that each is from."""
    n = end - begin
    which = np.repeat(np.arange(len(n)), n)
    return np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(begin, n), which


def _unlike(group: np.ndarray, beside: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From each range of suffixes (sorted by ``group``, equal windows) those whose word ``beside`` isn't the wanted
    one, and the range that each is from. Takes no more memory than there are results."""
    order = np.lexsort((beside, group))
    size = int(max(beside.max(), wanted.max())) + 1
    sorted_pairs, pairs = (group * size + beside)[order], group[low] * size + wanted
    same = [np.where(wanted < 0, low, np.searchsorted(sorted_pairs, pairs, side)) for side in ("left", "right")]
    place, which = _spread(np.concatenate([low, same[1]]), np.concatenate([same[0], high]))
    return order[place], which % len(low)


def find(texts: Texts, block: TestBlock | None, window: int) -> tuple[np.ndarray, ...]:
    """Matches in some documents: row, first word in it, length in words, benchmark item, first word in the item.

    Windows that follow each other in both texts are one match, so each match is as long as it can be."""
    words = words_of(texts, ALPHANUMERIC)
    counts = np.diff(words.bounds)
    nothing = (counts, *[np.zeros(0, np.int64)] * 5)
    if block is None or not len(words.hashes):
        return nothing
    # Word numbers of all rows; 0 stands for words that the benchmark lacks and for the gaps between rows.
    number = np.minimum(np.searchsorted(block.vocabulary, words.hashes), len(block.vocabulary) - 1)
    number = np.where(block.vocabulary[number] == words.hashes, number + 1, 0)
    line = np.zeros(len(number) + window * (len(counts) + 1), np.int64)
    start = words.bounds[:-1] + window * np.arange(len(counts))
    line[np.arange(len(number)) + window * np.repeat(np.arange(len(counts)), counts)] = number
    # The suffix array leaves out suffixes whose first words open no benchmark window.
    alive = line[:-window] > 0
    for j in range(1, block.opening):
        alive &= line[j:j - window] > 0
    at = np.flatnonzero(alive)
    at = at[block.openings[_openings(line, at, block.opening)]]
    if not len(at):
        return nothing
    keys = _keys(line[at[:, None] + np.arange(window)[None, :]])
    order = np.argsort(keys, kind="stable")
    suffixes, keys = at[order], keys[order]
    low, high = np.searchsorted(keys, block.low), np.searchsorted(keys, block.high, side="right")
    k = np.flatnonzero(high > low)
    if not len(k):
        return nothing
    source, which = _spread(block.first[k], block.first[k + 1])
    low, high, size = low[k][which], high[k][which], block.need[k][which]
    item, offset = block.items[source], block.offsets[source]
    group = np.concatenate([[0], np.cumsum(keys[1:] != keys[:-1])])
    # A match begins where the words before differ and ends where those behind do. There are as many ends as
    # beginnings, in the same order along each pair of texts; the places between them are never listed.
    edges = []
    for beside, wanted in ((line[suffixes - 1], block.before[source]), (line[suffixes + window], block.after[source])):
        at, which = _unlike(group, beside, low, high, wanted)
        place = suffixes[at]
        order = np.lexsort((place, place - offset[which], item[which]))
        edges.append((place[order], which[order]))
    (place, which), (last, final) = edges
    length = last + size[final] - place
    row = np.searchsorted(start, place, side="right") - 1
    return counts, row, place - start[row], length, item[which], offset[which]


def _covered(counts: np.ndarray, row: np.ndarray, word: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Words of each row inside any match, each counted once."""
    order = np.lexsort((word, row))
    base = np.cumsum(counts) - counts
    begin, end = (base[row] + word)[order], (base[row] + word + length)[order]
    reached = np.concatenate([[0], np.maximum.accumulate(end)[:-1]]) if len(end) else end
    return np.bincount(row[order], np.maximum(end - np.maximum(begin, reached), 0), len(counts)).astype(np.int64)


def _match(docs: DataFrame, text: str, block: Broadcast, window: int) -> DataFrame:
    """Append the matches with one benchmark block to those already found."""
    columns = [c for c in docs.columns if c not in ("n_words", "n_hit", "matches")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        test = block.value
        names = pa.array(test.ids, pa.string()) if test else pa.array([], pa.string())
        for texts in text_slices(batches, text):
            counts, row, word, length, item, offset = find(texts, test, window)
            found = pa.StructArray.from_arrays([names.take(pa.array(item)), pa.array(offset), pa.array(word),
                                                pa.array(length)], fields=list(MATCH))
            if "matches" in texts.rows.schema.names:
                old = texts.rows.column("matches")
                rows = np.repeat(np.arange(len(counts)), np.asarray(old.value_lengths()))
                flat = old.flatten()
                row = np.concatenate([rows, row])
                word = np.concatenate([np.asarray(flat.field("doc_word")), word])
                length = np.concatenate([np.asarray(flat.field("n_words")), length])
                found = pa.concat_arrays([flat.cast(MATCH), found])
            order = np.lexsort((word, row))
            ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(counts)))])
            matches = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found.take(pa.array(order)))
            yield pa.RecordBatch.from_arrays(
                [*(texts.rows.column(c) for c in columns), pa.array(counts, pa.int64()),
                 pa.array(_covered(counts, row, word, length)), matches], names=[*columns, "n_words", "n_hit", "matches"])

    return docs.mapInArrow(run, StructType([*(docs.schema[c] for c in columns), *StructType.fromDDL(FOUND)]))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20,
                       text: str = "text", item_id: str = "item_id", item_text: str = "text",
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add to each document its verbatim matches with benchmark items.

    Words are runs of letters, digits and non-ASCII characters, A-Z as a-z. A
    match is ``window`` or more words in a row that both texts share, or the
    whole of a shorter item. New columns (replacing any of the same name):
    ``n_words``; ``n_hit``, the words inside matches; ``matches``, the places
    and lengths of all longest matches; ``contaminated``, true if at least
    one word is hit, and one of every ``one_in`` on average.

    A null or empty text has no words and is clean, items without words match
    nothing, repeated items are all reported, and repeated documents each get
    their own row. Matches with an item whose id is null count as hits, with a null id.
    A benchmark beyond ``block_bytes`` of text is searched in several passes."""
    spark = docs.sparkSession
    docs = without(docs, ["n_words", "n_hit", "matches", "contaminated"])
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-total // block_bytes) or 1
    items = items.withColumn("pass", F.pmod(F.xxhash64("id", "text"), F.lit(passes)))
    for k in range(passes):
        rows = items.where(F.col("pass") == k).collect()  # about block_bytes of text
        block = spark.sparkContext.broadcast(prepare([r.id for r in rows], [r.text for r in rows], window))
        docs = _match(written(docs, "matches") if k else docs, text, block, window)
    return docs.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents that :func:`find_contamination` leaves clean, with their own columns."""
    packed = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return find_contamination(packed, benchmark, **options).where(~F.col("contaminated")).select("row.*")
