"""Words of whole text columns as NumPy arrays, straight from Arrow buffers.

Words are runs of bytes that a byte table keeps; each gets a 64-bit hash. Work
proceeds in slices of bounded size, so a batch of long texts needs no more
memory than a batch of short ones (a single text is never cut)."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_BLOCK = 1 << 17
_LONG_WORD = 4096
_BASE = 0x9E3779B97F4A7C15


def byte_table(separators: Iterable[int], fold: bool = True) -> np.ndarray:
    """For each byte the value it counts as: 0 for separators and, with ``fold``, A-Z as a-z."""
    table = np.arange(256, dtype=np.uint8)
    table[0] = 0xFF  # no byte of UTF-8, so a zero byte can be part of a word
    if fold:
        table[65:91] += 32
    table[list(separators)] = 0
    return table


# Words between ASCII white space.
SPACED = byte_table([0x20, *range(0x09, 0x0E)])
SPACED_CASED = byte_table([0x20, *range(0x09, 0x0E)], fold=False)
# Words of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = byte_table([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


class Texts(NamedTuple):
    """Some rows of a batch: their UTF-8 bytes, row after row, and where each row begins and ends."""
    rows: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words in text order: hash, first byte, end byte; ``bounds[i]:bounds[i + 1]`` are those of row i."""
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut batches into runs of whole rows with about ``limit`` bytes of text; a null text counts as empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "").cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1)
            yield Texts(batch.slice(first, last - first), data[bounds[first]:bounds[last]],
                        bounds[first:last + 1] - bounds[first])
            first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all of its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@cache
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    size = _BLOCK + _LONG_WORD
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[0] = 0
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return values, np.multiply.accumulate(up), np.multiply.accumulate(down)


def words_of(texts: Texts, table: np.ndarray, kinds: np.ndarray | None = None) -> Words:
    """Find and hash the words of each row. Equal words have equal hashes in every task.

    ``kinds`` gives each byte a kind (0 for separators); a word then also ends where the kind changes."""
    folded, n = table[texts.data], len(texts.data)
    kind = (folded != 0).astype(np.uint8) if kinds is None else kinds[texts.data]
    cuts = texts.bounds[(texts.bounds > 0) & (texts.bounds < n)]
    change = np.ones(n + 1, bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[cuts] = True
    starts, ends = np.flatnonzero(change[:-1] & (kind != 0)), np.flatnonzero(change[1:] & (kind != 0)) + 1
    hashes = np.empty(len(starts), np.uint64)
    values, up, down = _powers()
    long = np.flatnonzero(ends - starts > _LONG_WORD)
    first = 0
    while first < len(starts):
        # Words that begin in one block; the tables reach over the end of the last one.
        last = int(np.searchsorted(starts, starts[first] + _BLOCK))
        at = int(starts[first])
        span = values[folded[at:min(int(ends[last - 1]), at + len(up))]]
        sums = np.zeros(len(span) + 1, np.uint64)
        np.cumsum(span * up[:len(span)], out=sums[1:])
        s, e = starts[first:last] - at, np.minimum(ends[first:last] - at, len(span))
        hashes[first:last] = (sums[e] - sums[s]) * down[s]
        first = last
    hashes = mix(hashes)
    for i in long:
        digest = hashlib.blake2b(folded[starts[i]:ends[i]].tobytes(), digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return Words(hashes, starts, ends, np.searchsorted(starts, texts.bounds))
