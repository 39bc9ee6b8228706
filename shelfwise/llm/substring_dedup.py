"""Removal of word passages that an earlier document already has, by fixed-block anchors.

Each document is indexed by its non-overlapping blocks of half a passage: any
occurrence of a passage then holds exactly one whole block of the document it
repeats. Every rolling window of every document is looked up among these
blocks. Only around the hits are whole passages compared, and passages that
follow each other join into the longest exact repeat.

Documents are dealt into buckets of a few megabytes. A bucket asks about each
of its distinct windows once, however often it has it, and gets a single bit
back, so a passage that a large part of the corpus shares costs no task more
than one entry per bucket."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.llm.frames import without
from shelfwise.llm.text import SPACED_CASED, Texts, Words, mix, text_slices, words_of

BUCKET_BYTES = 4 << 20  # text in a bucket
_FIRST = -1 << 63


class Bucket(NamedTuple):
    """The documents of a bucket by rising key. ``left`` counts the words from each word to the end of its document."""
    texts: Texts
    words: Words
    keys: np.ndarray
    doc: np.ndarray
    left: np.ndarray


class Distinct(NamedTuple):
    """Distinct hashes in rising order, where each occurs first and last, and for each occurrence which one it is."""
    hashes: np.ndarray
    first: np.ndarray
    last: np.ndarray
    which: np.ndarray


def _open(table: pa.Table) -> Bucket:
    table = table.set_column(table.column_names.index("text"), "text", table["text"].cast(pa.large_string()))
    rows = table.sort_by([("key", "ascending"), ("version", "ascending")]).combine_chunks().to_batches()
    texts = next(text_slices(rows, "text", 1 << 62))
    words = words_of(texts, SPACED_CASED)
    count = np.diff(words.bounds)
    doc = np.repeat(np.arange(len(count)), count)
    return Bucket(texts, words, np.asarray(texts.rows["key"]), doc, words.bounds[1:][doc] - np.arange(len(doc)))


def _windows(bucket: Bucket, at: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the ``size`` words from each of the given words on."""
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + bucket.words.hashes[at + k]
    return mix(out)


def _distinct(hashes: np.ndarray) -> Distinct:
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    new = np.ones(len(order) + 1, bool)
    new[1:-1] = ordered[1:] != ordered[:-1]
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new[:-1]) - 1
    return Distinct(ordered[new[:-1]], order[new[:-1]], order[new[1:]], which)


def _by_part(hashes: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """Runs of hashes whose first ``bits`` bits are equal; these bits name the part that answers for them."""
    part = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for first, last in zip(starts, [*starts[1:], len(part)]):
        yield int(part[first]), slice(int(first), int(last))


def _unpack(column: pa.ChunkedArray, sizes: np.ndarray) -> np.ndarray:
    """The leading bits of each value, ``sizes`` of them, one after the other."""
    return np.concatenate([np.zeros(0, bool), *[np.unpackbits(np.frombuffer(x.as_buffer(), np.uint8), count=n).astype(bool)
                                                for x, n in zip(column, sizes)]])


def _numbers(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), kind) for x in column]


def _replies(table: pa.Table, sizes: np.ndarray, bits: np.ndarray, *more: str) -> pa.Table:
    """One packed bit for each hash of a request, addressed to the bucket it came from."""
    ends = np.cumsum(sizes)
    packed = [np.packbits(bits[end - n:end]).tobytes() for end, n in zip(ends, sizes)]
    return pa.table({"bucket": table["bucket"], "part": table["part"], "bits": pa.array(packed, pa.binary()),
                     **{name: table[name] for name in more}})


def _anchors(bucket: Bucket, size: int) -> tuple[np.ndarray, Distinct, np.ndarray]:
    """Where windows of ``size`` words begin, the distinct ones, and which of those are a block of some document."""
    at = np.flatnonzero(bucket.left >= size)
    found = _distinct(_windows(bucket, at, size))
    block = (at - bucket.words.bounds[:-1][bucket.doc[at]]) % size == 0
    indexed = np.zeros(len(found.hashes), bool)
    indexed[found.which[block]] = True
    return at, found, indexed


def _probe(size: int, bits: int) -> Callable[[pa.Table], pa.Table]:
    def ask(table: pa.Table) -> pa.Table:
        _, found, indexed = _anchors(_open(table), size)
        # A part knows the first bits of its hashes; with as few others two hashes may seem equal, which costs a comparison.
        low = found.hashes.astype(np.uint32)
        rows = [(part, low[cut].tobytes(), np.packbits(indexed[cut]).tobytes()) for part, cut in _by_part(found.hashes, bits)]
        parts, hashes, blocks = zip(*rows) if rows else ((), (), ())
        return pa.table({"part": pa.array(parts, pa.int64()), "bucket": pa.array([table["bucket"][0].as_py()] * len(rows), pa.int64()),
                         "hashes": pa.array(hashes, pa.binary()), "blocks": pa.array(blocks, pa.binary())})
    return ask


def _match_blocks(table: pa.Table) -> pa.Table:
    """Which of the asked windows are in several buckets and a block in one of them."""
    hashes = _numbers(table["hashes"], np.uint32)
    sizes = np.array([len(x) for x in hashes])
    found = _distinct(np.concatenate(hashes))
    block = np.zeros(len(found.hashes), bool)
    block[found.which[_unpack(table["blocks"], sizes)]] = True
    return _replies(table, sizes, (block & (found.first != found.last))[found.which])


def _extend(size: int, length: int, bits: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def ask(table: pa.Table, replies: pa.Table) -> pa.Table:
        nothing = pa.schema([("part", pa.int64()), ("bucket", pa.int64()), ("hashes", pa.binary()), ("keys", pa.binary()),
                             ("places", pa.binary())]).empty_table()
        if not table.num_rows or not replies.num_rows:
            return nothing
        bucket = _open(table)
        at, found, indexed = _anchors(bucket, size)
        sizes = np.array([cut.stop - cut.start for _, cut in _by_part(found.hashes, bits)])
        shared = _unpack(replies.sort_by("part")["bits"], sizes)
        shared |= indexed & (bucket.doc[at[found.first]] != bucket.doc[at[found.last]])
        hits = np.zeros(len(bucket.left) + 1, np.int64)
        hits[at + 1] = shared[found.which]
        hits = np.cumsum(hits)
        starts = np.flatnonzero(bucket.left >= length)
        starts = starts[hits[starts + length - size + 1] > hits[starts]]
        if not len(starts):
            return nothing
        places = np.zeros(len(bucket.left), bool)
        places[starts] = True
        passages, order = _passages(bucket, starts, length, bits)
        hashes, keys = passages.hashes[order], bucket.keys[bucket.doc[starts[passages.first[order]]]]
        rows = [(part, hashes[cut].tobytes(), keys[cut].tobytes()) for part, cut in _by_part(hashes, bits)]
        parts, hashes, keys = zip(*rows)
        return pa.table({"part": pa.array(parts, pa.int64()), "bucket": pa.array([table["bucket"][0].as_py()] * len(rows), pa.int64()),
                         "hashes": pa.array(hashes, pa.binary()), "keys": pa.array(keys, pa.binary()),
                         "places": pa.array([np.packbits(places).tobytes()] + [None] * (len(rows) - 1), pa.binary())})
    return ask


def _passages(bucket: Bucket, starts: np.ndarray, length: int, bits: int) -> tuple[Distinct, np.ndarray]:
    """Distinct passages and an order of them by part, then place: their documents' keys rise, so they pack well."""
    found = _distinct(_windows(bucket, starts, length))
    return found, np.lexsort((found.first, found.hashes >> np.uint64(64 - bits)))


def _match_passages(table: pa.Table) -> pa.Table:
    """Which of the asked passages a document with a smaller key has."""
    hashes = _numbers(table["hashes"], np.uint64)
    sizes, keys = np.array([len(x) for x in hashes]), np.concatenate(_numbers(table["keys"], np.int64))
    found = _distinct(np.concatenate(hashes))
    least = np.full(len(found.hashes), np.iinfo(np.int64).max)
    np.minimum.at(least, found.which, keys)
    return _replies(table, sizes, least[found.which] < keys, "places")


def _remove(length: int, bits: int, schema: pa.Schema) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def cut(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not table.num_rows:
            return schema.empty_table()
        bucket = _open(table)
        gone = np.zeros(len(bucket.left) + 1, np.int64)
        if replies.num_rows:
            replies = replies.sort_by("part")
            places = next(x for x in replies["places"] if x.is_valid)
            starts = np.flatnonzero(np.unpackbits(np.frombuffer(places.as_buffer(), np.uint8), count=len(bucket.left)))
            passages, order = _passages(bucket, starts, length, bits)
            sizes = np.array([c.stop - c.start for _, c in _by_part(passages.hashes[order], bits)])
            earlier = np.zeros(len(order), bool)
            earlier[order] = _unpack(replies["bits"], sizes)
            keys = bucket.keys[bucket.doc[starts]]
            later = starts[earlier[passages.which] | (keys > keys[passages.first][passages.which])]
            np.add.at(gone, later, 1)
            np.add.at(gone, later + length, -1)
        gone = np.cumsum(gone[:-1]) > 0
        removed = np.bincount(bucket.doc[gone], minlength=len(bucket.keys))
        return pa.table([bucket.texts.rows["row"], _without_words(bucket, gone), pa.array(np.diff(bucket.words.bounds)), pa.array(removed)],
                        schema=schema)
    return cut


def _without_words(bucket: Bucket, gone: np.ndarray) -> pa.Array:
    """The texts without some words and the white space behind each."""
    texts, words = bucket.texts, bucket.words
    ends = np.where(bucket.left > 1, np.append(words.starts[1:], 0), words.ends)
    change = np.zeros(len(texts.data) + 1, np.int32)
    np.add.at(change, words.starts[gone], 1)
    np.add.at(change, ends[gone], -1)
    kept = np.cumsum(change[:-1]) == 0
    bounds = np.concatenate([[0], np.cumsum(kept)])[texts.bounds]
    text = pa.LargeStringArray.from_buffers(len(bucket.keys), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(texts.data[kept]))
    return pc.if_else(texts.rows["text"].is_null(), None, text).cast(pa.string())


def drop_repeated_passages(docs: DataFrame, length: int = 13, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Remove from each text the words of every passage that a document with a smaller key has as well.

    A passage is ``length`` consecutive words; words lie between ASCII white
    space and are compared as written. Passages are judged on the texts as they
    come, not on what is left of them. With a word goes the white space behind
    it; the rest stays as it is. ``n_words`` and ``n_removed`` count a text's
    words and those removed, and replace columns of that name.

    Every row stays: a text that only repeats others becomes empty, null stays
    null. ``key`` is an integer; a null key comes before all others. Rows that
    share a key don't remove each other's words. Passages are told apart by
    64-bit hashes."""
    docs = without(docs, ["n_words", "n_removed"])
    size = (length + 1) // 2
    total = docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0)).alias("n")).first()["n"]
    bits = max(1, (int(total) // BUCKET_BYTES).bit_length())
    others = [F.col(c) for c in docs.columns if c != text]
    version = F.xxhash64(text)
    own = docs.select(F.pmod(F.xxhash64(F.col(key), version), F.lit(1 << bits)).alias("bucket"),
                      F.coalesce(F.col(key).cast("long"), F.lit(_FIRST)).alias("key"), version.alias("version"),
                      F.col(text).alias("text"), F.struct(*others).alias("row"))
    reply = "bucket long, part long, bits binary"
    blocks = (own.groupBy("bucket").applyInArrow(_probe(size, bits), "part long, bucket long, hashes binary, blocks binary")
              .groupBy("part").applyInArrow(_match_blocks, reply))
    passages = (own.groupBy("bucket").cogroup(blocks.groupBy("bucket"))
                .applyInArrow(_extend(size, length, bits), "part long, bucket long, hashes binary, keys binary, places binary")
                .groupBy("part").applyInArrow(_match_passages, f"{reply}, places binary"))
    schema = StructType([own.schema["row"], own.schema["text"], *StructType.fromDDL("n_words long, n_removed long")])
    arrow = own.limit(0).select("row", "text", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed")).toArrow().schema
    left = own.groupBy("bucket").cogroup(passages.groupBy("bucket")).applyInArrow(_remove(length, bits, arrow), schema)
    return left.select(*[F.col("text").alias(text) if c == text else F.col("row")[c].alias(c) for c in docs.columns], "n_words", "n_removed")
