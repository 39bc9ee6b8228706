"""Byte-level BPE with the tokenizers library: encoding with character offsets, and decoding.

A rank file lists the vocabulary as byte strings in merge order. The library
works on characters, so each byte stands as one printable character; decoding
maps those characters back to bytes. Texts repeat their words, so each task
encodes a word once and looks it up from then on."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType
from tokenizers import models

from shelfwise.llm.frames import without
from shelfwise.llm.text import text_slices

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# White space with the word after it. No match of SPLIT reaches from a word into the white space behind it,
# so these parts can be encoded one by one. (Python also counts U+001C to U+001F as white space.)
_PART = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")
# What a task remembers, in characters of text and of bookkeeping, before it starts afresh.
REMEMBERED_CHARACTERS = 60_000_000


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from U+0100 on, in byte order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class ByteBpe:
    """A vocabulary with its encoder and decoder. ``ranks`` holds the lines of a rank file."""

    def __init__(self, ranks: list[str], split: str = SPLIT):
        shown = byte_characters()
        ids = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks if line.strip())}
        names = {t: "".join(map(shown.__getitem__, t)) for t in ids}
        # Every pair whose joined bytes are a token may merge, the lowest id first.
        pairs = sorted((i, ids[t[:k]], ids[t[k:]], names[t[:k]], names[t[k:]]) for t, i in ids.items()
                       for k in range(1, len(t)) if t[:k] in ids and t[k:] in ids)
        self.model = models.BPE({names[t]: i for t, i in ids.items()}, [p[3:] for p in pairs],
                                cache_capacity=0, ignore_merges=True)
        self.split, self.shown = regex.compile(split), shown
        back = {c: b for b, c in enumerate(shown)}
        self.bytes_of = [b""] * (1 + max(ids.values()))
        for i in ids.values():
            self.bytes_of[i] = bytes(back[c] for c in self.model.id_to_token(i))
        self.lengths = np.array([len(t) for t in self.bytes_of])
        self.remembered = 0
        self.parts: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _encode_piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            ids = self.pieces[piece] = self.encode_bytes(piece.encode())
        return ids

    def encode_bytes(self, piece: bytes) -> bytes:
        """The ids of bytes that are not split any further."""
        tokens = self.model.tokenize("".join(map(self.shown.__getitem__, piece)))
        return b"".join([t.id.to_bytes(4, "little") for t in tokens])

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if self.remembered > REMEMBERED_CHARACTERS:
            self.parts, self.pieces, self.remembered = {}, {}, 0
        parts, known = _PART.findall(text), self.parts
        for part in [p for p in {*parts} if p not in known]:
            known[part] = b"".join(map(self._encode_piece, self.split.findall(part)))
            self.remembered += len(part) + 100
        return b"".join(map(known.__getitem__, parts))

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes of a list of ids; a character split over several ids comes out whole."""
        return b"".join(map(self.bytes_of.__getitem__, ids))

    def character_starts(self, ids: np.ndarray, data: np.ndarray) -> np.ndarray:
        """For each id the character of the text in which it begins; ids inside one character share it."""
        begins = np.cumsum((data & 0xC0) != 0x80) - 1
        return begins[np.cumsum(self.lengths[ids]) - self.lengths[ids]]


def encode(docs: DataFrame, ranks_path: str, text: str = "text", offsets: bool = True) -> DataFrame:
    """Add ``ids``, the token ids of each whole text, and with ``offsets`` also ``starts``, the character at
    which each token begins. Null and empty texts get empty lists; every row is kept, repeated ones too.
    Columns named ``ids`` or ``starts`` are replaced."""
    ranks = docs.sparkSession.sparkContext.broadcast(_read_ranks(docs, ranks_path))
    docs = without(docs, ["ids", "starts"])
    columns, added = docs.columns, ["ids", "starts"] if offsets else ["ids"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(ranks.value)
        for texts in text_slices(batches, text):
            ends, found, starts = [0], [], []
            for a, b in zip(texts.bounds[:-1], texts.bounds[1:]):
                ids = np.frombuffer(bpe.encode(texts.data[a:b].tobytes().decode()), "<u4")
                found.append(ids.astype(np.int32))
                ends.append(ends[-1] + len(ids))
                if offsets:
                    starts.append(bpe.character_starts(ids, texts.data[a:b]).astype(np.int32))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(x)))
                     for x in ([found, starts] if offsets else [found])]
            yield pa.RecordBatch.from_arrays([*texts.rows.columns, *lists], names=[*columns, *added])

    fields = [StructField(name, ArrayType(IntegerType())) for name in added]
    return docs.mapInArrow(run, StructType([*docs.schema, *fields]))


def decode(tokens: DataFrame, ranks_path: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the ids stand for (no bytes for a null or empty list). For ids of a whole
    text they are its UTF-8 bytes. A column named ``decoded`` is replaced."""
    ranks = tokens.sparkSession.sparkContext.broadcast(_read_ranks(tokens, ranks_path))
    tokens = without(tokens, ["decoded"])
    columns = tokens.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(ranks.value)
        for batch in batches:
            texts = [bpe.decode(x.values.to_pylist() if x.is_valid else ()) for x in batch.column(ids)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[*columns, "decoded"])

    return tokens.mapInArrow(run, StructType([*tokens.schema, StructField("decoded", BinaryType())]))


def _read_ranks(df: DataFrame, path: str) -> list[str]:
    """A rank file's lines; a vocabulary is small and does not grow with the data."""
    return [line.value for line in df.sparkSession.read.text(path).collect()]
