"""The trie of shared conversation openings, laid out by halving its depth.

Conversations are cut at half depth again and again, as in a van Emde Boas
layout, until the pieces hold a few turns. What lies above a cut gets a name,
and the piece below starts from it, so upper trie and lower forests are built
side by side and no task needs a whole conversation. Totals of the lower trees
are then grafted onto the nodes above the cuts in the same way.

A name is the exclusive or of two 64-bit hashes of every turn and its place;
names of pieces combine in any order."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.ordering import number_rows
from shelfwise.llm.frames import written

PIECE = 64  # turns of one conversation that one task sees at once
IDS = 4096  # conversation ids in one stretch of text to hash
NAME = ["a", "b"]


def _carried(pieces: DataFrame, count: int, values: list[str], upward: bool, total: Callable, add: Callable) -> DataFrame:
    """For each piece (``conv``, ``piece``) the totals of all pieces above it, or with ``upward`` below it.

    Trees of two, four, eight ... pieces are halved, all of one size together: one half's total goes to each piece
    of the other. Pieces that get nothing are left out."""
    out = pieces.select("conv", "piece", *[F.lit(0).cast("long").alias(f"carried_{v}") for v in values])
    half = 1
    while half < count:
        in_lower = F.floor(F.col("piece") / half) % 2 == 1
        tree = F.floor(F.col("piece") / (2 * half)).alias("tree")
        sums = pieces.where(in_lower if upward else ~in_lower).groupBy("conv", tree).agg(*[total(v).alias(f"half_{v}") for v in values])
        gets = ~in_lower if upward else in_lower
        out = (out.withColumn("tree", F.floor(F.col("piece") / (2 * half))).join(sums, ["conv", "tree"], "left")
               .select("conv", "piece", *[F.when(gets & F.col(f"half_{v}").isNotNull(), add(F.col(f"carried_{v}"), F.col(f"half_{v}")))
                                          .otherwise(F.col(f"carried_{v}")).alias(f"carried_{v}") for v in values]))
        half *= 2
    return out


def _joined_ids(ends: DataFrame) -> DataFrame:
    """Per name the SHA-256 digest of its conversation ids in rising order, joined by commas.

    Ids are joined in stretches first; a task then hashes one stretch after the other, however many there are."""
    stretches = (ends.groupBy(*NAME, F.floor(F.col("conv") / IDS).alias("stretch"))
                 .agg(F.array_join(F.array_sort(F.collect_list("conv")).cast("array<string>"), ",").alias("ids")))

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sha = None, None
        for batch in batches:
            done = []
            for name, ids in zip(zip(*[batch[c].to_pylist() for c in NAME]), batch["ids"].to_pylist()):
                if name == current:
                    sha.update(b",")
                else:
                    if current is not None:
                        done.append((*current, sha.hexdigest()))
                    current, sha = name, hashlib.sha256()
                sha.update(ids.encode())
            yield _batch(done)
        if current is not None:
            yield _batch([(*current, sha.hexdigest())])

    return (stretches.repartition(*NAME).sortWithinPartitions(*NAME, "stretch").select(*NAME, "ids")
            .mapInArrow(digest, "a long, b long, ends_sha256 string"))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    a, b, digests = zip(*rows) if rows else ((), (), ())
    return pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "ends_sha256": pa.array(digests, pa.string())})


def build_prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", turn: str = "turn",
                      role: str = "role", text: str = "text") -> DataFrame:
    """One row for each distinct opening (the first turns, by role and text) of some conversations.

    Result, all counts long: ``conv_id`` (the smallest conversation with this
    opening), ``depth`` (its turns; 0 is the root that all share),
    ``parent_conv_id`` (that of the opening one turn shorter; root: null),
    ``n_convs``, ``n_children``, ``n_leaves`` (openings below that none continues,
    itself included), ``saved_tokens`` (words that need no second pass if each
    opening of this subtree is read once: copies beyond the first times the words
    of the last turn) and ``ends_sha256`` (a digest of the conversations that end here).

    Turns are ordered by number, null first, equal ones by role and a hash of the
    text; repeated rows are turns of their own. A null role or text counts as
    empty. ``key`` is an integer; rows without one take no part.
    ``conversations`` may list keys that have no turn. Without any conversation
    there is no row. Words lie between ASCII white space."""
    content = [F.coalesce(c, F.lit("")) for c in (role, text)]
    named = turns.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("conv"), F.col(turn).alias("turn"), content[0].alias("role"),
        F.xxhash64(*content).alias("x"), F.xxhash64(F.lit(1), *reversed(content)).alias("y"),
        F.regexp_count(content[1], F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    numbered = number_rows(named, [F.col(c) for c in ("conv", "turn", "role", "x", "y")], "n", ["conv", "x", "y", "words"])
    spans = numbered.groupBy("conv").agg(F.min("n").alias("first"), F.max("n").alias("last"))
    place = F.col("n") - F.col("first") + 1
    placed = written(numbered.join(spans, "conv").select(
        "conv", place.alias("depth"), F.floor((place - 1) / PIECE).alias("piece"), (F.col("n") == F.col("last")).alias("ends"), "words",
        F.xxhash64(place, "x", "y").alias("x"), F.xxhash64("y", place, "x").alias("y")), "turns")
    pieces = written(placed.groupBy("conv", "piece").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y")), "pieces")
    count = (pieces.agg(F.max("piece")).first()[0] or 0) + 1

    # Names of all openings: those of the pieces above, then of the turns above in the same piece.
    above = _carried(pieces, count, ["x", "y"], False, F.bit_xor, lambda p, q: p.bitwiseXOR(q))
    so_far = Window.partitionBy("conv", "piece").orderBy("depth")
    name = {c: F.bit_xor(v).over(so_far).bitwiseXOR(F.col(f"carried_{v}")) for c, v in zip(NAME, "xy")}
    paths = placed.join(above, ["conv", "piece"]).select("conv", "depth", "piece", "ends", "words", "x", "y", *[n.alias(c) for c, n in name.items()])
    everyone = spans.select("conv")
    if conversations is not None:
        everyone = everyone.unionByName(conversations.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("conv"))).distinct()
    start = everyone.join(spans, "conv", "left").select(
        "conv", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("piece"), F.col("first").isNull().alias("ends"),
        *[F.lit(0).cast("long").alias(c) for c in ("words", "x", "y", *NAME)])
    paths = written(paths.unionByName(start), "paths")

    nodes = paths.groupBy(*NAME).agg(
        F.min("conv").alias("conv"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"), F.count_if("ends").alias("n_ends"),
        F.min("words").alias("words"), F.min("x").alias("x"), F.min("y").alias("y"))
    nodes = written(nodes, "nodes")
    return _with_totals(paths, nodes, count)


def _with_totals(paths: DataFrame, nodes: DataFrame, count: int) -> DataFrame:
    """Graft the totals of each subtree onto its top.

    A node's own figures lie on the path of its smallest conversation. Sums from each turn to the end of that path,
    added up over all paths through a node, count everything below it once."""
    own = nodes.select("conv", "depth", (F.col("n_ends") == F.col("n_convs")).cast("long").alias("leaves"),
                       ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    figures = ["leaves", "saved"]
    known = written(paths.select("conv", "depth", "piece", *NAME).join(own, ["conv", "depth"], "left").na.fill(0, figures), "figures")
    pieces = known.groupBy("conv", "piece").agg(*[F.sum(f).alias(f) for f in figures])
    below = _carried(pieces, count, figures, True, F.sum, lambda p, q: p + q)
    onward = Window.partitionBy("conv", "piece").orderBy(F.desc("depth"))
    sums = known.join(below, ["conv", "piece"]).select(*NAME, *[(F.sum(f).over(onward) + F.col(f"carried_{f}")).alias(f) for f in figures])
    totals = sums.groupBy(*NAME).agg(*[F.sum(f).alias(f) for f in figures])

    parent = [F.when(F.col("depth") > 0, F.col(c).bitwiseXOR(F.col(v))).alias(f"p{c}") for c, v in zip(NAME, "xy")]
    children = nodes.where("depth > 0").select(*parent).groupBy("pa", "pb").agg(F.count("*").alias("n_children")) \
        .withColumnsRenamed({"pa": "a", "pb": "b"})
    parents = nodes.select(F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv").alias("parent_conv_id"))
    ends = _joined_ids(paths.where("ends").select(*NAME, "conv"))
    return (nodes.select("*", *parent).join(totals, NAME).join(children, NAME, "left").join(ends, NAME, "left")
            .join(parents, ["pa", "pb"], "left")
            .select(F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                    F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
