"""The trie of conversation openings against one built in memory. The turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from shelfwise.llm import prefix_trie
from shelfwise.llm.prefix_trie import build_prefix_trie


def plain(sequences):
    members, below = defaultdict(list), defaultdict(list)
    for c, turns in sequences.items():
        for k in range(len(turns) + 1):
            members[tuple(turns[:k])].append(c)
    totals = {}
    for p in sorted(members, key=len, reverse=True):
        saved = (len(members[p]) - 1) * len(p[-1][1].split(" ")) if p and p[-1][1] else 0
        totals[p] = (sum(totals[k][0] for k in below[p]) or 1, saved + sum(totals[k][1] for k in below[p]))
        if p:
            below[p[:-1]].append(p)
    return sorted((min(c), len(p), min(members[p[:-1]]) if p else None, len(c), len(below[p]), *totals[p], hashlib.sha256(
        ",".join(str(x) for x in sorted(c) if len(sequences[x]) == len(p)).encode()).hexdigest()) for p, c in members.items())


@pytest.mark.parametrize("piece", [64, 3, 1])
def test_equals_a_trie_in_memory(spark, monkeypatch, piece):
    monkeypatch.setattr(prefix_trie, "PIECE", piece)
    monkeypatch.setattr(prefix_trie, "IDS", 4)
    rng = random.Random(5)
    sequences = {c: [(rng.choice(["user", "assistant"]), rng.choice(["yes", "no way", ""])) for _ in range(rng.choice([1, 2, 5, 9]))]
                 for c in range(-5, 60)}
    long = [("user", f"line {k}") for k in range(20)]
    sequences |= {c: long[:20 - c % 3] for c in range(60, 90)}  # many copies of long conversations
    rows = [(c, k if k else None, r, t or None, "x") for c, turns in sequences.items() for k, (r, t) in enumerate(turns)]
    rows += [(None, 1, "user", "nobody", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(3)
    silent = spark.createDataFrame([(100,), (101,), (3,), (None,)], "conv_id long")
    assert sorted(map(tuple, build_prefix_trie(turns, silent).collect())) == plain(sequences | {100: [], 101: []})


def test_small_tables(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert build_prefix_trie(none).count() == 0
    [root] = build_prefix_trie(none, spark.createDataFrame([(4,), (2,)], "conv_id long")).collect()
    assert tuple(root)[:7] == (2, 0, None, 2, 0, 1, 0) and root.ends_sha256 == hashlib.sha256(b"2,4").hexdigest()
