"""Each operator against a plain version of itself, on small rows with nulls, empty texts, repeats and clashing columns."""

import os
import random
import re
from itertools import combinations

import pytest
import tiktoken

from shelfwise.llm.byte_bpe import SPLIT, ByteBpe, decode, encode
from shelfwise.llm.components import connected_components
from shelfwise.llm.decontamination import find_contamination, remove_contaminated
from shelfwise.llm.line_dedup import drop_repeated_lines
from shelfwise.llm.near_duplicates import keep_one_of_each, link_near_duplicates
from shelfwise.llm.nearest import top_matches
from shelfwise.llm.sharding import interleave

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
WORDS = [f"w{i}" for i in range(400)]


def text_of(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def frame(spark, texts, **extra):
    """Made-up documents: null and empty texts, a repeated row, and columns named like an operator's own."""
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, "x") for i, t in enumerate([None, "", "...", *texts])]
    rows.append(rows[-1])
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words string").repartition(3)


def test_texts_of_one_repeated_word_are_matched_in_little_memory(spark):
    docs = spark.createDataFrame([(0, "ha " * 100_000), (1, "ha " * 12), (2, "so " + "ha " * 13)], "doc_id long, text string")
    items = spark.createDataFrame([("a", "ha " * 5000), ("b", "ha ha")], "item_id string, text string")
    long, short, edge = sorted(find_contamination(docs, items).collect())
    # Each way to lay one text along the other is one match, as long as they overlap.
    assert (long.n_hit, len(long.matches)) == (100_000, 100_000 - 12 + 5000 - 13 + 99_999)
    assert max(m.n_words for m in long.matches) == 5000
    assert (short.n_hit, len(short.matches), edge.n_hit, edge.n_words) == (12, 11, 13, 14)


def test_contamination_equals_plain_search(spark):
    items = [text_of(1, 30), text_of(2, 20), "Short ONE here", None, "", text_of(1, 30)]
    texts = [f"{text_of(9, 40)} {items[0]} {text_of(8, 5)}", text_of(3, 50), "a short one HERE now", items[1],
             " ".join(items[0].split()[5:18]) + " " + text_of(5, 300)]
    docs, bench = frame(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    split = lambda t: re.findall(r"[a-z0-9]+", (t or "").lower())
    windows = {}
    for i, item in enumerate(items):
        words = split(item)
        for k in range(max(len(words) - 13, 0) + 1 if words else 0):
            windows.setdefault(tuple(words[k:k + 13]), set()).add(str(i))
    for limit in (8 << 20, 100):  # one pass, and several
        for row in find_contamination(docs, bench, block_bytes=limit).collect():
            words, hit, found = split(row.text), set(), set()
            for w, ids in windows.items():
                for k in range(len(words) - len(w) + 1):
                    if tuple(words[k:k + len(w)]) == w:
                        hit.update(range(k, k + len(w)))
                        found |= ids
            assert (row.n_words, row.n_hit, {m.item_id for m in row.matches}) == (len(words), len(hit), found)
            assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))
    clean = remove_contaminated(docs, bench)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [0, 1, 2, 4, 7, 7]
    opening = frame(spark, [" ".join(items[0].split()[:5])])  # opens like an item, and matches none
    assert find_contamination(opening, bench.where("item_id = 0")).where("n_hit > 0").count() == 0
    assert find_contamination(docs.limit(0), bench).count() == 0
    assert find_contamination(docs, bench.limit(0)).where("contaminated").count() == 0


def test_shards_match_the_mixture(spark):
    docs = frame(spark, [text_of(i, 3) for i in range(300)])
    rows = interleave(docs, 7).collect()
    shards = [[r for r in rows if r.shard == s] for s in range(7)]
    assert len(rows) == docs.count() and max(map(len, shards)) - min(map(len, shards)) <= 1
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards)
    for source in ("s0", "s1", "s2", None):
        counts = [sum(r.source == source for r in s) for s in shards]
        assert max(counts) - min(counts) <= 2
    again = interleave(docs.repartition(5), 7).collect()
    assert sorted((r.doc_id, r.shard, r.slot) for r in rows) == sorted((r.doc_id, r.shard, r.slot) for r in again)
    assert interleave(docs.limit(0), 7).count() == 0


def test_line_dedup_equals_plain_version(spark):
    passage = "".join(text_of(i, 12) + ". " for i in range(50, 55))
    texts = [f"{text_of(1, 9)}.\n{passage}{text_of(2, 9)}.\n", f"{text_of(3, 9)}.\n{passage}end here.\n{passage}", passage,
             text_of(4, 30), "Yes. No. Yes. No. Yes."]
    docs = frame(spark, texts)
    got = drop_repeated_lines(docs).collect()
    split = lambda t: [x for x in re.split(r"(?<=\n)|(?<=[.!?] )", t) if x] or [""]
    first, windows = {}, []
    for row in sorted({(r.doc_id, r.text) for r in docs.collect() if r.text is not None}):
        lines = [x.strip() for x in split(row[1])]
        for k in range(max(len(lines) - 3, 0) + 1):
            w = tuple(lines[k:k + 3])
            if sum(map(len, w)) >= 40:
                first.setdefault(w, (row[0], k))
                windows.append((w, row[0], k))
    gone = {(d, k + j) for w, d, k in windows if first[w] != (d, k) for j in range(3)}
    before = {r.doc_id: r.text for r in docs.collect()}
    for row in got:
        old = before[row.doc_id]
        assert row.text == (None if old is None else "".join(x for k, x in enumerate(split(old)) if (row.doc_id, k) not in gone))
    assert len(got) == docs.count() and drop_repeated_lines(docs.limit(0)).count() == 0


def test_line_dedup_finds_copies_of_short_lines(spark):
    poem = "".join(f"w{i} go.\n\n" for i in range(30))
    docs = spark.createDataFrame(list(enumerate([poem, poem, f"Another start here.\n{poem}", "So it is.", "So it is.", "Yes. No. Yes. So it is."])), "doc_id long, text string")
    got = [r.text for r in sorted(drop_repeated_lines(docs).collect())]
    assert got == [poem, "", "Another start here.\n", "So it is.", "", "Yes. No. Yes. So it is."]


def test_near_duplicates_equal_all_pairs(spark):
    rng, texts = random.Random(4), []
    for group in range(6):
        words = text_of(group, 80).split()
        for _ in range(30 if group == 0 else 4):  # the first group is cut into blocks
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(80)] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    docs = frame(spark, texts)
    grams = {}
    for r in docs.collect():
        w = re.findall(r"[a-z0-9]+", (r.text or "").lower())
        grams.setdefault(r.doc_id, []).append(frozenset(tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))) if w else frozenset())
    rows = [(d, s) for d, sets in grams.items() for s in sets]
    root, links = {d: d for d in grams}, dict.fromkeys(grams, 0)
    for (a, s), (b, t) in combinations(rows, 2):
        if s == t or len(s & t) >= 0.8 * len(s | t):
            links[a] += 1
            links[b] += a != b
            low, high = sorted((root[a], root[b]))
            root = {d: low if r == high else r for d, r in root.items()}
    got = link_near_duplicates(docs).collect()
    assert {(r.doc_id, r.class_id, r.n_links) for r in got} == {(d, root[d], links[d]) for d in grams}
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(root.values()))
    assert link_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 130)] + [(7, k) for k in range(1, 6)] + [(50, 50)]
    found = {(r.node, r.root) for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {(i, 100) for i in range(100, 131)} | {(k, 1) for k in (1, 2, 3, 4, 5, 7)}


def test_top_matches_equal_all_products(spark):
    rng = random.Random(6)
    vectors = [(i, [float(rng.randrange(-9, 9)) for _ in range(4)]) for i in range(300)]
    vectors += [(i, [1.0, 2.0, 3.0, 4.0]) for i in range(300, 1500)]  # one very common vector
    odd = [(1501, None), (1502, [1.0, None, 0.0, 0.0]), (1503, [float("nan")] * 4), (1504, [float("inf")] * 4), (None, [9.0] * 4), vectors[20]]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").repartition(3)
    got = {(r.query_id, r["rank"], r.vec_id, r.score) for r in top_matches(df, df.vec_id % 20 == 0).collect()}
    expected = set()
    for q, v in vectors[::20]:
        best = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in vectors if i != q)[:5]
        expected |= {(q, n, i, -s) for n, (s, i) in enumerate(best, 1)}
    assert got == expected
    assert top_matches(df.limit(0), df.vec_id % 20 == 0).count() == 0
    assert top_matches(df.where("vec_id in (0, 1, 2)"), df.vec_id == 0).count() == 2


def test_tokens_equal_tiktoken_and_decode_to_the_text(spark):
    lines = open(RANKS).read().splitlines()
    bpe = ByteBpe(lines)
    reference = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks={t: i for i, t in enumerate(bpe.bytes_of)}, special_tokens={})
    rng = random.Random(8)
    texts = ["".join(rng.choices("ab1 -=\n\t'sé中🙂\u0085\x1c ", k=rng.randrange(60))) for _ in range(3000)] + ["a" * 20_000, "<|endoftext|>"]
    docs = frame(spark, texts)
    rows = decode(encode(docs, RANKS), RANKS).collect()
    assert len(rows) == docs.count()
    for r in rows:
        text = r.text or ""
        assert r.ids == reference.encode_ordinary(text) and bytes(r.decoded) == text.encode()
        assert r.starts == reference.decode_with_offsets(r.ids)[1]


@pytest.mark.parametrize("n", [0, 1])
def test_tiny_tables(spark, n):
    docs = frame(spark, []).limit(n)
    assert encode(docs, RANKS).count() == keep_one_of_each(docs).count() == n
