"""Passages shared by documents, against a plain search over all of them. The texts are made up."""

import random
import re

import pytest

from shelfwise.llm import substring_dedup
from shelfwise.llm.substring_dedup import drop_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def text_of(seed, n):
    return " ".join(random.Random(seed).choices([f"w{i}" for i in range(300)], k=n))


def removed_words(rows, length):
    words = [(r.doc_id if r.doc_id is not None else float("-inf"), WORD.findall(r.text or "")) for r in rows]
    first = {}
    for d, w in words:
        for k in range(len(w) - length + 1):
            p = tuple(w[k:k + length])
            first[p] = min(first.get(p, d), d)
    gone = [{k + j for k in range(len(w) - length + 1) if first[tuple(w[k:k + length])] < d for j in range(length)} for d, w in words]
    return [([x for k, x in enumerate(w) if k not in g], len(g)) for (_, w), g in zip(words, gone)]


@pytest.mark.parametrize("length", [13, 6, 1])
@pytest.mark.parametrize("bucket", [substring_dedup.BUCKET_BYTES, 2000])
def test_equals_plain_search(spark, monkeypatch, length, bucket):
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", bucket)
    common = text_of(0, 40)
    texts = [None, "", "  \n", common, f"Start\there {common}\n\nend", text_of(1, 12), text_of(1, 12), text_of(2, 13), text_of(2, 13),
             common.upper(), " ".join(["same"] * 60), " ".join(["same"] * 30), "a\0b " + text_of(3, 20), "a " + text_of(3, 20),
             *[f"{text_of(i, 15)} {' '.join(common.split()[i % 9:i % 9 + 14])}\x1f{text_of(i + 1, 15)} é中🙂 " for i in range(10, 50)]]
    rows = [(i * 3 % 53, t, "x", i) for i, t in enumerate(texts)] + [(None, common, "y", 0), (7, texts[4], "z", 1), (7, texts[4], "z", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, N_removed string, bucket int").repartition(3)
    before = sorted(docs.collect(), key=str)
    found = drop_repeated_passages(docs, length)
    assert found.columns == ["doc_id", "text", "bucket", "n_words", "n_removed"]
    expected = sorted((str(r.doc_id), r.bucket, r.text is None, kept, len(WORD.findall(r.text or "")), n)
                      for r, (kept, n) in zip(before, removed_words(before, length)))
    assert sorted((str(r.doc_id), r.bucket, r.text is None, WORD.findall(r.text or ""), r.n_words, r.n_removed) for r in found.collect()) == expected


def test_kept_text_is_unchanged(spark):
    passage = text_of(5, 13)
    docs = spark.createDataFrame([(1, passage), (2, f" One\n two  {passage}  three\t\n"), (3, "No  repeats\n\n here ")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in drop_repeated_passages(docs).collect()} == {1: passage, 2: " One\n two  three\t\n", 3: "No  repeats\n\n here "}


def test_empty_table(spark):
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
