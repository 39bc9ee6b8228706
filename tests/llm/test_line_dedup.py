"""Repeated passages inside long sentences, in documents of every size, and frequent ones. The texts are made up."""

import random

from shelfwise.llm import line_dedup
from shelfwise.llm.line_dedup import drop_repeated_lines


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(n))


def test_parts_of_long_sentences(spark):
    passage = prose(0, 80)
    texts = [f"{prose(k, 7 * k)} {passage} {prose(-k, 30)}" for k in range(1, 25)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(drop_repeated_lines(docs).collect())
    assert rows[0].text == texts[0]
    for row, text in zip(rows[1:], texts[1:]):
        assert len([w for w in passage.split() if w in row.text.split()]) < 50
        assert row.text.startswith(text[:40]) and row.text.endswith(text[-40:])


def test_frequent_windows_go_like_others(spark, monkeypatch):
    texts = [f"{prose(k, 9)}.\n{prose(k % 5, 40)}.\nNo. Yes. No.\n" + "Same line here.\n" * (k % 7) for k in range(60)] + [None, ""]
    docs = spark.createDataFrame([(k // 2 if k else None, t, "x") for k, t in enumerate(texts)] + [(3, texts[6], "x")],
                                 "doc_id long, text string, spans string")
    found = []
    for frequent in (0, 3, 1000):
        monkeypatch.setattr(line_dedup, "FREQUENT", frequent)
        found.append(sorted(map(str, drop_repeated_lines(docs).collect())))
    assert found[0] == found[1] == found[2] and len(found[0]) == 63
