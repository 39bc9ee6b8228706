"""The corpus pipeline on small made-up documents: empty tables, and columns named like those that stages add."""

import random
import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

ADDED = ["score", "n_lines", "n_removed", "n_words", "n_hit", "matches", "contaminated", "key", "row", "label"]


def sentence(rng):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(12)).capitalize() + "."


@pytest.fixture(scope="module")
def folder(spark):
    path, rng = tempfile.mkdtemp(prefix="shelfwise-pipeline-"), random.Random(5)
    texts = [" ".join(sentence(rng) for _ in range(8)) for _ in range(60)]
    item = " ".join(sentence(rng) for _ in range(2))
    texts += [texts[0], texts[1] + " Last word.", item, None, ""]
    junk = [" ".join(rng.choice(["$$$", "###", "win", "click"]) + str(rng.random()) for _ in range(60)) for _ in range(60)]
    rows = [*enumerate(texts), *enumerate(junk, 100)]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars long")
    docs.select("*", *[F.concat(F.lit(f"{c} of "), "doc_id").alias(c) for c in ADDED]).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(i, int(i < 60)) for i in [*range(60), *range(100, 160)]], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_columns_and_take_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        assert out.columns[:len(docs.columns)] == docs.columns
        rows = out.collect()
        assert all(r[c] == f"{c} of {r.doc_id}" for r in rows for c in ADDED)
        left[name] = {r.doc_id: r for r in rows}
    assert left["repeated lines"][60].text == "" and left["repeated lines"][60].n_chars == 0
    assert left["repeated lines"][5].n_chars == len(left["repeated lines"][5].text)
    assert {60, 61}.isdisjoint(left["near duplicates"]) and {0, 1, 59} <= left["near duplicates"].keys()
    assert set(range(65)) - left["benchmark"].keys() == {62}
    whole = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert len(whole & set(range(60))) >= 57 and len(whole & set(range(100, 160))) <= 3 and 62 not in whole


def test_empty_documents_pass_through(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
