"""From raw documents to token ids: a training corpus in five stages.

Each stage takes what the one before kept. Every stage but the last returns
the columns of the documents table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.byte_bpe import encode
from shelfwise.llm.decontamination import remove_contaminated
from shelfwise.llm.frames import written
from shelfwise.llm.jobs import multilingual_ranks, read
from shelfwise.llm.line_dedup import drop_repeated_lines
from shelfwise.llm.near_duplicates import keep_one_of_each
from shelfwise.llm.quality import train_quality

GOOD = 0.7


def packed(docs: DataFrame) -> DataFrame:
    """Key and text, with the other columns packed away so that they can't clash with those that an operator adds."""
    return docs.select("doc_id", "text", F.struct("doc_id", *[F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]).alias("row"))


def unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select([F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in columns])


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the labelled ones, gives less than 0.7."""
    model = train_quality(docs, read(spark, folder, "labels"))
    return unpacked(model.score(packed(docs)).where(F.col("score") >= GOOD), docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document, or an earlier part of the same one, already has."""
    kept = unpacked(drop_repeated_lines(packed(docs)), docs.columns)
    if "n_chars" not in docs.columns:
        return kept
    return kept.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of texts that share four fifths of their five-word n-grams."""
    return keep_one_of_each(docs)


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    return remove_contaminated(docs, read(spark, folder, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of each text."""
    return encode(docs, multilingual_ranks(), offsets=False)


STAGES = [
    ("quality", keep_good_texts),
    ("repeated lines", remove_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark", remove_benchmark_texts),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each one written and read again."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
