"""Ready-made jobs: each reads tables of a folder and returns its result as a DataFrame."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.byte_bpe import decode, encode
from shelfwise.llm.decontamination import find_contamination
from shelfwise.llm.hard_negatives import mine_hard_negatives
from shelfwise.llm.language_model import score_texts
from shelfwise.llm.line_dedup import drop_repeated_lines
from shelfwise.llm.near_duplicates import keep_one_of_each, link_near_duplicates
from shelfwise.llm.nearest import top_matches
from shelfwise.llm.quality import train_quality
from shelfwise.llm.secrets import find_secrets, train_secret_filter
from shelfwise.llm.sharding import interleave
from shelfwise.llm.substring_dedup import drop_repeated_passages
from shelfwise.llm.surrogates import replace_personal_data
from shelfwise.sources.tables import table_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def multilingual_ranks() -> str:
    """The rank file of the many-language vocabulary in the folder that TOKENIZER_DIR names."""
    return "file://" + os.path.join(os.path.abspath(os.environ["TOKENIZER_DIR"]), "byte_bpe_multi_50k.tiktoken")


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat benchmark items, and how much of them does."""
    found = find_contamination(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.filter(F.col("matches.item_id"), lambda x: x.isNotNull())))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "contaminated",
                        F.coalesce(F.array_max("matches.n_words"), F.lit(0)).alias("longest_match"))


def mixture_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight shards that hold the same mixture of sources."""
    docs = read(spark, folder, "documents")
    rows = docs.select("doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                       F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"))
    return interleave(rows, 8).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                      F.lit(None).cast("int").alias("grown_shard"), "source")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one, or an earlier part of it, already has."""
    return drop_repeated_lines(read(spark, folder, "documents").select("doc_id", "text"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    ranks = multilingual_ranks()
    docs = read(spark, folder, "documents").select("doc_id", "text")
    tokens = encode(docs, ranks, offsets=False).select("doc_id", "ids")

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [hashlib.sha256(np.asarray(x.values).astype("<u4").tobytes()).hexdigest() for x in batch.column("ids")]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_tokens": batch.column("n_tokens"),
                                   "ids_sha256": ids, "decoded_sha256": batch.column("decoded_sha256")})

    return (decode(tokens, ranks)
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("decoded_sha256"))
            .mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"))


def remainder(key: str, divisor: int):
    """A key's stable part: the CRC-32 of its text, modulo ``divisor``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of good quality; a quarter of the labels is kept out of the training."""
    docs, labels = read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "labels")
    held_out = F.coalesce(remainder("doc_id", 4) == 2, F.lit(False))
    model = train_quality(docs, labels.where(~held_out))
    return model.score(docs).select("doc_id", held_out.alias("held_out"), "score",
                                    (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links."""
    return link_near_duplicates(read(spark, folder, "documents").select("doc_id", "text"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each text's log10 probability by a model that has not seen a tenth of them, and by word counts alone."""
    held_out = F.coalesce(remainder("doc_id", 10) == 0, F.lit(False))
    scores = score_texts(read(spark, folder, "documents").select("doc_id", "text"), ~held_out, multilingual_ranks())
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def in_steps(vector: str) -> Column:
    """A vector with its components in whole steps of 1/256; null if one of them is null or not finite."""
    return F.when(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))),
                  F.transform(vector, lambda x: F.floor(x.cast("double") * 256)))


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors nearest to every fiftieth one, by the inner product of their components in steps of 1/256."""
    vectors = read(spark, folder, "embeddings")
    found = top_matches(vectors.select("vec_id", in_steps("embedding").alias("embedding")), F.col("vec_id") % 50 == 0)
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced. The key is for show: keep a real one secret."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return replace_personal_data(docs, b"example key").withColumn("n_entities", F.size("entities"))


def secrets_in_texts(spark: SparkSession, folder: str, labelled: DataFrame) -> DataFrame:
    """Credentials in every document, told from lookalikes by what ``labelled`` findings teach."""
    docs = read(spark, folder, "documents").select("doc_id", "source", "text")
    found = find_secrets(docs, train_secret_filter(labelled), path="source")
    return found.select("doc_id", "n_candidates", F.size("secrets").alias("n_secrets"), "secrets")


def hard_negatives(labelled: DataFrame) -> DataFrame:
    """Training triples for every hundredth vector: its best matches of the same label, each with the vectors of
    other labels that score at least four fifths as high but no higher."""
    return mine_hard_negatives(labelled.select("vec_id", "label", in_steps("embedding").alias("embedding")), F.col("vec_id") % 100 == 0)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in passages of an earlier one, with a digest of the words that stay."""
    left = drop_repeated_passages(read(spark, folder, "documents").select("doc_id", "text"))
    kept = F.filter(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.array_join(kept, " "), 256).alias("kept_sha256"))
