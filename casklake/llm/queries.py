"""Queries that run each operator on a full table, read from ``<table>.parquet`` in a corpus directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casklake.llm import (
    decontamination,
    lexicon,
    line_dedup,
    passage_dedup,
    piece_encoding,
    repeated_bytes,
    simhash,
    token_counts,
    toxicity,
    vector_search,
)
from casklake.llm.piece_model import PieceModel


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for every 20th vector, after quantizing to integer steps of 1/64."""
    quantized = vector_search.quantize(F.col("embedding"), 64).alias("embedding")
    vectors = table(spark, sf_dir, "embeddings").select("vec_id", quantized)
    return vector_search.find_top_inner_products(
        vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20
    )


def repeated_byte_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all duplicated 200-byte substrings and return per-document counts and a digest of the remaining bytes."""
    deduplicated = repeated_bytes.remove_repeated_bytes(
        _texts(spark, sf_dir), min_length=200
    )
    n_spans = F.size("spans").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode to the original text."""
    return piece_encoding.encode(_texts(spark, sf_dir), PieceModel.load()).drop("text")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams and a digest of the matching item ids."""
    contamination = decontamination.find_contamination(
        _texts(spark, sf_dir), table(spark, sf_dir, "benchmark"), window=10
    )
    n_items = F.size("items").cast("long").alias("n_items")
    digest = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its near-duplicate group (Hamming distance at most 3)."""
    groups = simhash.near_duplicate_groups(
        _texts(spark, sf_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate paragraphs and passages, keeping first occurrences, and report each document's removed spans."""
    return passage_dedup.remove_repeated_passages(_texts(spark, sf_dir))


def word_piece_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words, greedy WordPiece tokens and unknown words in each document."""
    vocabulary = token_counts.WordPieceVocabulary.from_piece_model(PieceModel.load())
    return token_counts.count_tokens(
        table(spark, sf_dir, "documents"), vocabulary
    ).drop("text")


def repeated_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate chunks of lines, keeping first occurrences, and report how much was removed from each document."""
    return line_dedup.remove_repeated_chunks(_texts(spark, sf_dir))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with one third of the labels held out."""
    scored = toxicity.score_toxicity(
        _texts(spark, sf_dir), toxicity_model(spark, sf_dir)
    )
    predicted = (
        (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted")
    )
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the corpus labels, excluding those held out for evaluation."""
    return lexicon.train_toxicity_model(
        _texts(spark, sf_dir), table(spark, sf_dir, "labels").filter(~_is_held_out())
    )


def _texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return table(spark, sf_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
