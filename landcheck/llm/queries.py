"""The package's operators over a folder of tables: each function takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession, functions as F

from landcheck.llm import (
    best_fit,
    decontamination,
    language,
    lines,
    packing,
    phrases,
    pseudonyms,
    quality,
    ranked_search,
    resampling,
    scoring,
    similarity,
    substrings,
)
from landcheck.llm.sampling import fold


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key() -> str:
    """The secret key of all pseudonyms, from the environment variable PSEUDONYM_KEY.

    Without it each run has a key of its own, so equal values stay linked within the run only.
    """
    return os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language and its score for every document; one fold of four is held out from learning."""
    docs = read(spark, folder, "documents")
    held_out = fold("doc_id", 4) == 2
    pieces = language.read_pieces(tokenizer_file("piece_bpe_32k.model"))
    languages, chances = language.learn_languages(docs.where(~held_out), pieces)
    rows = docs.select("doc_id", held_out.alias("held_out"), "text")
    return language.identify(rows, pieces, languages, chances)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences of 2048 tokens."""
    return packing.pack(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; one fold of five is held out from learning."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    return quality.score_quality(docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "text"), quality_model(docs, labels)).drop("text")


def quality_model(docs: DataFrame, labels: DataFrame) -> tuple:
    """The quality classifier learned from the labelled documents outside the held-out fold."""
    labelled = labels.where((fold("doc_id", 5) != 0) & F.col("quality").isNotNull()).select("doc_id", F.col("quality").cast("int").alias("label"))
    return quality.learn_quality(docs.select("doc_id", "text").join(labelled, "doc_id"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words found in every document."""
    return decontamination.contamination_report(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced; PSEUDONYM_KEY in the environment holds the secret key."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, pseudonym_key())


def document_line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document; its source is its host."""
    return lines.line_quality(read(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one holds."""
    kept = phrases.without_repeats(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def documents_without_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier."""
    kept = substrings.without_repeats(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language model scores of every document; one fold of ten is held out from learning."""
    docs = read(spark, folder, "documents").select("doc_id", "text", (fold("doc_id", 10) != 0).alias("learned"))
    scores = scoring.score_texts(docs, "learned", tokenizer_file("byte_bpe_50k.json"))
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return similarity.similar_documents(read(spark, folder, "documents"))


def tightly_packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in as few sequences of 2048 tokens as best fit needs, cut only if longer than one."""
    return best_fit.pack(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark's texts; one in twenty is drawn and ranked."""
    drawn = resampling.resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark text best."""
    return ranked_search.search(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
