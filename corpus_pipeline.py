"""Clean, deduplicate, decontaminate, pseudonymise and pack a document corpus.

Each stage takes the documents that the one before it kept. `run` writes every stage's result as Parquet in the folder
that spark.checkpoint.dir names and reads it again for the next stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from landcheck.llm import decontamination, packing, pseudonyms, quality, queries, similarity
from landcheck.session import shared_dir


def _apart(docs: DataFrame) -> DataFrame:
    """The text beside one column with all others, whose names then can't clash with an operator's."""
    return docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("row"), "text")


def _joined(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*(F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in columns))


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = queries.quality_model(queries.read(spark, sf_dir, "documents"), queries.read(spark, sf_dir, "labels"))
    return _joined(quality.score_quality(_apart(docs), model).where("predicted = 1"), docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and one row of it if the table repeats it."""
    groups = similarity.similar_documents(docs).where("doc_id = component_id").select("doc_id")
    kept = docs.join(groups, "doc_id", "left_semi").select(docs.columns)
    # Only a table that repeats documents needs its texts shuffled for this.
    return kept if docs.groupBy("doc_id").count().where("count > 1").isEmpty() else kept.dropDuplicates(["doc_id"])


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontamination.without_benchmark(docs, queries.read(spark, sf_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms."""
    return _joined(pseudonyms.pseudonymise(_apart(docs), queries.pseudonym_key()), docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack(docs, queries.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", good_documents),
    ("near duplicates", one_of_each),
    ("benchmark", without_benchmark),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    shared = shared_dir(spark).rstrip("/")
    docs = queries.read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{shared}/corpus-{uuid.uuid4().hex}-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
