"""Prepares a corpus for training: from raw documents to token ids.

Each stage takes (spark, documents, folder) and works on what the one before it
kept. `folder` holds the labels and benchmark tables. All stages but the last
return the columns of documents. Documents are dropped by doc_id: rows that
share one go together, and rows without one are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.llm.bpe import encode_documents, tokenizer_file
from shoplake.llm.decontamination import benchmark_hits
from shoplake.llm.fuzzy_lines import drop_repeated_lines
from shoplake.llm.near_documents import near_duplicates
from shoplake.llm.scratch import small_side, stored
from shoplake.llm.toxic_spans import toxicity


def _without(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    return documents.join(small_side(stored(rejected.select("doc_id").distinct())), "doc_id", "left_anti").select(documents.columns)


def drop_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that don't score as toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return _without(documents, toxicity(documents, labels).filter("predicted = 1"))


def drop_lines(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """All documents, with one line left of each group of similar lines."""
    return drop_repeated_lines(documents)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return _without(documents, near_duplicates(documents).filter("not kept"))


def drop_contaminated(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no window of benchmark text."""
    return _without(documents, benchmark_hits(documents, spark.read.parquet(f"{folder}/benchmark.parquet")).filter("n_hit > 0"))


def encode(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with digests of the ids and of the decoded text."""
    return encode_documents(documents, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in `folder`; each reads what the one before it stored."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        documents = stage(spark, documents, folder)
        if place < len(STAGES) - 1:
            documents = stored(documents)
    return documents
