"""Exact copies of documents, found by content hash and confirmed byte by byte."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.lookups import looked_up
from shoplake.llm.scratch import stored

EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def content_hash(text: Column) -> Column:
    """128 bits that stand for a text's bytes."""
    return F.unhex(F.md5(text))


def exact_copies(documents: DataFrame, hash_of: Callable[[Column], Column] = content_hash) -> DataFrame:
    """Per document: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are copies if all their bytes are equal; a null text counts as empty.
    Of each group of copies the row with the largest doc_id stays. Rows are
    grouped by `hash_of` their text first, so that only texts with a partner are
    shuffled; these are then compared whole, so a hash that two texts share joins
    nothing. Copies are combined before each shuffle.

    Exactly repeated rows count towards group_size and are kept or dropped
    together. Rows without a doc_id stay only if no copy has one. An empty table
    gives an empty result; extra columns are ignored.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), hash_of(text).alias("hash"), text.alias("bytes"))
    rows = stored(texts.select("doc_id", "hash", F.sha2("bytes", 256).alias("text_sha256")))
    shared = stored(rows.groupBy("hash").agg(F.count("*").alias("rows")).filter("rows > 1"))

    partnered = looked_up(texts, shared, ["hash"], "rows", "doc_id").filter("rows IS NOT NULL").drop("rows")
    groups = _groups(partnered)
    by_hash = stored(groups.groupBy("hash").agg(
        F.count("*").alias("texts"), F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    ))
    found = looked_up(rows, by_hash, ["hash"], "group_size", "doc_id")
    clashes = by_hash.filter("texts > 1").select("hash", F.col("group_size").alias("rows"))
    if clashes.head(1):
        clashing = looked_up(texts, clashes, ["hash"], "rows", "doc_id").filter("rows IS NOT NULL").drop("rows")
        told_apart = looked_up(clashing, stored(_groups(clashing)), ["hash", "bytes"], "group_size", "doc_id")
        columns = ["doc_id", "text_sha256", "keep_id", "group_size"]
        found = found.filter("texts IS NULL OR texts = 1").select(*columns).union(
            told_apart.withColumn("text_sha256", F.sha2("bytes", 256)).select(*columns)
        )
    size = F.coalesce("group_size", F.lit(1).cast("long"))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id", keep.alias("keep_id"), size.alias("group_size"), F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256"
    )


def _groups(texts: DataFrame) -> DataFrame:
    return texts.groupBy("hash", "bytes").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))


def exact_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of exact copies in the documents table in `folder`."""
    return exact_copies(spark.read.parquet(f"{folder}/documents.parquet"))
