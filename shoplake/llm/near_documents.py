"""Near-duplicate documents by min-max hashing of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.near_groups import band_keys, distinct_elements, near_groups
from shoplake.llm.scratch import stored
from shoplake.llm.words import VISIBLE, Block, find_words, mix, shingles, text_blocks

SHINGLE_WORDS = 5
#: Links need this Jaccard similarity, in per cent.
SIMILAR_PERCENT = 75
#: Each permutation gives two signature values, its smallest and its largest hash.
PERMUTATIONS = 60
#: Values per band. With 24 bands of 5, a pair at the threshold shares one with probability 0.998.
BAND_WIDTH = 5

_MULTIPLIERS = (mix(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def word_shingles(block: Block) -> tuple[np.ndarray, np.ndarray]:
    return shingles(find_words(block, VISIBLE), SHINGLE_WORDS)


def min_max_signatures(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Minimum and maximum of each set under every permutation of 32-bit values."""
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), 2 * PERMUTATIONS), np.uint32)
    for k, factor in enumerate(_MULTIPLIERS):
        permuted = values * factor
        out[:, 2 * k] = np.minimum.reduceat(permuted, starts)
        out[:, 2 * k + 1] = np.maximum.reduceat(permuted, starts)
    return out


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch["text"]):
            rows, hashes = distinct_elements(*word_shingles(block))
            sizes = np.bincount(rows, minlength=len(block.ends))
            full = np.flatnonzero(sizes)
            total, mixed = np.zeros((2, len(sizes)), np.int64)
            bands = [None] * len(sizes)
            if len(full):
                starts = np.r_[0, np.cumsum(sizes[full])[:-1]]
                total[full] = np.add.reduceat(hashes, starts).view(np.int64)
                mixed[full] = np.add.reduceat(mix(hashes), starts).view(np.int64)
                signatures = min_max_signatures(hashes, starts)
                for row, keys in zip(full.tolist(), band_keys(signatures, BAND_WIDTH)):
                    bands[row] = keys
            yield pa.record_batch({
                "id": batch["id"].slice(block.first, len(sizes)),
                "n_shingles": sizes, "total": total, "mixed": mixed,
                "bands": pa.array(bands, pa.list_(pa.int64())),
            })


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id and kept.

    Documents are linked if their sets of 5-word shingles have a Jaccard
    similarity of at least 0.75; component_id is the smallest doc_id that links
    lead to, and kept marks the document that bears it. ASCII capitals count as
    small letters. A text with one to four words has its whole sequence as its
    only shingle; null, empty and blank texts have none and stand alone.

    Repeated rows give repeated results. Rows without a doc_id take part as
    copies of others, but a component of such rows alone has no id and keeps all.
    Extra columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    schema = "id long, n_shingles long, total long, mixed long, bands array<long>"
    sketches = stored(texts.mapInArrow(_sketches, schema))
    same_set = ["n_shingles", "total", "mixed"]
    # Equal sets are one item from here on, under their smallest id.
    items = (
        sketches.filter("n_shingles > 0 and id is not null").groupBy(*same_set)
        .agg(F.min("id").alias("item"), F.first("bands").alias("bands"))
    )
    items = stored(items)
    groups = near_groups(items.select(F.col("item").alias("id"), "bands"), texts, word_shingles, SIMILAR_PERCENT)
    groups = items.select(*same_set, "item").join(groups.select(F.col("id").alias("item"), "component"), "item", "left")
    groups = groups.select(*same_set, F.coalesce("component", "item").alias("component"))
    return (
        sketches.select("id", *same_set).join(groups, same_set, "left")
        .select(
            F.col("id").alias("doc_id"), "n_shingles",
            F.coalesce("component", "id").alias("component_id"),
            F.coalesce("component", "id").eqNullSafe(F.col("id")).alias("kept"),
        )
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents table in `folder`."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
