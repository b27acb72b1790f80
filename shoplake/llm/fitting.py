"""Fitting small models on a bounded sample of labelled documents."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(folds: int, fold: int) -> Column:
    """Whether a row's crc32(doc_id as text) leaves the remainder `fold`; false without a doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def sample_of(labels: DataFrame, documents: DataFrame, rows: int) -> DataFrame:
    """The texts and labels of `rows` labelled documents, always the same ones: columns text and label.

    `labels` has doc_id and label. Rows with a null in either are left out, and
    of repeated ones one stays.
    """
    chosen = labels.dropna().dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    # At most `rows` narrow rows are broadcast; only the texts they name are moved.
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def fit(sample: DataFrame, learn: Callable[[pa.Table], Any]) -> Any:
    """Run `learn` on a bounded sample in one task and return its model, or None for an empty sample."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if held:
            yield pa.record_batch({"model": pa.array([pickle.dumps(learn(pa.Table.from_batches(held)))], pa.large_binary())})

    found = sample.repartition(1).sortWithinPartitions("label", "text").mapInArrow(run, "model binary").collect()
    return pickle.loads(found[0].model) if found else None
