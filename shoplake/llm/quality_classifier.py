"""Quality scores by supervised subword embeddings.

Every word and every run of three to five characters has a learned vector,
found by its hash. A document is the average of its vectors, and a softmax
layer turns that into the probability of good quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.fitting import fit, in_fold, sample_of
from shoplake.llm.words import VISIBLE_CASED, Block, character_runs, find_words, letter_hashes, prefix_hashes, text_blocks

FOLDS, HELD_OUT_FOLD = 5, 0
#: Labelled documents to learn from, at most.
SAMPLE_DOCUMENTS = 4000
#: A document is called good from this score on.
GOOD_FROM = 0.3
NGRAMS = (3, 4, 5)
HASH_BITS = 18
DIMENSIONS = 8
EPOCHS = 6
RATE = 0.5


class Embeddings(NamedTuple):
    """`logits` holds each vector's contribution to the log-odds: the averaging and the layer are both linear."""

    logits: np.ndarray
    bias: float


def _features(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text bounds and hashed features, for words and for each length of character runs."""
    shift = np.uint64(64 - HASH_BITS)
    words = find_words(block, VISIBLE_CASED)
    yield np.searchsorted(words.row, np.arange(len(block.ends) + 1)), (words.hash >> shift).astype(np.int32)
    prefix = prefix_hashes(letter_hashes(block.data, lower=False))
    for size in NGRAMS:
        counts, hashes = character_runs(block, prefix, size)
        yield np.r_[0, np.cumsum(counts)], (hashes >> shift).astype(np.int32)


def _learn(sample: pa.Table) -> Embeddings:
    documents = []
    for block in text_blocks(sample["text"]):
        parts = list(_features(block))
        for row in range(len(block.ends)):
            found = np.concatenate([own[bounds[row] : bounds[row + 1]] for bounds, own in parts])
            values, counts = np.unique(found, return_counts=True)
            documents.append((values, (counts / max(1, len(found))).astype(np.float32)))
    labels = np.array(sample["label"].to_pylist(), np.int64)
    rng = np.random.default_rng(7)
    vectors = rng.normal(0, 0.1, (1 << HASH_BITS, DIMENSIONS)).astype(np.float32)
    layer, bias = rng.normal(0, 0.5, (DIMENSIONS, 2)), np.zeros(2)
    # Both classes pull equally, however rare one is.
    pull = len(labels) / (2 * np.maximum(1, np.bincount(labels, minlength=2)))
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for i in rng.permutation(len(labels)).tolist():
            values, share = documents[i]
            mean = share @ vectors[values]
            logits = mean @ layer + bias
            p = np.exp(logits - logits.max())
            error = p / p.sum()
            error[labels[i]] -= 1
            error *= rate * min(5.0, pull[labels[i]])
            # Each vector moves by its share of the document, on the scale of its largest one.
            step = np.outer(share / np.sqrt(share @ share or 1.0), layer @ error)
            layer -= np.outer(mean, error)
            bias -= error
            vectors[values] -= step
    return Embeddings((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, score (0 to 1, higher for good quality) and predicted (1 from 0.3 on).

    Learns from `labels` (doc_id, quality 0 or 1) outside the held-out fold.
    Null and empty texts get the score of a text without features. With nothing
    to learn from every score is 0.5. Repeated rows are scored once each; extra
    columns are ignored.
    """
    known = labels.filter(~in_fold(FOLDS, HELD_OUT_FOLD)).select("doc_id", F.col("quality").cast("int").alias("label"))
    model = fit(sample_of(known, documents, SAMPLE_DOCUMENTS), _learn) or Embeddings(np.zeros(1 << HASH_BITS, np.float32), 0.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                total, n = np.zeros(len(block.ends)), np.zeros(len(block.ends))
                for bounds, found in _features(block):
                    sums = np.r_[0.0, np.cumsum(model.logits[found], dtype=np.float64)]
                    total += sums[bounds[1:]] - sums[bounds[:-1]]
                    n += np.diff(bounds)
                score = 1 / (1 + np.exp(-np.clip(total / np.maximum(1, n) + model.bias, -50, 50)))
                yield pa.record_batch({"doc_id": batch["doc_id"].slice(block.first, len(n)), "held_out": batch["held_out"].slice(block.first, len(n)), "score": score})

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), in_fold(FOLDS, HELD_OUT_FOLD).alias("held_out"), "text")
    scored = rows.mapInArrow(run, "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of the documents table in `folder`, learned from its labels table."""
    return quality_scores(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
