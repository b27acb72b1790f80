"""Language identification by a blended-spectrum string kernel.

Two texts are as similar as the n-grams of one to four characters that both
contain. Each text is compared with some landmark texts (the Nyström method),
and ridge regression on those similarities gives one score per language. A long
text has nearly every n-gram somewhere, whatever its language, so it is compared
piece by piece and its similarities are the averages over all pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.fitting import fit, in_fold, sample_of
from shoplake.llm.words import Block, character_edges, letter_hashes, prefix_hashes, run_hashes, text_blocks

FOLDS, HELD_OUT_FOLD = 4, 2
#: Labelled documents to learn from, and those among them that all texts are compared with, at most.
SAMPLE_DOCUMENTS = 1500
LANDMARKS = 128
NGRAMS = (1, 2, 3, 4)
HASH_BITS = 13
RIDGE = 0.01
#: Longer texts are cut into even pieces of at most this size.
PIECE_BYTES = 4096
#: Texts per matrix product, and pieces held at a time.
ROWS = 256
UNKNOWN = "und"


class Kernel(NamedTuple):
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray


def _present(block: Block) -> np.ndarray:
    """Which hashed n-grams each text has, scaled to length one per piece and averaged over its pieces; one row per text."""
    lengths = block.ends - block.starts
    pieces = np.maximum(1, -(-lengths // PIECE_BYTES))
    text = np.repeat(np.arange(len(lengths)), pieces)
    place = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    bounds = np.r_[block.starts[text] + lengths[text] * place // pieces[text], len(block.data)]
    out = np.zeros((len(lengths), 1 << HASH_BITS), np.float32)
    for first in range(0, len(text), ROWS):
        own = text[first : first + ROWS]
        cuts = bounds[first : first + len(own) + 1]
        found = _of_pieces(block.data[cuts[0] : cuts[-1] + 4 * max(NGRAMS)], np.diff(cuts), block.ends[own] - cuts[0])
        starts = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        out[own[starts]] += np.add.reduceat(found, starts) if len(starts) < len(own) else found
    return out / pieces[:, None].astype(np.float32)


def _of_pieces(data: np.ndarray, sizes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row per piece. An n-gram belongs to the piece in which it starts, and must end by the end of the text."""
    out = np.zeros((len(sizes), 1 << HASH_BITS), np.float32)
    prefix = prefix_hashes(letter_hashes(data))
    edges = character_edges(data)
    own = edges[: np.searchsorted(edges, sizes.sum())]
    row, end = np.repeat(np.arange(len(sizes)) << HASH_BITS, sizes)[own], np.repeat(ends, sizes)[own]
    for size in NGRAMS:
        found = (run_hashes(prefix, edges, size)[: len(own)] >> np.uint64(64 - HASH_BITS)).astype(np.int64)
        whole = edges[size : len(found) + size] <= end[: len(found)]
        out.ravel()[(found + row[: len(found)])[whole]] = 1
    return out / np.sqrt(np.maximum(1, out.sum(axis=1, keepdims=True)))


def _learn(sample: pa.Table) -> Kernel:
    rows = np.concatenate([_present(block) for block in text_blocks(sample["text"], rows=ROWS)])
    names = np.array(sample["label"].to_pylist())
    languages = sorted(set(names.tolist()))
    # Landmarks come from all languages in turn.
    turn = np.argsort(np.array([np.count_nonzero(names[:i] == name) for i, name in enumerate(names)]), kind="stable")
    landmarks = rows[turn[:LANDMARKS]]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    fits = values > 1e-6 * values.max()
    whiten = vectors[:, fits] / np.sqrt(values[fits])
    features = np.c_[(rows @ landmarks.T) @ whiten, np.ones(len(rows))]
    targets = np.where(names[:, None] == np.array(languages), 1.0, -1.0)
    solved = np.linalg.solve(features.T @ features + RIDGE * len(rows) * np.eye(features.shape[1]), features.T @ targets)
    return Kernel(languages, landmarks, np.r_[whiten @ solved[:-1], solved[-1:]].astype(np.float32))


def identify_languages(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, lang_pred and score (0 to 1).

    Learns from the documents outside the held-out fold that have a `lang`. A
    null text, or one without a letter, is `und` with score 0, and so is every
    text if there is nothing to learn from. Repeated rows are judged once each;
    extra columns are ignored.
    """
    known = documents.filter(~in_fold(FOLDS, HELD_OUT_FOLD)).select("doc_id", F.col("lang").cast("string").alias("label"))
    model = fit(sample_of(known, documents, SAMPLE_DOCUMENTS), _learn)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"], rows=ROWS):
                own = batch.slice(block.first, len(block.ends))
                names, score = np.full(own.num_rows, UNKNOWN, object), np.zeros(own.num_rows)
                if model:
                    scores = (_present(block) @ model.landmarks.T) @ model.weights[:-1] + model.weights[-1]
                    names = np.array(model.languages, object)[scores.argmax(axis=1)]
                    score = np.clip((scores.max(axis=1) + 1) / 2, 0, 1).astype(np.float64)
                yield pa.record_batch({"doc_id": own["doc_id"], "held_out": own["held_out"], "letters": own["letters"], "lang_pred": pa.array(names, pa.string()), "score": score})

    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), in_fold(FOLDS, HELD_OUT_FOLD).alias("held_out"), "text",
        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"),
    )
    found = rows.mapInArrow(run, "doc_id long, held_out boolean, letters boolean, lang_pred string, score double")
    return found.select(
        "doc_id", "held_out", F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted languages of the documents table in `folder`."""
    return identify_languages(spark.read.parquet(f"{folder}/documents.parquet"))
