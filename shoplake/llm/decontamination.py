"""Benchmark passages in documents, by a prefix-filtered set join.

A window of benchmark words is contained in a document only if its rarest word
is. So each window is looked up by that word alone, at the places where the
document has it, and only there compared as a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.words import ALNUM, find_words, prefix_hashes, span_hashes, text_blocks

WINDOW_WORDS = 10
#: Benchmark text that one pass over the documents looks for; more of it takes more passes.
PASS_CHARS = 20_000_000


class Windows(NamedTuple):
    """Distinct (item, window) pairs, sorted by rarest word."""

    rare: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    hash: np.ndarray
    item: np.ndarray
    names: list[str | None]


class _Lookup:
    """Finds the values of a sorted table in a long array, most of which isn't in it."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.seen = np.zeros(1 << 20, bool)
        self.seen[values >> np.uint64(44)] = True

    def places(self, hashes: np.ndarray) -> np.ndarray:
        places = np.flatnonzero(self.seen[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.values, hashes[places]), len(self.values) - 1)
        return places[self.values[at] == hashes[places]]


def _item_words(items: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    for block in text_blocks(items["text"]):
        words = find_words(block, ALNUM)
        bounds = np.searchsorted(words.row, np.arange(len(block.ends) + 1))
        for row in range(len(block.ends)):
            yield block.first + row, words.hash[bounds[row] : bounds[row + 1]]


def _word_counts(documents: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each benchmark word occurs in all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup, counts = _Lookup(vocabulary), np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for block in text_blocks(batch["text"]):
                hashes = find_words(block, ALNUM).hash
                found = np.searchsorted(vocabulary, hashes[lookup.places(hashes)])
                counts += np.bincount(found, minlength=len(vocabulary))
        yield pa.record_batch({"word": np.flatnonzero(counts), "n": counts[counts > 0]})

    counts = np.zeros(len(vocabulary), np.int64)
    for word, n in documents.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n")).collect():
        counts[word] = n
    return counts


def _windows(items: pa.Table, documents: DataFrame) -> Windows | None:
    words = [(row, hashes) for row, hashes in _item_words(items) if len(hashes)]
    if not words:
        return None
    vocabulary = np.unique(np.concatenate([hashes for _, hashes in words]))
    counts = _word_counts(documents, vocabulary)
    found = []
    for row, hashes in words:
        size = min(WINDOW_WORDS, len(hashes))
        starts = np.arange(len(hashes) - size + 1)
        rarity = np.lib.stride_tricks.sliding_window_view(counts[np.searchsorted(vocabulary, hashes)], size)
        offset = rarity.argmin(axis=1)
        found.append((hashes[starts + offset], offset, np.full(len(starts), size), span_hashes(prefix_hashes(hashes), starts, starts + size), np.full(len(starts), row)))
    columns = [np.concatenate(x) for x in zip(*found)]
    order = np.argsort(columns[0], kind="stable")
    return Windows(*(x[order] for x in columns), [None if x is None else str(x) for x in items["item_id"].to_pylist()])


def _marked(windows: Windows, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the words (one bit each) and items of these windows to what earlier passes found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = _Lookup(windows.rare)
        for batch in batches:
            for block in text_blocks(batch["text"]):
                size = len(block.ends)
                words = find_words(block, ALNUM)
                bounds = np.searchsorted(words.row, np.arange(size + 1))
                places = lookup.places(words.hash)
                low = np.searchsorted(windows.rare, words.hash[places], "left")
                many = np.searchsorted(windows.rare, words.hash[places], "right") - low
                window = np.repeat(low - np.r_[0, np.cumsum(many)[:-1]], many) + np.arange(many.sum())
                start = np.repeat(places, many) - windows.offset[window]
                end = start + windows.length[window]
                row = np.repeat(words.row[places], many)
                inside = (start >= bounds[row]) & (end <= bounds[row + 1])
                start, end, row, window = start[inside], end[inside], row[inside], window[inside]
                same = span_hashes(prefix_hashes(words.hash), start, end) == windows.hash[window]
                start, end, row, window = start[same], end[same], row[same], window[same]
                steps = np.bincount(start, minlength=len(words.hash) + 1) - np.bincount(end, minlength=len(words.hash) + 1)
                hit = np.cumsum(steps)[:-1] > 0
                own = batch.slice(block.first, size)
                hits, items = own["hits"].to_pylist(), own["items"].to_pylist()
                for r in np.unique(row).tolist():
                    bits = np.packbits(hit[bounds[r] : bounds[r + 1]])
                    hits[r] = (bits | np.frombuffer(hits[r], np.uint8) if hits[r] else bits).tobytes()
                    names = {windows.names[i] for i in windows.item[window[row == r]].tolist()} - {None}
                    items[r] = sorted(names | set(items[r]))
                n_hit = [int(np.bitwise_count(np.frombuffer(bits, np.uint8)).sum()) if bits else 0 for bits in hits]
                out = {
                    "doc_id": own["doc_id"], "n_words": np.diff(bounds), "n_hit": pa.array(n_hit, pa.int64()),
                    "hits": pa.array(hits, pa.binary()), "items": pa.array(items, pa.list_(pa.string())),
                }
                yield pa.record_batch(out if last else {"text": own["text"], **out})

    return run


def benchmark_hits(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, items (array of item_id as string, sorted).

    Words are runs of ASCII letters, digits and non-ASCII characters, without
    regard to ASCII case. A document word is hit if it lies in an occurrence of
    10 consecutive words of an item; an item with fewer words must occur whole.
    Null texts have no words and items without words match nothing. Items
    without an item_id hit words but aren't listed. Repeated rows are reported
    once each; extra columns are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    passes = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS)
    found = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text",
        F.lit(None).cast("binary").alias("hits"), F.array().cast("array<string>").alias("items"),
    )
    for k in range(max(1, passes)):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, passes))) == k).toArrow()
        windows = _windows(part, documents)
        if windows is None:
            nothing = np.zeros(1, np.int64)
            windows = Windows(nothing.astype(np.uint64), nothing, nothing, nothing.astype(np.uint64), nothing, [None])
        last = k == max(1, passes) - 1
        schema = "doc_id long, n_words long, n_hit long, hits binary, items array<string>"
        found = found.mapInArrow(_marked(windows, last), schema if last else f"text string, {schema}")
    return found.select("doc_id", "n_words", "n_hit", "items")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and a digest of the items it holds."""
    found = benchmark_hits(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "items",
    )
