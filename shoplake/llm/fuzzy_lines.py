"""Removal of lines that repeat, exactly or nearly, anywhere in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shoplake.llm.lookups import looked_up
from shoplake.llm.near_groups import band_keys, near_groups
from shoplake.llm.scratch import small_side, stored
from shoplake.llm.words import Block, character_runs, letter_hashes, mix, prefix_hashes, span_hashes, text_blocks

#: Shingles are runs of this many characters.
SHINGLE_CHARACTERS = 8
SIMILAR_PERCENT = 75
#: 8 bands of 3: a pair at the threshold shares one with probability 0.987, one at 0.85 with 0.9999.
PERMUTATIONS = 24
BAND_WIDTH = 3

#: Dropped lines up to which their places are broadcast: some 50 MB with their documents.
BROADCAST_LINES = 5_000_000

#: What tells a line from all others, and the hash of its text.
_PLACE = ("doc_id", "document", "place", "id")
_MULTIPLIERS = (mix(np.arange(101, 101 + PERMUTATIONS, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def character_shingles(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every shingle, in order; a shorter text is its own only shingle."""
    prefix = prefix_hashes(letter_hashes(block.data))
    counts, hashes = character_runs(block, prefix, SHINGLE_CHARACTERS)
    short = np.flatnonzero((counts == 0) & (block.ends > block.starts))
    place = np.cumsum(counts)[short]
    counts[short] = 1
    return np.repeat(np.arange(len(counts)), counts), np.insert(hashes, place, span_hashes(prefix, block.starts[short], block.ends[short]))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of all lines; of equal lines in a batch only one has bands."""
    for batch in batches:
        first = np.zeros(batch.num_rows, bool)
        first[np.unique(batch["id"].to_numpy(), return_index=True)[1]] = True
        again = batch.filter(pa.array(~first))
        if again.num_rows:
            yield pa.record_batch({
                **{name: again[name] for name in _PLACE},
                "bands": pa.nulls(again.num_rows, pa.list_(pa.int64())),
            })
        batch = batch.filter(pa.array(first))
        for block in text_blocks(batch["line"]):
            rows, hashes = character_shingles(block)
            if not len(rows):
                continue
            starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
            values = (hashes >> np.uint64(32)).astype(np.uint32)
            signatures = np.stack([np.minimum.reduceat(values * factor, starts) for factor in _MULTIPLIERS], axis=1)
            keys, full = band_keys(signatures, BAND_WIDTH), rows[starts]
            own = batch.slice(block.first, len(block.ends)).take(pa.array(full))
            yield pa.record_batch({
                **{name: own[name] for name in _PLACE},
                "bands": pa.ListArray.from_arrays(np.arange(len(full) + 1, dtype=np.int32) * keys.shape[1], keys.ravel()),
            })


def _lines(documents: DataFrame) -> DataFrame:
    """One row per line that isn't blank; `document` tells rows apart that share a doc_id."""
    # A first step of its own: next to posexplode, the text would be hashed again for each of its lines.
    whole = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("document"), "text")
    lines = whole.select("doc_id", "document", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    return lines.filter(F.ltrim("line", F.lit(" \t\r\f\x0b")) != "").withColumn("id", F.xxhash64("line"))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """Lines to drop so that each group of similar lines keeps one: columns document and place.

    Lines are linked if the sets of their 8-character shingles have a Jaccard
    similarity of at least 0.75; ASCII capitals count as small letters. Of each
    group the line with the smallest doc_id, then the first, stays. Blank lines
    are never dropped.
    """
    lines = _lines(documents)
    sketches = stored(lines.select(*_PLACE, "line").mapInArrow(
        _sketches, "doc_id long, document long, place int, id long, bands array<long>"
    ))
    groups = near_groups(sketches, lines.select("id", F.col("line").alias("text")), character_shingles, SIMILAR_PERCENT)
    groups = small_side(stored(groups.filter("id != component")))
    places = sketches.select(*_PLACE).join(groups, "id", "left").select(
        F.struct("doc_id", "document", "place").alias("at"), F.coalesce("component", "id").alias("group")
    )
    places = stored(places)
    first = places.groupBy("group").agg(F.min("at").alias("first"), F.count("*").alias("lines")).filter("lines > 1")
    return looked_up(places, first, ["group"], "lines", "at").filter("at != first").select("at.document", "at.place").distinct()


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents, each with its repeated lines taken out of `text`.

    Every row stays, with all its columns; one whose lines all stand elsewhere
    has an empty text, and a null text stays null. Exactly repeated rows count
    as one document and come out alike.
    """
    lines = stored(repeated_lines(documents))
    dropped = lines.groupBy("document").agg(F.collect_list("place").alias("places"))
    if lines.limit(BROADCAST_LINES + 1).count() <= BROADCAST_LINES:
        dropped = small_side(stored(dropped))
    key = F.xxhash64(documents["doc_id"], documents["text"])
    joined = documents.join(dropped, key == dropped["document"], "left")
    # Only the texts that change go through Python.
    affected = dropped["places"].isNotNull()
    text = F.when(affected, _without_lines(F.when(affected, documents["text"]), dropped["places"])).otherwise(documents["text"])
    return joined.select(*[text.alias(c) if c == "text" else documents[c] for c in documents.columns])


@F.pandas_udf(StringType())
def _without_lines(texts: pd.Series, places: pd.Series) -> pd.Series:
    def cut(text: str, dropped: np.ndarray) -> str:
        gone = set(dropped.tolist())
        return "\n".join(line for place, line in enumerate(text.split("\n")) if place not in gone)

    return pd.Series([None if text is None else cut(text, dropped) for text, dropped in zip(texts, places)], dtype=object)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table in `folder`, keeping one line of each group of similar lines."""
    return drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
