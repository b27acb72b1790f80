"""Quality rules for documents: fixed limits and robust multivariate outliers.

Each document is described by a few statistics. For every language and source
the usual values and their spread are estimated by the minimum covariance
determinant method: the mean and covariance of the three quarters of documents
that lie closest together, found by repeated concentration steps over all rows.
Documents too far from them, by Mahalanobis distance, are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.scratch import small_side, stored
from shoplake.llm.words import VISIBLE_CASED, find_words, letter_hashes, mix, prefix_hashes, span_hashes, text_blocks, window_hashes

REPEAT_WINDOW = 5
#: Groups with fewer documents are judged with the others of their language, those of small languages together.
GROUP_DOCUMENTS = 200
#: Share of a group that the estimate rests on.
CORE_SHARE = 0.75
STEPS = 4
#: Squared distance beyond which a document is an outlier.
CUT = 60.0
#: Spread that every statistic has at least, so that a group of equal values tolerates small differences.
LEAST_SPREAD = 0.08
#: Median of the chi-square distribution with five degrees of freedom.
_MEDIAN_DISTANCE = 4.351

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


def _per_text(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[ends] - total[starts]


def _repeated(hashes: np.ndarray) -> np.ndarray:
    """Marks the values that occur twice or more."""
    ordered = np.sort(hashes)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(hashes), bool)
    seen = np.zeros(1 << 16, bool)
    seen[twice >> np.uint64(48)] = True
    out = seen[hashes >> np.uint64(48)]
    places = np.flatnonzero(out)
    at = np.minimum(np.searchsorted(twice, hashes[places]), len(twice) - 1)
    out[places] = twice[at] == hashes[places]
    return out


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch["text"]):
            size = len(block.ends)
            words = find_words(block, VISIBLE_CASED)
            own = mix(np.arange(size, dtype=np.uint64))
            inside = (block.data & 0xC0) != 0x80
            white = np.frombuffer(block.data.tobytes().translate(VISIBLE_CASED.tobytes()), np.uint8) == 0
            # Lines: from each text's start and each line break to the next.
            breaks = np.flatnonzero(block.data == 10)
            starts = np.sort(np.r_[block.starts, breaks + 1])
            ends = np.sort(np.r_[block.ends, breaks])
            line_text = np.searchsorted(block.ends, starts, "right")
            full = np.diff(np.searchsorted(words.start, np.r_[starts, len(block.data)])) > 0
            starts, ends, line_text = starts[full], ends[full], line_text[full]
            lines = span_hashes(prefix_hashes(letter_hashes(block.data, lower=False)), starts, ends) ^ own[line_text]
            first = np.unique(lines, return_index=True)[1]
            n_lines = np.bincount(line_text, minlength=size)
            # Words in windows that their text has twice or more.
            windows = window_hashes(prefix_hashes(words.hash), REPEAT_WINDOW)
            n = len(windows)
            whole = words.row[:n] == words.row[REPEAT_WINDOW - 1 :][:n]
            places = np.flatnonzero(whole)
            places = places[_repeated(mix(windows[places]) ^ own[words.row[places]])]
            steps = np.zeros(len(words.row) + 1, np.int64)
            steps[places] += 1
            np.subtract.at(steps, places + REPEAT_WINDOW, 1)
            repeated = words.row[np.cumsum(steps)[:-1] > 0]
            yield pa.record_batch({
                **{name: batch[name].slice(block.first, size) for name in ("doc_id", "lang", "source")},
                "n_words": np.bincount(words.row, minlength=size),
                "word_chars": _per_text(inside & ~white, block.starts, block.ends),
                "n_symbols": _per_text(_IS_SYMBOL[block.data], block.starts, block.ends),
                "n_dup_lines": n_lines - np.bincount(line_text[first], minlength=size),
                "n_repeat_words": np.bincount(repeated, minlength=size),
                "n_lines": n_lines,
            })


def document_statistics(documents: DataFrame) -> DataFrame:
    """Per document its doc_id, lang, source and counts of words, characters in words, symbols
    (`#*$%&|<>`), lines with words, lines equal to an earlier one, and words in repeated runs of five."""
    columns = [F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"), "text"]
    return documents.select(*columns).mapInArrow(_counts, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in _COUNTS))


def _features() -> list[Column]:
    words = F.greatest("n_words", F.lit(1))
    return [
        # Length varies by orders of magnitude, and is no fault by itself.
        F.log(words) / 4,
        # The mean word length of a short text says less.
        F.log(F.greatest("word_chars", F.lit(1)) / words) * F.sqrt(words / (words + 100)),
        F.sqrt(1.5 * F.col("n_symbols") / words),
        F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        F.col("n_repeat_words") / words,
    ]


def _distance(centre: Column, inverse: Column, size: int) -> Column:
    off = [F.get("x", F.lit(i)) - F.get(centre, F.lit(i)) for i in range(size)]
    return sum(off[i] * off[j] * F.get(inverse, F.lit(i * size + j)) for i in range(size) for j in range(size))


def _inverses(size: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for key, n, middle, *sums in frame.itertuples(index=False):
                centre = np.array(sums[:size], float) / n
                cov = np.zeros((size, size))
                cov[np.triu_indices(size)] = np.array(sums[size:], float) / n
                cov = cov + np.triu(cov, 1).T - np.outer(centre, centre)
                # The core is narrower than its group; its own distances tell by how much.
                cov = cov * max(1.0, middle / _MEDIAN_DISTANCE) + LEAST_SPREAD**2 * np.eye(size)
                rows.append((key, centre, np.linalg.inv(cov).ravel()))
            yield pd.DataFrame(rows, columns=["key", "centre", "inverse"])

    return run


def _estimates(rows: DataFrame, size: int) -> DataFrame:
    """Centre and inverse covariance of every group: columns key, centre, inverse."""
    median = F.percentile_approx
    start = rows.groupBy("key").agg(F.array(*[median(F.get("x", F.lit(i)), 0.5) for i in range(size)]).alias("centre"))
    spread = np.array([0.3, 0.15, 0.2, 0.2, 0.2])
    fixed = F.array(*[F.lit(float(v)) for v in np.diag(1 / spread**2).ravel()])
    estimate = stored(start.withColumn("inverse", fixed))
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    for _ in range(STEPS):
        near = rows.join(small_side(estimate), "key").withColumn("d", _distance(F.col("centre"), F.col("inverse"), size))
        limits = near.groupBy("key").agg(median("d", [CORE_SHARE, 0.5]).alias("limits"))
        core = near.join(small_side(stored(limits)), "key").filter(F.col("d") <= F.get("limits", F.lit(0)))
        x = [F.get("x", F.lit(i)) for i in range(size)]
        sums = core.groupBy("key").agg(
            F.count("*").alias("n"), F.first(F.get("limits", F.lit(1))).alias("middle"),
            *[F.sum(v).alias(f"s{i}") for i, v in enumerate(x)], *[F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i, j in pairs],
        )
        estimate = stored(sums.mapInPandas(_inverses(size), "key string, centre array<double>, inverse array<double>"))
    return estimate


def quality_verdicts(documents: DataFrame) -> DataFrame:
    """Statistics of each document with base_failed, distance and kept.

    base_failed: fewer than 10 words, or over a fifth of the words in repeated
    runs of five. kept: not base_failed, and within the usual range of its
    language and source. Null and empty texts have no words and fail. Groups
    with fewer than 200 documents are judged together with those of their
    language, then of all small languages; null languages and sources are
    groups like any other. Repeated rows are judged once each; extra columns
    are ignored.
    """
    rows = document_statistics(documents)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    features = _features()
    rows = stored(rows.withColumn("base_failed", failed).withColumn("x", F.array(*features)))
    fine = rows.filter("not base_failed")
    by_source = fine.groupBy("lang", "source").agg(F.count("*").alias("n"))
    by_lang = by_source.filter(F.col("n") < GROUP_DOCUMENTS).groupBy("lang").agg(F.sum("n").alias("rest"))
    name = lambda c: F.coalesce(F.concat(F.lit("="), c), F.lit(""))
    keys = by_source.withColumnsRenamed({"lang": "l", "source": "s"}).join(by_lang, F.col("l").eqNullSafe(F.col("lang")), "left").select(
        "l", "s",
        F.when(F.col("n") >= GROUP_DOCUMENTS, F.to_json(F.array(name("l"), name("s"))))
        .when(F.col("rest") >= GROUP_DOCUMENTS, F.to_json(F.array(name("l")))).otherwise("[]").alias("key"),
    )
    keys = small_side(stored(keys))
    rows = rows.join(keys, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")), "left").drop("l", "s")
    rows = stored(rows)
    estimate = _estimates(rows.filter("not base_failed").select("key", "x"), len(features))
    judged = rows.join(small_side(estimate), "key", "left").withColumn("distance", _distance(F.col("centre"), F.col("inverse"), len(features)))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUT)
    return judged.select("doc_id", *_COUNTS[:5], "base_failed", kept.alias("kept"), "distance")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics and verdicts of the documents table in `folder`."""
    return quality_verdicts(spark.read.parquet(f"{folder}/documents.parquet"))
