"""Short licence notices in texts, found with a bounded number of typing errors."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.words import ALNUM

#: Phrase and label.
NOTICES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)
#: One character may be wrong, missing or extra for each so many of the phrase.
CHARS_PER_ERROR = 10

_SEPARATORS = bytes(b or 32 for b in ALNUM.tolist())


class _Notice(NamedTuple):
    phrase: bytes
    label: str
    errors: int
    seeds: list[tuple[int, bytes]]
    pattern: regex.Pattern


@lru_cache
def _notices(notices: tuple[tuple[str, str], ...]) -> list[_Notice]:
    out = []
    for text, label in notices:
        phrase = text.encode()
        errors = len(phrase) // CHARS_PER_ERROR
        # Of errors + 1 pieces at least one has no error, so a match holds it exactly.
        cuts = [len(phrase) * k // (errors + 1) for k in range(errors + 2)]
        seeds = [(start, phrase[start:end]) for start, end in zip(cuts, cuts[1:])]
        # Digits tell versions apart, so they must be right.
        bound = b"{e<=%d:[a-z ]}" % errors if errors else b""
        out.append(_Notice(phrase, label, errors, seeds, regex.compile(b" (?:" + regex.escape(phrase, literal_spaces=True) + b")" + bound + b" ", regex.BESTMATCH)))
    return out


def find_notices(text: str, notices: tuple[tuple[str, str], ...] = NOTICES) -> tuple[int, list[tuple[str, int, int, int]]]:
    """The number of words and, for each notice, its label, first word, last word and errors.

    Words are runs of ASCII letters, digits and non-ASCII characters, without
    regard to ASCII case; a notice starts and ends with whole words.
    """
    words = text.encode("utf-8", "surrogatepass").translate(_SEPARATORS).split()
    line = b" %b " % b" ".join(words)
    found: dict[tuple[str, int], tuple[int, int]] = {}
    for notice in _notices(notices):
        size = len(notice.phrase)
        for offset, seed in notice.seeds:
            place = line.find(seed)
            while place >= 0:
                start = place - offset
                if start > 0 and line[start - 1 : start + size + 1] == b" %b " % notice.phrase:
                    begin, end, errors = start, start + size, 0
                else:
                    match = notice.errors and notice.pattern.search(line, max(0, start - 1 - notice.errors), start + size + 1 + notice.errors)
                    begin, end, errors = (match.start() + 1, match.end() - 1, sum(match.fuzzy_counts)) if match else (0, 0, 0)
                if end > begin:
                    first = line.count(b" ", 0, begin) - 1
                    last = first + line.count(b" ", begin, end)
                    found[notice.label, first] = min(found.get((notice.label, first), (errors, last)), (errors, last))
                place = line.find(seed, place + 1)
    return len(words), sorted((label, first, last, errors) for (label, first), (errors, last) in found.items())


def notices_in(documents: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """Per document: doc_id, n_words and notices, an array of label, first_word, last_word, errors and similarity.

    A notice may have one error per 10 characters of its phrase. Null and empty
    texts have no words and no notices; repeated rows are reported once each;
    extra columns are ignored.
    """
    sizes = {label: len(phrase.encode()) for phrase, label in notices}
    kind = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("errors", pa.int64()), ("similarity", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, spans = [], []
            for text in batch["text"]:
                n, found = find_notices(text.as_py() or "", notices)
                n_words.append(n)
                spans.append([
                    {"label": label, "first_word": first, "last_word": last, "errors": errors, "similarity": 1 - errors / sizes[label]}
                    for label, first, last, errors in found
                ])
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_words": pa.array(n_words, pa.int64()), "notices": pa.array(spans, kind)})

    span = "struct<label: string, first_word: long, last_word: long, errors: long, similarity: double>"
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, f"doc_id long, n_words long, notices array<{span}>")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of each document: those of exact phrases, and all with near ones."""
    exact = F.filter("notices", lambda x: x.errors == 0)
    labels = lambda spans: F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(spans, lambda x: x.label))))
    return notices_in(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
        F.array_min(F.transform(exact, lambda x: x.first_word)).alias("first_word"),
        F.array_max(F.transform(exact, lambda x: x.first_word)).alias("last_word"),
        labels(exact).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda x: x.similarity)), F.lit(0.0)).alias("score"), "notices",
    )
