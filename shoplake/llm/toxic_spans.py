"""Toxic words in documents, tagged by a linear-chain conditional random field.

Labels say which documents are toxic. Word forms that occur in many contexts of
toxic documents, and hardly elsewhere, mark the tokens that the field learns
from. Forward-backward marginals then give every word its probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.fitting import fit, in_fold, sample_of
from shoplake.llm.words import ALNUM, Block, find_words, letter_hashes, mix, prefix_hashes, span_hashes, text_blocks

FOLDS, HELD_OUT_FOLD = 5, 0
#: Labelled documents to learn from, at most.
SAMPLE_DOCUMENTS = 5000
#: A document is toxic from this score on, a word likewise.
TOXIC_FROM = 0.5
#: A word is described by itself and by its first so many bytes.
PREFIXES = (4, 5, 6)
#: Contexts, and documents, in which a form must be seen before it marks tokens, and their toxic share.
CONTEXTS, TOXIC_SHARE = 5, 0.9
STEPS = 60
#: Words that a learning step works on at once.
TOGETHER_WORDS = 100_000
_TABLE_BITS = 20


class Field(NamedTuple):
    """Log-potentials of state 1 (toxic) against state 0: of word forms, a bias, and of transitions from and to it."""

    forms: np.ndarray
    weights: np.ndarray
    bias: float
    enter: float
    leave: float
    stay: float


class _Tagged(NamedTuple):
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    forms: list[np.ndarray]


def _words(block: Block) -> _Tagged:
    words = find_words(block, ALNUM)
    prefix = prefix_hashes(letter_hashes(block.data))
    forms = [words.hash]
    for size in PREFIXES:
        forms.append(span_hashes(prefix, words.start, np.minimum(words.end, words.start + size)) + np.uint64(size))
    return _Tagged(words.row, words.start, words.end, forms)


def _ratios(a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray) -> np.ndarray:
    """r[t] = (a[t] r[t-1] + b[t]) / (c[t] r[t-1] + d[t]), from r[-1] = 0, for all t.

    The sequence is cut into equal stretches that advance together: first as
    2x2 matrices, which tells what each stretch starts from, then as values.
    """
    n = len(a)
    steps = max(1, int(np.sqrt(n) / 2))
    rows = -(-n // steps)
    pad = rows * steps - n
    a, b, c, d = (np.ascontiguousarray(np.r_[x, np.full(pad, one)].reshape(rows, steps).T) for x, one in ((a, 1.0), (b, 0.0), (c, 0.0), (d, 1.0)))
    p, q, r, s = np.ones(rows), np.zeros(rows), np.zeros(rows), np.ones(rows)
    for t in range(steps):
        p, r, q, s = a[t] * p + b[t] * r, c[t] * p + d[t] * r, a[t] * q + b[t] * s, c[t] * q + d[t] * s
        scale = 1 / (p + q + r + s)
        p, q, r, s = p * scale, q * scale, r * scale, s * scale
    first, value = np.empty(rows), 0.0
    for k, (w, x, y, z) in enumerate(zip(p.tolist(), q.tolist(), r.tolist(), s.tolist())):
        first[k] = value
        value = (w * value + x) / (y * value + z)
    out = np.empty((steps, rows))
    for t in range(steps):
        first = out[t] = (a[t] * first + b[t]) / (c[t] * first + d[t])
    return out.T.ravel()[:n]


def _forward_backward(emission: np.ndarray, opens: np.ndarray, field: Field) -> tuple[np.ndarray, np.ndarray]:
    """State 1 against state 0 at every token: what leads to it, itself included, and what follows."""
    e = np.exp(np.clip(emission, -30, 30))
    enter, leave, stay = np.exp([field.enter, field.leave, field.stay])
    forward = _ratios(np.where(opens, 0, e * stay), np.where(opens, e, e * enter), np.where(opens, 0, leave), np.ones(len(e)))
    closes = np.r_[opens[1:], True]
    following = np.r_[e[1:], 1.0]
    backward = _ratios(*(x[::-1] for x in (
        np.where(closes, 0, stay * following), np.where(closes, 1, leave), np.where(closes, 0, enter * following), np.ones(len(e)),
    )))[::-1]
    return forward, backward


def _starts(row: np.ndarray) -> np.ndarray:
    return np.r_[True, row[1:] != row[:-1]][: len(row)]


def _toxic_tokens(row: np.ndarray, words: np.ndarray, codes: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Tokens with a form that occurs in many contexts of toxic documents and hardly in others.

    Copies of a document share their contexts, so what only they have in common doesn't count.
    """
    before = np.where(_starts(row), np.uint64(0), np.roll(words, 1))
    marked = np.zeros(len(row), bool)
    size = codes.max() + 1
    for own in codes:
        enough = np.ones(size, bool)
        for other in (before, row.astype(np.uint64)):
            order = np.lexsort((other, own))
            code, value, bad = own[order], other[order], toxic[row[order]]
            new = np.r_[True, (code[1:] != code[:-1]) | (value[1:] != value[:-1])]
            seen, hits = np.bincount(code[new], minlength=size), np.bincount(code[new & bad], minlength=size)
            enough &= (hits >= CONTEXTS) & (hits >= TOXIC_SHARE * seen)
        marked |= enough[own]
    return marked & toxic[row]


def _slope(field: Field, theta: np.ndarray, codes: np.ndarray, opens: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """Gradient of the log-likelihood of some whole documents, by form, bias and transition."""
    size = len(theta) - 4
    emission = sum(theta[own] for own in codes) + field.bias
    forward, backward = _forward_backward(emission, opens, field)
    odds = forward * backward
    error = truth - odds / (1 + odds)
    # Pairs of states (0,1), (1,0) and (1,1) between neighbours, against (0,0).
    e, last, rest = np.exp(np.clip(emission[1:], -30, 30)), forward[:-1], backward[1:]
    pairs = np.stack([np.exp(field.enter) * e * rest, np.exp(field.leave) * last, np.exp(field.stay) * last * e * rest])
    pairs /= 1 + pairs.sum(axis=0)
    seen = np.stack([~truth[:-1] & truth[1:], truth[:-1] & ~truth[1:], truth[:-1] & truth[1:]])
    gradient = sum(np.bincount(own, error, minlength=size + 4) for own in codes)
    gradient[size] = error.sum()
    gradient[size + 1 :] = ((seen - pairs) * ~opens[1:]).sum(axis=1)
    return gradient


def _learn(sample: pa.Table) -> Field:
    toxic = np.array(sample["label"].to_pylist(), np.int64) == 1
    rows, forms = [], []
    for block in text_blocks(sample["text"]):
        words = _words(block)
        rows.append(words.row + block.first)
        forms.append(np.stack(words.forms))
    row, forms = np.concatenate(rows), np.concatenate(forms, axis=1)
    names = np.unique(forms)
    codes = np.stack([np.searchsorted(names, own).astype(np.int32) for own in forms])
    if not len(row):
        return Field(np.zeros(0, np.uint64), np.zeros(0), -10.0, 0.0, 0.0, 0.0)
    truth = _toxic_tokens(row, forms[0], codes, toxic)
    del forms
    opens = _starts(row)
    size = len(names)
    # Whole documents, some at a time: each word takes a hundred bytes while its part is worked on.
    bounds = np.flatnonzero(opens)
    bounds = np.r_[bounds[np.r_[True, np.diff(bounds // TOGETHER_WORDS) > 0]], len(row)].tolist()
    parts = [slice(start, end) for start, end in zip(bounds, bounds[1:])]
    # Gradient ascent on the log-likelihood, each parameter with its own step (Adam).
    theta = np.zeros(size + 4)
    theta[size] = -4.0
    slope, square = np.zeros(size + 4), np.zeros(size + 4)
    for step in range(1, STEPS + 1):
        field = Field(names, theta[:size], *theta[size:])
        gradient = np.zeros(size + 4)
        for part in parts:
            gradient += _slope(field, theta, codes[:, part], opens[part], truth[part])
        gradient -= 0.02 * np.r_[theta[:size], np.zeros(1), theta[size + 1 :]]
        slope, square = 0.9 * slope + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        theta += 0.3 * (slope / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-3)
    # Forms that never spoke for a toxic word add little; without them unseen words and common ones are alike.
    used = np.zeros(size, bool)
    used[codes[:, truth]] = True
    return Field(names[used], theta[:size][used], *theta[size:])


class _Tagger:
    """Looks up the weights of word forms; most words have none."""

    def __init__(self, field: Field):
        self.field = field
        self.seen = np.zeros(1 << _TABLE_BITS, bool)
        self.seen[field.forms >> np.uint64(64 - _TABLE_BITS)] = True

    def probabilities(self, words: _Tagged) -> np.ndarray:
        field = self.field
        emission = np.full(len(words.row), field.bias)
        for form in words.forms if len(field.forms) else []:
            places = np.flatnonzero(self.seen[form >> np.uint64(64 - _TABLE_BITS)])
            at = np.minimum(np.searchsorted(field.forms, form[places]), len(field.forms) - 1)
            same = field.forms[at] == form[places]
            emission[places[same]] += field.weights[at[same]]
        forward, backward = _forward_backward(emission, _starts(words.row), field)
        return forward * backward / (1 + forward * backward)


def toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, score (0 to 1), predicted (1 from 0.5 on) and spans.

    The score is that of the most probably toxic word; spans lists the start and
    end, in characters, of all words from 0.5 on. Learns from `labels` (doc_id,
    toxic 0 or 1) outside the held-out fold. Texts without words, null ones
    included, score 0, and so does every text if no label is toxic. Repeated
    rows are scored once each; extra columns are ignored.
    """
    known = labels.filter(~in_fold(FOLDS, HELD_OUT_FOLD)).select("doc_id", F.col("toxic").cast("int").alias("label"))
    field = fit(sample_of(known, documents, SAMPLE_DOCUMENTS), _learn)
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = _Tagger(field) if field else None
        for batch in batches:
            for block in text_blocks(batch["text"]):
                own = batch.slice(block.first, len(block.ends))
                score, spans = np.zeros(own.num_rows), [[] for _ in range(own.num_rows)]
                words = _words(block)
                if tagger and len(words.row):
                    p = tagger.probabilities(words)
                    opens = np.flatnonzero(_starts(words.row))
                    score[words.row[opens]] = np.maximum.reduceat(p, opens)
                    for i in np.flatnonzero(p >= TOXIC_FROM).tolist():
                        row, start = words.row[i], block.starts[words.row[i]]
                        chars = lambda end: int(np.count_nonzero((block.data[start:end] & 0xC0) != 0x80))
                        spans[row].append({"start": chars(words.start[i]), "end": chars(words.end[i])})
                yield pa.record_batch({"doc_id": own["doc_id"], "held_out": own["held_out"], "score": score, "spans": pa.array(spans, span)})

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), in_fold(FOLDS, HELD_OUT_FOLD).alias("held_out"), "text")
    scored = rows.mapInArrow(run, "doc_id long, held_out boolean, score double, spans array<struct<start: long, end: long>>")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "spans")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the documents table in `folder`, learned from its labels table."""
    return toxicity(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
