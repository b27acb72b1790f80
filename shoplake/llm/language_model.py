"""Log-probabilities of documents under a word bigram model with deleted interpolation.

The counts of words and word pairs grow with the corpus, so no machine holds
them all. Documents are dealt into blocks. Each block asks for the counts of its
distinct words and pairs, in one message per range of hashes; each range adds up
what all blocks have and answers every block. A frequent word thus costs one
number per block, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.fitting import in_fold
from shoplake.llm.near_groups import runs_of
from shoplake.llm.scratch import stored
from shoplake.llm.words import VISIBLE, find_words, mix, text_blocks

#: Documents with this remainder of crc32(doc_id) are scored only.
FOLDS, HELD_OUT_FOLD = 7, 2
#: Characters of text per block of documents, and per range of hashes.
BLOCK_CHARS = 8_000_000
RANGE_CHARS = 16_000_000
#: Documents whose tokens are weighed at a time.
ROWS = 256
EM_STEPS = 40

_END = np.uint64(0xE3D5A7C1B2F49680)
_ONE = np.uint64(1)
_BUCKETS = 40


class Corpus(NamedTuple):
    """What all training documents hold: tokens, distinct tokens and documents."""

    tokens: int
    distinct: int
    documents: int


class _Tokens(NamedTuple):
    """The words of consecutive documents, each document closed by an end token."""

    row: np.ndarray
    word: np.ndarray
    pair: np.ndarray
    opens: np.ndarray


def _tokens(texts: pa.ChunkedArray) -> _Tokens:
    """Word keys are even, pair keys odd; a document's first token has its end token before it."""
    rows, words = [], []
    for block in text_blocks(texts):
        found = find_words(block, VISIBLE)
        counts = np.bincount(found.row, minlength=len(block.ends)) + 1
        ends = np.cumsum(counts) - 1
        word = np.full(counts.sum(), _END)
        inner = np.ones(len(word), bool)
        inner[ends] = False
        word[inner] = found.hash & ~_ONE
        words.append(word)
        rows.append(np.repeat(np.arange(block.first, block.first + len(counts)), counts))
    row, word = np.concatenate(rows), np.concatenate(words)
    before = np.roll(word, 1)
    opens = np.ones(len(row), bool)
    opens[1:] = row[1:] != row[:-1]
    return _Tokens(row, word, mix(before * np.uint64(0x9E3779B97F4A7C15) + word) | _ONE, opens)


def _range_bounds(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where each range of hashes begins in sorted keys."""
    lowest = np.array([(k << 64) // ranges for k in range(ranges)], np.uint64)
    return np.r_[np.searchsorted(keys, lowest), len(keys)]


def _ask(ranges: int):
    """For each block and range of hashes: the sorted keys, and how often the training documents hold them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs_of(batches, ["block"]):
            tokens = _tokens(group["text"])
            training = ~group["held_out"].to_numpy()
            both = np.concatenate([tokens.word, tokens.pair])
            both.sort()
            keys = both[np.r_[True, both[1:] != both[:-1]]]
            if training.all():
                counts = np.diff(np.r_[np.flatnonzero(np.r_[True, both[1:] != both[:-1]]), len(both)])
            else:
                learned = training[tokens.row]
                own = np.sort(np.concatenate([tokens.word[learned], tokens.pair[learned]]))
                counts = np.searchsorted(own, keys, "right") - np.searchsorted(own, keys, "left")
            bounds = _range_bounds(keys, ranges)
            block = group["block"][0].as_py()
            for k in range(ranges):
                part = slice(bounds[k], bounds[k + 1])
                yield pa.record_batch({
                    "block": pa.array([block], pa.int64()), "range": pa.array([k], pa.int64()),
                    "keys": [pack(np.diff(keys[part], prepend=np.uint64(0)))], "counts": [pack(counts[part].astype(np.uint32))],
                })

    return run


def pack(values: np.ndarray) -> bytes:
    """Numbers as bytes, all first bytes before all second ones, which compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts over all blocks, for every block that asked."""
    for group in runs_of(batches, ["range"]):
        blocks, place = group["block"].to_pylist(), group["range"][0].as_py()
        asked = [np.cumsum(unpack(x.as_py(), np.uint64), dtype=np.uint64) for x in group["keys"]]
        keys = np.unique(np.concatenate(asked))
        total = np.zeros(len(keys), np.int64)
        places = []
        for own, counts in zip(asked, group["counts"]):
            places.append(np.searchsorted(keys, own).astype(np.int32))
            total[places[-1]] += unpack(counts.as_py(), np.uint32)
        words = total[(keys & _ONE) == 0]
        for k, (block, at) in enumerate(zip(blocks, places)):
            yield pa.record_batch({
                "block": pa.array([block], pa.int64()), "range": pa.array([place], pa.int64()), "counts": [pack(total[at])],
                # Each range reports its own tokens and distinct tokens once.
                "tokens": pa.array([int(words.sum()) if k == 0 else 0], pa.int64()),
                "distinct": pa.array([int((words > 0).sum()) if k == 0 else 0], pa.int64()),
            })


class _Counted(NamedTuple):
    word: np.ndarray
    pair: np.ndarray
    before: np.ndarray


def _counted(tokens: _Tokens, answers: pa.Table, corpus: Corpus) -> _Counted:
    """Training counts of each token, of its pair and of the token before it."""
    order = np.argsort(answers["range"].to_numpy())
    counts = np.concatenate([unpack(answers["counts"][int(i)].as_py(), np.int64) for i in order])
    both = np.concatenate([tokens.word, tokens.pair])
    order = np.argsort(both)
    ordered = both[order]
    index = np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]])
    found = np.empty(len(both), np.int64)
    found[order] = counts[index]
    word, pair = found[: len(tokens.word)], found[len(tokens.word) :]
    before = np.roll(word, 1)
    before[tokens.opens] = corpus.documents
    return _Counted(word, pair, before)


def _buckets(before: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(before + 1).astype(np.int64), _BUCKETS - 1)


def _looked_up(corpus: Corpus, kind: type):
    """Per document what needs no weights, and the training counts of its tokens and pairs."""

    def run(key: tuple, documents: pa.Table, answers: pa.Table) -> pa.Table:
        size = documents.num_rows
        out = {"doc_id": documents["doc_id"], "held_out": documents["held_out"]}
        if not size:
            return pa.table(out | {name: pa.array([], type_) for name, type_ in (("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("words", pa.binary()), ("pairs", pa.binary()))})
        tokens = _tokens(documents["text"])
        c = _counted(tokens, answers, corpus)
        base = np.log10(c.word + 1.0) - np.log10(corpus.tokens + 1.0 * (corpus.distinct + 1))
        lengths = np.bincount(tokens.row, minlength=size)
        ends = np.cumsum(lengths).tolist()
        per_text = lambda counts: pa.array([pack(counts[a:b]) for a, b in zip([0, *ends], ends)], pa.binary())
        return pa.table(out | {
            "n_tokens": lengths, "n_known": np.bincount(tokens.row[c.word > 0], minlength=size),
            "base_score": np.bincount(tokens.row, base, minlength=size),
            "words": per_text(c.word.astype(kind)), "pairs": per_text(c.pair.astype(kind)),
        })

    return run


def _unpacked(batches: Iterator[pa.RecordBatch], corpus: Corpus, kind: type) -> Iterator[tuple[pa.RecordBatch, np.ndarray, _Counted]]:
    """Some documents at a time, with the document number and the training counts of each token."""
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS):
            own = batch.slice(first, ROWS)
            word, pair = (np.concatenate([unpack(x.as_py(), kind) for x in own[name]]).astype(np.int64) for name in ("words", "pairs"))
            lengths = own["n_tokens"].to_numpy()
            before = np.roll(word, 1)
            before[np.cumsum(lengths) - lengths] = corpus.documents
            yield own, np.repeat(np.arange(own.num_rows), lengths), _Counted(word, pair, before)


def _cells(corpus: Corpus, kind: type):
    """Token counts by context bucket and by both estimates, each token deleted from its own counts."""
    steps = lambda p: np.where(p > 0, np.minimum(1 + np.round(-4 * np.log2(np.maximum(p, 1e-30))), 255), 0).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_BUCKETS << 16, np.int64)
        for _, _, c in _unpacked(batches, corpus, kind):
            word, pair, before = c.word - 1, c.pair - 1, c.before - 1
            cells = (_buckets(c.before) << 16) + (steps(word / max(1, corpus.tokens - 1)) << 8) + steps(pair / np.maximum(1, before))
            cell, n = np.unique(cells, return_counts=True)
            total[cell] += n
        cell = np.flatnonzero(total)
        yield pa.record_batch({"cell": cell, "n": total[cell]})

    return run


def _weights(cells: list[tuple[int, int]], corpus: Corpus) -> np.ndarray:
    """Expectation-maximisation of the shares of uniform, word and pair estimates per context bucket."""
    weights = np.tile([0.1, 0.6, 0.3], (_BUCKETS, 1))
    if not cells:
        return weights
    cell, n = np.array(cells, np.int64).T
    bucket = cell >> 16
    level = lambda code: np.where(code > 0, 2.0 ** (-(code - 1) / 4), 0.0)
    parts = np.stack([np.full(len(cell), 1 / (corpus.distinct + 1)), level((cell >> 8) & 255), level(cell & 255)], axis=1)
    for _ in range(EM_STEPS):
        share = weights[bucket] * parts
        share *= (n / share.sum(axis=1))[:, None]
        # One token of each kind beforehand keeps every share above zero.
        total = np.ones((_BUCKETS, 3)) * [0.1, 0.6, 0.3]
        np.add.at(total, bucket, share)
        weights = total / total.sum(axis=1, keepdims=True)
    return weights


def _scores(corpus: Corpus, weights: np.ndarray, kind: type):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, row, c in _unpacked(batches, corpus, kind):
            share = weights[_buckets(c.before)]
            p = share[:, 0] / (corpus.distinct + 1) + share[:, 1] * c.word / max(1, corpus.tokens) + share[:, 2] * c.pair / np.maximum(1, c.before)
            kept = {name: own[name] for name in ("doc_id", "held_out", "n_tokens", "n_known", "base_score")}
            yield pa.record_batch(kept | {"score": np.bincount(row, np.log10(p), minlength=own.num_rows)})

    return run


def score_documents(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    Tokens are the words between ASCII white space, ASCII capitals as small
    letters, and one end token per document. The models learn from all documents
    that aren't held out. base_score is the log10 probability under add-one
    smoothed word frequencies; score mixes uniform, word and pair estimates, with
    weights by the frequency of the preceding token, learned from the same documents.

    Null and empty texts consist of their end token. Rows without a doc_id are
    learned from. Repeated rows count, and are scored, once each; extra columns
    are ignored. An empty table gives an empty result.
    """
    size = documents.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    blocks, ranges = -(-size // BLOCK_CHARS) or 1, -(-size // RANGE_CHARS) or 1
    dealt = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", in_fold(FOLDS, HELD_OUT_FOLD).alias("held_out"),
        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"),
    )
    asked = dealt.repartition("block").sortWithinPartitions("block", "doc_id").mapInArrow(_ask(ranges), "block long, range long, keys binary, counts binary")
    answers = asked.repartition("range").sortWithinPartitions("range").mapInArrow(
        _answer, "block long, range long, counts binary, tokens long, distinct long"
    )
    answers = stored(answers)
    tokens, distinct = answers.agg(F.sum("tokens"), F.sum("distinct")).first()
    corpus = Corpus(tokens or 0, distinct or 0, dealt.filter("not held_out").count())
    answers = answers.select("block", "range", "counts")
    # No token occurs more often than there are tokens.
    kind = np.uint32 if corpus.tokens < 1 << 32 else np.uint64
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double"
    # Both the weights and the scores need the counts of every token; they are looked up once.
    counted = stored(dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _looked_up(corpus, kind), f"{schema}, words binary, pairs binary"
    ))
    cells = counted.filter("not held_out").select("n_tokens", "words", "pairs").mapInArrow(_cells(corpus, kind), "cell long, n long")
    # At most 40 * 256 * 256 cells, whatever the corpus; in practice some thousands.
    weights = _weights([tuple(row) for row in cells.groupBy("cell").agg(F.sum("n")).collect()], corpus)
    scored = counted.mapInArrow(_scores(corpus, weights, kind), f"{schema}, score double")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(corpus.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of the documents table in `folder`."""
    return score_documents(spark.read.parquet(f"{folder}/documents.parquet"))
