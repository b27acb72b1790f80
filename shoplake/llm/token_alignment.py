"""Alignment of the tokens that two vocabularies give to the same texts.

Both tokenizers cut a text into byte ranges. Where a token of each ends at the
same byte, the two are linked, and the tokens since the last such place form a
group. Mostly groups hold one token of each, so the search compares the lists
of ends at a fixed shift, in stretches that double as long as they agree, and
looks at single tokens only where the cuts differ. Each distinct word is aligned
once, as no group goes beyond a word.

The tokens of a link end together, so the shorter is the end of the longer. All
tokens together have only so many ends: whatever the corpus, the table of linked
pairs has no more rows than the two vocabularies have bytes, some 600,000.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.bpe import byte_characters, tokenizer_file
from shoplake.llm.scratch import stored

#: Distinct words whose tokens a task remembers, and their characters.
KNOWN_WORDS = 200_000
KNOWN_CHARS = 10_000_000
#: Words that a tokenizer gets at once; its own results take far more memory than the ids.
NEW_WORDS = 5000
#: Characters of text that are aligned together.
TOGETHER_CHARS = 500_000
#: Links that are counted or scored together.
TOGETHER_LINKS = 500_000
#: Between a word and the next one's spaces both tokenizers always cut.
_BETWEEN_WORDS = re.compile(r"(?<=\S)(?= +\S)")

#: Token ids of each text.
Encode = Callable[[list[str]], list[list[int]]]


def byte_level_tokenizer(definition: str) -> tuple[Encode, list[bytes]]:
    """A byte-level tokenizer and its tokens' bytes, from the text of its file. Special tokens in texts are plain text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    value = {c: b for b, c in enumerate(byte_characters())}
    names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    spelled = [bytes(value[c] for c in name) if all(c in value for c in name) else name.encode() for name in names]
    return lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], spelled


def piece_tokenizer(model: bytes) -> tuple[Encode, list[bytes]]:
    """A tokenizer of pieces with byte fallback and its tokens' bytes, from its model file. It puts a space before each text."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    if any("▁" in name.lstrip("▁") for name in names):
        raise ValueError("pieces that go on after a space aren't supported")
    spelled = [bytes([int(n[1:-1], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    return lambda texts: pieces.encode(texts, num_threads=1), spelled


def inner_tokens(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """Places of the tokens of either list that don't end a group.

    `a` and `b` hold the ascending end of each token; both end at the same byte.
    """
    inner_a, inner_b = [], []
    i = j = 0
    while i < len(a):
        step = 1
        while i < len(a) and a[i : i + step] == b[j : j + step]:
            i, j, step = i + step, j + step, 2 * step
        while step > 1:
            step //= 2
            if a[i : i + step] == b[j : j + step]:
                i, j = i + step, j + step
        if i >= len(a):
            break
        # The cuts differ here. The token that ends first isn't the last of its group.
        while a[i] != b[j]:
            if a[i] < b[j]:
                inner_a.append(i)
                i += 1
            else:
                inner_b.append(j)
                j += 1
        i, j = i + 1, j + 1
    return inner_a, inner_b


class _Side:
    """One tokenizer, with the bytes of its tokens."""

    def __init__(self, encode: Encode, spelled: list[bytes]):
        self.encode, self.spelled = encode, spelled
        self.lengths = np.array([len(s) for s in spelled], np.int64)
        self.digits = np.array([str(i) for i in range(len(spelled))], "S8").view(np.uint8).reshape(-1, 8)

    def tokens(self, texts: list[str], words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of all texts in a row, how many each has, and which texts' tokens spell its word exactly."""
        ids = self.encode(texts)
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        tokens = np.fromiter(chain.from_iterable(ids), np.int32, counts.sum())
        data = b"".join(map(self.spelled.__getitem__, tokens.tolist()))
        ends = _until(np.cumsum(self.lengths[tokens]), counts)
        exact = np.diff(ends, prepend=0) == np.fromiter(map(len, words), np.int64, len(words))
        if not exact.all() or data != b"".join(words):
            starts = [0, *ends.tolist()]
            exact = np.array([data[start:end] == word for start, end, word in zip(starts, starts[1:], words)], bool)
        return tokens, counts, exact


def _until(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Of running sums, those at the end of each run of `counts` entries."""
    return np.r_[0, sums][np.cumsum(counts)]


class Aligner:
    """Tokenizes and aligns texts, remembering the groups of the words it has met.

    No group goes beyond its word, since both tokenizers cut there.
    """

    def __init__(self, a: tuple[Encode, list[bytes]], b: tuple[Encode, list[bytes]]):
        self.a, self.b = _Side(*a), _Side(*b)
        self._forget()

    def _forget(self) -> None:
        # A word that isn't known yet gets the next number.
        self.codes: defaultdict[str, int] = defaultdict()
        self.codes.default_factory = self.codes.__len__
        self.chars = 0
        #: For each word, n_a, n_b and n_groups; zeros if the tokens don't spell it.
        self.counts = np.zeros((3, 0), np.int32)
        #: The groups of all words as written, and where those of each word end. An object per word would take far more memory.
        self.written, self.ends = b"", np.zeros(1, np.int64)
        #: The last tokens of all groups, of either side.
        self.linked = np.zeros((2, 0), np.int32)

    def _learn(self, words: list[str]) -> None:
        counts, linked, written, ends = [self.counts], [self.linked], [self.written], [self.ends]
        for start in range(0, len(words), NEW_WORDS):
            new = words[start : start + NEW_WORDS]
            spelled = [word.encode() for word in new]
            a, n_a, same_a = self.a.tokens(new, spelled)
            # The second tokenizer adds the first space itself.
            b, n_b, same_b = self.b.tokens([word[1:] for word in new], spelled)
            exact = same_a & same_b
            a, b, n_a, n_b = a[np.repeat(exact, n_a)], b[np.repeat(exact, n_b)], n_a * exact, n_b * exact
            inner_a, inner_b = inner_tokens(np.cumsum(self.a.lengths[a]).tolist(), np.cumsum(self.b.lengths[b]).tolist())
            last_a, last_b = np.ones(len(a), bool), np.ones(len(b), bool)
            last_a[inner_a] = last_b[inner_b] = False
            counts.append(np.stack([n_a, n_b, np.diff(_until(np.cumsum(last_a), n_a), prepend=0)]).astype(np.int32))
            linked.append(np.stack([a[last_a], b[last_b]]))
            data, until = self._written(a, b, last_a, last_b, np.cumsum(n_a + n_b))
            written.append(data)
            ends.append(ends[-1][-1] + until)
        self.counts, self.linked = np.concatenate(counts, axis=1), np.concatenate(linked, axis=1)
        self.written, self.ends = b"".join(written), np.concatenate(ends)
        self.chars += sum(map(len, words))

    def _written(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, until: np.ndarray) -> tuple[bytes, np.ndarray]:
        """All groups, as `a1,a2|b1;a3|b2,b3;`, and where those of each word end; `until` counts the tokens of both sides up to there."""
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        start_b = np.r_[0, np.flatnonzero(last_b) + 1]
        end_a = np.flatnonzero(last_a) + 1
        written = np.zeros((len(a) + len(b), 9), np.uint8)
        for side, ids, last, place, mark in (
            (self.a, a, last_a, np.arange(len(a)) + start_b[group_a], b"|"), (self.b, b, last_b, np.arange(len(b)) + end_a[group_b], b";"),
        ):
            written[place, :8] = side.digits[ids]
            written[place, 8] = np.where(last, mark[0], ord(","))
        used = written != 0
        return written[used].tobytes(), np.r_[0, np.cumsum(used.sum(axis=1))][until]

    def _digest(self, row: np.ndarray) -> str:
        groups = b"".join([self.written[start:end] for start, end in zip(self.ends[row].tolist(), self.ends[row + 1].tolist())])
        return hashlib.sha256(groups[:-1]).hexdigest() if groups else ""

    def align(self, texts: list[str | None]) -> dict[str, pa.Array]:
        """Columns n_a, n_b, n_groups, groups_sha256, linked_a and linked_b, as in `aligned_tokens`."""
        if len(self.codes) > KNOWN_WORDS or self.chars > KNOWN_CHARS:
            self._forget()
        known = len(self.codes)
        rows = [np.array([*map(self.codes.__getitem__, _BETWEEN_WORDS.split(" " + text))] if text else [], np.int64) for text in texts]
        self._learn(list(islice(self.codes, known, None)))
        rows = [row if self.counts[2, row].all() else row[:0] for row in rows]
        n_words, codes = np.array([len(row) for row in rows], np.int64), np.concatenate([np.zeros(0, np.int64), *rows])
        n_a, n_b, n_groups = (np.diff(_until(np.cumsum(own[codes], dtype=np.int64), n_words), prepend=0) for own in self.counts)
        sizes = self.counts[2].astype(np.int64)
        first, size = (np.cumsum(sizes) - sizes)[codes], sizes[codes]
        linked = self.linked[:, np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)]
        bounds = np.r_[0, np.cumsum(n_groups)].astype(np.int32)
        return {
            "n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(n_groups), "groups_sha256": pa.array(map(self._digest, rows), pa.string()),
            "linked_a": pa.ListArray.from_arrays(bounds, linked[0]), "linked_b": pa.ListArray.from_arrays(bounds, linked[1]),
        }


def _one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches; what Arrow still keeps of the memory of those before goes back to the system."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def _together(batch: pa.RecordBatch, sizes: pa.Array, most: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch where the sizes of its rows add up to `most`; a larger row stands alone."""
    part = np.cumsum(sizes.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    return (batch.slice(start, end - start) for start, end in zip(cuts, cuts[1:]) if end > start)


def aligned_tokens(documents: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """Per document: doc_id, n_a, n_b, n_groups, groups_sha256, linked_a and linked_b.

    `byte_level` is the text of the first tokenizer's file, `pieces` the content
    of the second one's. Both encode the text with a space before it. n_a and n_b
    count their tokens, linked_a and linked_b hold the ids of those that end
    together, one of each per group. Null and empty texts have no tokens, nor have
    texts that a tokenizer can't spell, as those with the character U+2581; their
    groups_sha256 is empty. Repeated rows are aligned once each; extra columns
    are ignored, and an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level_tokenizer(byte_level), piece_tokenizer(pieces))
        for batch in (part for whole in _one_by_one(batches) for part in _together(whole, pc.utf8_length(whole["text"]), TOGETHER_CHARS)):
            yield pa.record_batch({"doc_id": batch["doc_id"], **aligner.align(batch["text"].to_pylist())})

    schema = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, linked_a array<int>, linked_b array<int>"
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in the whole corpus: columns a, b and links."""
    counted = aligned.select("linked_a", "linked_b").mapInArrow(_counted, "a long, b long, links long")
    return counted.groupBy("a", "b").agg(F.sum("links").alias("links"))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The linked pairs of each batch with their counts, a part of the batch at a time."""
    for batch in _one_by_one(batches):
        parts = [np.unique(_pairs(part), return_counts=True) for part in _linked_together(batch)]
        if parts:
            pairs, place = np.unique(np.concatenate([own for own, _ in parts]), return_inverse=True)
            links = np.zeros(len(pairs), np.int64)
            np.add.at(links, place, np.concatenate([counts for _, counts in parts]))
            yield pa.record_batch({"a": pairs >> 32, "b": pairs & 0xFFFFFFFF, "links": links})


def _linked_together(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return _together(batch, pc.list_value_length(batch["linked_a"]), TOGETHER_LINKS)


def _pairs(batch: pa.RecordBatch) -> np.ndarray:
    a, b = (batch[name].flatten().to_numpy().astype(np.int64) for name in ("linked_a", "linked_b"))
    return (a << 32) | b


def link_scores(aligned: DataFrame) -> DataFrame:
    """The rows of `aligned_tokens` with n_links, n_best and count_sum in place of the linked ids.

    n_best counts the links whose pair is the most frequent of all with its second
    id, ties included; count_sum adds up the corpus-wide counts of all links.
    `aligned` is read twice, so store it before.
    """
    counts = link_counts(aligned).toArrow()
    a, b, links = (counts[name].to_numpy() for name in ("a", "b", "links"))
    pairs = (a << 32) | b
    highest = np.zeros(b.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, b, links)
    order = np.argsort(pairs)
    pairs, links, best = pairs[order], links[order], (links == highest[b])[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in _one_by_one(batches) for part in _linked_together(whole)):
            at = np.searchsorted(pairs, _pairs(batch))
            until = np.cumsum(batch["n_groups"].to_numpy())
            sums = [np.diff(np.r_[0, np.cumsum(values[at])][np.r_[0, until]]) for values in (best, links)]
            yield pa.record_batch({**{c: batch[c] for c in kept}, "n_links": batch["n_groups"], "n_best": sums[0], "count_sum": sums[1]})

    kept = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]
    schema = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, n_links long, n_best long, count_sum long"
    return aligned.mapInArrow(run, schema)


def aligned_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of the documents table in `folder` under the two vocabularies in `tokenizers`, by default TOKENIZER_DIR."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return link_scores(stored(aligned_tokens(documents, tokenizer_file("byte_bpe_50k.json", tokenizers), pieces)))
