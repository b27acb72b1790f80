"""Byte-pair encoding and decoding of whole documents with a given vocabulary.

A partition's distinct word pieces are encoded together. An index maps every
mergeable pair to all its positions; ranks are applied in ascending order, each
to all its positions at once, and only the lists of neighbouring pairs change.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Distinct word pieces whose tokens a task remembers.
KNOWN_PIECES = 500_000
#: Characters of text that are encoded together.
TOGETHER_CHARS = 4_000_000


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else one from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class Vocabulary:
    """Merges, tokens and text rules of a tokenizer file with lower-cased words and word-end marks."""

    def __init__(self, definition: str):
        file = json.loads(definition)
        model, steps = file["model"], [x["type"] for x in file["normalizer"]["normalizers"]]
        if steps != ["NFC", "Replace", "Lowercase"] or file["decoder"] is not None or not model["end_of_word_suffix"]:
            raise ValueError("this kind of tokenizer file isn't supported")
        ids = model["vocab"]
        self.special = {x["content"]: x["id"] for x in file["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        # No part of the pattern ever gives characters back, so saying so changes only the speed.
        self.pieces = regex.compile(file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace("]+", "]++"))
        self.size = max([*ids.values(), *self.special.values()]) + 1
        self.names = [b""] * self.size
        for name, i in [*ids.items(), *self.special.items()]:
            self.names[i] = name.encode()
        end = model["end_of_word_suffix"]
        self.inner = np.array([ids[c] for c in byte_characters()], np.int32)
        self.final = np.array([ids[c + end] for c in byte_characters()], np.int32)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.left, self.right, self.merged = (np.array(x, np.int32) for x in zip(*[(ids[a], ids[b], ids[a + b]) for a, b in merges]))
        keys = self.left.astype(np.int64) * self.size + self.right
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        # Merges whose result takes part in a merge of lower rank, which then comes first.
        lowest = np.full(self.size, len(merges))
        np.minimum.at(lowest, self.left, np.arange(len(merges)))
        np.minimum.at(lowest, self.right, np.arange(len(merges)))
        self.steps_back = lowest[self.merged] < np.arange(len(merges))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens, -1 where they don't merge."""
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], -1)


class _PairIndex:
    """All positions of every mergeable pair, by rank."""

    def __init__(self) -> None:
        self.lists: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []

    def add(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        fits = ranks >= 0
        ranks, positions = ranks[fits], positions[fits]
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = np.flatnonzero(np.diff(ranks, prepend=-1))
        for rank, start, end in zip(ranks[cuts].tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(ranks)]):
            if rank not in self.lists:
                self.lists[rank] = []
                heapq.heappush(self.active, rank)
            self.lists[rank].append(positions[start:end])

    def lowest(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self.active)
        positions = np.concatenate(self.lists.pop(rank))
        positions.sort()
        return rank, positions[np.diff(positions, prepend=-1) > 0]


def encode_pieces(vocabulary: Vocabulary, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all pieces (none empty) in a row, and the number of tokens of each."""
    lengths = np.array([len(p) for p in pieces], np.int64)
    data = np.frombuffer(b"".join(pieces), np.uint8)
    n, last = len(data), np.cumsum(lengths) - 1
    token = np.r_[vocabulary.inner[data], -1]
    token[last] = vocabulary.final[data[last]]
    # Position n stands for "none", after the last and before the first token of a piece.
    after, before = np.arange(1, n + 2), np.arange(-1, n)
    after[last] = n
    before[last + 1] = n
    before[0] = n
    piece = np.repeat(np.arange(len(pieces)), lengths)
    index = _PairIndex()
    places = np.flatnonzero(after[:n] < n)
    index.add(vocabulary.ranks(token[places], token[after[places]]), places)
    while index.active:
        rank, at = index.lowest()
        left, right = vocabulary.left[rank], vocabulary.right[rank]
        at = at[(token[at] == left) & (token[after[at]] == right)]
        if left == right and len(at) > 1:
            # Of overlapping pairs, as in "aaa", every other one counts from the left.
            joined = np.r_[False, after[at[:-1]] == at[1:]]
            run = np.arange(len(at)) - np.maximum.accumulate(np.where(joined, 0, np.arange(len(at))))
            at = at[run % 2 == 0]
        if vocabulary.steps_back[rank] and len(at) > 1:
            first = np.r_[True, piece[at[1:]] != piece[at[:-1]]]
            index.add(np.full((~first).sum(), rank), at[~first])
            at = at[first]
        if not len(at):
            continue
        gone = after[at]
        following = after[gone]
        token[at], token[gone] = vocabulary.merged[rank], -1
        after[at] = following
        before[following] = at
        previous = before[at]
        starts = np.r_[previous[previous < n], at[following < n]]
        index.add(vocabulary.ranks(token[starts], token[after[starts]]), starts)
    alive = token[:n] >= 0
    return token[:n][alive], np.bincount(piece[alive], minlength=len(pieces))


class _Codes(dict):
    """Numbers strings in the order in which they are first looked up."""

    def __missing__(self, piece: str) -> int:
        self[piece] = code = len(self)
        return code


class Encoder:
    """Encodes and decodes texts, remembering the word pieces it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        special = self.vocabulary.special
        self.codes = _Codes((name, code) for code, name in enumerate(special))
        self.tokens = np.array(list(special.values()), np.int32)
        self.counts = np.ones(len(special), np.int64)

    def _pieces(self, text: str) -> list[str]:
        v = self.vocabulary
        parts = v.split_special.split(text) if v.split_special and any(s in text for s in v.special) else [text]
        found: list[str] = []
        for part in parts:
            if part in v.special:
                found.append(part)
            else:
                # Python writes a capital sigma at a word's end in another way.
                found += v.pieces.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return found

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; a null text has none."""
        if len(self.codes) > KNOWN_PIECES:
            self._forget()
        codes, known = self.codes, len(self.codes)
        coded = []
        for text in texts:
            pieces = self._pieces(text or "")
            coded.append(np.fromiter(map(codes.__getitem__, pieces), np.int64, len(pieces)))
        if len(codes) > known:
            new = [p.encode() for p in list(codes)[known:]]
            tokens, counts = encode_pieces(self.vocabulary, new)
            self.tokens, self.counts = np.r_[self.tokens, tokens], np.r_[self.counts, counts]
        first = np.r_[0, np.cumsum(self.counts)]
        out = []
        for code in coded:
            counts = self.counts[code]
            ends = np.cumsum(counts)
            within = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)
            out.append(self.tokens[np.repeat(first[code], counts) + within])
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' names with a space between them, in UTF-8, as the vocabulary defines no other decoder."""
        return b" ".join(map(self.vocabulary.names.__getitem__, ids.tolist()))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Contents of a tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _together(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sizes = np.array([len(t or "") for t in batch["text"].to_pylist()], np.int64)
    part = np.cumsum(sizes) // TOGETHER_CHARS
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    return (batch.slice(start, end - start) for start, end in zip(cuts, cuts[1:]) if end > start)


def encode_documents(documents: DataFrame, definition: str, with_tokens: bool = True) -> DataFrame:
    """Per document: doc_id, n_tokens, ids_sha256, decoded_sha256 and, `with_tokens`, the tokens themselves.

    `definition` is the text of a tokenizer file. Special tokens in a text become
    single tokens; none are added. ids_sha256 is taken of the ids as little-endian
    32-bit numbers, decoded_sha256 of the decoded text in UTF-8. Null and empty
    texts have no tokens. Repeated rows are encoded once each; extra columns are
    ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary(definition))
        for batch in (part for whole in batches for part in _together(whole)):
            encoded = encoder.encode(batch["text"].to_pylist())
            digest = lambda data: hashlib.sha256(data).hexdigest()
            out = {
                "doc_id": batch["doc_id"], "n_tokens": pa.array([len(ids) for ids in encoded], pa.int64()),
                "ids_sha256": pa.array([digest(ids.astype("<u4").tobytes()) for ids in encoded], pa.string()),
                "decoded_sha256": pa.array([digest(encoder.decode(ids)) for ids in encoded], pa.string()),
            }
            if with_tokens:
                ends = np.cumsum([0, *map(len, encoded)]).astype(np.int32)
                out["tokens"] = pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *encoded]))
            yield pa.record_batch(out)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", tokens array<int>" * with_tokens
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the documents table in `folder`, by the word vocabulary in TOKENIZER_DIR."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return encode_documents(documents, tokenizer_file("word_bpe_49k.json"), with_tokens=False)
