"""Words of whole texts as 64-bit hashes, computed a block of texts at a time.

Arrow hands a task its texts as one run of UTF-8 bytes. The functions here find
all words of such a run and hash them with a fixed number of numpy passes, so
no Python object is made per word. Equal words have equal hashes everywhere;
different words share one with a probability of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Small enough for the arrays of a block to stay in the processor's cache.
BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = np.uint64(0xD6E8FEB86659FD93)


class Block(NamedTuple):
    """Consecutive texts: rows first..first+len(ends)-1 of a batch, as one run of bytes."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Words(NamedTuple):
    """One entry per word: its text's place in the block, its bytes' bounds there and its hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def _byte_table(keep: str, lower: bool = True) -> np.ndarray:
    """For each byte its lower-case form (A-Z only, if `lower`), or 0 where it separates words."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32 * lower
    if keep == "visible":
        table[[9, 10, 11, 12, 13, 32]] = 0
        # A NUL byte is part of a word here; 255 never occurs in UTF-8.
        table[0] = 255
    else:
        table[:48] = table[58:65] = table[91:97] = table[123:128] = 0
    return table


#: Words are runs of anything but ASCII white space.
VISIBLE = _byte_table("visible")
#: The same, with capitals and small letters apart.
VISIBLE_CASED = _byte_table("visible", lower=False)
#: Words are runs of ASCII letters, digits and all non-ASCII characters.
ALNUM = _byte_table("alnum")


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES, rows: int = 1 << 16) -> Iterator[Block]:
    """Cut a column of texts into blocks of about `limit` bytes and `rows` texts at most.

    A text over `limit` is a block of its own.

    A null counts as an empty text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        last = min(last, first + rows)
        own = bounds[first : last + 1] - bounds[first]
        yield Block(first, data[bounds[first] : bounds[last]], own[:-1], own[1:])
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * _STEP
    values = (values ^ (values >> np.uint64(29))) * _STEP
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def letter_hashes(data: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit value for each byte; with `lower` the same for capital and small ASCII letters."""
    return _letters()[np.frombuffer(data.tobytes().lower(), np.uint8) if lower else data]


def powers(size: int, inverse: bool = False) -> np.ndarray:
    """The hash base to the powers 0, 1, ... modulo 2**64, or their inverses; `size` of them at least."""
    return _powers(max(4 * BLOCK_BYTES + 1, 1 << int(size).bit_length()), inverse)


@lru_cache(maxsize=4)
def _powers(size: int, inverse: bool) -> np.ndarray:
    out = np.full(size, pow(_BASE, -1, 1 << 64) if inverse else _BASE, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def prefix_hashes(symbols: np.ndarray) -> np.ndarray:
    """Running polynomial hash of 64-bit symbols; `span_hashes` takes any span's hash from it."""
    out = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers(len(symbols))[: len(symbols)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each span start..end, the same wherever its symbols stand."""
    return mix((prefix[end] - prefix[start]) * powers(len(prefix), inverse=True)[start])


def find_words(block: Block, table: np.ndarray) -> Words:
    """All words of a block in order; no word crosses the end of its text."""
    letters = np.frombuffer(block.data.tobytes().translate(table.tobytes()), np.uint8)
    inside = np.zeros(len(letters) + 1, bool)
    np.not_equal(letters, 0, out=inside[:-1])
    edge = np.zeros(len(letters) + 1, bool)
    edge[block.starts] = True
    before = np.zeros(len(letters) + 1, bool)
    before[1:] = inside[:-1]
    start = np.flatnonzero(inside & (edge | ~before))
    end = np.flatnonzero(before & (edge | ~inside))
    row = np.repeat(np.arange(len(block.ends)), np.diff(np.searchsorted(start, block.ends), prepend=0))
    return Words(row, start, end, span_hashes(prefix_hashes(_letters()[letters]), start, end))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and hashes of all runs of `size` words within a text, repeats included.

    A text with fewer words, but not none, gives its whole sequence as one run.
    """
    n = len(words.row)
    if not n:
        return words.row, words.hash
    prefix = prefix_hashes(words.hash)
    first = np.flatnonzero(np.r_[True, words.row[1:] != words.row[:-1]])
    last = np.r_[first[1:], n]
    end = np.arange(n) + size
    limit = np.repeat(last, last - first)
    start = np.flatnonzero((end <= limit) | (np.arange(n) == np.repeat(first, last - first)))
    return words.row[start], span_hashes(prefix, start, np.minimum(end, limit)[start])


def window_hashes(prefix: np.ndarray, size: int) -> np.ndarray:
    """Hash of the `size` symbols from every place on, good in its upper bits; empty if there are fewer."""
    if len(prefix) <= size:
        return np.zeros(0, np.uint64)
    return (prefix[size:] - prefix[:-size]) * powers(len(prefix), inverse=True)[: len(prefix) - size] * _STEP


def character_edges(data: np.ndarray) -> np.ndarray:
    """Places where a character of UTF-8 text starts, and the end of the text."""
    return np.r_[np.flatnonzero((data & 0xC0) != 0x80), len(data)]


def run_hashes(prefix: np.ndarray, edges: np.ndarray, size: int) -> np.ndarray:
    """Hash of the `size` characters from every character on, good in its upper bits."""
    if len(edges) == len(prefix):
        return window_hashes(prefix, size)
    start, end = edges[:-size], edges[size:]
    return (prefix[end] - prefix[start]) * powers(len(prefix), inverse=True)[start] * _STEP


def character_runs(block: Block, prefix: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """How many runs of `size` characters each text has, and the hash of each, in order."""
    edges = character_edges(block.data)
    hashes = run_hashes(prefix, edges, size)
    ends = np.searchsorted(edges[:-1], block.ends)
    lengths = np.diff(ends, prepend=0)
    whole = np.ones(len(hashes), bool)
    for back in range(1, size):
        place = ends - back
        whole[place[(lengths >= back) & (place < len(hashes))]] = False
    return np.maximum(0, lengths - size + 1), hashes[whole]
