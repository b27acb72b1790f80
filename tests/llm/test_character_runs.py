"""Runs of characters, compared with slices of Python strings."""

import random

import pyarrow as pa
import pytest

from shoplake.llm.fuzzy_lines import character_shingles
from shoplake.llm.words import character_runs, letter_hashes, prefix_hashes, text_blocks

# Made-up texts of characters of one to four bytes.
_RNG = random.Random(1)
TEXTS = ["", None, "abc", "Привет мир, как дела", "日本", "12345678", "日本" * 6] + [
    "".join(_RNG.choice("aбc日 😀") for _ in range(_RNG.randrange(14))) for _ in range(300)
]


@pytest.mark.parametrize("size", [1, 3, 5])
def test_runs_hold_whole_characters_and_stay_within_their_text(size):
    (block,) = text_blocks(pa.array(TEXTS, pa.string()))
    counts, hashes = character_runs(block, prefix_hashes(letter_hashes(block.data)), size)
    runs = [text[i : i + size] for text in TEXTS if text for i in range(len(text) - size + 1)]
    assert counts.tolist() == [max(0, len(text or "") - size + 1) for text in TEXTS]
    assert len(set(zip(runs, hashes.tolist()))) == len(set(runs)) == len(set(hashes.tolist()))


def test_ascii_and_mixed_texts_share_their_shingles():
    found = []
    for texts in (["a common line"], ["a common line日本"], ["short"], ["short", "日本"]):
        (block,) = text_blocks(pa.array(texts))
        found.append(character_shingles(block)[1].tolist())
    assert found[0] == found[1][:6] and len(found[0]) == 6 and len(found[1]) == 8
    assert found[2] == found[3][:1] and len(found[3]) == 2
