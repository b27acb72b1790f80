"""Token alignment against encoding whole texts and comparing all ends."""

import hashlib
import os
import random
import tracemalloc
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

pytest.importorskip("tokenizers")
pytest.importorskip("sentencepiece")

from shoplake.llm import token_alignment
from shoplake.llm.bpe import tokenizer_file

ODD = [
    None, "", " ", "  ", " a", "a ", "a  ", "a  b   c", "a \n b\n\n  c\t d", "\x00 \x1c \x85 　x", "<|endoftext|> <s> <0x41>", "▁ a", "don't we'LL 12 345",
    "é é 漢字 😀 ﬁ ½", "naïve" * 300, "\r\n x \r\n", "word " * 3000,
]


def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: odd ones, and random runs of letters, spaces and signs."""
    rng = random.Random(2)
    letters = "abcdeESTRNIO  \n\t.,'1é漢 "
    return ODD + ["".join(rng.choices(letters, k=rng.randint(1, 80))) for _ in range(300)] + ["the same words again", "the same words again"]


def expected(texts):
    (encode_a, bytes_a), (encode_b, bytes_b) = token_alignment.byte_level_tokenizer(tokenizer_file("byte_bpe_50k.json")), token_alignment.piece_tokenizer(model())
    rows, links = [], []
    for text in texts:
        a, b = encode_a([" " + text])[0] if text else [], encode_b([text])[0] if text else []
        if not text or not b"".join(bytes_a[i] for i in a) == b"".join(bytes_b[i] for i in b) == b" " + text.encode():
            rows.append((0, 0, 0, ""))
            links.append([])
            continue
        ends_a, ends_b = ({end: k + 1 for k, end in enumerate(accumulate(len(s[i]) for i in ids))} for s, ids in ((bytes_a, a), (bytes_b, b)))
        groups, own, i, j = [], [], 0, 0
        for end in sorted(ends_a.keys() & ends_b.keys()):
            groups.append(",".join(map(str, a[i : ends_a[end]])) + "|" + ",".join(map(str, b[j : ends_b[end]])))
            i, j = ends_a[end], ends_b[end]
            own.append((a[i - 1], b[j - 1]))
        rows.append((len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest()))
        links.append(own)
    counts = Counter(pair for own in links for pair in own)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    return [(*row, len(own), sum(counts[p] == highest[p[1]] for p in own), sum(counts[p] for p in own)) for row, own in zip(rows, links)]


@pytest.mark.parametrize("known_words", [10**6, 50])
def test_alignment_matches_whole_texts(spark, texts, monkeypatch, known_words):
    monkeypatch.setattr(token_alignment, "KNOWN_WORDS", known_words)
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_a string")
    aligned = token_alignment.aligned_tokens(documents, tokenizer_file("byte_bpe_50k.json"), model()).cache()
    found = {row.doc_id: tuple(row)[1:] for row in token_alignment.link_scores(aligned).collect()}
    assert [found[i] for i in range(len(texts))] == expected(texts)


def test_stretches_of_all_lengths():
    rng = random.Random(1)
    for _ in range(500):
        size = rng.randint(0, 60)
        cuts = [sorted({*(k for k in range(1, size) if rng.random() < rng.choice([0.5, 0.97])), size} - {0}) for _ in "ab"]
        inner = token_alignment.inner_tokens(*cuts)
        assert inner == tuple([k for k, end in enumerate(own) if end not in other] for own, other in (cuts, cuts[::-1]))


def test_repeated_words_are_aligned_once(monkeypatch):
    searched = []
    search = token_alignment.inner_tokens
    monkeypatch.setattr(token_alignment, "inner_tokens", lambda a, b: searched.append(len(a)) or search(a, b))
    aligner = token_alignment.Aligner(
        token_alignment.byte_level_tokenizer(tokenizer_file("byte_bpe_50k.json")), token_alignment.piece_tokenizer(model())
    )
    found = [aligner.align(["unlikely sequences of words " * 500, "of sequences"]) for _ in range(2)]
    assert found[0] == found[1] and found[0]["n_a"][0].as_py() >= 2000
    assert 0 < sum(searched) < 50


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.link_scores(token_alignment.aligned_tokens(empty, tokenizer_file("byte_bpe_50k.json"), model())).count() == 0


def test_counting_links_takes_little_memory():
    """A batch of four million links is counted in parts, with the counts of the whole."""
    rows, links = 4000, 1000
    ids = np.tile(np.arange(links, dtype=np.int32), rows)
    column = pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * links, ids)
    batch = pa.record_batch({"linked_a": column, "linked_b": column})
    tracemalloc.start()
    counted = pa.Table.from_batches(token_alignment._counted(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counted.to_pydict() == {"a": list(range(links)), "b": list(range(links)), "links": [rows] * links}
    assert peak < 50_000_000
