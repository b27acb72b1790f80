"""The tree of conversation openings against plain Python, with long, repeated, empty and odd conversations."""

import hashlib
import random

import pytest

from shoplake.llm import conversation_tree, lookups, scratch


def expected_tree(conversations):
    """`conversations`: id -> list of (role, text)."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    children, ends = {}, {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    for conv_id in sorted(conversations):
        ends.setdefault(tuple(conversations[conv_id]), []).append(str(conv_id))
    words = lambda text: len([w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in text).split(" ") if w])
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + ((len(members[node]) - 1) * words(node[-1][1]) if node else 0)
        digest = hashlib.sha256(",".join(ends.get(node, [])).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(members[node]), len(node), parent, len(members[node]), len(below), leaves[node], saved[node], digest))
    return sorted(rows, key=repr)


@pytest.fixture(scope="module")
def conversations():
    """Made-up chat turns."""
    rng = random.Random(4)
    words = ["hello there", "yes", "", "no  way\n", "a b c", "é\x0b漢 字"]
    out = {i: [(rng.choice(["user", "bot", ""]), rng.choice(words)) for _ in range(rng.randint(0, 4))] for i in range(90)}
    out |= {i: out[i - 90] for i in range(90, 110)} | {i: [("user", "hello there")] for i in range(110, 140)}
    out[500] = [("user", f"turn {k % 7}") for k in range(300)]
    out[501] = out[500][:200]
    out[499] = out[500][:150] + [("bot", "another way")]
    return out


@pytest.mark.parametrize("small", [False, True])
def test_tree_matches_plain_grouping(spark, conversations, monkeypatch, small):
    if small:
        monkeypatch.setattr(conversation_tree, "BLOCK_TURNS", 16)
        monkeypatch.setattr(lookups, "BROADCAST_ROWS", 2)
        monkeypatch.setattr(lookups, "CROWDED_ROWS", 5)
        monkeypatch.setattr(scratch, "BROADCAST_ROWS", 2)
    rows = [
        (i, None if k == 0 else k, role or None, text or None, "x") for i, turns in conversations.items() for k, (role, text) in enumerate(turns)
    ]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", "x")], "conv_id long, turn int, role string, text string, depth string")
    ids = spark.createDataFrame([(i,) for i in [*conversations, None]], "conv_id long")
    found = conversation_tree.conversation_tree(conversation_tree.numbered_turns(table), ids)
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, found.collect()), key=repr) == expected_tree(conversations)


def test_repeated_turns_stay_and_are_numbered(spark):
    table = spark.createDataFrame([(1, 2, "b", "x"), (1, 2, "b", "x"), (1, None, "c", "z"), (1, 2, "a", "y")], "conv_id long, turn int, role string, text string")
    found = sorted(map(tuple, conversation_tree.numbered_turns(table).collect()))
    assert found == [(1, 1, "c", "z"), (1, 2, "a", "y"), (1, 3, "b", "x"), (1, 4, "b", "x")]


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversation_tree.conversation_tree(conversation_tree.numbered_turns(empty)).count() == 0
