"""The tree of shared conversation openings: which turns conversations have in common, and where they part.

A node is an opening: the first so many turns of one or more conversations.
Training on a tree instead of on each conversation reads every shared turn once.

1. Identical conversations become one sequence with a weight and a list of ends.
2. Sequences that are proper prefixes of others are found by an anti-join; the
   others are the leaves.
3. Each sequence adds its weight to all its prefixes, which are grouped.

Openings are told apart by 128 bits made of all their turns, so no step after
the first handles text. Conversations are worked on in blocks of turns, and one
of any length spreads over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.lookups import looked_up
from shoplake.llm.scratch import small_side, stored

#: Turns of a conversation that one task adds up in a row.
BLOCK_TURNS = 4096
#: A run of anything but white space.
WORD = r"[^ \t-\r]+"

_PARTS = ("p1", "p2", "p3", "p4")
_NODE = ["depth", "key1", "key2"]


def numbered_turns(conversations: DataFrame, order: tuple[str, ...] = ("turn",)) -> DataFrame:
    """Columns conv_id, place, role and text: turns numbered from 1 within their conversation.

    Turns are put in order by the columns `order`, nulls first, then by role and
    text. Null roles and texts become empty. Rows without a conv_id are left out;
    repeated rows stay.
    """
    content = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    turns = conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), *order, *content)
    by = ["conv_id", *order, "role", "text"]
    ordered = turns.repartitionByRange(*by).sortWithinPartitions(*by).select("conv_id", "role", "text")
    turns = stored(ordered.mapInArrow(_counted, "conv_id long, part int, row long, opens boolean, role string, text string"))
    # Only the conversation that opens a part may have begun in an earlier one, so this table has few rows per part.
    cut = turns.filter("opens").select("conv_id").distinct()
    sizes = turns.select("conv_id", "part").join(F.broadcast(cut), "conv_id").groupBy("conv_id", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("conv_id", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return turns.join(F.broadcast(before), ["conv_id", "part"], "left").select(
        "conv_id", (F.col("row") + F.coalesce("before", F.lit(0)) + 1).alias("place"), "role", "text"
    )


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the rows of each conversation within a sorted part, from 0."""
    part, last, count, opens = TaskContext.get().partitionId(), None, 0, True
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        ids = batch["conv_id"].to_numpy()
        first = np.r_[ids[0] != last, ids[1:] != ids[:-1]]
        start = np.maximum.accumulate(np.where(first, np.arange(n), -1))
        row = np.where(start < 0, np.arange(n) + count, np.arange(n) - start)
        yield pa.record_batch({
            "conv_id": batch["conv_id"], "part": np.full(n, part, np.int32), "row": row,
            "opens": np.r_[opens, np.zeros(n - 1, bool)], "role": batch["role"], "text": batch["text"],
        })
        last, count, opens = ids[-1], int(row[-1]) + 1, False


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of `turns`, the textless one included.

    `turns` has conv_id, place (1, 2, ... in each conversation), role and text, as
    `numbered_turns` gives them; `conversations` may list further conv_ids, which
    have no turns. Columns:

    * conv_id and depth: the opening is the first `depth` turns of that
      conversation, the one with the smallest id of all that have it;
    * parent_conv_id: the same for the opening one turn shorter;
    * n_convs, n_children, n_leaves: conversations with this opening, longer
      openings by one turn, and openings below (or this one) that no other continues;
    * saved_tokens: words read once instead of n_convs times, here and below;
    * ends_sha256: SHA-256 of the ids of conversations that end here, in ascending
      order with commas between. It reads them in sequence, so the ids that end at
      one node pass through one task, 10,000 to a row.

    No conversations give an empty table. Extra columns are ignored.
    """
    content = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    rows = stored(turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("place").cast("long").alias("depth"),
        *[F.xxhash64(F.lit(seed), "place", *content).alias(f"hash{seed}") for seed in (1, 2)],
        F.regexp_count(content[1], F.lit(WORD)).cast("long").alias("words"),
    ))
    # Sums of 32-bit numbers can't overflow, and are the same in any order of work.
    halves = [h for seed in ("hash1", "hash2") for h in (F.shiftrightunsigned(seed, 32), F.col(seed).bitwiseAND(F.lit(0xFFFFFFFF)))]
    rows = rows.select("conv_id", F.floor((F.col("depth") - 1) / BLOCK_TURNS).alias("block"), "depth", "words", *[h.alias(p) for h, p in zip(halves, _PARTS)])
    blocks = _blocks(rows, conversations)
    whole = blocks.filter("block = 0").select("conv_id", F.col("turns").alias("depth"), *_keys("all_"))
    sequences = stored(whole.groupBy(*_NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight")))
    paths = stored(_prefixes(rows, blocks, sequences))

    # The conversation that names a node also names all longer openings of its own.
    named = stored(paths.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"), F.max("words").alias("words"), F.max(F.col("depth") < F.col("turns")).alias("continued")
    ))
    owned = named.groupBy("conv_id").agg(F.min("depth").alias("names_from"), F.sum("words").alias("named_words"))
    leaves = sequences.join(named.filter("continued"), _NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    roles = sequences.select("conv_id").join(owned, "conv_id", "left").join(leaves, "conv_id", "left")
    nodes = stored(_nodes(paths, stored(roles)))

    above = nodes.filter("n_children > 0").select(
        (F.col("depth") + 1).alias("depth"), F.col("key1").alias("up1"), F.col("key2").alias("up2"),
        F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("siblings"),
    )
    found = looked_up(nodes, above, ["depth", "up1", "up2"], "siblings", "conv_id")
    return found.join(_ends(whole), _NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )


def _keys(prefix: str = "") -> list:
    """Two 64-bit keys from the four sums."""
    low = [F.col(prefix + p).bitwiseAND(F.lit(0xFFFFFFFF)) for p in _PARTS]
    return [F.shiftleft(low[k], 32).bitwiseOR(low[k + 1]).alias(name) for k, name in ((0, "key1"), (2, "key2"))]


def _blocks(rows: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per block of turns: the sums of all blocks before it and of its whole conversation."""
    sums = [*_PARTS, "words", "turns"]
    counted = rows.select("conv_id", "block", *_PARTS, "words", F.lit(1).cast("long").alias("turns"))
    if conversations is not None:
        ids = conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        counted = counted.union(ids.select("conv_id", *[F.lit(0).cast("long")] * (len(sums) + 1)))
    blocks = counted.groupBy("conv_id", "block").agg(*[F.sum(c).alias(c) for c in sums])
    own = Window.partitionBy("conv_id")
    earlier = own.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    names = [*_PARTS, "words"]
    return stored(blocks.select(
        "conv_id", "block", F.sum("turns").over(own).alias("turns"), *[F.sum(c).over(own).alias(f"all_{c}") for c in names],
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"before_{c}") for c in names],
    ))


def _prefixes(rows: DataFrame, blocks: DataFrame, sequences: DataFrame) -> DataFrame:
    """All openings of one conversation per sequence, each with the key of the next shorter one."""
    chosen = blocks.join(small_side(sequences.select("conv_id", "weight")), "conv_id")
    running = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    names = [*_PARTS, "words"]
    summed = rows.join(chosen, ["conv_id", "block"]).select(
        "conv_id", "block", "depth", "turns", "weight", "all_words", "words",
        *[(F.col(f"before_{c}") + F.sum(c).over(running)).alias(f"sum_{c}") for c in names],
        *[F.col(c).alias(f"own_{c}") for c in _PARTS],
    )
    up = [F.col(f"sum_{p}") - F.col(f"own_{p}") for p in _PARTS]
    summed = summed.select("*", *[u.alias(f"up_{p}") for u, p in zip(up, _PARTS)])
    left = (F.col("all_words") - F.col("sum_words") + F.col("words")).alias("words_left")
    ups = [c.alias(name) for c, name in zip(_keys("up_"), ("up1", "up2"))]
    openings = summed.select("conv_id", "block", "depth", *_keys("sum_"), *ups, "turns", "weight", "words", left)
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    roots = chosen.filter("block = 0").select("conv_id", "block", zero, zero, zero, none, none, "turns", "weight", zero, "all_words")
    return openings.union(roots)


def _nodes(paths: DataFrame, roles: DataFrame) -> DataFrame:
    """Group the openings of all sequences; `roles` tells from which depth on a sequence names its nodes."""
    blocks = paths.groupBy("conv_id", "block").agg(F.count("*").alias("openings")).select("conv_id", "block")
    rows = paths.join(blocks.join(small_side(roles), "conv_id"), ["conv_id", "block"])
    names_from = F.coalesce("names_from", F.col("turns") + 1)
    # Words of the nodes below that this sequence names: over all sequences, each node counts once.
    once = F.when(F.col("depth") >= names_from, F.col("words_left")).otherwise(F.coalesce("named_words", F.lit(0)))
    child = (F.col("depth") < F.col("turns")) & (names_from <= F.col("depth") + 1)
    return rows.groupBy(*_NODE).agg(
        F.max("up1").alias("up1"), F.max("up2").alias("up2"), F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"),
        F.sum(child.cast("long")).alias("n_children"), F.sum(F.coalesce("leaf", F.lit(0)).cast("long")).alias("n_leaves"),
        F.sum(F.col("weight") * F.col("words_left") - once).alias("saved_tokens"),
    )


def _ends(whole: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end at each node."""
    by = [*_NODE, "conv_id"]
    lists = whole.select(*by).repartitionByRange(*by).sortWithinPartitions(*by).mapInArrow(
        _id_lists, "depth long, key1 long, key2 long, first long, ids string"
    )
    return lists.repartition(*_NODE).sortWithinPartitions(*_NODE, "first").mapInArrow(
        _list_digests, "depth long, key1 long, key2 long, ends_sha256 string"
    )


def _id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            keys = np.stack([batch[c].to_numpy() for c in _NODE])
            cuts = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)])
            ids = batch["conv_id"].to_pylist()
            lists = [",".join(map(str, ids[start:end])) for start, end in zip(cuts.tolist(), [*cuts[1:].tolist(), len(ids)])]
            own = batch.take(pa.array(cuts))
            yield pa.record_batch([*own.columns, pa.array(lists, pa.string())], names=[*_NODE, "first", "ids"])


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def table(found: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c) for c in zip(*found)], names=[*_NODE, "ends_sha256"])

    node, digest = None, None
    for batch in batches:
        found = []
        for depth, key1, key2, _, ids in zip(*[c.to_pylist() for c in batch.columns]):
            if node == (depth, key1, key2):
                digest.update(b"," + ids.encode())
                continue
            if node:
                found.append((*node, digest.hexdigest()))
            node, digest = (depth, key1, key2), hashlib.sha256(ids.encode())
        if found:
            yield table(found)
    if node:
        yield table([(*node, digest.hexdigest())])
