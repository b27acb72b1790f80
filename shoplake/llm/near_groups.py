"""Groups of similar items, found by banded signatures and confirmed on full sets.

All items that share a band of their signatures are compared with each other on
their full sets, without listing the pairs within a group of copies:

1. Items under one band key form a group. Keys with the same items, as near
   copies mostly have, count as one group.
2. Within a group, an item that has been linked is not compared again with the
   rest of its component, so copies cost a few comparisons per item. In large
   groups, items apart are compared only if they share rare elements.
3. Groups over `CLUSTER_ITEMS` are cut into parts of that size. All parts hold
   the same few items of the group, which connects them; items that are still
   apart from the group's main component are then compared with all of it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.components import connected_components
from shoplake.llm.scratch import small_side, stored
from shoplake.llm.words import Block, mix, powers, text_blocks

#: Items of a group that one task compares with each other.
CLUSTER_ITEMS = 4000
#: Items that all parts of a large group share.
SHARED_ITEMS = 16
#: Items apart from the main component of a large group that meet one of its parts at a time.
GROUP_ITEMS = 4000
#: Parts with more items than this are split, and their items compared, by the rare elements that they share.
CROWDED_ITEMS = 100
#: Texts typical of a cluster are compared with all others, until so many of them ...
MISSES = 8
#: ... have linked less than one in so many of those left.
FEW_FOUND = 50
#: Pairs that may be linked are listed about so many at a time.
PAIRS = 1 << 18
#: Small parts are compared together, in tables of about this size.
TABLE_BYTES = 1 << 21

#: Returns the text number and hash of every set element of a block of texts; may repeat.
SetsOf = Callable[[Block], tuple[np.ndarray, np.ndarray]]


def distinct_elements(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Drop repeated elements of each text. `rows` must be in order; `hashes` is sorted in place."""
    cuts = np.flatnonzero(rows[1:] != rows[:-1]) + 1
    for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(rows)]):
        hashes[start:end].sort()
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[new], hashes[new]


def band_keys(signatures: np.ndarray, width: int) -> np.ndarray:
    """One key per `width` consecutive signature values; keys of different places differ."""
    items, values = signatures.shape
    bands = signatures.astype(np.uint64).reshape(items, values // width, width)
    keys = (bands * powers(width + 1)[1 : width + 1]).sum(axis=2, dtype=np.uint64)
    return mix(keys + mix(np.arange(1, values // width + 1, dtype=np.uint64))).view(np.int64)


def near_groups(bands: DataFrame, texts: DataFrame, sets_of: SetsOf, percent: int) -> DataFrame:
    """Columns id and component of all items with a partner of `percent` Jaccard similarity or more.

    `bands` has id (long) and bands (array of long); `texts` has id and text.
    Rows of one id have equal sets. Every pair of items with a band in common is
    decided. component is the smallest id that can be reached over links. Items
    without a partner may be missing or be a component of their own.
    """
    groups = _groups(bands)
    wanted = small_side(stored(groups.select("id").distinct()))
    texts = stored(texts.join(wanted, "id", "left_semi").dropDuplicates(["id"]))
    links = stored(_linked(_in_parts(groups), texts, sets_of, percent))
    found = connected_components(links, "id", "lead")
    large = groups.filter(F.col("items") > CLUSTER_ITEMS)
    if not large.head(1):
        return found
    found = stored(found)
    more = _linked(_leftovers(large, found), texts, sets_of, percent)
    return connected_components(found.select("id", F.col("component").alias("lead")).union(more), "id", "lead")


def _groups(bands: DataFrame) -> DataFrame:
    """Columns group, id and items (their number) of all sets of two or more items that share a band."""
    keys = bands.select("id", F.explode("bands").alias("key")).filter("id IS NOT NULL AND key IS NOT NULL")
    # One sorted pass: most keys belong to a single item, so grouping them and joining the groups back costs far more.
    met = stored(keys.repartition("key").sortWithinPartitions("key", "id").mapInArrow(_neighbours, "key long, id long, lead long"))
    members = met.select("key", "id").union(met.select("key", "lead")).distinct()
    items = [F.count("*").alias("items"), F.min("id").alias("low"), F.max("id").alias("high"), F.bit_xor(F.xxhash64("id")).alias("all")]
    groups = members.groupBy("key").agg(*items).groupBy("items", "low", "high", "all").agg(F.min("key").alias("key"))
    groups = small_side(stored(groups.select("key", "items")))
    return stored(members.join(groups, "key").select(F.col("key").alias("group"), "id", "items"))


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair each item of a key with the lowest and with the next lower item; rows come sorted by key and id."""
    last = np.zeros((3, 0), np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        # The last row of the batch before, with the lowest id of its key, goes on top.
        key, id_ = (np.r_[last[k], batch[name].to_numpy()] for k, name in enumerate(("key", "id")))
        first = np.r_[True, key[1:] != key[:-1]]
        lowest = id_[np.maximum.accumulate(np.where(first, np.arange(len(key)), 0))]
        if last.size:
            lowest[key == last[0]] = last[2]
        before = np.r_[id_[:1], id_[:-1]]
        near, far = ~first & (before != id_), ~first & (lowest != id_) & (lowest != before)
        yield pa.record_batch({"key": np.r_[key[near], key[far]], "id": np.r_[id_[near], id_[far]], "lead": np.r_[before[near], lowest[far]]})
        last = np.array([key[-1:], id_[-1:], lowest[-1:]])


def _in_parts(groups: DataFrame) -> DataFrame:
    """Give each item its part of its group; the shared items go to all parts."""
    parts = F.ceil(F.col("items") / CLUSTER_ITEMS).cast("int")
    small = groups.filter(F.col("items") <= CLUSTER_ITEMS).withColumn("part", F.lit(0))
    large = groups.filter(F.col("items") > CLUSTER_ITEMS)
    order = Window.partitionBy("group").orderBy(F.xxhash64("id"), "id")
    shared = large.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= SHARED_ITEMS).drop("place")
    shared = shared.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    # A shared item is in its own part already.
    own = large.withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
    return small.union(own.union(shared).distinct())


def _leftovers(large: DataFrame, found: DataFrame) -> DataFrame:
    """Items of large groups outside the main component, next to every part of their group."""
    parts = F.ceil(F.col("items") / CLUSTER_ITEMS).cast("int")
    linked = large.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    main = linked.groupBy("group", "component").agg(F.count("*").alias("n")).groupBy("group").agg(
        F.max_by("component", F.struct("n", "component")).alias("main")
    )
    apart = stored(linked.join(main, "group").filter("component != main").select("group", "id", "items"))
    chunks = apart.groupBy("group").agg(F.ceil(F.count("*") / GROUP_ITEMS).cast("int").alias("chunks"))
    left = apart.join(chunks, "group").withColumn("chunk", F.pmod(F.xxhash64("id"), "chunks").cast("int"))
    left = left.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    all_items = large.join(chunks, "group").withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
    all_items = all_items.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    columns = ["group", "id", (F.col("part") * F.col("chunks") + F.col("chunk")).alias("part")]
    return left.select(*columns).union(all_items.select(*columns)).distinct()


def _linked(places: DataFrame, texts: DataFrame, sets_of: SetsOf, percent: int) -> DataFrame:
    """Links of each item to the smallest id of its component within its part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs_of(batches, ["group", "part"], TABLE_BYTES):
            ids = table["id"].to_numpy()
            keys = np.stack([table[name].to_numpy() for name in ("group", "part")])
            part = np.r_[0, np.cumsum((keys[:, 1:] != keys[:, :-1]).any(axis=0))]
            roots = _components_of(table["text"], part, sets_of, percent)
            lowest = np.full(len(ids), np.iinfo(np.int64).max)
            np.minimum.at(lowest, roots, ids)
            lead = lowest[roots]
            yield pa.record_batch({"id": ids[lead != ids], "lead": lead[lead != ids]})

    return (
        places.join(texts, "id").select("id", "text", "group", "part")
        .repartition("group", "part").sortWithinPartitions("group", "part")
        .mapInArrow(run, "id long, lead long")
    )


def runs_of(batches: Iterator[pa.RecordBatch], keys: list[str], least: int = 0) -> Iterator[pa.Table]:
    """Cut sorted batches into one table per combination of keys.

    With `least`, a table holds further combinations until it has about that many bytes.
    """
    held: list[pa.RecordBatch] = []
    size, last = 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch[k].to_numpy(zero_copy_only=False) for k in keys])
        new = np.r_[bool(held) and values[:, 0].tolist() != last, (values[:, 1:] != values[:, :-1]).any(axis=0)]
        row_bytes, start = batch.nbytes / batch.num_rows, 0
        for cut in np.flatnonzero(new).tolist():
            if size + (cut - start) * row_bytes >= least:
                yield pa.Table.from_batches([*held, batch.slice(start, cut - start)])
                held, size, start = [], 0, cut
        held.append(batch.slice(start))
        size, last = size + (batch.num_rows - start) * row_bytes, values[:, -1].tolist()
    if held:
        yield pa.Table.from_batches(held)


def _components_of(texts: pa.ChunkedArray, part: np.ndarray, sets_of: SetsOf, percent: int) -> np.ndarray:
    """For each text the number of one text of its component.

    `part` has the part of each text, counted from 0 in ascending order. Texts
    are compared within their part only.
    """
    rows, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    salts = mix(np.arange(1, len(texts) + 1, dtype=np.uint64))
    for block in text_blocks(texts):
        row, value = distinct_elements(*sets_of(block))
        rows.append(row + block.first)
        # An element has another code in each part, so that one array can mark those of all parts.
        hashes.append(value ^ salts[part[rows[-1]]])
    rows, codes = np.concatenate(rows), pd.factorize(np.concatenate(hashes))[0]
    sizes = np.bincount(rows, minlength=len(texts))
    if np.bincount(part).max(initial=0) <= CROWDED_ITEMS:
        return _compared(codes, sizes, part, percent)
    # Texts of one part that no shared rare elements connect needn't be compared: they become parts of their own.
    codes = _rare_first(rows, codes)
    apart = _sharing_rare_elements(rows, codes, sizes, percent)
    crowded = np.bincount(apart, minlength=len(texts)) > CROWDED_ITEMS
    roots = np.empty(len(texts), np.int64)
    bounds = np.r_[0, np.cumsum(sizes)]
    for own in [np.flatnonzero(apart == root) for root in np.flatnonzero(crowded)]:
        roots[own] = own[_compared_by_rare_elements(codes[_spans(bounds[own], sizes[own])], sizes[own], percent)]
    order = np.argsort(apart, kind="stable")
    order = order[~crowded[apart[order]]]
    if len(order):
        part = np.unique(apart[order], return_inverse=True)[1]
        codes = np.repeat(part, sizes[order]) * len(codes) + codes[_spans(bounds[order], sizes[order])]
        roots[order] = order[_compared(pd.factorize(codes)[0], sizes[order], part, percent)]
    return roots


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of the spans with these starts and lengths, one span after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def _rare_first(rows: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The elements of each text in one order for all, rare ones first, numbered by their place in it."""
    counts = np.bincount(codes)
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    ordered = rows * len(counts) + rank[codes]
    ordered.sort()
    return ordered - rows * len(counts)


def _sharing_rare_elements(rows: np.ndarray, codes: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """A number for each text, equal for texts that may be linked.

    With the elements of all sets in one order, two sets of `percent` similarity
    have one in common among the first `100 - percent` per cent of each, and one more.
    Rare elements come first, so that few unlike texts share any of these.
    """
    place = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    first = place <= (sizes - -(-percent * sizes // 100))[rows]
    text, element = rows[first], codes[first]
    by_element = np.argsort(element)
    text, element = text[by_element], element[by_element]
    same = element[1:] == element[:-1]
    root = np.arange(len(sizes))
    _join(root, text[1:][same], text[:-1][same])
    return root


def _compared_by_rare_elements(codes: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each text of one crowded part the number of one text of its component.

    `codes` has the elements of each text, rare ones first. Of two linked texts,
    the first common element leaves enough elements after it in both for all
    that they must have in common. So a text that is apart from a cluster of
    near copies is only compared with those that share its rare elements.
    """
    bounds = np.r_[0, np.cumsum(sizes)]
    roots = np.arange(len(sizes))
    marked = np.zeros(codes.max(initial=0) + 1, bool)

    def near(pivot: int, others: np.ndarray) -> np.ndarray:
        marked[own := codes[bounds[pivot] : bounds[pivot + 1]]] = True
        lengths = sizes[others]
        shared = np.add.reduceat(marked[codes[_spans(bounds[others], lengths)]], np.cumsum(lengths) - lengths, dtype=np.int64)
        marked[own] = False
        return others[100 * shared >= percent * (lengths + sizes[pivot] - shared)]

    def join(text: int, found: np.ndarray) -> None:
        for root in np.unique(roots[found]):
            roots[roots == root] = roots[text]

    # Texts first that are most like all others on average: most texts of a cluster are close to such a one.
    filled = np.flatnonzero(sizes)
    shared = np.add.reduceat(np.bincount(codes)[codes], bounds[filled]) / len(filled)
    open_ = filled[np.argsort(-shared / (sizes[filled] + np.median(sizes[filled]) - shared))]
    misses = 0
    while len(open_) and misses < MISSES:
        found = near(open_[0], filled)
        join(open_[0], found)
        left = open_[~np.isin(open_, found)]
        misses += (len(open_) - len(left)) * FEW_FOUND < len(left)
        open_ = left
    for text, others in _candidates(codes, sizes, roots, percent):
        others = others[roots[others] != roots[text]]
        if len(others):
            join(text, near(text, others))
    return roots


def _candidates(codes: np.ndarray, sizes: np.ndarray, roots: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Texts with others that may be linked with them; pairs that `roots` joins at the start are left out."""
    text = np.repeat(np.arange(len(sizes)), sizes)
    size = sizes[text]
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(codes))
    # The largest text that can be linked if this is the first common element, and the smallest one by size.
    most, least = (100 + percent) * left // percent - size, -(-percent * size // 100)
    use = np.flatnonzero((most >= least) & (np.bincount(codes)[codes] > 1))
    width = sizes.max() + 1
    use = use[np.argsort(codes[use] * width + size[use])]
    text, most, least, element = text[use], np.minimum(most[use], width - 1), least[use], codes[use]
    # Texts of the component that has an element most often needn't look for others there: those look for them.
    owners, counts = np.unique(element * len(sizes) + roots[text], return_counts=True)
    owners = owners[np.lexsort((counts, owners // len(sizes)))]
    main = np.zeros(len(codes) and codes.max() + 1, np.int64)
    main[owners // len(sizes)] = owners % len(sizes)
    looking = np.flatnonzero(roots[text] != main[element])
    looking = looking[np.argsort(text[looking])]
    keys = element * width + sizes[text]
    start = np.searchsorted(keys, element[looking] * width + least[looking])
    met = np.maximum(np.searchsorted(keys, element[looking] * width + most[looking], "right") - start, 0)
    # Whole texts at a time, of about so many pairs.
    last = np.r_[text[looking][1:] != text[looking][:-1], True][: len(looking)]
    ends = np.flatnonzero(last) + 1
    block = np.cumsum(met)[ends - 1] // PAIRS
    ends = ends[np.r_[block[1:] != block[:-1], True][: len(ends)]]
    for low, high in zip(np.r_[0, ends[:-1]], ends):
        own, other = np.repeat(looking[low:high], met[low:high]), _spans(start[low:high], met[low:high])
        fits = (sizes[text[own]] <= most[other]) & (roots[text[own]] != roots[text[other]])
        pairs = np.unique(text[own[fits]] * len(sizes) + text[other[fits]])
        if len(pairs):
            cuts = np.flatnonzero(np.diff(pairs // len(sizes))) + 1
            for group in np.split(pairs, cuts):
                yield int(group[0] // len(sizes)), group % len(sizes)


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give each a and b the same root; `root` leads every number to its root directly, before and after."""
    while (apart := root[a] != root[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root[:] = root[root]


def _compared(codes: np.ndarray, sizes: np.ndarray, part: np.ndarray, percent: int) -> np.ndarray:
    """For each text the number of one text of its component; `codes` has the elements of all texts in order.

    Each step takes one text of every part and compares it with those of its
    part that no component has yet.
    """
    bounds = np.r_[0, np.cumsum(sizes)]
    roots = np.arange(len(sizes))
    marked = np.zeros(codes.max(initial=0) + 1, bool)
    # `open_` holds texts that no component has yet, with their elements next to each other.
    open_ = np.flatnonzero(sizes)
    elements, lengths = codes, sizes[open_]
    # Texts that have a component but have not been compared with the open ones.
    waiting = np.zeros(0, np.int64)
    while len(open_):
        own = part[open_]
        first = np.r_[True, own[1:] != own[:-1]]
        # One text per part: a waiting one or else the first open one, which then finds itself.
        chosen = np.full(part[-1] + 1, -1)
        chosen[part[waiting]] = waiting
        fresh = first & (chosen[own] < 0)
        chosen[own[fresh]] = open_[fresh]
        waiting = waiting[chosen[part[waiting]] != waiting]
        pivots = chosen[own[first]]
        counts = sizes[pivots]
        places = np.arange(counts.sum()) + np.repeat(bounds[pivots] - np.cumsum(counts) + counts, counts)
        marked[codes[places]] = True
        shared = np.add.reduceat(marked[elements], np.r_[0, np.cumsum(lengths[:-1])], dtype=np.int64)
        marked[codes[places]] = False
        near = 100 * shared >= percent * (lengths + sizes[chosen[own]] - shared)
        if near.any():
            roots[open_[near]] = roots[chosen[own[near]]]
            waiting = np.r_[waiting, open_[near & ~fresh]]
            elements, open_, lengths = elements[np.repeat(~near, lengths)], open_[~near], lengths[~near]
            live = np.zeros(len(chosen), bool)
            live[part[open_]] = True
            waiting = waiting[live[part[waiting]]]
    return roots
