"""Groups of similar items where many items share a band."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shoplake.llm import near_groups
from shoplake.llm.fuzzy_lines import character_shingles
from shoplake.llm.near_documents import word_shingles


def random_words(rng, count):
    return " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(count))


@pytest.mark.parametrize("sets_of", [character_shingles, word_shingles])
@pytest.mark.parametrize("cluster_items", [4000, 60])
def test_one_item_of_a_large_group_links_another(spark, monkeypatch, sets_of, cluster_items):
    """Item 500 is like item 77 only, which is like 200 others of the only band they all share."""
    monkeypatch.setattr(near_groups, "CLUSTER_ITEMS", cluster_items)
    monkeypatch.setattr(near_groups, "GROUP_ITEMS", 20)
    rng = random.Random(3)
    base, more, last = random_words(rng, 60), random_words(rng, 11), random_words(rng, 11)
    items = [(i, f"{base} {random_words(rng, 1)}", bytes(24)) for i in range(200)]
    items[77] = (77, f"{base} {more}", bytes([1] * 8 + [0] * 16))
    items.append((500, f"{base} {more} {last}", bytes([1] * 16 + [0] * 8)))
    items += [(600 + i, random_words(rng, 60), rng.randbytes(24)) for i in range(50)]
    bands = spark.createDataFrame([(i, [7, 1000 + i], sketch) for i, _, sketch in items], "id long, bands array<long>, sketch binary")
    texts = spark.createDataFrame([item[:2] for item in items], "id long, text string")
    found = {row.id: row.component for row in near_groups.near_groups(bands, texts, sets_of, 75).collect()}
    assert {i for i, component in found.items() if component == 0} == {*range(200), 500}
    assert all(component in (0, i) for i, component in found.items())


@pytest.mark.parametrize("percent", [50, 75, 90])
def test_splitting_by_rare_elements_loses_no_link(monkeypatch, percent):
    rng = random.Random(percent)
    template, texts = random_words(rng, 8).split(), []
    for _ in range(150):
        texts.append([*template, *random_words(rng, 8).split()])
    for _ in range(250):
        copy = list(rng.choice(texts))
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(len(copy))] = random_words(rng, 1)
        texts.append(copy)
    column = pa.chunked_array([[" ".join(words) for words in texts] + ["", None]])
    part = np.arange(len(column)) // 300

    def components():
        roots = near_groups._components_of(column, part, character_shingles, percent)
        return [min(np.flatnonzero(roots == root)) for root in roots]

    expected = components()
    assert len(set(expected)) < len(column)
    monkeypatch.setattr(near_groups, "CROWDED_ITEMS", 1)
    assert components() == expected
    compared = []
    monkeypatch.setattr(near_groups, "_compared", lambda codes, sizes, part, percent: compared.extend(part) or np.arange(len(sizes)))
    near_groups._components_of(column.slice(0, 150), np.zeros(150, np.int64), character_shingles, 75)
    assert len(set(compared)) == 150  # Texts with only their template in common are never compared.


def test_items_apart_from_a_cluster_meet_few_of_its_items(monkeypatch):
    """Half of the items are close to a text that is none of them, half are too far from it to be linked."""
    rng = random.Random(5)
    base, texts = random_words(rng, 100).split(), []
    for changes in [1] * 150 + [12] * 150:
        words = list(base)
        for place in rng.sample(range(100), changes):
            words[place] = random_words(rng, 1)
        texts.append(" ".join(words))
    column, part = pa.chunked_array([texts]), np.zeros(300, np.int64)
    monkeypatch.setattr(near_groups, "CROWDED_ITEMS", 300)
    expected = near_groups._components_of(column, part, character_shingles, 75)
    assert len(set(expected[:150])) == 1 and len(set(expected)) > 100
    met = []
    candidates = near_groups._candidates
    monkeypatch.setattr(near_groups, "CROWDED_ITEMS", 100)
    monkeypatch.setattr(near_groups, "_candidates", lambda *args: ((met.append(len(found[1])), found)[1] for found in candidates(*args)))
    roots = near_groups._components_of(column, part, character_shingles, 75)
    assert [list(roots).index(root) for root in roots] == [list(expected).index(root) for root in expected]
    assert sum(met) < 300  # Comparing each item apart with all of the cluster takes 22,500 pairs.
