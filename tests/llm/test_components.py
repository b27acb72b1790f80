"""Connected components, compared with a plain union-find."""

import random

import pytest

from shoplake.llm import components


@pytest.mark.parametrize("links_per_partition", [1000, 40])
def test_components_are_the_same_in_one_or_many_partitions(spark, monkeypatch, links_per_partition):
    monkeypatch.setattr(components, "PARTITION_LINKS", links_per_partition)
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(1000, 1060)]
    root = {}

    def find(item):
        root.setdefault(item, item)
        while root[item] != item:
            item = root[item]
        return item

    for one, two in links:
        if one != two:
            one, two = find(one), find(two)
            root[max(one, two)] = min(one, two)
    frame = spark.createDataFrame([*links, (None, 1), (5000, 5000)], "a long, b long")
    rows = [tuple(row) for row in components.connected_components(frame, "a", "b").collect()]
    assert sorted(rows) == sorted((item, find(item)) for item in root)
