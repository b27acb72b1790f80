"""Distributed union-find over a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.scratch import checkpoint_folder

#: Links per partition. Links get fewer from step to step, and empty partitions cost more than they do.
PARTITION_LINKS = 250_000


def connected_components(links: DataFrame, first: str, second: str) -> DataFrame:
    """The component of every id that has a link: columns id and component, its smallest id.

    Alternates two steps until nothing changes: every id hands its larger
    neighbours to its smallest one, then its smaller neighbours. Both are a
    grouped minimum (combined before the shuffle) and a join, so an id with very
    many links is never gathered in one task. Links with a null and links of an
    id to itself are ignored; no links give an empty table.
    """
    checkpoint_folder(links.sparkSession)
    links = (
        links.select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low"))
        .filter(F.col(first).isNotNull() & F.col(second).isNotNull() & (F.col("high") != F.col("low")))
        .distinct().checkpoint()
    )
    state = None
    while state != (state := links.agg(F.count("*"), F.sum(F.hash("high", "low").cast("long"))).first()):
        links = links.coalesce(state[0] // PARTITION_LINKS + 1)
        links = _point_lower(_point_higher(links)).checkpoint()
    members = links.select(F.col("high").alias("id"), F.col("low").alias("component"))
    return members.union(links.select("low", "low").distinct())


def _point_higher(links: DataFrame) -> DataFrame:
    # Both directions by one pass: a union would need a shuffle even where all links are in one partition.
    both = links.select(F.inline(F.expr("array(struct(high AS id, low AS other), struct(low AS id, high AS other))")))
    lowest = both.groupBy("id").agg(F.least(F.min("other"), F.col("id")).alias("lowest"))
    return (
        both.filter("other > id").join(lowest, "id")
        .select(F.col("other").alias("high"), F.col("lowest").alias("low")).distinct()
    )


def _point_lower(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("high").agg(F.min("low").alias("lowest"))
    # The link to the lowest neighbour stays; the others are handed on to it.
    return links.join(lowest, "high").select(
        F.when(F.col("low") > F.col("lowest"), F.col("low")).otherwise(F.col("high")).alias("high"), F.col("lowest").alias("low")
    ).distinct()
