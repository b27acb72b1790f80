"""Lookups in tables with one row per key, where a single key may be that of a third of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.scratch import BROADCAST_ROWS

#: Keys of more rows than this are crowded. Of N rows fewer than N / CROWDED_ROWS keys can be.
CROWDED_ROWS = 1_000_000


def looked_up(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, spread: str) -> DataFrame:
    """Left join of `rows` with `groups`, which has one narrow row per combination of `keys`.

    `size` is the column of `groups` that tells how many rows have its keys. A
    small table is broadcast whole. Of a large one only the crowded keys are,
    which are few whatever the data; their rows are then dealt out by `spread`,
    so that the shuffled join for all other keys has no large task. Null keys
    match nothing.
    """
    if groups.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(groups), keys, "left")
    values = [c for c in groups.columns if c not in keys]
    crowded = groups.filter(F.col(size) > CROWDED_ROWS).select(*keys, F.struct(*values).alias("crowded"))
    others = groups.filter(F.col(size) <= CROWDED_ROWS).select(*keys, F.lit(0).cast("long").alias("dealt"), F.struct(*values).alias("other"))
    found = rows.join(F.broadcast(crowded), keys, "left").withColumn(
        "dealt", F.when(F.col("crowded").isNull(), F.lit(0)).otherwise(F.xxhash64(spread).bitwiseOR(F.lit(1)))
    )
    return found.join(others, [*keys, "dealt"], "left").select(
        *[found[c] for c in rows.columns], *[F.coalesce(F.col("crowded")[v], F.col("other")[v]).alias(v) for v in values]
    )
