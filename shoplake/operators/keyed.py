"""Keyed row selection and upserts.

* :func:`latest_per_key` / :func:`first_per_key` keep one row per key under a
  total order: the given ranking columns first, then every remaining column
  in schema order, NULL losing each comparison.  Keys match null-safely (all
  NULL keys form one group).  The plan is a partial top-1 before the shuffle
  (``WindowGroupLimit``), so a key holding a large share of the rows sends at
  most one row per input partition across the network.
* :func:`upsert` is a merge where the source wins unconditionally: matched
  keys take the whole source row, new keys are inserted, nothing is deleted.
* :func:`apply_changes` is sequenced change capture (type 1): the stored
  winner and the new rows compete under the same ranking, so a late row that
  ranks lower never replaces the stored one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RANK = "_rank_in_key"


def _winner(df: DataFrame, keys: Sequence[str], ranking: Sequence[str], descending: bool) -> DataFrame:
    keys = list(keys)
    order_cols = list(ranking) + [c for c in df.columns if c not in ranking and c not in keys]
    if descending:
        order = [F.col(c).desc_nulls_last() for c in order_cols]
    else:
        order = [F.col(c).asc_nulls_last() for c in order_cols]
    window = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(window)).filter(F.col(_RANK) == 1).drop(_RANK)


def latest_per_key(df: DataFrame, keys: Sequence[str], ranking: Sequence[str] = ()) -> DataFrame:
    """One row per key: greatest ``ranking`` values, then greatest remaining columns."""
    return _winner(df, keys, ranking, descending=True)


def first_per_key(df: DataFrame, keys: Sequence[str], ranking: Sequence[str] = ()) -> DataFrame:
    """One row per key: smallest ``ranking`` values, then smallest remaining columns."""
    return _winner(df, keys, ranking, descending=False)


def anti_join_keys(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``rows`` whose key (null-safe) does not occur in ``other``."""
    r = rows.alias("_r")
    o = other.select(*keys).alias("_o")
    cond = [F.col(f"_r.{k}").eqNullSafe(F.col(f"_o.{k}")) for k in keys]
    return r.join(o, on=cond, how="left_anti").select(*[F.col(f"_r.{c}") for c in rows.columns])


def left_lookup(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """``rows`` left-joined to ``lookup`` on the text column ``key``; a NULL key finds nothing.

    In a shuffled join all NULL-key rows would land in one partition.  Here
    they are dealt by a hash of their other columns, so a large NULL group
    spreads over all tasks.  ``lookup`` must hold one row per key.
    """
    extra = [c for c in lookup.columns if c != key]
    others = F.xxhash64(*[F.col(c) for c in rows.columns if c != key]).cast("string")
    dealt = rows.withColumn("_dealt_by", F.coalesce(F.col(key), others))
    found = lookup.select(F.col(key).alias("_found_key"), *extra)
    match = (F.col("_dealt_by") == F.col("_found_key")) & F.col(key).isNotNull()
    return dealt.join(found, match, "left").select(*rows.columns, *extra)


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``source`` (one row per key) into ``target``; the source row wins.

    Keys are compared with null-safe equality, so re-merging rows whose key
    holds NULL replaces them instead of inserting them again.
    """
    return anti_join_keys(target, source, keys).unionByName(source, allowMissingColumns=True)


def semi_join_keys(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``rows`` whose key (null-safe) occurs in ``other``."""
    r = rows.alias("_r")
    o = other.select(*keys).alias("_o")
    cond = [F.col(f"_r.{k}").eqNullSafe(F.col(f"_o.{k}")) for k in keys]
    return r.join(o, on=cond, how="left_semi").select(*[F.col(f"_r.{c}") for c in rows.columns])


def apply_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], ranking: Sequence[str]
) -> DataFrame:
    """Sequenced upsert: per key the highest-ranked of stored and new rows survives.

    Only stored rows whose key occurs in ``changes`` are ranked again; the
    rest pass through.  Both splits join the target with the keys of the
    changes, which Spark broadcasts when they are small (one micro-batch), so
    the stored table is scanned but neither shuffled nor sorted.
    """
    changes = changes.select(*target.columns)
    untouched = anti_join_keys(target, changes, keys)
    touched = semi_join_keys(target, changes, keys)
    return untouched.unionByName(latest_per_key(touched.unionByName(changes), keys, ranking))
