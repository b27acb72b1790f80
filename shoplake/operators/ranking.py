"""Ranks over a whole table, without a window that one task would have to sort."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.sources.tables import stored_once


def counts_below(df: DataFrame, column: str) -> DataFrame:
    """Each distinct value of ``column`` with ``below``, the number of rows of ``df`` that hold a lower one.

    Equal values are counted first, then dealt into sorted ranges.  Each range
    adds up its own counts, and the driver only sees one total per range.  NULL
    is no value and is left out.
    """
    values = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
    ranges = stored_once(values.repartitionByRange(column).withColumn("_range", F.spark_partition_id()), "ranges")
    totals = sorted(tuple(r) for r in ranges.groupBy("_range").agg(F.sum("_rows")).collect())
    starts = zip([part for part, _ in totals], accumulate([0, *[n for _, n in totals]]))
    offsets = df.sparkSession.createDataFrame(list(starts), "_range int, _start bigint")
    earlier = Window.partitionBy("_range").orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    within = ranges.select(column, "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_within"))
    return within.join(F.broadcast(offsets), "_range").select(column, (F.col("_start") + F.col("_within")).alias("below"))
