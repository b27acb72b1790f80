"""Intermediate results on storage that every machine of a cluster can read."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows up to which `small_side` lets a join broadcast a narrow table: some 50 MB.
BROADCAST_ROWS = 1_000_000


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, taken from `spark.checkpoint.dir`.

    Only a local session without that setting gets a temporary folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not context.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="checkpoints-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """Compute `df` once, as a Parquet table in the checkpoint folder, and read it from there.

    Later steps read only the columns they need, and a lost executor costs no
    recomputation of earlier steps.
    """
    spark = df.sparkSession
    path = f"{checkpoint_folder(spark)}/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame) -> DataFrame:
    """Mark a stored table of few narrow columns for broadcast if it has few rows; else leave it as it is."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df
