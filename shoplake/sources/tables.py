"""Layered table storage on plain Parquet directories.

Layout under one root (a shared, fault-tolerant file system):

``<root>/<layer>/<name>/``
    an **append** table: every load adds files; a load commits atomically.
``<root>/<layer>/<name>/_v<NNNNNNNN>/``
    a **versioned** table: every rewrite (upsert, overwrite) writes a complete
    new version next to the old ones, and readers take the newest version
    whose ``_SUCCESS`` marker exists.  A failed write leaves no marker, so the
    previous version stays current; a replayed write of an already committed
    version is skipped, which makes micro-batch replays idempotent.
``<root>/<layer>/<name>/_d<NNNNNNNN>/``
    a **delta** of a change table: the rows one micro-batch changed.  A
    change table is its newest committed version (the base, named by the
    last batch it covers) plus the committed deltas of later batches;
    readers combine them, and a compaction commits a new base.
``<root>/<layer>/<name>/<flow>/``
    a **multi-flow** table: several streaming queries append to one logical
    table, each to its own directory (two file sinks on one directory would
    hide each other's files); readers union the flows by column name.

Nothing is ever overwritten or deleted: a write goes to a fresh folder (a
retried write of version 7 after a failed attempt goes to ``_v00000007.1``),
and readers take the committed folder.  Old versions are kept: retention is
the operator's decision.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^_v(\d{8})(?:\.\d+)?$")
_DELTA = re.compile(r"^_d(\d{8})(?:\.\d+)?$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: the session's checkpoint directory.

    On a cluster this must be configured (``spark.checkpoint.dir``) and
    point at shared storage.  Only in local mode, where it is unset, a local
    folder is created and registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoplake-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_root(spark: SparkSession, label: str) -> str:
    """A fresh folder under :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored_once(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a Parquet table in a fresh folder, for results that several later steps read."""
    path = new_run_root(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class TableStore:
    """Bronze, silver and gold tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def checkpoint(self, layer: str, name: str, flow: str = "main") -> str:
        return f"{self.root}/_checkpoints/{layer}/{name}/{flow}"

    # -- append tables -------------------------------------------------
    def append(self, layer: str, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(layer, name))

    def read_appended(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))

    # -- multi-flow tables ---------------------------------------------
    def flow_path(self, layer: str, name: str, flow: str) -> str:
        return f"{self.path(layer, name)}/{flow}"

    def flows(self, layer: str, name: str) -> list[str]:
        base = self.path(layer, name)
        return [
            f
            for f in list_children(self.spark, base)
            if not f.startswith(("_", ".")) and path_exists(self.spark, f"{base}/{f}/_spark_metadata")
        ]

    def read_flows(self, layer: str, name: str, schema=None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        parts = [reader.parquet(self.flow_path(layer, name, f)) for f in self.flows(layer, name)]
        if not parts:
            raise FileNotFoundError(self.path(layer, name))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p, allowMissingColumns=True)
        return out

    # -- versioned tables ----------------------------------------------
    def _committed(self, layer: str, name: str, pattern: re.Pattern) -> dict[int, str]:
        base = self.path(layer, name)
        out: dict[int, str] = {}
        for child in list_children(self.spark, base):
            m = pattern.match(child)
            if m and path_exists(self.spark, f"{base}/{child}/_SUCCESS"):
                out.setdefault(int(m.group(1)), child)
        return out

    def _fresh(self, layer: str, name: str, stem: str) -> str:
        taken = set(list_children(self.spark, self.path(layer, name)))
        candidate, attempt = stem, 0
        while candidate in taken:
            attempt += 1
            candidate = f"{stem}.{attempt}"
        return f"{self.path(layer, name)}/{candidate}"

    def versions(self, layer: str, name: str, committed: bool = True) -> list[int]:
        if committed:
            return sorted(self._committed(layer, name, _VERSION))
        children = list_children(self.spark, self.path(layer, name))
        return sorted({int(m.group(1)) for c in children if (m := _VERSION.match(c))})

    def exists(self, layer: str, name: str) -> bool:
        return bool(self.versions(layer, name))

    def read(self, layer: str, name: str) -> DataFrame:
        committed = self._committed(layer, name, _VERSION)
        if not committed:
            raise FileNotFoundError(self.path(layer, name))
        return self.spark.read.parquet(f"{self.path(layer, name)}/{committed[max(committed)]}")

    def write_version(self, layer: str, name: str, df: DataFrame, version: int | None = None) -> int:
        """Commit ``df`` as a new version; a version that is already committed is kept."""
        if version is None:
            started = self.versions(layer, name, committed=False)
            version = started[-1] + 1 if started else 0
        elif version in self.versions(layer, name):
            return version
        df.write.mode("errorifexists").parquet(self._fresh(layer, name, f"_v{version:08d}"))
        return version

    def overwrite(self, layer: str, name: str, df: DataFrame) -> int:
        """Replace a table's content by committing a new version."""
        return self.write_version(layer, name, df)

    # -- change tables (base version plus deltas) -------------------------
    def deltas(self, layer: str, name: str) -> list[int]:
        """Committed deltas newer than the newest committed base version."""
        base = self.versions(layer, name)
        return sorted(d for d in self._committed(layer, name, _DELTA) if not base or d > base[-1])

    def has_batch(self, layer: str, name: str, batch_id: int) -> bool:
        """Whether a micro-batch was already committed, as a base or as a delta."""
        base = self.versions(layer, name)
        return batch_id in base or batch_id in self.deltas(layer, name) or bool(base and batch_id < base[-1])

    def write_delta(self, layer: str, name: str, df: DataFrame, batch_id: int) -> None:
        df.write.mode("errorifexists").parquet(self._fresh(layer, name, f"_d{batch_id:08d}"))

    def read_parts(self, layer: str, name: str) -> tuple[DataFrame | None, DataFrame | None, int]:
        """(base, union of deltas, number of deltas) of a change table; either part may be None."""
        base = self.read(layer, name) if self.exists(layer, name) else None
        committed = self._committed(layer, name, _DELTA)
        ids = self.deltas(layer, name)
        paths = [f"{self.path(layer, name)}/{committed[d]}" for d in ids]
        deltas = self.spark.read.parquet(*paths) if paths else None
        return base, deltas, len(ids)
