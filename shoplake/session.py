"""SparkSession settings the jobs are written for.

Timestamps are instants; calendar parts are taken in UTC by the functions
themselves, but a UTC session keeps displayed values and written files
unambiguous.  Adaptive execution re-plans joins and shuffle sizes at run time
and splits skewed join partitions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle partitions are sized at run time from this target, so the
    # static count only needs to be large enough for the biggest stage.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "shoplake", master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """A session with :data:`DEFAULTS` overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def run_all(tasks, max_workers: int = 8) -> None:
    """Run independent Spark jobs concurrently from driver threads; re-raise the first failure.

    Small tables finish while large ones still run, so the cluster stays busy.
    Every task runs to its end before an error is raised, so no job is left
    half submitted.
    """
    from concurrent.futures import ThreadPoolExecutor

    tasks = list(tasks)
    if not tasks:
        return
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
    errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]
