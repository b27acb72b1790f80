"""Silver by sequenced change capture over the bronze stream.

Every micro-batch of new bronze rows is cleaned and checked; all rules are
counted in one pass over the persisted batch, and a fail-rule violation stops
the query *before* silver is written (the batch stays uncommitted, so a rerun
fails again until the input is fixed).  Violation counts and dropped rows are
stored in per-dataset quality tables, one folder per batch, before silver is.

Storage is merge-on-read: the first batch commits a base version; each later
batch commits only its own winners per key as a delta named by the batch id,
so a replayed batch is not applied twice and a trigger writes data in
proportion to what changed, not to the table.  Readers combine the base with
the deltas under the dataset's ranking (:func:`current_silver`), ranking only
the keys the deltas touch, and every :data:`COMPACT_EVERY` deltas a new base
is committed.  The table itself is the state: no streaming state store grows
with the number of keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.keyed import anti_join_keys, apply_changes, first_per_key, latest_per_key
from shoplake.operators.quality import (
    enforce,
    keep_condition,
    raise_on_failures,
    rejected_rows,
    violation_counts,
)
from shoplake.plans.silver import SPECS, SilverSpec, cleaned
from shoplake.session import run_all
from shoplake.sources.tables import TableStore, make_folder
from shoplake.streaming.bronze import BRONZE_FLOWS, BRONZE_TABLES, bronze_schema

SILVER_TABLES = {name: f"silver_{name}" for name in BRONZE_TABLES}
COMPACT_EVERY = 8
KEPT = "_kept"


def bronze_stream(store: TableStore, name: str) -> DataFrame | None:
    """All flows of a bronze table as one stream of committed files; None before any flow ran.

    A flow that hasn't run yet takes part as an empty folder: a checkpoint keeps
    to the sources it began with, so the flow could not join later.
    """
    table = BRONZE_TABLES[name]
    if not store.flows("bronze", table):
        return None
    schema = bronze_schema(name)
    paths = [store.flow_path("bronze", table, flow) for flow in BRONZE_FLOWS[name]]
    for path in paths:
        make_folder(store.spark, path)
    streams = [store.spark.readStream.schema(schema).parquet(path) for path in paths]
    return reduce(lambda a, b: a.unionByName(b), streams)


def current_silver(store: TableStore, spec: SilverSpec, table: str) -> DataFrame | None:
    """The current silver rows: the base with the deltas applied; None before the first batch."""
    base, deltas, n = store.read_parts("silver", table)
    if deltas is None:
        return base
    changes = latest_per_key(deltas, spec.keys, spec.ranking) if n > 1 else deltas
    return changes if base is None else apply_changes(base, changes, spec.keys, spec.ranking)


def _commit(store: TableStore, table: str, rows: DataFrame, batch_id: int, view) -> None:
    if not store.exists("silver", table) and not store.deltas("silver", table):
        store.write_version("silver", table, rows, version=batch_id)
        return
    store.write_delta("silver", table, rows, batch_id)
    if len(store.deltas("silver", table)) >= COMPACT_EVERY:
        store.write_version("silver", table, view(), version=batch_id)


def _record(store: TableStore, name: str, rows: DataFrame, batch_id: int) -> None:
    """Store a batch's quality rows once, however often the batch is repeated."""
    if batch_id not in store.deltas("quality", name):
        store.write_delta("quality", name, rows, batch_id)


def apply_batch(store: TableStore, spec: SilverSpec, table: str, batch: DataFrame, batch_id: int) -> None:
    """Check one micro-batch, then commit its winners per key."""
    if store.has_batch("silver", table, batch_id):
        return
    clean = cleaned(spec, batch).persist()
    try:
        collected = [(r.dataset, r.rule, r.action, r.violations)
                     for r in violation_counts(clean, spec.rules, spec.dataset).collect()]
        raise_on_failures(collected)
        winners = latest_per_key(enforce(clean, spec.rules, spec.dataset), spec.keys, spec.ranking)
        counts = store.spark.createDataFrame(
            [(*row, batch_id) for row in collected],
            "dataset string, rule string, action string, violations bigint, batch_id bigint",
        )
        quarantine = rejected_rows(clean, spec.rules, spec.dataset).select(
            "dataset", "failed_rules", F.array(*[F.col(k).cast("string") for k in spec.keys]).alias("record_key"),
            *[c for c in ("_ingestion_time", "_source_file", "_kafka_offset") if c in spec.columns],
        )
        run_all([
            lambda: _record(store, f"{spec.dataset}_rule_counts", counts.coalesce(1), batch_id),
            lambda: _record(store, f"{spec.dataset}_rejected_rows", quarantine, batch_id),
        ])
        # Silver comes last: once it is stored, a repeated batch is skipped as a whole.
        _commit(store, table, winners, batch_id, lambda: current_silver(store, spec, table))
    finally:
        clean.unpersist()


def first_seen_table(name: str) -> str:
    return f"{SILVER_TABLES[name]}_first_seen"


def _first_seen_all(store: TableStore, table: str) -> DataFrame | None:
    base, deltas, _ = store.read_parts("silver", table)
    if deltas is None:
        return base
    return deltas if base is None else base.unionByName(deltas)


def apply_first_seen_batch(store: TableStore, spec: SilverSpec, table: str, batch: DataFrame, batch_id: int) -> None:
    """Keep the first-arrived row of every key never seen before, then apply the rules to it.

    The stored table holds the first row of every seen key with a flag
    telling whether the rules kept it, so a key whose first row was dropped
    stays absent for good and later rows of a seen key are discarded.  Keys
    of base and deltas never overlap, so readers simply union them.
    """
    if store.has_batch("silver", table, batch_id):
        return
    batch = batch.persist()
    try:
        arrival = [c for c in ("_ingestion_time", "_kafka_offset") if c in spec.columns]
        first = first_per_key(cleaned(spec, batch), spec.keys, arrival)
        stored = _first_seen_all(store, table)
        if stored is not None:
            first = anti_join_keys(first, stored, spec.keys)
        first = first.persist()
        counts = violation_counts(first, spec.rules, spec.dataset).collect()
        raise_on_failures([(r.dataset, r.rule, r.action, r.violations) for r in counts])
        flagged = first.withColumn(KEPT, keep_condition(spec.rules, spec.dataset))
        _commit(store, table, flagged, batch_id, lambda: _first_seen_all(store, table))
        first.unpersist()
    finally:
        batch.unpersist()


def first_seen_rows(store: TableStore, name: str) -> DataFrame:
    """Current content of a first-seen silver table: first rows the rules kept."""
    return _first_seen_all(store, first_seen_table(name)).filter(F.col(KEPT)).drop(KEPT)


def run_change_flow(store: TableStore, name: str, first_seen: bool = False) -> None:
    """One triggered run of the change flow of one silver table."""
    spec = SPECS[name]
    table = first_seen_table(name) if first_seen else SILVER_TABLES[name]
    apply = apply_first_seen_batch if first_seen else apply_batch
    source = bronze_stream(store, name)
    if source is None:
        return
    query = (
        source.writeStream.foreachBatch(lambda df, bid: apply(store, spec, table, df, bid))
        .option("checkpointLocation", store.checkpoint("silver", table))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_silver(store: TableStore, names=tuple(SPECS)) -> None:
    """One triggered run of every silver change flow.

    Datasets with fail rules run first, so a failure stops the run before
    any other silver table changes; the rest run concurrently.
    """
    gated = [n for n in names if any(r.action == "fail" for r in SPECS[n].rules)]
    for name in gated:
        run_change_flow(store, name)
    run_all([lambda n=n: run_change_flow(store, n) for n in names if n not in gated])
