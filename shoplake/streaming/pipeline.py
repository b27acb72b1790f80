"""The stream profile end to end: bronze flows, silver change flows, then gold.

A :class:`StreamPipeline` keeps its tables and checkpoints under one root.  A
triggered run processes whatever has arrived and stops; running again later
picks up only new arrivals.  Gold is recomputed from the silver snapshot only
after every silver table has committed, and if a fail rule trips no silver or
gold table changes.  A full refresh builds a new generation of all tables and
checkpoints under the same root and switches to it once it is complete.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.plans import gold
from shoplake.plans.bronze import BRONZE_ORDER_COLUMNS
from shoplake.plans.silver import SPECS
from shoplake.plans.typing_check import refuse_unreadable, unreadable_texts
from shoplake.session import run_all
from shoplake.sources.feeds import FEEDS, LINEAGE
from shoplake.sources.tables import TableStore, list_children, new_run_root, path_exists, touch
from shoplake.streaming.bronze import BRONZE_TABLES, bronze_schema, run_bronze, run_flow, topic_flow
from shoplake.streaming.silver import (
    SILVER_TABLES,
    current_silver,
    first_seen_rows,
    run_change_flow,
    run_silver,
)

#: Each gold report with the silver datasets it reads.
GOLD_TABLES = {
    "gold_revenue_by_category": ("order_items", "orders", "products"),
    "gold_revenue_by_region": ("order_items", "orders", "customers"),
    "gold_monthly_trends": ("order_items", "orders"),
    "gold_payment_breakdown": ("order_payments", "orders"),
}
_REPORTS = {
    "gold_revenue_by_category": gold.revenue_by_category,
    "gold_revenue_by_region": gold.revenue_by_region,
    "gold_monthly_trends": gold.monthly_trends,
    "gold_payment_breakdown": gold.payment_breakdown,
}

#: What the quality tables hold; quarantined rows have further lineage columns.
QUALITY_SCHEMAS = {
    "rule_counts": "dataset string, rule string, action string, violations bigint, batch_id bigint",
    "rejected_rows": "dataset string, failed_rules array<string>, record_key array<string>, _ingestion_time timestamp, _source_file string",
}

#: Names the silver versions that the gold reports were last built from.
BUILT_FROM = "built_from"

#: Folder for the generations that full refreshes build, and the marker of a complete one.
GENERATIONS, COMPLETE = "generations", "_COMPLETE"


def current_root(spark: SparkSession, root: str) -> str:
    """The newest complete generation of a deployment; its root itself before any full refresh."""
    folder = f"{root}/{GENERATIONS}"
    complete = [g for g in list_children(spark, folder) if path_exists(spark, f"{folder}/{g}/{COMPLETE}")]
    return f"{folder}/{complete[-1]}" if complete else root


class StreamPipeline:
    """Tables and checkpoints of one stream-profile deployment under ``root``, fed from ``landing_dir``."""

    def __init__(self, spark: SparkSession, root: str, landing_dir: str, kafka_options: dict[str, str] | None = None,
                 csv: bool = False, strict: bool = False):
        self.root = root.rstrip("/")
        self.store = TableStore(spark, current_root(spark, self.root))
        self.landing_dir = landing_dir
        self.kafka_options = kafka_options
        self.csv = csv
        self.strict = strict

    def run_bronze(self, names=tuple(BRONZE_TABLES), history_once: bool = False) -> None:
        run_bronze(self.store, self.landing_dir, names, self.kafka_options, self.csv, history_once)

    def run_silver(self, names=tuple(SILVER_TABLES)) -> None:
        """Apply new bronze rows to silver; a ``strict`` pipeline changes nothing if bronze holds text it can't type."""
        if self.strict:
            refuse_unreadable(unreadable_texts(self.bronze, names))
        run_silver(self.store, names)

    def run_silver_first_seen(self, names=("orders", "order_items")) -> None:
        """Change flows that keep the first-arrived row per key across runs, then apply the rules."""
        for name in names:
            run_change_flow(self.store, name, first_seen=True)

    def silver_first_seen(self, name: str) -> DataFrame:
        return first_seen_rows(self.store, name)

    def silver(self, name: str) -> DataFrame:
        rows = current_silver(self.store, SPECS[name], SILVER_TABLES[name])
        if rows is None:
            raise FileNotFoundError(self.store.path("silver", SILVER_TABLES[name]))
        return rows

    def run_gold(self, names=tuple(GOLD_TABLES)) -> None:
        silver = {name: self.silver(name) for name in {n for report in names for n in GOLD_TABLES[report]}}
        reports = {name: _REPORTS[name](*[silver[n] for n in GOLD_TABLES[name]]) for name in names}
        # A report has one row per category, state, month or payment type: one file each.
        run_all([lambda n=n, r=r: self.store.overwrite("gold", n, r.coalesce(1)) for n, r in reports.items()])

    def _silver_state(self) -> dict[str, tuple[list[int], list[int]]]:
        return {t: (self.store.versions("silver", t), self.store.deltas("silver", t)) for t in SILVER_TABLES.values()}

    def run(self) -> None:
        """One triggered run: bronze, then silver, then gold (skipped if built from the same silver)."""
        self.run_bronze()
        self.run_silver()
        state = json.dumps(self._silver_state(), sort_keys=True)
        if self.store.exists("gold", BUILT_FROM) and self.store.read("gold", BUILT_FROM).first()["silver_state"] == state:
            return
        self.run_gold()
        built = self.store.spark.createDataFrame([(state,)], "silver_state string")
        self.store.overwrite("gold", BUILT_FROM, built.coalesce(1))

    def rule_counts(self) -> DataFrame:
        """Violations per rule and micro-batch, as recorded by the change flows."""
        return self._quality("rule_counts")

    def quarantine(self) -> DataFrame:
        """Bronze rows the change flows dropped, with the broken rules."""
        return self._quality("rejected_rows")

    def _quality(self, kind: str) -> DataFrame:
        parts = [self.store.read_parts("quality", f"{SPECS[n].dataset}_{kind}")[1] for n in SILVER_TABLES]
        nothing_yet = self.store.spark.createDataFrame([], QUALITY_SCHEMAS[kind])
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [p for p in parts if p is not None] or [nothing_yet])

    def bronze(self, name: str) -> DataFrame:
        columns = BRONZE_ORDER_COLUMNS if name == "orders" else (*FEEDS[name].columns, *LINEAGE)
        return self.store.read_flows("bronze", BRONZE_TABLES[name], bronze_schema(name)).select(*columns)

    def table_counts(self) -> DataFrame:
        parts = [
            self.store.read_flows("bronze", t, bronze_schema(n)).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit("bronze").alias("layer"), F.lit(t).alias("table_name"), "row_count")
            for n, t in BRONZE_TABLES.items()
        ]
        parts += [
            self.silver(name).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit("silver").alias("layer"), F.lit(t).alias("table_name"), "row_count")
            for name, t in SILVER_TABLES.items()
            if self.store.exists("silver", t) or self.store.deltas("silver", t)
        ]
        parts += [
            self.store.read("gold", t).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit("gold").alias("layer"), F.lit(t).alias("table_name"), "row_count")
            for t in GOLD_TABLES if self.store.exists("gold", t)
        ]
        return reduce(lambda a, b: a.unionByName(b), parts)


def fresh_pipeline(spark: SparkSession, landing_dir: str, label: str) -> StreamPipeline:
    return StreamPipeline(spark, new_run_root(spark, label), landing_dir)


def full_refresh(pipeline: StreamPipeline) -> StreamPipeline:
    """Rebuild all tables and progress of a deployment from its sources, under the same root.

    The new generation becomes current when its first run has ended; after a
    failed refresh the old tables stay current. Old generations are kept.
    """
    spark, folder = pipeline.store.spark, f"{pipeline.root}/{GENERATIONS}"
    started = list_children(spark, folder)
    generation = f"{folder}/{int(started[-1]) + 1 if started else 1:08d}"
    previous, pipeline.store = pipeline.store, TableStore(spark, generation)
    try:
        pipeline.run()
        touch(spark, f"{generation}/{COMPLETE}")
    except BaseException:
        pipeline.store = previous
        raise
    return pipeline


# -- one-shot queries ---------------------------------------------------------

def _bronze_query(spark: SparkSession, location: str, name: str) -> DataFrame:
    pipeline = fresh_pipeline(spark, location, f"stream-bronze-{name}")
    pipeline.run_bronze([name])
    return pipeline.bronze(name)


def stream_bronze_orders(spark: SparkSession, location: str) -> DataFrame:
    """Order files and topic events landed incrementally into one bronze table."""
    return _bronze_query(spark, location, "orders")


def stream_bronze_customers(spark: SparkSession, location: str) -> DataFrame:
    return _bronze_query(spark, location, "customers")


def stream_bronze_order_items(spark: SparkSession, location: str) -> DataFrame:
    return _bronze_query(spark, location, "order_items")


def stream_bronze_order_payments(spark: SparkSession, location: str) -> DataFrame:
    return _bronze_query(spark, location, "order_payments")


def stream_bronze_products(spark: SparkSession, location: str) -> DataFrame:
    return _bronze_query(spark, location, "products")


def stream_incremental_run(spark: SparkSession, location: str) -> DataFrame:
    """The whole stream profile once into empty targets; row count per table written."""
    pipeline = fresh_pipeline(spark, location, "stream-run")
    pipeline.run()
    return pipeline.table_counts()


def stream_full_refresh(spark: SparkSession, location: str) -> DataFrame:
    """An incremental run followed by a full refresh; counts of the refreshed tables."""
    pipeline = fresh_pipeline(spark, location, "stream-run")
    pipeline.run()
    return full_refresh(pipeline).table_counts()


def live_topic_ingest(spark: SparkSession, location: str) -> DataFrame:
    """Order-topic records landed to bronze by the topic flow, read from the earliest offset on.

    Against a broker, pass :func:`shoplake.sources.events.kafka_options` to
    :class:`StreamPipeline`; here the topic's landed records are the source.
    """
    pipeline = fresh_pipeline(spark, location, "live-topic")
    run_flow(pipeline.store, BRONZE_TABLES["orders"], "events", topic_flow(spark, location))
    return pipeline.bronze("orders")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): row counts of every table one run writes.

def _stream_table_counts_sql() -> str:
    from shoplake.plans import silver as s

    sources = [
        ("bronze", "bronze_orders_kafka", f"({s.BRONZE_ORDERS_SQL})"),
        ("bronze", "bronze_customers", f"({s.BRONZE_CUSTOMERS_SQL})"),
        ("bronze", "bronze_order_items", f"({s.BRONZE_ORDER_ITEMS_SQL})"),
        ("bronze", "bronze_order_payments", f"({s.BRONZE_ORDER_PAYMENTS_SQL})"),
        ("bronze", "bronze_products", f"({s.BRONZE_PRODUCTS_SQL})"),
        ("silver", "silver_orders", "silver_orders"),
        ("silver", "silver_customers", "silver_customers"),
        ("silver", "silver_order_items", "silver_order_items"),
        ("silver", "silver_order_payments", "silver_order_payments"),
        ("silver", "silver_products", "silver_products"),
        ("gold", "gold_revenue_by_category", f"({gold.GOLD_REVENUE_BY_CATEGORY_SQL[len(s.SILVER_CTES):]})"),
        ("gold", "gold_revenue_by_region", f"({gold.GOLD_REVENUE_BY_REGION_SQL[len(s.SILVER_CTES):]})"),
        ("gold", "gold_monthly_trends", f"({gold.GOLD_MONTHLY_TRENDS_SQL[len(s.SILVER_CTES):]})"),
        ("gold", "gold_payment_breakdown", f"({gold.GOLD_PAYMENT_BREAKDOWN_SQL[len(s.SILVER_CTES):]})"),
    ]
    body = "\nUNION ALL\n".join(
        f"SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS row_count FROM {src}"
        for layer, name, src in sources
    )
    return s.SILVER_CTES + body


STREAM_TABLE_COUNTS_SQL = _stream_table_counts_sql()


# -- stored silver and gold, as written by the triggered jobs -------------------

def _stored_silver(spark: SparkSession, location: str, name: str) -> DataFrame:
    pipeline = fresh_pipeline(spark, location, f"stream-silver-{name}")
    pipeline.run_bronze([name])
    pipeline.run_silver([name])
    return pipeline.silver(name)


def stored_silver_orders(spark: SparkSession, location: str) -> DataFrame:
    """Silver orders as the change flow stores them after one triggered run (rules counted, drops applied, upserted)."""
    return _stored_silver(spark, location, "orders")


def stored_silver_customers(spark: SparkSession, location: str) -> DataFrame:
    return _stored_silver(spark, location, "customers")


def stored_silver_order_items(spark: SparkSession, location: str) -> DataFrame:
    return _stored_silver(spark, location, "order_items")


def stored_silver_order_payments(spark: SparkSession, location: str) -> DataFrame:
    return _stored_silver(spark, location, "order_payments")


def stored_silver_products(spark: SparkSession, location: str) -> DataFrame:
    return _stored_silver(spark, location, "products")


def _stored_first_seen(spark: SparkSession, location: str, name: str) -> DataFrame:
    pipeline = fresh_pipeline(spark, location, f"stream-first-seen-{name}")
    pipeline.run_bronze([name])
    pipeline.run_silver_first_seen([name])
    return pipeline.silver_first_seen(name)


def stored_silver_orders_first_seen(spark: SparkSession, location: str) -> DataFrame:
    """First-seen silver orders as stored by the first-seen change flow."""
    return _stored_first_seen(spark, location, "orders")


def stored_silver_order_items_first_seen(spark: SparkSession, location: str) -> DataFrame:
    """First-seen silver order items as stored by the first-seen change flow."""
    return _stored_first_seen(spark, location, "order_items")


def _gold_order(name: str):
    return {
        "gold_revenue_by_category": [F.desc_nulls_last("total_revenue"), F.asc("product_category_name")],
        "gold_revenue_by_region": [F.desc_nulls_last("total_revenue"), F.asc_nulls_first("customer_state")],
        "gold_monthly_trends": [F.asc("order_year"), F.asc("order_month")],
        "gold_payment_breakdown": [F.desc_nulls_last("total_value"), F.asc_nulls_first("payment_type")],
    }[name]


def _stored_gold(spark: SparkSession, location: str, name: str) -> DataFrame:
    pipeline = fresh_pipeline(spark, location, f"stream-{name}")
    pipeline.run_bronze(GOLD_TABLES[name])
    pipeline.run_silver(GOLD_TABLES[name])
    pipeline.run_gold([name])
    return pipeline.store.read("gold", name).orderBy(*_gold_order(name))


def stored_gold_revenue_by_category(spark: SparkSession, location: str) -> DataFrame:
    """The category report as overwritten by a triggered run of the stream profile."""
    return _stored_gold(spark, location, "gold_revenue_by_category")


def stored_gold_revenue_by_region(spark: SparkSession, location: str) -> DataFrame:
    return _stored_gold(spark, location, "gold_revenue_by_region")


def stored_gold_monthly_trends(spark: SparkSession, location: str) -> DataFrame:
    return _stored_gold(spark, location, "gold_monthly_trends")


def stored_gold_payment_breakdown(spark: SparkSession, location: str) -> DataFrame:
    return _stored_gold(spark, location, "gold_payment_breakdown")


def stream_rule_counts(spark: SparkSession, location: str) -> DataFrame:
    """Violations per rule and micro-batch as recorded by one triggered run of the change flows."""
    pipeline = fresh_pipeline(spark, location, "stream-rule-counts")
    pipeline.run_bronze()
    pipeline.run_silver()
    return pipeline.rule_counts()


def _stream_rule_counts_sql() -> str:
    from shoplake.plans.stream_profile import QUALITY_RULE_COUNTS_SQL

    # One trigger over files that have all landed is one micro-batch, numbered 0.
    return f"SELECT *, CAST(0 AS BIGINT) AS batch_id FROM ({QUALITY_RULE_COUNTS_SQL})"


STREAM_RULE_COUNTS_SQL = _stream_rule_counts_sql()
