"""The batch profile as jobs that write tables: ingest, silver, gold, and the daily run.

Tables live in a :class:`~shoplake.sources.tables.TableStore`.  Bronze tables
are appended to (a rerun appends every row again), silver tables are created
on the first load and merged into afterwards (each merge commits a new
version), and gold tables are overwritten (a new version per run).  Each step
reads only what the previous step committed, so a lost executor costs a task
retry, never a recomputation from the raw files, and a failed step leaves
the previously committed tables current.

The ``*_query`` functions run a job into a fresh folder under the session's
checkpoint directory and return what it wrote, for one-shot use.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.keyed import upsert
from shoplake.plans import batch_profile as bp
from shoplake.plans.typing_check import refuse_unreadable, unreadable_batch_texts
from shoplake.sources.feeds import FEEDS, landed_table, read_landing_csv, to_bronze
from shoplake.session import run_all
from shoplake.sources.named_tables import NamedTables
from shoplake.sources.tables import TableStore, new_run_root

GOLD_TABLES = ("revenue_by_category", "revenue_by_region", "monthly_trends", "payment_breakdown")


def gold_order(name: str) -> list[Column]:
    """The presentation order of a gold report."""
    return {
        "revenue_by_category": [F.desc_nulls_last("total_revenue"), F.asc("product_category_name")],
        "revenue_by_region": [F.desc_nulls_last("total_revenue"), F.asc_nulls_first("customer_state")],
        "monthly_trends": [F.asc("order_year"), F.asc("order_month")],
        "payment_breakdown": [F.desc_nulls_last("total_value"), F.asc_nulls_first("payment_type")],
    }[name]


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# -- steps ------------------------------------------------------------------

def ingest_landed(
    store: TableStore,
    location: str,
    feeds: Iterable[str] = tuple(FEEDS),
    landed_from: str | None = None,
    landed_until: str | None = None,
) -> None:
    """Append each landed feed to its bronze table; values stay text, lineage is added.

    ``landed_from`` / ``landed_until`` (inclusive / exclusive instants) restrict
    the load to files that arrived in that window, as a daily ingest does.
    """
    def load(name: str) -> None:
        landed = landed_table(store.spark, location, FEEDS[name].table)
        if landed_from is not None:
            landed = landed.filter(F.col("landed_at") >= F.lit(landed_from).cast("timestamp"))
        if landed_until is not None:
            landed = landed.filter(F.col("landed_at") < F.lit(landed_until).cast("timestamp"))
        store.append("bronze", name, to_bronze(landed))

    run_all([lambda n=n: load(n) for n in feeds])


def ingest_landing_dir(store: TableStore, directory: str, feeds: Iterable[str] = tuple(FEEDS),
                       clock: Column | None = None) -> None:
    """Append every CSV file of each feed in a landing directory to its bronze table."""
    def load(name: str) -> None:
        store.append("bronze", name, read_landing_csv(store.spark, directory, FEEDS[name], clock, strict_header=False))

    run_all([lambda n=n: load(n) for n in feeds])


def run_batch_silver(store: TableStore, tables: Iterable[str] = tuple(bp.SPECS), clock: Column | None = None,
                     strict: bool = False) -> None:
    """Rebuild each silver source from all of bronze and merge it into silver (tables concurrently).

    A ``strict`` run fails, and changes no table, if bronze holds text it can't type.
    """
    tables = tuple(tables)
    if strict:
        refuse_unreadable(unreadable_batch_texts(lambda name: store.read_appended("bronze", name), tables))

    def merge(table: str) -> None:
        spec = bp.SPECS[table]
        source = bp.silver_source(spec, store.read_appended("bronze", spec.bronze), clock)
        if store.exists("silver", table):
            merged = upsert(store.read("silver", table), source, spec.keys)
        else:
            merged = source
        store.write_version("silver", table, merged)

    run_all([lambda t=t: merge(t) for t in tables])


def run_batch_gold(store: TableStore, clock: Column | None = None) -> None:
    """Overwrite the four gold reports from the current silver tables."""
    silver = {t: store.read("silver", t) for t in bp.SPECS}
    # A report has one row per category, state, month or payment type: one file each.
    run_all([lambda n=n, r=r: store.overwrite("gold", n, r.coalesce(1))
             for n, r in bp.gold_reports(silver, clock).items()])


def run_daily(store: TableStore, location: str, csv: bool = False, strict: bool = False,
              clock: Column | None = None) -> None:
    """Ingest landed tables or CSV files, then silver, then gold; an exception stops the later steps.

    ``clock`` is the ingestion time of CSV rows (default: the load time).
    """
    if csv:
        ingest_landing_dir(store, location, clock=clock)
    else:
        ingest_landed(store, location)
    run_batch_silver(store, strict=strict)
    run_batch_gold(store)


def table_counts(store: TableStore) -> DataFrame:
    """One row per written table: layer, table_name, row_count."""
    parts = [
        store.read_appended("bronze", n).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit("bronze").alias("layer"), F.lit(n).alias("table_name"), "row_count")
        for n in FEEDS
    ]
    for layer, names in (("silver", tuple(bp.SPECS)), ("gold", GOLD_TABLES)):
        parts += [
            store.read(layer, n).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(layer).alias("layer"), F.lit(n).alias("table_name"), "row_count")
            for n in names if store.exists(layer, n)
        ]
    return _union(parts)


def _materialized_counts(store: TableStore) -> list[tuple[str, str, int]]:
    # A handful of counts, one per table.
    return [(r.layer, r.table_name, r.row_count) for r in table_counts(store).collect()]


# -- one-shot queries ---------------------------------------------------------

def _fresh_store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_run_root(spark, label))


def batch_ingest_bronze(spark: SparkSession, location: str) -> DataFrame:
    """Load all nine feeds into empty bronze tables; row count per bronze table."""
    store = _fresh_store(spark, "batch-ingest")
    ingest_landed(store, location)
    return table_counts(store).filter("layer = 'bronze'").select("table_name", "row_count")


def batch_ingest_rerun(spark: SparkSession, location: str) -> DataFrame:
    """Two ingests over the same files: every bronze table holds two copies."""
    store = _fresh_store(spark, "batch-ingest-rerun")
    ingest_landed(store, location)
    first = _materialized_counts(store)
    ingest_landed(store, location)
    second = {t: n for _, t, n in _materialized_counts(store)}
    rows = [(t, n, second[t]) for _, t, n in first]
    return spark.createDataFrame(rows, "table_name string, rows_after_first bigint, rows_after_second bigint")


def _batch_silver_query(spark: SparkSession, location: str, table: str) -> DataFrame:
    spec = bp.SPECS[table]
    store = _fresh_store(spark, f"batch-silver-{table}")
    ingest_landed(store, location, [spec.bronze])
    run_batch_silver(store, [table])
    return store.read("silver", table)


def batch_silver_orders(spark: SparkSession, location: str) -> DataFrame:
    """Silver orders after one batch run into an empty target."""
    return _batch_silver_query(spark, location, "orders")


def batch_silver_order_items(spark: SparkSession, location: str) -> DataFrame:
    """Silver order items after one batch run into an empty target."""
    return _batch_silver_query(spark, location, "orders_items")


def batch_silver_order_payments(spark: SparkSession, location: str) -> DataFrame:
    """Silver payments after one batch run into an empty target."""
    return _batch_silver_query(spark, location, "orders_payments")


def batch_silver_customers(spark: SparkSession, location: str) -> DataFrame:
    """Silver customers after one batch run into an empty target."""
    return _batch_silver_query(spark, location, "customers")


def batch_silver_products(spark: SparkSession, location: str) -> DataFrame:
    """Silver products after one batch run into an empty target."""
    return _batch_silver_query(spark, location, "products")


def batch_silver_rerun(spark: SparkSession, location: str) -> DataFrame:
    """Ingest and silver twice over unchanged files; silver customers after the second run."""
    store = _fresh_store(spark, "batch-silver-rerun")
    feeds = [s.bronze for s in bp.SPECS.values()]
    for _ in range(2):
        ingest_landed(store, location, feeds)
        run_batch_silver(store)
    return store.read("silver", "customers")


def batch_silver_late_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Silver orders after two runs split at the middle arrival time of the order files.

    The second run rereads all of bronze and merges unconditionally, so the
    latest arrival of each order wins even when it is a stale snapshot.
    """
    # One small row: the arrival time that splits the files.
    cut = (
        landed_table(spark, location, "shop_orders")
        .agg(F.percentile_approx(F.unix_micros("landed_at"), 0.5).alias("cut"))
        .collect()[0]["cut"]
    )
    cut_ts = F.timestamp_micros(F.lit(cut))
    store = _fresh_store(spark, "batch-late-upsert")
    landed = landed_table(spark, location, "shop_orders")
    store.append("bronze", "orders", to_bronze(landed.filter(F.col("landed_at") < cut_ts)))
    run_batch_silver(store, ["orders"])
    store.append("bronze", "orders", to_bronze(landed.filter(F.col("landed_at") >= cut_ts)))
    run_batch_silver(store, ["orders"])
    return store.read("silver", "orders")


def _batch_gold_query(spark: SparkSession, location: str, name: str) -> DataFrame:
    store = _fresh_store(spark, f"batch-gold-{name}")
    ingest_landed(store, location, [s.bronze for s in bp.SPECS.values()])
    run_batch_silver(store)
    run_batch_gold(store)
    return store.read("gold", name).orderBy(*gold_order(name))


def batch_gold_revenue_by_category(spark: SparkSession, location: str) -> DataFrame:
    return _batch_gold_query(spark, location, "revenue_by_category")


def batch_gold_revenue_by_region(spark: SparkSession, location: str) -> DataFrame:
    return _batch_gold_query(spark, location, "revenue_by_region")


def batch_gold_monthly_trends(spark: SparkSession, location: str) -> DataFrame:
    return _batch_gold_query(spark, location, "monthly_trends")


def batch_gold_payment_breakdown(spark: SparkSession, location: str) -> DataFrame:
    return _batch_gold_query(spark, location, "payment_breakdown")


def batch_daily_run(spark: SparkSession, location: str) -> DataFrame:
    """The whole batch profile into empty targets; row count per table written."""
    store = _fresh_store(spark, "batch-daily")
    run_daily(store, location)
    return table_counts(store)


def batch_daily_rerun(spark: SparkSession, location: str) -> DataFrame:
    """The whole batch profile twice: bronze doubles, silver and gold keep their counts."""
    store = _fresh_store(spark, "batch-daily-rerun")
    run_daily(store, location)
    first = _materialized_counts(store)
    run_daily(store, location)
    second = {(layer, t): n for layer, t, n in _materialized_counts(store)}
    rows = [(layer, t, n, second[(layer, t)]) for layer, t, n in first]
    return spark.createDataFrame(
        rows, "layer string, table_name string, rows_after_first bigint, rows_after_second bigint"
    )


def column_profile(tables: NamedTables) -> DataFrame:
    """Every column of every table, read by name: its type, the table's rows and those where it is NULL."""
    names = {"bronze": tuple(FEEDS), "silver": tuple(bp.SPECS), "gold": GOLD_TABLES}
    return _union(_columns_of(tables.read(layer, n), layer, n) for layer, own in names.items() for n in own)


def _columns_of(table: DataFrame, layer: str, name: str) -> DataFrame:
    counts = table.agg(F.count(F.lit(1)).alias("row_count"), *[F.count_if(F.col(f.name).isNull()).alias(f"_nulls_{f.name}") for f in table.schema])
    columns = [
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"_nulls_{f.name}").alias("null_rows"))
        for f in table.schema
    ]
    found = counts.select("row_count", F.inline(F.array(*columns)))
    return found.select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "column_name", "data_type", "row_count", "null_rows")


def named_tables_run(spark: SparkSession, location: str, file_format: str = "parquet") -> DataFrame:
    """The whole batch profile into named tables of three databases; a profile of all their columns."""
    tables = NamedTables(spark, new_run_root(spark, "named-tables"), file_format)
    run_daily(tables, location)
    return column_profile(tables)


def bronze_file_audit(spark: SparkSession, location: str) -> DataFrame:
    """Per bronze table and landing file: the file's arrival time and its row count."""
    store = _fresh_store(spark, "bronze-audit")
    ingest_landed(store, location)
    parts = [
        store.read_appended("bronze", n).select(F.lit(n).alias("table_name"), "_source_file", "_ingestion_time")
        for n in FEEDS
    ]
    return (
        _union(parts)
        .groupBy("table_name", "_source_file")
        .agg(F.max("_ingestion_time").alias("landed_at"), F.count(F.lit(1)).alias("rows"))
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the table counts the jobs report.

_FEED_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {feed.table}" for name, feed in FEEDS.items()
)

BATCH_INGEST_BRONZE_SQL = _FEED_COUNTS

BATCH_INGEST_RERUN_SQL = f"""
SELECT table_name, row_count AS rows_after_first, 2 * row_count AS rows_after_second FROM ({_FEED_COUNTS})
"""

BRONZE_FILE_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, landing_file AS _source_file, max(landed_at) AS landed_at, count(*) AS rows "
    f"FROM {feed.table} GROUP BY landing_file"
    for name, feed in FEEDS.items()
)

_GOLD_BODIES = {
    "revenue_by_category": bp.BATCH_GOLD_REVENUE_BY_CATEGORY_SQL,
    "revenue_by_region": bp.BATCH_GOLD_REVENUE_BY_REGION_SQL,
    "monthly_trends": bp.BATCH_GOLD_MONTHLY_TRENDS_SQL,
    "payment_breakdown": bp.BATCH_GOLD_PAYMENT_BREAKDOWN_SQL,
}
_SILVER_VIEWS = {
    "orders": "silver_orders", "orders_items": "silver_order_items", "orders_payments": "silver_order_payments",
    "customers": "silver_customers", "products": "silver_products",
}

BATCH_DAILY_RUN_SQL = bp.BATCH_SILVER_CTES + "\nUNION ALL\n".join(
    [f"SELECT 'bronze' AS layer, table_name, row_count FROM ({_FEED_COUNTS})"]
    + [f"SELECT 'silver', '{t}', count(*) FROM {v}" for t, v in _SILVER_VIEWS.items()]
    + [f"SELECT 'gold', '{t}', count(*) FROM ({sql[len(bp.BATCH_SILVER_CTES):]})" for t, sql in _GOLD_BODIES.items()]
)

BATCH_DAILY_RERUN_SQL = f"""
SELECT layer, table_name, row_count AS rows_after_first,
       CASE WHEN layer = 'bronze' THEN 2 * row_count ELSE row_count END AS rows_after_second
FROM ({BATCH_DAILY_RUN_SQL})
"""
