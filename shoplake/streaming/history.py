"""Histories kept beside the current tables: customers over time, and orders by status and hour.

Both are append-only tables that any later arrival extends.  What they say is
worked out when they are read, by time and not by order of arrival, so files
that come late, or twice after a restart, end up where they belong.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.text import normalized
from shoplake.operators.keyed import latest_per_key
from shoplake.operators.quality import enforce
from shoplake.plans import sqltext as q
from shoplake.plans.silver import CLEAN_CUSTOMERS_SQL, CUSTOMERS, ORDER_EVENTS_DECODED_SQL, cleaned
from shoplake.sources.events import decode_order_events, read_order_topic_stream
from shoplake.sources.feeds import ORDER_TOPIC_TABLE
from shoplake.sources.tables import TableStore, new_run_root
from shoplake.streaming.bronze import landed_stream, run_bronze
from shoplake.streaming.silver import bronze_stream

#: What makes a new version of a customer when it changes.
TRACKED = ("customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state", "customer_email")

CUSTOMER_RECORDS, STATUS_TIMES = "customer_records", "order_status_times"


def _append_once(store: TableStore, name: str, stream: DataFrame) -> None:
    """Append what has arrived since the last run; a repeated batch is written once."""
    stream.writeStream.format("parquet").option("checkpointLocation", store.checkpoint("history", name)).trigger(
        availableNow=True
    ).start(store.path("history", name)).awaitTermination()


def extend_customer_history(store: TableStore) -> None:
    """Add the customer rows that reached bronze since the last run, checked as for silver."""
    stream = bronze_stream(store, "customers")
    if stream is not None:
        _append_once(store, CUSTOMER_RECORDS, enforce(cleaned(CUSTOMERS, stream), CUSTOMERS.rules, CUSTOMERS.dataset))


def customer_versions(records: DataFrame) -> DataFrame:
    """Each customer's versions with the time they held, from checked rows in any order.

    Rows of one customer and arrival time compete as in silver; a row that
    repeats the one before it starts no version.  The last version is current.
    """
    states = latest_per_key(records, ["customer_id", "_ingestion_time"])
    in_time = Window.partitionBy("customer_id").orderBy("_ingestion_time")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lag(c).over(in_time)) for c in TRACKED])
    versions = states.withColumn("_repeats", same & (F.row_number().over(in_time) > 1)).filter("NOT _repeats")
    return versions.select(
        "customer_id", *TRACKED, F.col("_ingestion_time").alias("valid_from"),
        F.lead("_ingestion_time").over(in_time).alias("valid_to"),
        F.lead("_ingestion_time").over(in_time).isNull().alias("is_current"),
    )


def stored_customer_history(store: TableStore) -> DataFrame:
    """All versions of all customers that the history holds so far."""
    return customer_versions(store.read_appended("history", CUSTOMER_RECORDS))


def customer_history(spark: SparkSession, location: str) -> DataFrame:
    """Every version of each customer's record, from a history table extended by one run over what has landed."""
    store = TableStore(spark, new_run_root(spark, "customer-history"))
    run_bronze(store, location, ["customers"])
    extend_customer_history(store)
    return stored_customer_history(store)


# -- orders by status and hour --------------------------------------------------

def extend_order_progress(store: TableStore, landing_dir: str | None = None, kafka_options: dict[str, str] | None = None) -> None:
    """Record when orders reached a status, from the topic records that arrived since the last run.

    Each batch adds one row per order and status it mentions, with the earliest
    time in the batch.  A repeated batch adds rows that change no minimum.
    """
    spark = store.spark
    records = landed_stream(spark, landing_dir, ORDER_TOPIC_TABLE) if kafka_options is None else read_order_topic_stream(spark, kafka_options)
    events = decode_order_events(records).filter("order_id IS NOT NULL")
    statuses = events.select("order_id", normalized("order_status").alias("status"), F.col("_kafka_timestamp").alias("reached_at"))

    def add(batch: DataFrame, _: int) -> None:
        store.append("history", STATUS_TIMES, _first_times(batch))

    statuses.writeStream.foreachBatch(add).option("checkpointLocation", store.checkpoint("history", STATUS_TIMES)).trigger(
        availableNow=True
    ).start().awaitTermination()


def _first_times(times: DataFrame) -> DataFrame:
    return times.groupBy("order_id", "status").agg(F.min("reached_at").alias("reached_at"))


def order_progress_by_hour(store: TableStore) -> DataFrame:
    """How many orders reached each status in each UTC hour; an order counts in the earliest hour known so far."""
    first = _first_times(store.read_appended("history", STATUS_TIMES))
    hour = F.timestamp_seconds(F.floor(F.unix_micros("reached_at") / 3_600_000_000) * 3600)
    return first.groupBy(hour.alias("hour_start"), "status").agg(F.count(F.lit(1)).alias("orders"))


def stream_order_progress_by_hour(spark: SparkSession, location: str) -> DataFrame:
    """Orders per status and hour after one triggered run over the order topic's records."""
    store = TableStore(spark, new_run_root(spark, "order-progress"))
    extend_order_progress(store, location)
    return order_progress_by_hour(store)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

CUSTOMER_HISTORY_SQL = f"""
WITH states AS (
  {q.winner(f'({CLEAN_CUSTOMERS_SQL}) WHERE customer_id IS NOT NULL', CUSTOMERS.columns, ('customer_id', '_ingestion_time'), ())}
),
marked AS (
  SELECT *, row_number() OVER w = 1 OR {' OR '.join(f'{c} IS DISTINCT FROM lag({c}) OVER w' for c in TRACKED)} AS starts
  FROM states WINDOW w AS (PARTITION BY customer_id ORDER BY _ingestion_time)
)
SELECT customer_id, {', '.join(TRACKED)}, _ingestion_time AS valid_from, lead(_ingestion_time) OVER w AS valid_to,
       lead(_ingestion_time) OVER w IS NULL AS is_current
FROM marked WHERE starts WINDOW w AS (PARTITION BY customer_id ORDER BY _ingestion_time)
"""

STREAM_ORDER_PROGRESS_BY_HOUR_SQL = f"""
WITH reached AS (
  SELECT order_id, lower(trim(order_status, ' ')) AS status, min(_kafka_timestamp) AS reached_at
  FROM ({ORDER_EVENTS_DECODED_SQL}) WHERE order_id IS NOT NULL GROUP BY 1, 2
)
SELECT to_timestamp(epoch_us(reached_at) // 3600000000 * 3600) AS hour_start, status, count(*) AS orders
FROM reached GROUP BY 1, 2
"""
