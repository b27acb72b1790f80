"""Bronze flows: landing files and the order topic appended as streams.

Each flow is one streaming query with its own checkpoint, appending to its
own directory of the target table (see :class:`TableStore` multi-flow
tables), so bronze orders can be fed by an order-file flow and a topic flow
at once.  Files are discovered by name pattern; the checkpoint records which
files and offsets were consumed, so a rerun reads only new arrivals and a
restart after a stop resumes where the last committed batch ended.

Landing files come in two forms: CSV files (:func:`csv_file_flow`) and landed
tables, Parquet files named ``*<table>.parquet`` whose rows carry
``landing_file`` and ``landed_at`` (:func:`landed_file_flow`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from shoplake.plans.bronze import events_as_bronze_orders, files_as_bronze_orders
from shoplake.sources.events import decode_order_events, read_order_topic_stream
from shoplake.sources.feeds import FEEDS, LINEAGE, ORDER_TOPIC_TABLE, landed_paths, stream_landing_csv, to_bronze
from shoplake.sources.tables import TableStore, path_exists, touch

# Stream-profile bronze table per feed.
BRONZE_TABLES = {
    "orders": "bronze_orders_kafka",
    "customers": "bronze_customers",
    "order_items": "bronze_order_items",
    "order_payments": "bronze_order_payments",
    "products": "bronze_products",
}

#: Flows that may feed each bronze table, now or later.
BRONZE_FLOWS = {name: ("files", "events") if name == "orders" else ("files",) for name in BRONZE_TABLES}

TOPIC_RECORD_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])


def landed_schema(table: str) -> StructType:
    """Schema of a landed table: the feed's text columns plus file name and arrival time."""
    if table == ORDER_TOPIC_TABLE:
        return TOPIC_RECORD_SCHEMA
    feed = next(f for f in FEEDS.values() if f.table == table)
    return StructType([
        *feed.text_schema().fields,
        StructField("landing_file", StringType()),
        StructField("landed_at", TimestampType()),
    ])


def bronze_schema(name: str) -> StructType:
    """Schema of a stream-profile bronze table: text columns plus lineage."""
    text = [StructField(c, StringType()) for c in FEEDS[name].columns]
    lineage = [StructField("_ingestion_time", TimestampType()), StructField("_source_file", StringType())]
    if name == "orders":
        lineage += [StructField("_kafka_timestamp", TimestampType()), StructField("_kafka_offset", LongType())]
    return StructType(text + lineage)


def landed_stream(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """New files of a landed table as a stream, found as in a batch read (none need exist yet)."""
    return spark.readStream.schema(landed_schema(table)).parquet(landed_paths(landing_dir, table))


def _shape(name: str, bronze: DataFrame) -> DataFrame:
    if name == "orders":
        return files_as_bronze_orders(bronze)
    return bronze.select(*FEEDS[name].columns, *LINEAGE)


def landed_file_flow(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Rows of landed feed files whose landing file name matches the feed, as bronze rows."""
    feed = FEEDS[name]
    landed = landed_stream(spark, landing_dir, feed.table).filter(F.col("landing_file").endswith(feed.suffix))
    return _shape(name, to_bronze(landed))


def csv_file_flow(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """New CSV files of a feed in a landing directory, as bronze rows."""
    return _shape(name, stream_landing_csv(spark, landing_dir, FEEDS[name]))


def topic_flow(spark: SparkSession, landing_dir: str | None = None,
               kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Order-topic records as bronze orders: from a broker, or from landed topic files."""
    if kafka_options is not None:
        records = read_order_topic_stream(spark, kafka_options)
    else:
        records = landed_stream(spark, landing_dir, ORDER_TOPIC_TABLE)
    return events_as_bronze_orders(decode_order_events(records))


def start_flow(store: TableStore, table: str, flow: str, stream: DataFrame, once: bool = False):
    """Start appending what has arrived to ``table``'s ``flow`` directory; returns a finisher.

    A ``once`` flow records that it is done and is skipped by later runs, so
    a historical backfill is loaded exactly once next to a live flow.
    """
    done = f"{store.flow_path('bronze', table, flow)}/_once_done"
    if once and path_exists(store.spark, done):
        return lambda: None
    query = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", store.checkpoint("bronze", table, flow))
        .trigger(availableNow=True)
        .start(store.flow_path("bronze", table, flow))
    )

    def finish() -> None:
        query.awaitTermination()
        if once:
            touch(store.spark, done)

    return finish


def run_flow(store: TableStore, table: str, flow: str, stream: DataFrame, once: bool = False) -> None:
    """Append what has arrived to one flow, then stop."""
    start_flow(store, table, flow, stream, once)()


def run_bronze(store: TableStore, landing_dir: str, names=tuple(BRONZE_TABLES), kafka_options=None,
               csv: bool = False, history_once: bool = False) -> None:
    """One triggered run of every bronze flow of the stream profile; the flows run concurrently."""
    spark = store.spark
    finishers = []
    for name in names:
        files = csv_file_flow(spark, landing_dir, name) if csv else landed_file_flow(spark, landing_dir, name)
        finishers.append(start_flow(store, BRONZE_TABLES[name], "files", files, once=history_once and name == "orders"))
        if name == "orders":
            finishers.append(start_flow(store, BRONZE_TABLES[name], "events", topic_flow(spark, landing_dir, kafka_options)))
    errors = []
    for finish in finishers:
        try:
            finish()
        except Exception as exc:
            errors.append(exc)
    if errors:
        raise errors[0]
