"""Bronze datasets: raw text rows plus lineage, read from the landed feeds.

Bronze orders is fed by two flows, order files and order-topic events, unioned
by column name: only files carry ``_source_file``, only events carry
``_kafka_timestamp`` and ``_kafka_offset``.  For events the broker time stands
in for the load clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.sources.events import ORDER_FIELDS, decode_order_events
from shoplake.sources.feeds import FEEDS, ORDER_TOPIC_TABLE, landed_feed, landed_table, landing_folder

BRONZE_ORDER_COLUMNS = (
    *ORDER_FIELDS,
    "_ingestion_time",
    "_source_file",
    "_kafka_timestamp",
    "_kafka_offset",
)


def order_events(spark: SparkSession, location: str) -> DataFrame:
    """Every order-topic record decoded (see :func:`decode_order_events`)."""
    return decode_order_events(landed_table(spark, location, ORDER_TOPIC_TABLE))


def events_as_bronze_orders(decoded: DataFrame) -> DataFrame:
    """Decoded events in the bronze orders shape."""
    return decoded.select(
        *ORDER_FIELDS,
        F.col("_kafka_timestamp").alias("_ingestion_time"),
        F.lit(None).cast("string").alias("_source_file"),
        "_kafka_timestamp",
        "_kafka_offset",
    )


def files_as_bronze_orders(files: DataFrame) -> DataFrame:
    """Order-file bronze rows in the bronze orders shape."""
    return files.select(
        *ORDER_FIELDS,
        "_ingestion_time",
        "_source_file",
        F.lit(None).cast("timestamp").alias("_kafka_timestamp"),
        F.lit(None).cast("long").alias("_kafka_offset"),
    )


def bronze_orders(spark: SparkSession, location: str) -> DataFrame:
    """Order files (matched by file name) and decoded topic events in one table."""
    location = landing_folder(location)
    files = files_as_bronze_orders(landed_feed(spark, location, FEEDS["orders"], match_file_names=True))
    events = events_as_bronze_orders(order_events(spark, location))
    return files.unionByName(events)


def bronze_feed(spark: SparkSession, location: str, name: str, match_file_names: bool = True) -> DataFrame:
    """Bronze rows of one file feed, by bronze table name (``customers``, ``order_items``...)."""
    feed = FEEDS[name]
    return landed_feed(spark, location, feed, match_file_names=match_file_names).select(
        *feed.columns, "_ingestion_time", "_source_file"
    )
