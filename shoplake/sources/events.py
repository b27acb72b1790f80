"""The order topic: message-bus records whose value is one JSON order.

Records have the usual Kafka shape (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``).  Decoding keeps
the eight order fields as text exactly as written; absent fields and JSON
nulls become NULL, extra fields are ignored, and an unparsable value gives
NULL in all eight.  It works on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from shoplake.sources.feeds import ORDER_COLUMNS

ORDER_FIELDS = ORDER_COLUMNS
ORDER_SCHEMA = StructType([StructField(c, StringType(), True) for c in ORDER_FIELDS])

_LAST = "end of record"


def decode_order_events(records: DataFrame) -> DataFrame:
    """Eight order fields plus ``_kafka_timestamp``, ``_kafka_partition``, ``_kafka_offset``."""
    text = F.col("value").cast("string")
    # The parser stops after the first whole value and ignores what follows. In a list that goes on
    # with a known last element, nothing but a single object before it gives exactly two.
    listed = F.from_json(
        F.concat(F.lit("["), F.when(text.rlike(r"^\s*\{"), text), F.lit(f',{{"order_id":"{_LAST}"}}]')), ArrayType(ORDER_SCHEMA),
        {"mode": "PERMISSIVE", "allowSingleQuotes": "false"},
    )
    parsed = F.when((F.size(listed) == 2) & (listed[1]["order_id"] == _LAST), listed[0])
    return records.select(
        *[parsed.getField(c).alias(c) for c in ORDER_FIELDS],
        F.col("timestamp").alias("_kafka_timestamp"),
        F.col("partition").alias("_kafka_partition"),
        F.col("offset").alias("_kafka_offset"),
    )


def kafka_options(
    bootstrap_servers: str,
    topic: str,
    username: str | None = None,
    password: str | None = None,
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = False,
) -> dict[str, str]:
    """Reader options for a SASL_SSL/PLAIN secured topic, earliest offsets first.

    Credentials come from the caller (a secret store, the environment); they
    are never part of the code.  ``failOnDataLoss`` is off so that offsets
    lost to retention do not stop the load.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if username is not None:
        options.update(
            {
                "kafka.security.protocol": "SASL_SSL",
                "kafka.sasl.mechanism": "PLAIN",
                "kafka.ssl.endpoint.identification.algorithm": "https",
                "kafka.sasl.jaas.config": (
                    "org.apache.kafka.common.security.plain.PlainLoginModule required "
                    f'username="{username}" password="{password}";'
                ),
            }
        )
    return options


def read_order_topic_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Streaming read of the live topic (needs the Spark Kafka connector on the classpath)."""
    return spark.readStream.format("kafka").options(**options).load()
