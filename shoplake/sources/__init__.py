"""Sources and sinks: landing feeds, the order topic and layered table storage."""

from shoplake.sources.events import (
    ORDER_FIELDS,
    ORDER_SCHEMA,
    decode_order_events,
    kafka_options,
    read_order_topic_stream,
)
from shoplake.sources.feeds import (
    FEEDS,
    Feed,
    feed_by_table,
    landed_feed,
    read_landing_csv,
    stream_landing_csv,
)
from shoplake.sources.tables import TableStore, work_root

__all__ = [
    "FEEDS",
    "Feed",
    "ORDER_FIELDS",
    "ORDER_SCHEMA",
    "TableStore",
    "decode_order_events",
    "feed_by_table",
    "kafka_options",
    "landed_feed",
    "read_landing_csv",
    "read_order_topic_stream",
    "stream_landing_csv",
    "work_root",
]
