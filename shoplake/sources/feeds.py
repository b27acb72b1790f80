"""The nine landing feeds and how to read them.

A feed arrives as CSV files in one landing directory, one file per feed and
day, recognised by the end of the file name.  Every value is kept as text
(names from the header, never type-inferred, an empty field is NULL).

Two physical forms are supported:

* a landing directory of CSV files (:func:`read_landing_csv`,
  :func:`stream_landing_csv`), where lineage comes from the file metadata;
* a *landed table*: the feed's rows already stored as Parquet with the columns
  ``landing_file`` (file name) and ``landed_at`` (arrival time) on every row
  (:func:`landed_feed`).  This is how the marketplace's landing zone exports
  its history, and the arrival time stands in for the load clock.

Both yield bronze-shaped rows: the feed columns plus ``_ingestion_time`` and
``_source_file``.
"""

from __future__ import annotations

import csv
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

LINEAGE = ("_ingestion_time", "_source_file")


@dataclass(frozen=True)
class Feed:
    """One landing feed: its landed table, bronze table and file-name suffix."""

    table: str
    bronze: str
    suffix: str
    columns: tuple[str, ...]

    @property
    def glob(self) -> str:
        return f"*{self.suffix}"

    def text_schema(self) -> StructType:
        return StructType([StructField(c, StringType(), True) for c in self.columns])


ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

# Bronze table name -> feed.  The order is the ingest order of the batch job.
FEEDS: dict[str, Feed] = {
    "orders": Feed("shop_orders", "orders", "orders_dataset.csv", ORDER_COLUMNS),
    "order_items": Feed(
        "order_lines",
        "order_items",
        "order_items_dataset.csv",
        ("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price",
         "freight_value"),
    ),
    "order_payments": Feed(
        "order_payments",
        "order_payments",
        "order_payments_dataset.csv",
        ("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"),
    ),
    "customers": Feed(
        "shop_customers",
        "customers",
        "customers_dataset.csv",
        ("customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
         "customer_state", "customer_email"),
    ),
    "products": Feed(
        "products",
        "products",
        "products_dataset.csv",
        ("product_id", "product_category_name", "product_name_lenght", "product_description_lenght",
         "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm",
         "product_width_cm"),
    ),
    "sellers": Feed(
        "sellers",
        "sellers",
        "sellers_dataset.csv",
        ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    ),
    "geolocation": Feed(
        "geolocation",
        "geolocation",
        "geolocation_dataset.csv",
        ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city",
         "geolocation_state"),
    ),
    "order_reviews": Feed(
        "order_reviews",
        "order_reviews",
        "order_reviews_dataset.csv",
        ("review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
         "review_creation_date", "review_answer_timestamp"),
    ),
    "product_category_name_translation": Feed(
        "category_translation",
        "product_category_name_translation",
        "product_category_name_translation.csv",
        ("product_category_name", "product_category_name_english"),
    ),
}

ORDER_TOPIC_TABLE = "order_events"


def feed_by_table(table: str) -> Feed:
    for feed in FEEDS.values():
        if feed.table == table:
            return feed
    raise KeyError(table)


def landing_folder(location) -> str:
    """The landing folder of ``location``: a path, or an object with a ``landing_dir``."""
    return getattr(location, "landing_dir", location)


def landed_paths(location, table: str) -> str:
    """Where a landed table lies: every file, or folder of part files, named ``*<table>.parquet``."""
    return f"{landing_folder(location).rstrip('/')}/*{table}.parquet"


def landed_table(spark: SparkSession, location, table: str) -> DataFrame:
    """The raw landed table as stored, all its files together."""
    return spark.read.parquet(landed_paths(location, table))


def to_bronze(landed: DataFrame) -> DataFrame:
    """Feed columns as text plus lineage taken from ``landed_at`` and ``landing_file``."""
    data = [c for c in landed.columns if c not in ("landing_file", "landed_at")]
    return landed.select(
        *data,
        F.col("landed_at").alias("_ingestion_time"),
        F.col("landing_file").alias("_source_file"),
    )


def landed_feed(
    spark: SparkSession, location: str, feed: Feed, match_file_names: bool = False
) -> DataFrame:
    """Bronze rows of a landed feed table.

    With ``match_file_names`` only rows from files whose name ends in the
    feed's suffix are read, which is how the incremental loads discover files.
    """
    landed = landed_table(spark, location, feed.table)
    if match_file_names:
        landed = landed.filter(F.col("landing_file").endswith(feed.suffix))
    return to_bronze(landed)


#: Feeds whose texts may hold line breaks. Files of the others can be read in parts.
_WITH_LINE_BREAKS = ("order_reviews", "shop_customers")


def _csv_reader(reader, feed: Feed, strict_header: bool = True):
    reader = (
        reader.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", feed.table in _WITH_LINE_BREAKS)
        .option("escape", '"')
    )
    if strict_header:
        # Names bind by header, never by position: a file with reordered or
        # missing columns is rejected instead of shifting values.
        reader = reader.schema(feed.text_schema()).option("enforceSchema", False)
    return reader


def _stamp(df: DataFrame, clock: Column | None) -> DataFrame:
    return df.withColumns(
        {
            "_ingestion_time": clock if clock is not None else F.current_timestamp(),
            "_source_file": F.col("_metadata.file_name"),
        }
    )


def read_landing_csv(
    spark: SparkSession,
    directory: str,
    feed: Feed,
    clock: Column | None = None,
    strict_header: bool = True,
    line_breaks: bool = True,
) -> DataFrame:
    """Batch read of every file of ``feed`` in a landing directory, as bronze rows.

    ``_source_file`` is the real file name; ``_ingestion_time`` is ``clock``
    (default: the load time; :func:`arrival_time` gives the file's own).  With
    ``strict_header=False`` each file's own header names its columns: their
    order may differ, missing ones are NULL and extra ones pass through.  Files
    in subfolders are read too, and text may hold line breaks; for feeds
    without any, ``line_breaks=False`` lets several tasks share a large file.
    """
    if strict_header:
        return _stamp(_csv_reader(spark.read, feed).option("pathGlobFilter", feed.glob).csv(directory), clock)
    headers = _headers(spark, directory, feed)
    names = list(dict.fromkeys([*feed.columns, *sorted({name for _, header in headers for name in header})]))
    places = [f"_{n}" for n in range(max((len(header) for _, header in headers), default=1))]
    rows = (
        _all_files(_csv_reader(spark.read, feed, strict_header=False), feed)
        .option("multiLine", line_breaks)
        .schema(StructType([StructField(p, StringType()) for p in places]))
        .csv(directory)
        .select(
            F.array(*places).alias("_values"),
            F.col("_metadata.file_path").alias("_path"),
            (clock if clock is not None else F.current_timestamp()).alias("_ingestion_time"),
            F.col("_metadata.file_name").alias("_source_file"),
        )
    )
    named = spark.createDataFrame(headers, "_path string, _header array<string>")
    value = {n: F.get("_values", (F.array_position("_header", F.lit(n)) - 1).cast("int")) for n in names}
    return rows.join(named, "_path").select(*[F.nullif(v, F.lit("")).alias(n) for n, v in value.items()], *LINEAGE)


def arrival_time() -> Column:
    """When a landed file was last written, as the clock of :func:`read_landing_csv`."""
    return F.col("_metadata.file_modification_time")


def _all_files(reader, feed: Feed):
    return reader.option("pathGlobFilter", feed.glob).option("recursiveFileLookup", True)


def _headers(spark: SparkSession, directory: str, feed: Feed) -> list[tuple[str, list[str]]]:
    """Path and column names of each file, from one job over all files."""
    lines = _all_files(spark.read, feed).text(directory).filter("_metadata.file_block_start = 0")
    # A task reads a file from its top, so the first line has the lowest number.
    lines = lines.select(F.col("_metadata.file_path").alias("path"), "value", F.monotonically_increasing_id().alias("line"))
    first = lines.groupBy("path").agg(F.min_by("value", "line").alias("header"))
    return [(row.path, next(csv.reader([row.header.removeprefix("\ufeff")]), [])) for row in first.collect()]


def land_csv(spark: SparkSession, directory: str, landing: str, clock: Column | None = None) -> None:
    """Add the CSV files of all feeds to the landed tables in ``landing``, which every report reads."""
    for feed in FEEDS.values():
        rows = read_landing_csv(spark, directory, feed, clock, strict_header=False)
        rows = rows.select(*feed.columns, F.col("_source_file").alias("landing_file"), F.col("_ingestion_time").alias("landed_at"))
        rows.write.mode("append").parquet(f"{landing.rstrip('/')}/{feed.table}.parquet")


def stream_landing_csv(
    spark: SparkSession, directory: str, feed: Feed, clock: Column | None = None
) -> DataFrame:
    """Streaming read of new files of ``feed`` in a landing directory, as bronze rows."""
    reader = _csv_reader(spark.readStream, feed)
    df = reader.option("pathGlobFilter", feed.glob).csv(directory)
    return _stamp(df, clock)
