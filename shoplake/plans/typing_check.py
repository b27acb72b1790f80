"""Texts that silver typing can't read.

Typing turns unreadable text into NULL and never stops a job.  These functions
list such texts, so that a strict run can refuse to publish instead.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shoplake.plans import batch_profile
from shoplake.plans import sqltext as q
from shoplake.plans.silver import (
    BRONZE_CUSTOMERS_SQL,
    BRONZE_ORDER_ITEMS_SQL,
    BRONZE_ORDER_PAYMENTS_SQL,
    BRONZE_ORDERS_SQL,
    BRONZE_PRODUCTS_SQL,
    SPECS,
)
from shoplake.plans.stream_profile import stream_bronze


class UnreadableText(ValueError):
    """A strict run found text that has no value of its column's type."""


def unreadable_in(bronze: DataFrame, typed: Callable[[DataFrame], DataFrame], dataset: str) -> DataFrame:
    """Texts of ``bronze`` that ``typed`` turns into NULL: dataset, column_name, raw_text and row_count.

    Looks at every text column that ``typed`` gives another type.
    """
    text = [f.name for f in bronze.schema if isinstance(f.dataType, StringType)]
    after = {f.name: f.dataType for f in typed(bronze).schema}
    columns = [c for c in text if c in after and not isinstance(after[c], StringType)]
    both = typed(bronze.withColumns({f"_raw_{c}": F.col(c) for c in columns}))
    lost = [F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"), F.col(f"_raw_{c}").alias("raw_text"))) for c in columns]
    texts = both.select(F.explode(F.array(*lost)).alias("found")).filter("found.raw_text IS NOT NULL")
    return texts.groupBy("found.column_name", "found.raw_text").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(dataset).alias("dataset"), "column_name", "raw_text", "row_count"
    )


def unreadable_texts(read_bronze: Callable[[str], DataFrame], names=tuple(SPECS)) -> DataFrame:
    """Unreadable texts of the stream profile's bronze tables, each given by its name."""
    return _all_of([unreadable_in(read_bronze(name), SPECS[name].clean, SPECS[name].dataset) for name in names])


def unreadable_batch_texts(read_bronze: Callable[[str], DataFrame], tables=tuple(batch_profile.SPECS)) -> DataFrame:
    """The same for the batch profile, which also types the carrier date and the description length."""
    specs = [batch_profile.SPECS[t] for t in tables]
    return _all_of([unreadable_in(read_bronze(s.bronze), lambda df, s=s: batch_profile.typed(s, df), s.table) for s in specs])


def _all_of(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def refuse_unreadable(texts: DataFrame) -> None:
    """Raise :class:`UnreadableText` with a few examples if there are any."""
    examples = texts.limit(5).collect()
    if examples:
        named = ", ".join(f"{r.dataset}.{r.column_name} {r.raw_text!r} ({r.row_count} rows)" for r in examples)
        raise UnreadableText(f"text that can't be typed, for example {named}")


def unreadable_silver_texts(spark: SparkSession, location) -> DataFrame:
    """Every unreadable text in the landed feeds of the stream profile, with the number of rows that hold it."""
    return unreadable_texts(lambda name: stream_bronze(spark, location, name))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_TYPED_COLUMNS = [
    ("orders", BRONZE_ORDERS_SQL, q.ts, ("order_purchase_timestamp", "order_approved_at", "order_delivered_customer_date", "order_estimated_delivery_date")),
    ("customers", BRONZE_CUSTOMERS_SQL, q.int_, ("customer_zip_code_prefix",)),
    ("order_items", BRONZE_ORDER_ITEMS_SQL, q.ts, ("shipping_limit_date",)),
    ("order_items", BRONZE_ORDER_ITEMS_SQL, q.dbl, ("price", "freight_value")),
    ("order_payments", BRONZE_ORDER_PAYMENTS_SQL, q.dbl, ("payment_value",)),
    ("order_payments", BRONZE_ORDER_PAYMENTS_SQL, q.int_, ("payment_installments",)),
    ("products", BRONZE_PRODUCTS_SQL, q.dbl, ("product_name_lenght", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")),
    ("products", BRONZE_PRODUCTS_SQL, q.int_, ("product_photos_qty",)),
]

UNREADABLE_SILVER_TEXTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{dataset}' AS dataset, '{c}' AS column_name, {c} AS raw_text, count(*) AS row_count "
    f"FROM ({bronze}) WHERE {c} IS NOT NULL AND {parse(c)} IS NULL GROUP BY {c}"
    for dataset, bronze, parse, columns in _TYPED_COLUMNS for c in columns
)
