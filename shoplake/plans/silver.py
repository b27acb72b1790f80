"""Silver datasets of the stream profile: clean, check, keep the current row per key.

For each dataset a :class:`SilverSpec` names the cleaning step, the rules, the
key and the ranking that decides which row is current:

* orders: keyed by ``order_id``, ranked by purchase time, then arrival
  (``_ingestion_time``), then topic offset;
* customers, payments, products: ranked by arrival;
* order items: keyed by ``(order_id, order_item_id)``, ranked by shipping
  limit, then arrival.

Rules run on the cleaned rows before a winner is chosen, so a bad early row
cannot hide a good later one.  Ties beyond the ranking fall to the remaining
columns in schema order, making the winner deterministic.  The same functions
serve one-shot batch runs and the micro-batches of the streaming job.

The ``first_seen`` variants keep the first-arrived row per key and only then
apply the rules, which is how a streaming deduplication placed before the
checks behaves: later versions of a key never appear.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.text import normalized, parse_double, parse_int, parse_utc_timestamp, trim_spaces
from shoplake.operators.keyed import first_per_key, latest_per_key
from shoplake.operators.quality import Rule, enforce
from shoplake.plans import sqltext as q

ORDER_STATUSES = ("delivered", "shipped", "canceled", "processing", "approved")
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")


def _in_list(column: str, values: tuple[str, ...]) -> str:
    return f"{column} IN ({', '.join(repr(v) for v in values)})"


@dataclass(frozen=True)
class SilverSpec:
    dataset: str
    keys: tuple[str, ...]
    ranking: tuple[str, ...]
    rules: tuple[Rule, ...]
    clean: Callable[[DataFrame], DataFrame]
    columns: tuple[str, ...]


def quality_flag() -> F.Column:
    """First match wins: no approval, then no customer delivery, else ok."""
    return (
        F.when(F.col("order_approved_at").isNull(), "missing_approval")
        .when(F.col("order_delivered_customer_date").isNull(), "not_delivered")
        .otherwise("ok")
    )


def clean_orders(bronze: DataFrame) -> DataFrame:
    return bronze.withColumns(
        {
            "order_status": normalized("order_status"),
            "order_purchase_timestamp": parse_utc_timestamp("order_purchase_timestamp"),
            "order_approved_at": parse_utc_timestamp("order_approved_at"),
            "order_delivered_customer_date": parse_utc_timestamp("order_delivered_customer_date"),
            "order_estimated_delivery_date": parse_utc_timestamp("order_estimated_delivery_date"),
        }
    ).withColumn("_quality_flag", quality_flag())


def clean_customers(bronze: DataFrame) -> DataFrame:
    return bronze.withColumns(
        {
            "customer_zip_code_prefix": parse_int("customer_zip_code_prefix"),
            "customer_state": trim_spaces("customer_state"),
        }
    )


def clean_order_items(bronze: DataFrame) -> DataFrame:
    return bronze.withColumns(
        {
            "price": parse_double("price"),
            "freight_value": parse_double("freight_value"),
            "shipping_limit_date": parse_utc_timestamp("shipping_limit_date"),
        }
    )


def clean_order_payments(bronze: DataFrame) -> DataFrame:
    return bronze.withColumns(
        {
            "payment_value": parse_double("payment_value"),
            "payment_installments": parse_int("payment_installments"),
        }
    )


def clean_products(bronze: DataFrame) -> DataFrame:
    doubles = ("product_name_lenght", "product_weight_g", "product_length_cm", "product_height_cm",
               "product_width_cm")
    return bronze.withColumns(
        {
            "product_category_name": trim_spaces("product_category_name"),
            **{c: parse_double(c) for c in doubles},
            "product_photos_qty": parse_int("product_photos_qty"),
        }
    )


ORDERS = SilverSpec(
    dataset="orders",
    keys=("order_id",),
    ranking=("order_purchase_timestamp", "_ingestion_time", "_kafka_offset"),
    rules=(
        Rule("non_null_order_id", "order_id IS NOT NULL", "drop"),
        Rule("non_null_customer_id", "customer_id IS NOT NULL", "drop"),
        Rule("valid_purchase_timestamp", "order_purchase_timestamp IS NOT NULL", "fail"),
        Rule("valid_order_status", _in_list("order_status", ORDER_STATUSES), "warn"),
    ),
    clean=clean_orders,
    columns=(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
        "order_delivered_carrier_date", "order_delivered_customer_date",
        "order_estimated_delivery_date", "_ingestion_time", "_source_file", "_kafka_timestamp",
        "_kafka_offset", "_quality_flag",
    ),
)

CUSTOMERS = SilverSpec(
    dataset="customers",
    keys=("customer_id",),
    ranking=("_ingestion_time",),
    rules=(
        Rule("non_null_customer_id", "customer_id IS NOT NULL", "drop"),
        Rule("valid_state", "customer_state IS NOT NULL", "warn"),
    ),
    clean=clean_customers,
    columns=(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
        "customer_state", "customer_email", "_ingestion_time", "_source_file",
    ),
)

ORDER_ITEMS = SilverSpec(
    dataset="order_items",
    keys=("order_id", "order_item_id"),
    ranking=("shipping_limit_date", "_ingestion_time"),
    rules=(
        Rule("non_null_order_id", "order_id IS NOT NULL", "drop"),
        Rule("positive_price", "price > 0", "drop"),
        Rule("valid_freight", "freight_value >= 0", "warn"),
    ),
    clean=clean_order_items,
    columns=(
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price",
        "freight_value", "_ingestion_time", "_source_file",
    ),
)

ORDER_PAYMENTS = SilverSpec(
    dataset="order_payments",
    keys=("order_id", "payment_sequential"),
    ranking=("_ingestion_time",),
    rules=(
        Rule("non_null_order_id", "order_id IS NOT NULL", "drop"),
        Rule("positive_payment", "payment_value > 0", "drop"),
        Rule("valid_payment_type", _in_list("payment_type", PAYMENT_TYPES), "warn"),
    ),
    clean=clean_order_payments,
    columns=(
        "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value",
        "_ingestion_time", "_source_file",
    ),
)

PRODUCTS = SilverSpec(
    dataset="products",
    keys=("product_id",),
    ranking=("_ingestion_time",),
    rules=(
        Rule("non_null_product_id", "product_id IS NOT NULL", "drop"),
        Rule("non_null_category", "product_category_name IS NOT NULL", "drop"),
    ),
    clean=clean_products,
    columns=(
        "product_id", "product_category_name", "product_name_lenght", "product_description_lenght",
        "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm",
        "product_width_cm", "_ingestion_time", "_source_file",
    ),
)

# Bronze table name -> spec, in the order the rules are reported.
SPECS: dict[str, SilverSpec] = {
    "orders": ORDERS,
    "customers": CUSTOMERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
    "products": PRODUCTS,
}


def cleaned(spec: SilverSpec, bronze: DataFrame) -> DataFrame:
    """Typed rows in the silver column order, before any rule or deduplication."""
    return spec.clean(bronze).select(*spec.columns)


def current_rows(spec: SilverSpec, bronze: DataFrame) -> DataFrame:
    """Rules first, then the highest-ranked row per key."""
    checked = enforce(cleaned(spec, bronze), spec.rules, spec.dataset)
    return latest_per_key(checked, spec.keys, spec.ranking)


def first_seen_rows(spec: SilverSpec, bronze: DataFrame) -> DataFrame:
    """The first-arrived row per key, then the rules, which may drop it."""
    arrival = tuple(c for c in ("_ingestion_time", "_kafka_offset") if c in spec.columns)
    first = first_per_key(cleaned(spec, bronze), spec.keys, arrival)
    return enforce(first, spec.rules, spec.dataset)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the stream-profile bronze and silver tables.  The
# raw tables are views under their own names.


_ORDER_TEXT = ", ".join(
    ("order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
     "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date")
)
_JSON_FIELDS = ", ".join(
    f"CASE WHEN json_valid(txt) THEN json_extract_string(txt, '$.{c}') END AS {c}"
    for c in _ORDER_TEXT.split(", ")
)

ORDER_EVENTS_DECODED_SQL = f"""
SELECT {_JSON_FIELDS}, "timestamp" AS _kafka_timestamp, "partition" AS _kafka_partition,
       "offset" AS _kafka_offset
FROM (SELECT *, decode(value) AS txt FROM order_events)
"""

BRONZE_ORDERS_SQL = f"""
SELECT {_ORDER_TEXT}, landed_at AS _ingestion_time, landing_file AS _source_file,
       CAST(NULL AS TIMESTAMPTZ) AS _kafka_timestamp, CAST(NULL AS BIGINT) AS _kafka_offset
FROM shop_orders WHERE landing_file LIKE '%orders_dataset.csv'
UNION ALL
SELECT {_ORDER_TEXT}, _kafka_timestamp, CAST(NULL AS VARCHAR), _kafka_timestamp, _kafka_offset
FROM ({ORDER_EVENTS_DECODED_SQL})
"""


def _bronze_feed_sql(table: str, suffix: str, columns: str) -> str:
    return (
        f"SELECT {columns}, landed_at AS _ingestion_time, landing_file AS _source_file "
        f"FROM {table} WHERE landing_file LIKE '%{suffix}'"
    )


BRONZE_CUSTOMERS_SQL = _bronze_feed_sql(
    "shop_customers", "customers_dataset.csv",
    "customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, customer_email",
)
BRONZE_ORDER_ITEMS_SQL = _bronze_feed_sql(
    "order_lines", "order_items_dataset.csv",
    "order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value",
)
BRONZE_ORDER_PAYMENTS_SQL = _bronze_feed_sql(
    "order_payments", "order_payments_dataset.csv",
    "order_id, payment_sequential, payment_type, payment_installments, payment_value",
)
BRONZE_PRODUCTS_SQL = _bronze_feed_sql(
    "products", "products_dataset.csv",
    "product_id, product_category_name, product_name_lenght, product_description_lenght, "
    "product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm",
)

CLEAN_ORDERS_SQL = f"""
SELECT order_id, customer_id, lower(trim(order_status, ' ')) AS order_status,
       {q.ts('order_purchase_timestamp')} AS order_purchase_timestamp,
       {q.ts('order_approved_at')} AS order_approved_at,
       order_delivered_carrier_date,
       {q.ts('order_delivered_customer_date')} AS order_delivered_customer_date,
       {q.ts('order_estimated_delivery_date')} AS order_estimated_delivery_date,
       _ingestion_time, _source_file, _kafka_timestamp, _kafka_offset,
       CASE WHEN {q.ts('order_approved_at')} IS NULL THEN 'missing_approval'
            WHEN {q.ts('order_delivered_customer_date')} IS NULL THEN 'not_delivered'
            ELSE 'ok' END AS _quality_flag
FROM ({BRONZE_ORDERS_SQL})
"""

CLEAN_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_unique_id, {q.int_('customer_zip_code_prefix')} AS customer_zip_code_prefix,
       customer_city, trim(customer_state, ' ') AS customer_state, customer_email,
       _ingestion_time, _source_file
FROM ({BRONZE_CUSTOMERS_SQL})
"""

CLEAN_ORDER_ITEMS_SQL = f"""
SELECT order_id, order_item_id, product_id, seller_id,
       {q.ts('shipping_limit_date')} AS shipping_limit_date,
       {q.dbl('price')} AS price, {q.dbl('freight_value')} AS freight_value,
       _ingestion_time, _source_file
FROM ({BRONZE_ORDER_ITEMS_SQL})
"""

CLEAN_ORDER_PAYMENTS_SQL = f"""
SELECT order_id, payment_sequential, payment_type,
       {q.int_('payment_installments')} AS payment_installments,
       {q.dbl('payment_value')} AS payment_value, _ingestion_time, _source_file
FROM ({BRONZE_ORDER_PAYMENTS_SQL})
"""

CLEAN_PRODUCTS_SQL = f"""
SELECT product_id, trim(product_category_name, ' ') AS product_category_name,
       {q.dbl('product_name_lenght')} AS product_name_lenght, product_description_lenght,
       {q.int_('product_photos_qty')} AS product_photos_qty,
       {q.dbl('product_weight_g')} AS product_weight_g, {q.dbl('product_length_cm')} AS product_length_cm,
       {q.dbl('product_height_cm')} AS product_height_cm, {q.dbl('product_width_cm')} AS product_width_cm,
       _ingestion_time, _source_file
FROM ({BRONZE_PRODUCTS_SQL})
"""

_STATUSES = ", ".join(repr(s) for s in ORDER_STATUSES)

SILVER_ORDERS_SQL = q.winner(
    f"""({CLEAN_ORDERS_SQL}) WHERE CASE WHEN order_purchase_timestamp IS NULL
          THEN error('orders: valid_purchase_timestamp violated')
          ELSE order_id IS NOT NULL AND customer_id IS NOT NULL END""",
    ORDERS.columns, ORDERS.keys, ORDERS.ranking,
)
SILVER_CUSTOMERS_SQL = q.winner(
    f"({CLEAN_CUSTOMERS_SQL}) WHERE customer_id IS NOT NULL",
    CUSTOMERS.columns, CUSTOMERS.keys, CUSTOMERS.ranking,
)
SILVER_ORDER_ITEMS_SQL = q.winner(
    f"({CLEAN_ORDER_ITEMS_SQL}) WHERE order_id IS NOT NULL AND coalesce(price > 0, false)",
    ORDER_ITEMS.columns, ORDER_ITEMS.keys, ORDER_ITEMS.ranking,
)
SILVER_ORDER_PAYMENTS_SQL = q.winner(
    f"({CLEAN_ORDER_PAYMENTS_SQL}) WHERE order_id IS NOT NULL AND coalesce(payment_value > 0, false)",
    ORDER_PAYMENTS.columns, ORDER_PAYMENTS.keys, ORDER_PAYMENTS.ranking,
)
SILVER_PRODUCTS_SQL = q.winner(
    f"({CLEAN_PRODUCTS_SQL}) WHERE product_id IS NOT NULL AND product_category_name IS NOT NULL",
    PRODUCTS.columns, PRODUCTS.keys, PRODUCTS.ranking,
)

SILVER_ORDERS_FIRST_SEEN_SQL = f"""
SELECT * FROM ({q.winner(f'({CLEAN_ORDERS_SQL})', ORDERS.columns, ORDERS.keys,
                         ('_ingestion_time', '_kafka_offset'), desc=False)})
WHERE CASE WHEN order_purchase_timestamp IS NULL
      THEN error('orders: valid_purchase_timestamp violated')
      ELSE order_id IS NOT NULL AND customer_id IS NOT NULL END
"""

SILVER_ORDER_ITEMS_FIRST_SEEN_SQL = f"""
SELECT * FROM ({q.winner(f'({CLEAN_ORDER_ITEMS_SQL})', ORDER_ITEMS.columns, ORDER_ITEMS.keys,
                         ('_ingestion_time',), desc=False)})
WHERE order_id IS NOT NULL AND coalesce(price > 0, false)
"""

# Common table expressions naming the five silver tables, for report SQL.
SILVER_CTES = f"""
WITH silver_orders AS ({SILVER_ORDERS_SQL}),
silver_customers AS ({SILVER_CUSTOMERS_SQL}),
silver_order_items AS ({SILVER_ORDER_ITEMS_SQL}),
silver_order_payments AS ({SILVER_ORDER_PAYMENTS_SQL}),
silver_products AS ({SILVER_PRODUCTS_SQL})
"""
