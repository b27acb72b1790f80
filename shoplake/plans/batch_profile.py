"""Silver and gold of the batch profile.

The batch profile rereads all of bronze on every run, deduplicates and merges
into silver, then rewrites gold.  It differs from the stream profile on
purpose, and the differences are kept:

* no data-quality rules: zero, negative and NULL amounts stay; only orders
  drop rows with a NULL order id, customer id or purchase time, and nothing
  fails;
* the order status is lower-cased but not trimmed, so ``' delivered '`` is
  not delivered; states and categories are not trimmed either;
* the current row is the latest *arrival* (``_ingestion_time``), whatever its
  purchase time or status: a stale snapshot that lands late replaces the
  newer one;
* customers are keyed by ``(customer_id, customer_unique_id)``, so one
  customer id may hold two rows and join twice in gold;
* lineage columns are removed; orders get ``_silver_time`` and reports
  ``_gold_time`` from the run clock.

Merges match keys null-safely, so a rerun over unchanged files changes
nothing, rows with NULL keys included.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.text import parse_double, parse_int, parse_utc_timestamp
from shoplake.operators.keyed import latest_per_key
from shoplake.plans import gold
from shoplake.plans import sqltext as q
from shoplake.plans.silver import quality_flag

LINEAGE = ("_ingestion_time", "_source_file")


@dataclass(frozen=True)
class BatchSpec:
    table: str
    bronze: str
    keys: tuple[str, ...]
    columns: tuple[str, ...]


ORDERS = BatchSpec(
    "orders", "orders", ("order_id",),
    ("order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
     "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"),
)
ORDER_ITEMS = BatchSpec(
    "orders_items", "order_items", ("order_id", "order_item_id"),
    ("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"),
)
ORDER_PAYMENTS = BatchSpec(
    "orders_payments", "order_payments", ("order_id", "payment_sequential"),
    ("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"),
)
CUSTOMERS = BatchSpec(
    "customers", "customers", ("customer_id", "customer_unique_id"),
    ("customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state",
     "customer_email"),
)
PRODUCTS = BatchSpec(
    "products", "products", ("product_id",),
    ("product_id", "product_category_name", "product_name_lenght", "product_description_lenght",
     "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"),
)

# Silver table name -> spec, in task order.
SPECS: dict[str, BatchSpec] = {s.table: s for s in (ORDERS, ORDER_ITEMS, ORDER_PAYMENTS, CUSTOMERS, PRODUCTS)}

_TYPES = {
    "orders": {
        "order_status": lambda: F.lower("order_status"),
        **{c: (lambda c=c: parse_utc_timestamp(c)) for c in ORDERS.columns[3:]},
    },
    "orders_items": {
        "price": lambda: parse_double("price"),
        "freight_value": lambda: parse_double("freight_value"),
        "shipping_limit_date": lambda: parse_utc_timestamp("shipping_limit_date"),
    },
    "orders_payments": {
        "payment_value": lambda: parse_double("payment_value"),
        "payment_installments": lambda: parse_int("payment_installments"),
    },
    "customers": {"customer_zip_code_prefix": lambda: parse_int("customer_zip_code_prefix")},
    "products": {
        **{c: (lambda c=c: parse_double(c)) for c in PRODUCTS.columns[2:] if c != "product_photos_qty"},
        "product_photos_qty": lambda: parse_int("product_photos_qty"),
    },
}


def typed(spec: BatchSpec, bronze: DataFrame) -> DataFrame:
    """Bronze rows with the types of silver; unreadable text becomes NULL."""
    return bronze.withColumns({c: f() for c, f in _TYPES[spec.table].items()})


def deduplicated(spec: BatchSpec, bronze: DataFrame) -> DataFrame:
    """Typed rows, one per key: latest arrival, then greatest remaining values; lineage dropped."""
    rows = typed(spec, bronze.select(*spec.columns, *LINEAGE))
    if spec.table == "orders":
        rows = rows.dropna(subset=["order_id", "customer_id", "order_purchase_timestamp"])
    return latest_per_key(rows, spec.keys, ["_ingestion_time"]).drop(*LINEAGE)


def silver_source(spec: BatchSpec, bronze: DataFrame, clock: Column | None = None) -> DataFrame:
    """The rows a batch silver run merges; orders add ``_silver_time`` and ``_quality_flag``."""
    rows = deduplicated(spec, bronze)
    if spec.table == "orders":
        rows = rows.withColumns(
            {"_silver_time": clock if clock is not None else F.current_timestamp(), "_quality_flag": quality_flag()}
        )
    return rows


def with_gold_time(report: DataFrame, clock: Column | None = None) -> DataFrame:
    return report.withColumn("_gold_time", clock if clock is not None else F.current_timestamp())


def gold_reports(silver: dict[str, DataFrame], clock: Column | None = None) -> dict[str, DataFrame]:
    """The four reports over batch silver tables, keyed by gold table name."""
    items, orders = silver["orders_items"], silver["orders"]
    return {
        "revenue_by_category": with_gold_time(gold.revenue_by_category(items, orders, silver["products"]), clock),
        "revenue_by_region": with_gold_time(gold.revenue_by_region(items, orders, silver["customers"]), clock),
        "monthly_trends": with_gold_time(gold.monthly_trends(items, orders), clock),
        "payment_breakdown": with_gold_time(gold.payment_breakdown(silver["orders_payments"], orders), clock),
    }


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for batch silver over the landed feeds.  Clock
# columns are left out: a test compares everything else.

def _bronze(table: str, columns: tuple[str, ...]) -> str:
    return f"SELECT {', '.join(columns)}, landed_at AS _ingestion_time, landing_file AS _source_file FROM {table}"


def _dedup_sql(spec: BatchSpec, typed_sql: str) -> str:
    cols = (*spec.columns, *LINEAGE)
    return f"SELECT {', '.join(spec.columns)} FROM ({q.winner(f'({typed_sql})', cols, spec.keys, ('_ingestion_time',))})"


BATCH_SILVER_ORDERS_SQL = _dedup_sql(ORDERS, f"""
SELECT order_id, customer_id, lower(order_status) AS order_status,
       {', '.join(f'{q.ts(c)} AS {c}' for c in ORDERS.columns[3:])}, _ingestion_time, _source_file
FROM ({_bronze('shop_orders', ORDERS.columns)})
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND {q.ts('order_purchase_timestamp')} IS NOT NULL
""")

BATCH_SILVER_ORDERS_FLAGGED_SQL = f"""
SELECT *, CASE WHEN order_approved_at IS NULL THEN 'missing_approval'
               WHEN order_delivered_customer_date IS NULL THEN 'not_delivered' ELSE 'ok' END AS _quality_flag
FROM ({BATCH_SILVER_ORDERS_SQL})
"""

BATCH_SILVER_ORDER_ITEMS_SQL = _dedup_sql(ORDER_ITEMS, f"""
SELECT order_id, order_item_id, product_id, seller_id, {q.ts('shipping_limit_date')} AS shipping_limit_date,
       {q.dbl('price')} AS price, {q.dbl('freight_value')} AS freight_value, _ingestion_time, _source_file
FROM ({_bronze('order_lines', ORDER_ITEMS.columns)})
""")

BATCH_SILVER_ORDER_PAYMENTS_SQL = _dedup_sql(ORDER_PAYMENTS, f"""
SELECT order_id, payment_sequential, payment_type, {q.int_('payment_installments')} AS payment_installments,
       {q.dbl('payment_value')} AS payment_value, _ingestion_time, _source_file
FROM ({_bronze('order_payments', ORDER_PAYMENTS.columns)})
""")

BATCH_SILVER_CUSTOMERS_SQL = _dedup_sql(CUSTOMERS, f"""
SELECT customer_id, customer_unique_id, {q.int_('customer_zip_code_prefix')} AS customer_zip_code_prefix,
       customer_city, customer_state, customer_email, _ingestion_time, _source_file
FROM ({_bronze('shop_customers', CUSTOMERS.columns)})
""")

BATCH_SILVER_PRODUCTS_SQL = _dedup_sql(PRODUCTS, f"""
SELECT product_id, product_category_name,
       {', '.join(f'{q.dbl(c)} AS {c}' for c in PRODUCTS.columns[2:6] if c != 'product_photos_qty')},
       {q.int_('product_photos_qty')} AS product_photos_qty,
       {', '.join(f'{q.dbl(c)} AS {c}' for c in PRODUCTS.columns[6:])}, _ingestion_time, _source_file
FROM ({_bronze('products', PRODUCTS.columns)})
""")

BATCH_SILVER_CTES = f"""
WITH silver_orders AS ({BATCH_SILVER_ORDERS_SQL}),
silver_order_items AS ({BATCH_SILVER_ORDER_ITEMS_SQL}),
silver_order_payments AS ({BATCH_SILVER_ORDER_PAYMENTS_SQL}),
silver_customers AS ({BATCH_SILVER_CUSTOMERS_SQL}),
silver_products AS ({BATCH_SILVER_PRODUCTS_SQL})
"""

BATCH_GOLD_REVENUE_BY_CATEGORY_SQL = BATCH_SILVER_CTES + gold.GOLD_REVENUE_BY_CATEGORY_SQL[len(gold.SILVER_CTES):]
BATCH_GOLD_REVENUE_BY_REGION_SQL = BATCH_SILVER_CTES + gold.GOLD_REVENUE_BY_REGION_SQL[len(gold.SILVER_CTES):]
BATCH_GOLD_MONTHLY_TRENDS_SQL = BATCH_SILVER_CTES + gold.GOLD_MONTHLY_TRENDS_SQL[len(gold.SILVER_CTES):]
BATCH_GOLD_PAYMENT_BREAKDOWN_SQL = BATCH_SILVER_CTES + gold.GOLD_PAYMENT_BREAKDOWN_SQL[len(gold.SILVER_CTES):]
