"""Stream-profile datasets as one-shot jobs over a folder of landed tables.

Each function takes a SparkSession and a *location* and returns a lazy
DataFrame.  The location is either the folder holding the landed feed tables,
in which case silver is computed from the raw feeds, or a
:class:`~shoplake.streaming.pipeline.StreamPipeline`, in which case its stored
silver tables are read and raw feeds come from its landing folder, so
reports on a large lake do not recompute silver.  Both give the same rows:
the incremental job applies the same cleaning, rules and ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.email import email_is_valid
from shoplake.functions.text import normalized
from shoplake.operators.quality import rejected_rows, violation_counts
from shoplake.plans import gold, silver
from shoplake.plans.bronze import bronze_feed, bronze_orders, order_events
from shoplake.sources.feeds import landing_folder
from shoplake.sources.tables import TableStore, new_run_root
from shoplake.plans.silver import (
    ORDER_STATUSES,
    SPECS,
    cleaned,
    current_rows,
    first_seen_rows,
)


def stream_bronze(spark: SparkSession, location, name: str) -> DataFrame:
    """Bronze rows of one stream-profile table (``orders`` includes topic events)."""
    location = landing_folder(location)
    if name == "orders":
        return bronze_orders(spark, location)
    return bronze_feed(spark, location, name, match_file_names=True)


def stream_silver(spark: SparkSession, location, name: str) -> DataFrame:
    """Current silver rows: stored by a pipeline, or computed from the landed feeds."""
    if hasattr(location, "silver"):
        return location.silver(name)
    return current_rows(SPECS[name], stream_bronze(spark, location, name))


def silver_orders(spark: SparkSession, location: str) -> DataFrame:
    """Current row per order from order files and topic events, sequenced by purchase time."""
    return stream_silver(spark, location, "orders")


def silver_customers(spark: SparkSession, location: str) -> DataFrame:
    """Latest-arrived row per customer id."""
    return stream_silver(spark, location, "customers")


def silver_order_items(spark: SparkSession, location: str) -> DataFrame:
    """Current row per order line, sequenced by shipping limit."""
    return stream_silver(spark, location, "order_items")


def silver_order_payments(spark: SparkSession, location: str) -> DataFrame:
    """Latest-arrived row per order payment."""
    return stream_silver(spark, location, "order_payments")


def silver_products(spark: SparkSession, location: str) -> DataFrame:
    """Latest-arrived row per product."""
    return stream_silver(spark, location, "products")


def silver_orders_first_seen(spark: SparkSession, location: str) -> DataFrame:
    """First-arrived row per order, then the rules (later versions never appear)."""
    return first_seen_rows(SPECS["orders"], stream_bronze(spark, location, "orders"))


def silver_order_items_first_seen(spark: SparkSession, location: str) -> DataFrame:
    """First-arrived row per order line, then the rules (a bad first row hides the line)."""
    return first_seen_rows(SPECS["order_items"], stream_bronze(spark, location, "order_items"))


# -- gold -------------------------------------------------------------------

def gold_revenue_by_category(spark: SparkSession, location: str) -> DataFrame:
    return gold.revenue_by_category(
        silver_order_items(spark, location), silver_orders(spark, location), silver_products(spark, location)
    )


def gold_revenue_by_region(spark: SparkSession, location: str) -> DataFrame:
    return gold.revenue_by_region(
        silver_order_items(spark, location), silver_orders(spark, location), silver_customers(spark, location)
    )


def gold_monthly_trends(spark: SparkSession, location: str) -> DataFrame:
    return gold.monthly_trends(silver_order_items(spark, location), silver_orders(spark, location))


def gold_payment_breakdown(spark: SparkSession, location: str) -> DataFrame:
    return gold.payment_breakdown(silver_order_payments(spark, location), silver_orders(spark, location))


# -- topic and quality reports ----------------------------------------------

def order_events_decoded(spark: SparkSession, location: str) -> DataFrame:
    """Every topic record: the eight order fields as text plus broker time, partition and offset."""
    return order_events(spark, location)


def quality_rule_counts(spark: SparkSession, location: str) -> DataFrame:
    """Violations of every rule over all cleaned bronze rows, one aggregation pass per dataset."""
    parts = [
        violation_counts(cleaned(spec, stream_bronze(spark, location, name)), spec.rules, spec.dataset)
        for name, spec in SPECS.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rejected_bronze_rows(spark: SparkSession, location: str) -> DataFrame:
    """Every bronze row a drop rule removes, with the broken rules and its key."""
    parts = []
    for name, spec in SPECS.items():
        rows = rejected_rows(cleaned(spec, stream_bronze(spark, location, name)), spec.rules, spec.dataset)
        offset = F.col("_kafka_offset") if "_kafka_offset" in spec.columns else F.lit(None).cast("long")
        parts.append(
            rows.select(
                "dataset",
                "failed_rules",
                F.array(*[F.col(k).cast("string") for k in spec.keys]).alias("record_key"),
                "_ingestion_time",
                "_source_file",
                offset.alias("_kafka_offset"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_rejected_rows(spark: SparkSession, location: str) -> DataFrame:
    """Quarantine: the rejected bronze rows written to a quarantine table, as stored."""
    store = TableStore(spark, new_run_root(spark, "quarantine"))
    store.append("quality", "rejected_rows", rejected_bronze_rows(spark, location))
    return store.read_appended("quality", "rejected_rows")


def order_quality_flag_counts(spark: SparkSession, location: str) -> DataFrame:
    """Current orders per quality flag, and how many of them are delivered."""
    return silver_orders(spark, location).groupBy("_quality_flag").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("order_status") == "delivered").cast("long").alias("delivered_orders"),
    )


def order_status_profile(spark: SparkSession, location: str) -> DataFrame:
    """Raw status spellings from files and events with normalised value, count and validity."""
    return (
        bronze_orders(spark, location)
        .groupBy(F.col("order_status").alias("raw_status"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("normalized_status", normalized("raw_status"))
        .withColumn("valid", F.coalesce(F.col("normalized_status").isin(*ORDER_STATUSES), F.lit(False)))
        .select("raw_status", "normalized_status", "rows", "valid")
    )


def silver_orders_preview(spark: SparkSession, location: str) -> DataFrame:
    """The ten current orders with the smallest order id, as stored."""
    return silver_orders(spark, location).orderBy("order_id").limit(10)


def customer_email_check(spark: SparkSession, location: str) -> DataFrame:
    """Each current customer's e-mail address with a validity flag."""
    return silver_customers(spark, location).select(
        "customer_id", "customer_email", email_is_valid("customer_email").alias("email_valid")
    )


def invalid_email_by_state(spark: SparkSession, location: str) -> DataFrame:
    """Current customers and invalid addresses per state (one pass over silver customers)."""
    return (
        silver_customers(spark, location)
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(~email_is_valid("customer_email")).cast("long").alias("invalid_emails"),
        )
        .withColumn("invalid_share", F.col("invalid_emails") / F.col("customers"))
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the reports above.

_CLEAN_SQL = {
    "orders": silver.CLEAN_ORDERS_SQL,
    "customers": silver.CLEAN_CUSTOMERS_SQL,
    "order_items": silver.CLEAN_ORDER_ITEMS_SQL,
    "order_payments": silver.CLEAN_ORDER_PAYMENTS_SQL,
    "products": silver.CLEAN_PRODUCTS_SQL,
}


def _violated(predicate: str) -> str:
    return f"NOT coalesce(({predicate}), false)"


QUALITY_RULE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{spec.dataset}' AS dataset, '{r.name}' AS rule, '{r.action}' AS action, "
    f"CAST(count_if({_violated(r.predicate)}) AS BIGINT) AS violations FROM ({_CLEAN_SQL[name]})"
    for name, spec in SPECS.items()
    for r in spec.rules
)


def _rejected_sql(name: str) -> str:
    spec = SPECS[name]
    drop = [r for r in spec.rules if r.action == "drop"]
    names = ", ".join(f"CASE WHEN {_violated(r.predicate)} THEN '{r.name}' END" for r in drop)
    keys = ", ".join(f"CAST({k} AS VARCHAR)" for k in spec.keys)
    offset = "_kafka_offset" if "_kafka_offset" in spec.columns else "CAST(NULL AS BIGINT)"
    return (
        f"SELECT '{spec.dataset}' AS dataset, list_filter([{names}], lambda x: x IS NOT NULL) AS failed_rules, "
        f"[{keys}] AS record_key, _ingestion_time, _source_file, {offset} AS _kafka_offset "
        f"FROM ({_CLEAN_SQL[name]}) WHERE {' OR '.join(_violated(r.predicate) for r in drop)}"
    )


QUALITY_REJECTED_ROWS_SQL = "\nUNION ALL\n".join(_rejected_sql(name) for name in SPECS)

ORDER_QUALITY_FLAG_COUNTS_SQL = silver.SILVER_CTES + """
SELECT _quality_flag, count(*) AS orders, CAST(count_if(order_status = 'delivered') AS BIGINT) AS delivered_orders
FROM silver_orders GROUP BY _quality_flag
"""

ORDER_STATUS_PROFILE_SQL = f"""
SELECT order_status AS raw_status, lower(trim(order_status, ' ')) AS normalized_status, count(*) AS rows,
       coalesce(lower(trim(order_status, ' ')) IN ({', '.join(repr(s) for s in ORDER_STATUSES)}), false) AS valid
FROM ({silver.BRONZE_ORDERS_SQL}) GROUP BY order_status
"""

SILVER_ORDERS_PREVIEW_SQL = silver.SILVER_CTES + """
SELECT * FROM silver_orders ORDER BY order_id LIMIT 10
"""

_EMAIL_VALID_SQL = (
    "coalesce(regexp_full_match(customer_email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\\.[a-zA-Z]{2,}\\n?'), false)"
)

CUSTOMER_EMAIL_CHECK_SQL = silver.SILVER_CTES + f"""
SELECT customer_id, customer_email, {_EMAIL_VALID_SQL} AS email_valid FROM silver_customers
"""

INVALID_EMAIL_BY_STATE_SQL = silver.SILVER_CTES + f"""
SELECT customer_state, count(*) AS customers, CAST(count_if(NOT {_EMAIL_VALID_SQL}) AS BIGINT) AS invalid_emails,
       count_if(NOT {_EMAIL_VALID_SQL}) / count(*) AS invalid_share
FROM silver_customers GROUP BY customer_state
"""

ORDER_EVENTS_DECODE_SQL = silver.ORDER_EVENTS_DECODED_SQL
