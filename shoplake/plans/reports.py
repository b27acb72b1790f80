"""Business reports over the stream-profile silver tables and the raw feeds.

They extend the four gold reports with distinct and approximate counts,
quantiles, delivery performance, seller and review views, reconciliation,
and profiles of the raw feeds.  Each function takes a SparkSession and the
folder of landed tables and returns a lazy DataFrame.

Scale notes: every aggregation is a hash or sort aggregate with a partial
(map-side) step, so a hot group (one product, one zip prefix) is reduced
before the shuffle.  Approximate counts use HyperLogLog sketches and
quantiles use Greenwald-Khanna summaries, both merged across partitions, so
no group is ever collected into one task.  Only top-k reports use a limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.text import (
    normalized,
    parse_double,
    parse_int,
    parse_utc_timestamp,
    utc_date,
    utc_month,
    utc_year,
)
from shoplake.operators.keyed import latest_per_key, left_lookup
from shoplake.plans import gold
from shoplake.plans import sqltext as q
from shoplake.plans.bronze import order_events
from shoplake.plans.gold import CATEGORIZED_ITEMS_CTE, cents, money
from shoplake.plans.silver import ORDER_EVENTS_DECODED_SQL, SILVER_CTES
from shoplake.plans.stream_profile import (
    silver_customers,
    silver_order_items,
    silver_order_payments,
    silver_orders,
    silver_products,
)
from shoplake.sources.events import ORDER_FIELDS
from shoplake.sources.feeds import landed_table

SECONDS_PER_DAY = 86400.0


def _seconds_between(later: str, earlier: str) -> Column:
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / 1e6


def categorized_items(spark: SparkSession, location: str, *order_columns: str) -> DataFrame:
    """Item rows of delivered orders with their category, as counted by the category report."""
    return gold.categorized_delivered_items(
        silver_order_items(spark, location), silver_orders(spark, location), silver_products(spark, location),
        *order_columns,
    )


def distinct_orders_by_category(spark: SparkSession, location: str) -> DataFrame:
    """Item rows, distinct orders and revenue per category."""
    return categorized_items(spark, location).groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.count_distinct("order_id").alias("distinct_orders"),
        money("price").alias("revenue"),
    )


def approx_distinct(c: str, lg_k: int = 14) -> Column:
    """Distinct-count estimate from a mergeable HyperLogLog sketch.

    The sketch keeps exact hash coupons while a group is small and switches
    to 2^lg_k registers (about 0.8% relative error at 14) when it grows, so
    tiny groups are counted exactly and the buffer stays bounded.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


def approx_distinct_orders_by_category(spark: SparkSession, location: str) -> DataFrame:
    """Item rows and a sketch estimate of distinct orders per category."""
    return categorized_items(spark, location).groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("item_rows"),
        approx_distinct("order_id").alias("approx_distinct_orders"),
    )


def _delivered_orders_with_customers(spark: SparkSession, location: str, *columns: str) -> DataFrame:
    orders = gold.delivered_orders(silver_orders(spark, location), "customer_id", *columns)
    customers = silver_customers(spark, location).select("customer_id", "customer_unique_id", "customer_state")
    return orders.join(customers, "customer_id", "inner")


def approx_distinct_customers_by_state(spark: SparkSession, location: str) -> DataFrame:
    """Delivered orders and an estimate of distinct buying persons per customer state."""
    return _delivered_orders_with_customers(spark, location).groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        approx_distinct("customer_unique_id").alias("approx_persons"),
    )


def price_quantiles_by_category(spark: SparkSession, location: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile price per category (actual prices)."""
    q3 = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return (
        categorized_items(spark, location)
        .filter(F.col("price").isNotNull())
        .groupBy("product_category_name")
        .agg(F.count(F.lit(1)).alias("item_rows"), q3.alias("_q"))
        .select(
            "product_category_name", "item_rows",
            F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
        )
    )


def _delivered_with_time(orders: DataFrame) -> DataFrame:
    return orders.filter(
        (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
    )


def delivery_delay_by_state(spark: SparkSession, location: str) -> DataFrame:
    """Mean delivery days and share of late deliveries per customer state."""
    orders = _delivered_with_time(silver_orders(spark, location))
    customers = silver_customers(spark, location).select("customer_id", "customer_state")
    late = F.coalesce(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"), F.lit(False))
    return (
        orders.join(customers, "customer_id", "inner")
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            F.avg(_seconds_between("order_delivered_customer_date", "order_purchase_timestamp") / SECONDS_PER_DAY)
            .alias("avg_delivery_days"),
            F.count_if(late).cast("long").alias("late_orders"),
        )
        .withColumn("late_share", F.col("late_orders") / F.col("delivered_orders"))
    )


def late_delivery_rate_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Late-delivery rate and mean lateness against the estimate per purchase month."""
    orders = _delivered_with_time(silver_orders(spark, location))
    late = F.coalesce(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"), F.lit(False))
    return (
        orders.groupBy(
            utc_year("order_purchase_timestamp").alias("order_year"),
            utc_month("order_purchase_timestamp").alias("order_month"),
        )
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            F.count_if(late).cast("long").alias("late_orders"),
            F.avg(_seconds_between("order_delivered_customer_date", "order_estimated_delivery_date") / SECONDS_PER_DAY)
            .alias("avg_days_vs_estimate"),
        )
        .select(
            "order_year", "order_month", "delivered_orders", "late_orders",
            (F.col("late_orders") / F.col("delivered_orders")).alias("late_share"), "avg_days_vs_estimate",
        )
    )


def seller_states(spark: SparkSession, location: str) -> DataFrame:
    """Latest landed row per seller (by arrival, then remaining values): seller_id, seller_state."""
    sellers = landed_table(spark, location, "sellers")
    return latest_per_key(sellers, ["seller_id"], ["landed_at"]).select("seller_id", "seller_state")


def revenue_by_seller(spark: SparkSession, location: str) -> DataFrame:
    """Delivered item rows, orders, revenue and freight per seller with the seller's state."""
    items = gold.delivered_items(silver_order_items(spark, location), silver_orders(spark, location))
    per_seller = (
        items.groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("item_rows"),
            F.count_distinct("order_id").alias("distinct_orders"),
            money("price").alias("revenue"),
            money("freight_value").alias("freight"),
        )
    )
    return left_lookup(per_seller, seller_states(spark, location), "seller_id").select(
        "seller_id", "seller_state", "item_rows", "distinct_orders", "revenue", "freight"
    )


def seller_to_customer_state_flows(spark: SparkSession, location: str) -> DataFrame:
    """Delivered item rows and revenue per (seller state, customer state)."""
    items = gold.delivered_items(silver_order_items(spark, location), silver_orders(spark, location), "customer_id")
    customers = silver_customers(spark, location).select("customer_id", "customer_state")
    return (
        left_lookup(items.join(customers, "customer_id", "inner"), seller_states(spark, location), "seller_id")
        .groupBy("seller_state", "customer_state")
        .agg(F.count(F.lit(1)).alias("item_rows"), money("price").alias("revenue"))
    )


def review_score_by_category(spark: SparkSession, location: str) -> DataFrame:
    """Linked reviews and mean score per category of the reviewed delivered orders."""
    reviews = (
        landed_table(spark, location, "order_reviews")
        .select("review_id", "order_id", parse_int("review_score").alias("score"))
        .filter(F.col("score").between(1, 5))
        .distinct()
    )
    order_categories = categorized_items(spark, location).select("order_id", "product_category_name").distinct()
    return (
        reviews.join(order_categories, "order_id", "inner")
        .groupBy("product_category_name")
        .agg(F.count(F.lit(1)).alias("reviews"), F.avg("score").alias("avg_score"))
    )


def repeat_customers(spark: SparkSession, location: str) -> DataFrame:
    """How many persons placed exactly n delivered orders, for each n."""
    per_person = (
        _delivered_orders_with_customers(spark, location)
        .filter(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(F.count_distinct("order_id").alias("n"))
    )
    return (
        per_person.groupBy(F.col("n").alias("orders_per_person"))
        .agg(F.count(F.lit(1)).alias("persons"))
        .withColumn("orders", F.col("persons") * F.col("orders_per_person"))
    )


def _product_revenue(spark: SparkSession, location: str, *order_columns: str) -> DataFrame:
    return categorized_items(spark, location, *order_columns).filter(F.col("product_id").isNotNull())


def top_products_by_revenue(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    """The k products with the largest delivered revenue (ties by product id)."""
    per_product = _product_revenue(spark, location).groupBy("product_id", "product_category_name").agg(
        F.count(F.lit(1)).alias("item_rows"), F.sum("price").alias("revenue")
    )
    order = [F.desc_nulls_last("revenue"), F.asc("product_id")]
    top = per_product.orderBy(*order).limit(k)
    # The window sees at most k rows.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product_id", "product_category_name", "item_rows", cents("revenue").alias("revenue"),
    )


def hot_product_daily_sales(spark: SparkSession, location: str) -> DataFrame:
    """Daily item rows and revenue of the product with the most delivered item rows."""
    items = _product_revenue(spark, location, "order_purchase_timestamp")
    top = (
        items.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("product_id"))
        .limit(1)
        .select("product_id")
    )
    # One row: a broadcast of bounded size.
    return (
        items.join(F.broadcast(top), "product_id", "inner")
        .groupBy("product_id", utc_date("order_purchase_timestamp").alias("purchase_date"))
        .agg(F.count(F.lit(1)).alias("item_rows"), money("price").alias("revenue"))
    )


def category_english_names(spark: SparkSession, location: str) -> DataFrame:
    """Category -> smallest English name in the translation feed."""
    return (
        landed_table(spark, location, "category_translation")
        .groupBy("product_category_name")
        .agg(F.min("product_category_name_english").alias("category_english"))
    )


def revenue_by_category_english(spark: SparkSession, location: str) -> DataFrame:
    """Delivered revenue per English category name; untranslated categories keep their name."""
    names = category_english_names(spark, location)
    return (
        categorized_items(spark, location)
        .join(names, "product_category_name", "left")
        .groupBy(F.coalesce("category_english", "product_category_name").alias("category_english"))
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            money("price").alias("total_revenue"),
            money("freight_value").alias("total_freight"),
        )
    )


def monthly_revenue_by_category(spark: SparkSession, location: str) -> DataFrame:
    """Delivered item rows and revenue per purchase month and category."""
    return (
        categorized_items(spark, location, "order_purchase_timestamp")
        .groupBy(
            utc_year("order_purchase_timestamp").alias("order_year"),
            utc_month("order_purchase_timestamp").alias("order_month"),
            "product_category_name",
        )
        .agg(F.count(F.lit(1)).alias("item_rows"), money("price").alias("revenue"))
    )


def payment_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Per delivered order with items and payments: item total, paid total, difference, match."""
    orders = gold.delivered_orders(silver_orders(spark, location))
    items = silver_order_items(spark, location).groupBy("order_id").agg(
        F.sum(F.coalesce("price", F.lit(0.0)) + F.coalesce("freight_value", F.lit(0.0))).alias("_items")
    )
    paid = silver_order_payments(spark, location).groupBy("order_id").agg(F.sum("payment_value").alias("_paid"))
    joined = orders.join(items, "order_id", "inner").join(paid, "order_id", "inner")
    return joined.select(
        "order_id",
        cents("_items").alias("items_total"),
        cents("_paid").alias("paid_total"),
        cents(F.col("_paid") - F.col("_items")).alias("difference"),
        (F.abs(F.col("_paid") - F.col("_items")) < 0.005).alias("matched"),
    )


def order_lifecycle_durations(spark: SparkSession, location: str) -> DataFrame:
    """Per current order: hours to approval, days to carrier, to delivery and against the estimate."""
    orders = silver_orders(spark, location).withColumn(
        "_carrier", parse_utc_timestamp("order_delivered_carrier_date")
    )
    return orders.select(
        "order_id",
        "order_status",
        (_seconds_between("order_approved_at", "order_purchase_timestamp") / 3600.0).alias("hours_to_approval"),
        (_seconds_between("_carrier", "order_purchase_timestamp") / SECONDS_PER_DAY).alias("days_to_carrier"),
        (_seconds_between("order_delivered_customer_date", "order_purchase_timestamp") / SECONDS_PER_DAY)
        .alias("days_to_delivery"),
        (_seconds_between("order_delivered_customer_date", "order_estimated_delivery_date") / SECONDS_PER_DAY)
        .alias("days_vs_estimate"),
    )


def geolocation_zip_centroids(spark: SparkSession, location: str) -> DataFrame:
    """Mean of the distinct points per zip prefix of the geolocation feed."""
    points = (
        landed_table(spark, location, "geolocation")
        .select(
            "geolocation_zip_code_prefix",
            parse_double("geolocation_lat").alias("lat"),
            parse_double("geolocation_lng").alias("lng"),
        )
        .filter(F.col("geolocation_zip_code_prefix").isNotNull() & F.col("lat").isNotNull() & F.col("lng").isNotNull())
        .distinct()
    )
    return points.groupBy("geolocation_zip_code_prefix").agg(
        F.count(F.lit(1)).alias("points"), F.avg("lat").alias("lat"), F.avg("lng").alias("lng")
    )


def payment_installment_profile(spark: SparkSession, location: str) -> DataFrame:
    """Delivered credit-card payments per number of instalments."""
    payments = silver_order_payments(spark, location).filter(F.col("payment_type") == "credit_card")
    return (
        gold.delivered_items(payments, silver_orders(spark, location))
        .groupBy("payment_installments")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("payment_value").alias("_sum"))
        .select(
            "payment_installments", "payments", cents("_sum").alias("total_value"),
            cents(F.col("_sum") / F.col("payments")).alias("avg_value"),
        )
    )


def order_status_transitions(spark: SparkSession, location: str) -> DataFrame:
    """Counts of status changes between consecutive topic events of one order.

    Events are ordered by broker time, partition and offset.  To keep an
    order with a huge number of events from landing in one task, the order's
    events are cut into hourly chunks: transitions inside a chunk come from a
    window over (order, hour), and the transition across two consecutive
    chunks pairs the last status of one with the first of the next, from a
    per-chunk summary that has at most one row per order and hour.
    """
    events = order_events(spark, location).filter(F.col("order_id").isNotNull()).select(
        "order_id",
        normalized("order_status").alias("status"),
        F.date_trunc("hour", "_kafka_timestamp").alias("chunk"),
        F.struct("_kafka_timestamp", "_kafka_partition", "_kafka_offset").alias("position"),
    )
    inside = Window.partitionBy("order_id", "chunk").orderBy("position")
    within = events.select(
        F.lag("status").over(inside).alias("from_status"),
        F.col("status").alias("to_status"),
        F.row_number().over(inside).alias("_n"),
    ).filter(F.col("_n") > 1)
    chunks = events.groupBy("order_id", "chunk").agg(
        F.min_by("status", "position").alias("_first"), F.max_by("status", "position").alias("_last")
    )
    across = Window.partitionBy("order_id").orderBy(F.asc_nulls_first("chunk"))
    boundaries = chunks.select(
        F.lag("_last").over(across).alias("from_status"),
        F.col("_first").alias("to_status"),
        F.row_number().over(across).alias("_n"),
    ).filter(F.col("_n") > 1)
    pairs = within.select("from_status", "to_status").unionByName(boundaries.select("from_status", "to_status"))
    return pairs.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_WITH_ITEMS = SILVER_CTES + CATEGORIZED_ITEMS_CTE

DISTINCT_ORDERS_BY_CATEGORY_SQL = _WITH_ITEMS + f"""
SELECT category AS product_category_name, count(*) AS item_rows, count(DISTINCT order_id) AS distinct_orders,
       {q.money('sum(price)')} AS revenue
FROM categorized_items GROUP BY category
"""

_DAYS = "(epoch_us({a}) - epoch_us({b})) / 1e6 / 86400.0"

DELIVERY_DELAY_BY_STATE_SQL = SILVER_CTES + f"""
SELECT c.customer_state, count(*) AS delivered_orders,
       avg({_DAYS.format(a='o.order_delivered_customer_date', b='o.order_purchase_timestamp')}) AS avg_delivery_days,
       CAST(count_if(coalesce(o.order_delivered_customer_date > o.order_estimated_delivery_date, false)) AS BIGINT)
           AS late_orders,
       count_if(coalesce(o.order_delivered_customer_date > o.order_estimated_delivery_date, false)) / count(*)
           AS late_share
FROM silver_orders o JOIN silver_customers c USING (customer_id)
WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
GROUP BY c.customer_state
"""

LATE_DELIVERY_RATE_BY_MONTH_SQL = SILVER_CTES + f"""
SELECT {q.utc_year('order_purchase_timestamp')} AS order_year, {q.utc_month('order_purchase_timestamp')} AS order_month,
       count(*) AS delivered_orders,
       CAST(count_if(coalesce(order_delivered_customer_date > order_estimated_delivery_date, false)) AS BIGINT)
           AS late_orders,
       count_if(coalesce(order_delivered_customer_date > order_estimated_delivery_date, false)) / count(*)
           AS late_share,
       avg({_DAYS.format(a='order_delivered_customer_date', b='order_estimated_delivery_date')}) AS avg_days_vs_estimate
FROM silver_orders
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
GROUP BY 1, 2
"""

SELLER_STATES_CTE = f""",
seller_states AS (
  {q.winner('sellers', ('seller_id', 'seller_zip_code_prefix', 'seller_city', 'seller_state', 'landing_file',
                        'landed_at'), ('seller_id',), ('landed_at',))}
)
"""

REVENUE_BY_SELLER_SQL = SILVER_CTES + CATEGORIZED_ITEMS_CTE + SELLER_STATES_CTE + f"""
SELECT d.seller_id, s.seller_state, count(*) AS item_rows, count(DISTINCT d.order_id) AS distinct_orders,
       {q.money('sum(d.price)')} AS revenue, {q.money('sum(d.freight_value)')} AS freight
FROM delivered_items d LEFT JOIN seller_states s ON d.seller_id = s.seller_id
GROUP BY d.seller_id, s.seller_state
"""

SELLER_TO_CUSTOMER_STATE_FLOWS_SQL = SILVER_CTES + CATEGORIZED_ITEMS_CTE + SELLER_STATES_CTE + f"""
SELECT s.seller_state, c.customer_state, count(*) AS item_rows, {q.money('sum(d.price)')} AS revenue
FROM delivered_items d JOIN silver_customers c USING (customer_id)
LEFT JOIN seller_states s ON d.seller_id = s.seller_id
GROUP BY s.seller_state, c.customer_state
"""

REVIEW_SCORE_BY_CATEGORY_SQL = _WITH_ITEMS + f""",
reviews AS (
  SELECT DISTINCT review_id, order_id, {q.int_('review_score')} AS score FROM order_reviews
  WHERE {q.int_('review_score')} BETWEEN 1 AND 5
),
order_categories AS (SELECT DISTINCT order_id, category FROM categorized_items)
SELECT oc.category AS product_category_name, count(*) AS reviews, avg(r.score) AS avg_score
FROM reviews r JOIN order_categories oc USING (order_id)
GROUP BY oc.category
"""

REPEAT_CUSTOMERS_SQL = SILVER_CTES + """,
per_person AS (
  SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS n
  FROM silver_orders o JOIN silver_customers c USING (customer_id)
  WHERE o.order_status = 'delivered' AND c.customer_unique_id IS NOT NULL
  GROUP BY c.customer_unique_id
)
SELECT n AS orders_per_person, count(*) AS persons, count(*) * n AS orders FROM per_person GROUP BY n
"""

TOP_PRODUCTS_BY_REVENUE_SQL = _WITH_ITEMS + f""",
per_product AS (
  SELECT product_id, category, count(*) AS item_rows, sum(price) AS revenue
  FROM categorized_items WHERE product_id IS NOT NULL GROUP BY product_id, category
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id) AS INTEGER) AS rank,
       product_id, category AS product_category_name, item_rows, {q.money('revenue')} AS revenue
FROM per_product ORDER BY revenue DESC NULLS LAST, product_id LIMIT 10
"""

HOT_PRODUCT_DAILY_SALES_SQL = _WITH_ITEMS + f""",
top AS (
  SELECT product_id FROM categorized_items WHERE product_id IS NOT NULL
  GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 1
)
SELECT product_id, CAST(timezone('UTC', order_purchase_timestamp) AS DATE) AS purchase_date,
       count(*) AS item_rows, {q.money('sum(price)')} AS revenue
FROM categorized_items JOIN top USING (product_id)
GROUP BY product_id, purchase_date
"""

REVENUE_BY_CATEGORY_ENGLISH_SQL = _WITH_ITEMS + f""",
names AS (
  SELECT product_category_name, min(product_category_name_english) AS english
  FROM category_translation GROUP BY product_category_name
)
SELECT coalesce(n.english, i.category) AS category_english, count(*) AS total_orders,
       {q.money('sum(i.price)')} AS total_revenue, {q.money('sum(i.freight_value)')} AS total_freight
FROM categorized_items i LEFT JOIN names n ON i.category = n.product_category_name
GROUP BY 1
"""

MONTHLY_REVENUE_BY_CATEGORY_SQL = _WITH_ITEMS + f"""
SELECT {q.utc_year('order_purchase_timestamp')} AS order_year, {q.utc_month('order_purchase_timestamp')} AS order_month,
       category AS product_category_name, count(*) AS item_rows, {q.money('sum(price)')} AS revenue
FROM categorized_items GROUP BY 1, 2, 3
"""

PAYMENT_RECONCILIATION_SQL = SILVER_CTES + f""",
items AS (SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS t FROM silver_order_items GROUP BY order_id),
paid AS (SELECT order_id, sum(payment_value) AS t FROM silver_order_payments GROUP BY order_id)
SELECT o.order_id, {q.money('i.t')} AS items_total, {q.money('p.t')} AS paid_total,
       {q.money('p.t - i.t')} AS difference, abs(p.t - i.t) < 0.005 AS matched
FROM silver_orders o JOIN items i USING (order_id) JOIN paid p USING (order_id)
WHERE o.order_status = 'delivered'
"""

ORDER_LIFECYCLE_DURATIONS_SQL = SILVER_CTES + f"""
SELECT order_id, order_status,
       (epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp)) / 1e6 / 3600.0 AS hours_to_approval,
       {_DAYS.format(a=q.ts('order_delivered_carrier_date'), b='order_purchase_timestamp')} AS days_to_carrier,
       {_DAYS.format(a='order_delivered_customer_date', b='order_purchase_timestamp')} AS days_to_delivery,
       {_DAYS.format(a='order_delivered_customer_date', b='order_estimated_delivery_date')} AS days_vs_estimate
FROM silver_orders
"""

GEOLOCATION_ZIP_CENTROIDS_SQL = f"""
WITH points AS (
  SELECT DISTINCT geolocation_zip_code_prefix, {q.dbl('geolocation_lat')} AS lat, {q.dbl('geolocation_lng')} AS lng
  FROM geolocation
)
SELECT geolocation_zip_code_prefix, count(*) AS points, avg(lat) AS lat, avg(lng) AS lng
FROM points WHERE geolocation_zip_code_prefix IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL
GROUP BY geolocation_zip_code_prefix
"""

PAYMENT_INSTALLMENT_PROFILE_SQL = SILVER_CTES + f"""
SELECT p.payment_installments, count(*) AS payments, {q.money('sum(p.payment_value)')} AS total_value,
       {q.money('sum(p.payment_value) / count(*)')} AS avg_value
FROM silver_order_payments p JOIN silver_orders o USING (order_id)
WHERE p.payment_type = 'credit_card' AND o.order_status = 'delivered'
GROUP BY p.payment_installments
"""

ORDER_STATUS_TRANSITIONS_SQL = f"""
WITH e AS (
  SELECT lag(lower(trim(order_status, ' '))) OVER w AS from_status, lower(trim(order_status, ' ')) AS to_status,
         row_number() OVER w AS rn
  FROM ({ORDER_EVENTS_DECODED_SQL}) WHERE order_id IS NOT NULL
  WINDOW w AS (PARTITION BY order_id ORDER BY _kafka_timestamp, _kafka_partition, _kafka_offset)
)
SELECT from_status, to_status, count(*) AS transitions FROM e WHERE rn > 1 GROUP BY from_status, to_status
"""


# -- raw feed profiles ----------------------------------------------------------

RAW_FEEDS = (
    "shop_orders", "order_lines", "order_payments", "shop_customers", "products", "sellers", "geolocation",
    "order_reviews", "category_translation",
)


def _duplicate_counts(df: DataFrame, feed: str) -> DataFrame:
    """Total, distinct and repeated rows over all columns, NULL equal to NULL.

    Rows are grouped on a SHA-256 digest of their JSON encoding (every row of
    a table has the same columns, so an omitted NULL field is unambiguous):
    32 bytes per row cross the shuffle instead of the row, which matters for
    feeds with long free text.  The partial aggregation collapses repeats
    before the shuffle.
    """
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}), 256)
    return (
        df.groupBy(digest.alias("_row"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.sum("_n").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .select(
            F.lit(feed).alias("feed"),
            F.coalesce(F.col("total_rows"), F.lit(0)).cast("long").alias("total_rows"),
            "distinct_rows",
            (F.coalesce(F.col("total_rows"), F.lit(0)) - F.col("distinct_rows")).cast("long").alias("duplicate_rows"),
        )
    )


def raw_duplicate_report(spark: SparkSession, location: str) -> DataFrame:
    """Exactly repeated rows per landing feed, and repeated order payloads on the topic."""
    parts = [_duplicate_counts(landed_table(spark, location, t), t) for t in RAW_FEEDS]
    decoded = order_events(spark, location).select(*ORDER_FIELDS)
    parts.append(_duplicate_counts(decoded, "order_events"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _orphans(rows: DataFrame, key: str, parents: DataFrame, parent_key: str, check: str) -> DataFrame:
    hits = parents.select(F.col(parent_key).alias(key), F.lit(True).alias("_found")).distinct()
    # One row per key, NULL included, goes into the join, however many rows refer to it.
    references = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).join(hits, key, "left")
    total = lambda rows: F.coalesce(F.sum(rows), F.lit(0)).cast("long")
    return references.agg(
        total(F.when(F.col("_found").isNull(), F.col("_rows"))).alias("orphan_rows"),
        total(F.col("_rows")).alias("checked_rows"),
    ).select(F.lit(check).alias("check"), "orphan_rows", "checked_rows")


def orphan_references(spark: SparkSession, location: str) -> DataFrame:
    """References that point to no current row, per kind of reference."""
    orders = silver_orders(spark, location)
    items = silver_order_items(spark, location)
    parts = [
        _orphans(items, "order_id", orders, "order_id", "items_without_order"),
        _orphans(items, "product_id", silver_products(spark, location), "product_id", "items_without_product"),
        _orphans(orders, "customer_id", silver_customers(spark, location), "customer_id", "orders_without_customer"),
        _orphans(silver_order_payments(spark, location), "order_id", orders, "order_id", "payments_without_order"),
        _orphans(landed_table(spark, location, "order_reviews"), "order_id", orders, "order_id", "reviews_without_order"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _dup_sql(source: str, feed: str) -> str:
    return (
        f"SELECT '{feed}' AS feed, CAST(coalesce(sum(n), 0) AS BIGINT) AS total_rows, count(*) AS distinct_rows, "
        f"CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS duplicate_rows "
        f"FROM (SELECT COLUMNS(*), count(*) AS n FROM {source} GROUP BY ALL)"
    )


RAW_DUPLICATE_REPORT_SQL = "\nUNION ALL\n".join(
    [_dup_sql(t, t) for t in RAW_FEEDS]
    + [_dup_sql(
        f"(SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, "
        f"order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date "
        f"FROM ({ORDER_EVENTS_DECODED_SQL}))",
        "order_events",
    )]
)


def _orphan_sql(rows: str, key: str, parents: str, check: str) -> str:
    return (
        f"SELECT '{check}' AS \"check\", CAST(count_if(p.{key} IS NULL) AS BIGINT) AS orphan_rows, "
        f"count(*) AS checked_rows FROM {rows} r "
        f"LEFT JOIN (SELECT DISTINCT {key} FROM {parents}) p ON r.{key} = p.{key}"
    )


ORPHAN_REFERENCES_SQL = SILVER_CTES + "\n" + "\nUNION ALL\n".join(
    [
        _orphan_sql("silver_order_items", "order_id", "silver_orders", "items_without_order"),
        _orphan_sql("silver_order_items", "product_id", "silver_products", "items_without_product"),
        _orphan_sql("silver_orders", "customer_id", "silver_customers", "orders_without_customer"),
        _orphan_sql("silver_order_payments", "order_id", "silver_orders", "payments_without_order"),
        _orphan_sql("order_reviews", "order_id", "silver_orders", "reviews_without_order"),
    ]
)


# -- review service levels -------------------------------------------------------

def _valid_reviews(spark: SparkSession, location: str) -> DataFrame:
    return (
        landed_table(spark, location, "order_reviews")
        .select(
            "review_id", "order_id", parse_int("review_score").alias("review_score"),
            parse_utc_timestamp("review_creation_date").alias("created"),
            parse_utc_timestamp("review_answer_timestamp").alias("answered"),
        )
        .filter(F.col("review_score").between(1, 5))
        .distinct()
    )


def review_response_times(spark: SparkSession, location: str) -> DataFrame:
    """Per review score: distinct reviews, how many were answered, and mean hours to the answer."""
    hours = _seconds_between("answered", "created") / 3600.0
    return _valid_reviews(spark, location).groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(hours).alias("answered"),
        F.avg(hours).alias("avg_hours_to_answer"),
    )


REVIEW_RESPONSE_TIMES_SQL = f"""
WITH r AS (
  SELECT DISTINCT review_id, order_id, {q.int_('review_score')} AS review_score,
         {q.ts('review_creation_date')} AS created, {q.ts('review_answer_timestamp')} AS answered
  FROM order_reviews
)
SELECT review_score, count(*) AS reviews, count((epoch_us(answered) - epoch_us(created))) AS answered,
       avg((epoch_us(answered) - epoch_us(created)) / 1e6 / 3600.0) AS avg_hours_to_answer
FROM r WHERE review_score BETWEEN 1 AND 5 GROUP BY review_score
"""


def seller_monthly_sales(spark: SparkSession, location: str) -> DataFrame:
    """Delivered item rows, distinct orders, revenue and freight per seller and UTC purchase month."""
    items = gold.delivered_items(
        silver_order_items(spark, location), silver_orders(spark, location), "order_purchase_timestamp"
    )
    return items.groupBy(
        "seller_id",
        utc_year("order_purchase_timestamp").alias("order_year"),
        utc_month("order_purchase_timestamp").alias("order_month"),
    ).agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.count_distinct("order_id").alias("distinct_orders"),
        money("price").alias("revenue"),
        money("freight_value").alias("freight"),
    )


SELLER_MONTHLY_SALES_SQL = SILVER_CTES + CATEGORIZED_ITEMS_CTE + f"""
SELECT seller_id, {q.utc_year('order_purchase_timestamp')} AS order_year,
       {q.utc_month('order_purchase_timestamp')} AS order_month, count(*) AS item_rows,
       count(DISTINCT order_id) AS distinct_orders, {q.money('sum(price)')} AS revenue,
       {q.money('sum(freight_value)')} AS freight
FROM delivered_items GROUP BY 1, 2, 3
"""


def customer_profile_changes(spark: SparkSession, location: str) -> DataFrame:
    """Customers whose landed rows carry more than one person id or state, with the current values.

    Counts run over every non-NULL value landed for the customer id (states
    with outer spaces removed); current values are those of silver customers.
    """
    landed = landed_table(spark, location, "shop_customers").filter(F.col("customer_id").isNotNull())
    per_customer = landed.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_distinct("customer_unique_id").alias("person_ids"),
        F.count_distinct(F.trim("customer_state")).alias("states"),
    ).filter((F.col("person_ids") > 1) | (F.col("states") > 1))
    current = silver_customers(spark, location).select(
        "customer_id",
        F.col("customer_unique_id").alias("current_person_id"),
        F.col("customer_state").alias("current_state"),
    )
    return per_customer.join(current, "customer_id", "left")


CUSTOMER_PROFILE_CHANGES_SQL = SILVER_CTES + """,
per_customer AS (
  SELECT customer_id, count(*) AS landed_rows, count(DISTINCT customer_unique_id) AS person_ids,
         count(DISTINCT trim(customer_state, ' ')) AS states
  FROM shop_customers WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT p.customer_id, p.landed_rows, p.person_ids, p.states, c.customer_unique_id AS current_person_id,
       c.customer_state AS current_state
FROM per_customer p LEFT JOIN silver_customers c USING (customer_id)
WHERE p.person_ids > 1 OR p.states > 1
"""
