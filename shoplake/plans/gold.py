"""Gold reports: delivered revenue by category, region, month and payment type.

All four count delivered orders only (stored status equal to ``delivered``)
and revenue excludes freight.  ``total_orders`` counts *item rows* after the
join to items, not distinct orders: that is the report's established meaning
(``distinct_orders_by_category`` gives the distinct count).  Sums are rounded
half up to cents; NULL values are skipped and an all-NULL sum is NULL.

The functions take silver DataFrames, so the stream and batch profiles share
them.  Dimension lookups (products, customers) are plain equi-joins: Spark
broadcasts a side only when its measured size is under the broadcast
threshold and otherwise shuffles both sides, and adaptive execution splits
skewed join partitions at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.text import utc_month, utc_year
from shoplake.operators.keyed import left_lookup
from shoplake.plans import sqltext as q
from shoplake.plans.silver import SILVER_CTES

UNCATEGORIZED = "uncategorized"


def cents(x: str | Column) -> Column:
    """Round half up to two decimals.

    The value is first rounded to nine decimals, so binary noise such as
    257.72499999999997 for 1546.35 / 6 cannot flip a half cent.
    """
    return F.round(F.round(x, 9), 2)


def money(c: str | Column) -> Column:
    """Sum rounded half up to two decimals."""
    return cents(F.sum(c))


def delivered_orders(orders: DataFrame, *columns: str) -> DataFrame:
    return orders.filter(F.col("order_status") == "delivered").select("order_id", *columns)


def delivered_items(items: DataFrame, orders: DataFrame, *order_columns: str) -> DataFrame:
    """Item rows of delivered orders (inner join on ``order_id``)."""
    return items.join(delivered_orders(orders, *order_columns), "order_id", "inner")


def with_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product's category; unknown products and NULL categories become ``uncategorized``."""
    lookup = products.select("product_id", F.col("product_category_name").alias("_category"))
    return (
        left_lookup(items, lookup, "product_id")
        .withColumn("product_category_name", F.coalesce("_category", F.lit(UNCATEGORIZED)))
        .drop("_category")
    )


def categorized_delivered_items(items: DataFrame, orders: DataFrame, products: DataFrame,
                                *order_columns: str) -> DataFrame:
    return with_category(delivered_items(items, orders, *order_columns), products)


def revenue_by_category(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    return (
        categorized_delivered_items(items, orders, products)
        .groupBy("product_category_name")
        .agg(
            F.count("order_id").alias("total_orders"),
            money("price").alias("total_revenue"),
            money("freight_value").alias("total_freight"),
        )
        .orderBy(F.desc_nulls_last("total_revenue"), "product_category_name")
    )


def revenue_by_region(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    return (
        delivered_items(items, orders, "customer_id")
        .join(customers.select("customer_id", "customer_state"), "customer_id", "inner")
        .groupBy("customer_state")
        .agg(F.count("order_id").alias("total_orders"), money("price").alias("total_revenue"))
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_first("customer_state"))
    )


def monthly_trends(items: DataFrame, orders: DataFrame) -> DataFrame:
    return (
        delivered_items(items, orders, "order_purchase_timestamp")
        .groupBy(
            utc_year("order_purchase_timestamp").alias("order_year"),
            utc_month("order_purchase_timestamp").alias("order_month"),
        )
        .agg(F.count("order_id").alias("total_orders"), money("price").alias("total_revenue"))
        .orderBy("order_year", "order_month")
    )


def payment_breakdown(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Per payment type; the mean is the unrounded sum over the row count (NULL values lower it)."""
    return (
        delivered_items(payments, orders)
        .groupBy("payment_type")
        .agg(
            F.count("order_id").alias("total_transactions"),
            money("payment_value").alias("total_value"),
            cents(F.sum("payment_value") / F.count("order_id")).alias("avg_transaction_value"),
        )
        .orderBy(F.desc_nulls_last("total_value"), F.asc_nulls_first("payment_type"))
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the four reports over stream-profile silver.

DELIVERED_ITEMS_SQL = """
SELECT i.*, o.customer_id, o.order_purchase_timestamp
FROM silver_order_items i JOIN silver_orders o USING (order_id)
WHERE o.order_status = 'delivered'
"""

CATEGORIZED_ITEMS_SQL = f"""
SELECT d.*, coalesce(p.product_category_name, 'uncategorized') AS category
FROM ({DELIVERED_ITEMS_SQL}) d LEFT JOIN silver_products p USING (product_id)
"""

GOLD_REVENUE_BY_CATEGORY_SQL = SILVER_CTES + f"""
SELECT category AS product_category_name, count(order_id) AS total_orders,
       {q.money('sum(price)')} AS total_revenue, {q.money('sum(freight_value)')} AS total_freight
FROM ({CATEGORIZED_ITEMS_SQL}) GROUP BY category
"""

GOLD_REVENUE_BY_REGION_SQL = SILVER_CTES + f"""
SELECT c.customer_state, count(d.order_id) AS total_orders, {q.money('sum(d.price)')} AS total_revenue
FROM ({DELIVERED_ITEMS_SQL}) d JOIN silver_customers c USING (customer_id)
GROUP BY c.customer_state
"""

GOLD_MONTHLY_TRENDS_SQL = SILVER_CTES + f"""
SELECT {q.utc_year('order_purchase_timestamp')} AS order_year,
       {q.utc_month('order_purchase_timestamp')} AS order_month,
       count(order_id) AS total_orders, {q.money('sum(price)')} AS total_revenue
FROM ({DELIVERED_ITEMS_SQL}) GROUP BY 1, 2
"""

GOLD_PAYMENT_BREAKDOWN_SQL = SILVER_CTES + f"""
SELECT p.payment_type, count(p.order_id) AS total_transactions,
       {q.money('sum(p.payment_value)')} AS total_value,
       {q.money('sum(p.payment_value) / count(p.order_id)')} AS avg_transaction_value
FROM silver_order_payments p JOIN silver_orders o USING (order_id)
WHERE o.order_status = 'delivered'
GROUP BY p.payment_type
"""

# Extra common table expressions over ``SILVER_CTES`` for reports built on the
# same delivered item rows as the category report.
CATEGORIZED_ITEMS_CTE = f""",
delivered_items AS ({DELIVERED_ITEMS_SQL}),
categorized_items AS ({CATEGORIZED_ITEMS_SQL})
"""
