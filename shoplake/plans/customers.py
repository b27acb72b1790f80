"""Reports on persons: campaign scores and how many of a month's new buyers come back.

A person is a ``customer_unique_id``; each order has a customer id of its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.text import utc_month, utc_year
from shoplake.operators.ranking import counts_below
from shoplake.plans import gold
from shoplake.plans import sqltext as q
from shoplake.plans.silver import SILVER_CTES
from shoplake.plans.stream_profile import silver_customers, silver_order_items, silver_orders
from shoplake.sources.tables import stored_once

#: Each score's column, with the value it ranks.
SCORES = {"recency_score": "last_order_at", "frequency_score": "orders", "spending_score": "spent"}


def persons_orders(spark: SparkSession, location) -> DataFrame:
    """Delivered orders with the person who placed them: customer_unique_id, order_id and purchase time."""
    orders = gold.delivered_orders(silver_orders(spark, location), "customer_id", "order_purchase_timestamp")
    persons = silver_customers(spark, location).select("customer_id", "customer_unique_id")
    return orders.join(persons.filter("customer_unique_id IS NOT NULL"), "customer_id").drop("customer_id")


def customer_rfm_scores(spark: SparkSession, location) -> DataFrame:
    """Every buying person's latest order, number of orders and spending, each with a score from 1 to 5.

    A score is the fifth of all persons that the value falls into, 5 being the
    best; equal values always get the same score.
    """
    spent = silver_order_items(spark, location).groupBy("order_id").agg(F.sum("price").alias("price"))
    persons = persons_orders(spark, location).join(spent, "order_id", "left").groupBy("customer_unique_id").agg(
        F.max("order_purchase_timestamp").alias("last_order_at"),
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(gold.money("price"), F.lit(0.0)).alias("spent"),
    )
    persons = stored_once(persons, "persons")
    total = F.lit(persons.count())

    def scored(rows: DataFrame, score: str) -> DataFrame:
        fifth = F.floor(5 * F.col("below") / total)
        ranks = counts_below(persons, SCORES[score])
        return rows.join(ranks, SCORES[score]).withColumn(score, (1 + fifth).cast("int")).drop("below")

    return reduce(scored, SCORES, persons).select("customer_unique_id", *SCORES.values(), *SCORES)


def customer_cohort_retention(spark: SparkSession, location) -> DataFrame:
    """Per month of first purchase, how many of its persons bought in each later month.

    Orders are reduced to one row per person and month first, so that a person
    with very many orders weighs no more than one with an order every month.
    """
    bought = F.col("order_purchase_timestamp")
    months = persons_orders(spark, location).select(
        "customer_unique_id", (12 * utc_year(bought) + utc_month(bought) - 1).alias("month")
    ).distinct()
    own = Window.partitionBy("customer_unique_id")
    active = (
        months.withColumn("cohort", F.min("month").over(own))
        .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_persons"))
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_persons"))).over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_persons", size).select(
        F.floor(F.col("cohort") / 12).cast("int").alias("cohort_year"),
        (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
        F.col("months_since").cast("int").alias("months_since"), "cohort_persons", "active_persons",
        (F.col("active_persons") / F.col("cohort_persons")).alias("retention"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_PERSONS_ORDERS_CTE = """,
persons_orders AS (
  SELECT c.customer_unique_id, o.order_id, o.order_purchase_timestamp
  FROM silver_orders o JOIN silver_customers c USING (customer_id)
  WHERE o.order_status = 'delivered' AND c.customer_unique_id IS NOT NULL
)
"""


def _score_sql(column: str) -> str:
    lower = f"(rank() OVER (ORDER BY {column}) - 1)"
    return f"CAST(1 + 5 * {lower} // (count(*) OVER ()) AS INTEGER)"


CUSTOMER_RFM_SCORES_SQL = SILVER_CTES + _PERSONS_ORDERS_CTE + f""",
persons AS (
  SELECT customer_unique_id, max(order_purchase_timestamp) AS last_order_at, count(*) AS orders,
         coalesce({q.money('sum(price)')}, 0.0) AS spent
  FROM persons_orders LEFT JOIN (SELECT order_id, sum(price) AS price FROM silver_order_items GROUP BY order_id) USING (order_id)
  GROUP BY customer_unique_id
)
SELECT customer_unique_id, last_order_at, orders, spent, {_score_sql('last_order_at')} AS recency_score,
       {_score_sql('orders')} AS frequency_score, {_score_sql('spent')} AS spending_score
FROM persons
"""

CUSTOMER_COHORT_RETENTION_SQL = SILVER_CTES + _PERSONS_ORDERS_CTE + f""",
months AS (
  SELECT DISTINCT customer_unique_id,
         12 * {q.utc_year('order_purchase_timestamp')} + {q.utc_month('order_purchase_timestamp')} - 1 AS month
  FROM persons_orders
),
firsts AS (SELECT customer_unique_id, min(month) AS cohort FROM months GROUP BY customer_unique_id),
sizes AS (SELECT cohort, count(*) AS cohort_persons FROM firsts GROUP BY cohort)
SELECT CAST(cohort // 12 AS INTEGER) AS cohort_year, CAST(cohort % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(month - cohort AS INTEGER) AS months_since, cohort_persons, count(*) AS active_persons,
       count(*) / cohort_persons AS retention
FROM months JOIN firsts USING (customer_unique_id) JOIN sizes USING (cohort)
GROUP BY cohort, month, cohort_persons
"""
