"""Which products are bought in the same order, as a basis for recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.plans import gold
from shoplake.plans.gold import DELIVERED_ITEMS_SQL
from shoplake.plans.silver import SILVER_CTES
from shoplake.plans.stream_profile import silver_order_items, silver_orders
from shoplake.sources.tables import stored_once

#: Products of a basket that one task pairs with as many others.
BLOCK_PRODUCTS = 500


def product_pairs(baskets: DataFrame) -> DataFrame:
    """Every pair of products of each order, once: order_id, product_a and product_b, the smaller id first.

    ``baskets`` has one row per order_id and product_id.  A basket of n blocks of
    products is paired block by block: its rows go to n tasks each, and no task
    gets more than two blocks.  Most baskets are a single block.
    """
    blocks = F.ceil(F.count(F.lit(1)) / BLOCK_PRODUCTS).cast("int")
    large = baskets.groupBy("order_id").agg(blocks.alias("blocks")).filter("blocks > 1")
    dealt = baskets.join(large, "order_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("product_id"), "blocks").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    first = dealt.select("order_id", F.col("product_id").alias("product_a"), F.col("own").alias("block_a"), F.col("other").alias("block_b"))
    second = dealt.select("order_id", F.col("product_id").alias("product_b"), F.col("other").alias("block_a"), F.col("own").alias("block_b"))
    pairs = first.join(second, ["order_id", "block_a", "block_b"]).filter("product_a < product_b")
    return pairs.select("order_id", "product_a", "product_b")


def products_bought_together(spark: SparkSession, location) -> DataFrame:
    """How many delivered orders hold both products of a pair, and how much more often than by chance.

    ``lift`` is the share of orders with both products over the share expected if
    they were bought independently.
    """
    items = gold.delivered_items(silver_order_items(spark, location), silver_orders(spark, location))
    baskets = stored_once(items.filter("product_id IS NOT NULL").select("order_id", "product_id").distinct(), "baskets")
    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    total = baskets.select("order_id").distinct().count()
    together = product_pairs(baskets).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    counted = together
    for side in ("a", "b"):
        counted = counted.join(orders.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    return counted.select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together").cast("double") * total / expected).alias("lift"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

PRODUCTS_BOUGHT_TOGETHER_SQL = SILVER_CTES + f""",
baskets AS (SELECT DISTINCT order_id, product_id FROM ({DELIVERED_ITEMS_SQL}) WHERE product_id IS NOT NULL),
counts AS (SELECT product_id, count(*) AS orders FROM baskets GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY ALL
)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       orders_together * (SELECT count(DISTINCT order_id) FROM baskets) / (a.orders * b.orders) AS lift
FROM pairs JOIN counts a ON product_a = a.product_id JOIN counts b ON product_b = b.product_id
"""
