"""Reports on persons and baskets: reference SQL on the test tables, literal values on built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplake.operators.ranking import counts_below
from shoplake.plans import baskets, customers
from tests.conftest import assert_same_rows, duck_connect

CASES = [
    (baskets.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (customers.customer_rfm_scores, customers.CUSTOMER_RFM_SCORES_SQL),
    (customers.customer_cohort_retention, customers.CUSTOMER_COHORT_RETENTION_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, fn, sql):
    assert_same_rows(fn(spark, sf001), duck_connect(sf001), sql)


class Silver:
    """Silver tables built from literal rows."""

    def __init__(self, spark):
        orders = [("o1", "c1", "2023-01-31 23:00:00"), ("o2", "c2", "2023-03-01 00:00:00"), ("o3", "c3", "2023-01-05 00:00:00"), ("o4", "c4", "2023-03-09 00:00:00")]
        self.tables = {
            "orders": spark.createDataFrame([(o, c, "delivered", t) for o, c, t in orders] + [("o5", "c1", "shipped", "2023-05-01 00:00:00")],
                                            "order_id string, customer_id string, order_status string, t string")
            .withColumn("order_purchase_timestamp", F.to_timestamp("t")).drop("t"),
            "customers": spark.createDataFrame([("c1", "ann"), ("c2", "ann"), ("c3", "bo"), ("c4", None)], "customer_id string, customer_unique_id string"),
            "order_items": spark.createDataFrame(
                [("o1", "p1", 5.0), ("o1", "p2", 1.0), ("o1", "p1", 5.0), ("o2", "p1", 2.5), ("o4", "p2", 1.0), ("o4", "p1", 1.0), ("o4", None, 1.0)],
                "order_id string, product_id string, price double"),
        }

    def silver(self, name):
        return self.tables[name]


def test_built_rows(spark):
    silver = Silver(spark)
    assert [tuple(r) for r in baskets.products_bought_together(spark, silver).collect()] == [("p1", "p2", 2, 3, 2, 2 * 3 / 6)]
    scores = {r.customer_unique_id: tuple(r)[2:] for r in customers.customer_rfm_scores(spark, silver).collect()}
    assert scores == {"ann": (2, 13.5, 3, 3, 3), "bo": (1, 0.0, 1, 1, 1)}
    cohorts = sorted(map(tuple, customers.customer_cohort_retention(spark, silver).collect()))
    assert cohorts == [(2023, 1, 0, 2, 2, 1.0), (2023, 1, 2, 2, 1, 0.5)]


def test_a_large_basket_is_paired_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(baskets, "BLOCK_PRODUCTS", 7)
    rows = [("big", f"p{k:03}") for k in range(60)] + [("small", "p001"), ("small", "p002"), ("single", "p001")]
    pairs = [tuple(r) for r in baskets.product_pairs(spark.createDataFrame(rows, "order_id string, product_id string")).collect()]
    expected = {("big", a, b) for _, a in rows[:60] for _, b in rows[:60] if a < b} | {("small", "p001", "p002")}
    assert len(pairs) == len(expected) and set(pairs) == expected


def test_ranks_without_an_unpartitioned_window(spark):
    values = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, None]
    found = counts_below(spark.createDataFrame([(v,) for v in values], "v int"), "v")
    known = [v for v in values if v is not None]
    assert {r.v: r.below for r in found.collect()} == {v: sum(w < v for w in known) for v in known}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "windowspecdefinition(_range" in plan and "windowspecdefinition(v" not in plan
