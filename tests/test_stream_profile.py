"""Stream-profile silver and gold tables against their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from shoplake.plans import gold, silver
from shoplake.plans import stream_profile as sp
from tests.conftest import assert_same_rows, duck_connect

CASES = [
    (sp.silver_orders, silver.SILVER_ORDERS_SQL),
    (sp.silver_customers, silver.SILVER_CUSTOMERS_SQL),
    (sp.silver_order_items, silver.SILVER_ORDER_ITEMS_SQL),
    (sp.silver_order_payments, silver.SILVER_ORDER_PAYMENTS_SQL),
    (sp.silver_products, silver.SILVER_PRODUCTS_SQL),
    (sp.silver_orders_first_seen, silver.SILVER_ORDERS_FIRST_SEEN_SQL),
    (sp.silver_order_items_first_seen, silver.SILVER_ORDER_ITEMS_FIRST_SEEN_SQL),
    (sp.gold_revenue_by_category, gold.GOLD_REVENUE_BY_CATEGORY_SQL),
    (sp.gold_revenue_by_region, gold.GOLD_REVENUE_BY_REGION_SQL),
    (sp.gold_monthly_trends, gold.GOLD_MONTHLY_TRENDS_SQL),
    (sp.gold_payment_breakdown, gold.GOLD_PAYMENT_BREAKDOWN_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, fn, sql):
    assert_same_rows(fn(spark, sf001), duck_connect(sf001), sql)


def test_gold_sort_order(spark, sf001):
    rows = sp.gold_revenue_by_category(spark, sf001).collect()
    revenue = [r.total_revenue for r in rows]
    assert revenue == sorted(revenue, reverse=True)
    months = [(r.order_year, r.order_month) for r in sp.gold_monthly_trends(spark, sf001).collect()]
    assert months == sorted(months)


def test_fail_rule_aborts_on_unparsable_purchase_time(spark, odd):
    # The odd tables contain orders whose purchase time is missing.
    with pytest.raises(Exception, match="valid_purchase_timestamp"):
        sp.silver_orders(spark, odd).collect()


def test_other_silver_tables_survive_odd_rows(spark, odd):
    for fn in (sp.silver_customers, sp.silver_order_items, sp.silver_order_payments, sp.silver_products):
        df = fn(spark, odd)
        assert df.count() > 0
