"""Reports against their DuckDB reference SQL, and approximate reports against exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplake.plans import reports
from shoplake.plans import stream_profile as sp
from tests.conftest import assert_same_rows, duck_connect

CASES = [
    (sp.order_events_decoded, sp.ORDER_EVENTS_DECODE_SQL),
    (sp.quality_rule_counts, sp.QUALITY_RULE_COUNTS_SQL),
    (sp.quality_rejected_rows, sp.QUALITY_REJECTED_ROWS_SQL),
    (sp.order_quality_flag_counts, sp.ORDER_QUALITY_FLAG_COUNTS_SQL),
    (sp.order_status_profile, sp.ORDER_STATUS_PROFILE_SQL),
    (sp.silver_orders_preview, sp.SILVER_ORDERS_PREVIEW_SQL),
    (sp.customer_email_check, sp.CUSTOMER_EMAIL_CHECK_SQL),
    (sp.invalid_email_by_state, sp.INVALID_EMAIL_BY_STATE_SQL),
    (reports.distinct_orders_by_category, reports.DISTINCT_ORDERS_BY_CATEGORY_SQL),
    (reports.delivery_delay_by_state, reports.DELIVERY_DELAY_BY_STATE_SQL),
    (reports.late_delivery_rate_by_month, reports.LATE_DELIVERY_RATE_BY_MONTH_SQL),
    (reports.revenue_by_seller, reports.REVENUE_BY_SELLER_SQL),
    (reports.seller_to_customer_state_flows, reports.SELLER_TO_CUSTOMER_STATE_FLOWS_SQL),
    (reports.review_score_by_category, reports.REVIEW_SCORE_BY_CATEGORY_SQL),
    (reports.repeat_customers, reports.REPEAT_CUSTOMERS_SQL),
    (reports.top_products_by_revenue, reports.TOP_PRODUCTS_BY_REVENUE_SQL),
    (reports.hot_product_daily_sales, reports.HOT_PRODUCT_DAILY_SALES_SQL),
    (reports.revenue_by_category_english, reports.REVENUE_BY_CATEGORY_ENGLISH_SQL),
    (reports.monthly_revenue_by_category, reports.MONTHLY_REVENUE_BY_CATEGORY_SQL),
    (reports.payment_reconciliation, reports.PAYMENT_RECONCILIATION_SQL),
    (reports.order_lifecycle_durations, reports.ORDER_LIFECYCLE_DURATIONS_SQL),
    (reports.geolocation_zip_centroids, reports.GEOLOCATION_ZIP_CENTROIDS_SQL),
    (reports.payment_installment_profile, reports.PAYMENT_INSTALLMENT_PROFILE_SQL),
    (reports.order_status_transitions, reports.ORDER_STATUS_TRANSITIONS_SQL),
    (reports.raw_duplicate_report, reports.RAW_DUPLICATE_REPORT_SQL),
    (reports.orphan_references, reports.ORPHAN_REFERENCES_SQL),
    (reports.review_response_times, reports.REVIEW_RESPONSE_TIMES_SQL),
    (reports.seller_monthly_sales, reports.SELLER_MONTHLY_SALES_SQL),
    (reports.customer_profile_changes, reports.CUSTOMER_PROFILE_CHANGES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, fn, sql):
    assert_same_rows(fn(spark, sf001), duck_connect(sf001), sql)


def test_approx_distinct_orders_within_five_percent(spark, sf01):
    exact = {r[0]: (r[1], r[2]) for r in reports.distinct_orders_by_category(spark, sf01).collect()}
    approx = reports.approx_distinct_orders_by_category(spark, sf01).collect()
    assert {r[0] for r in approx} == set(exact)
    for category, item_rows, estimate in approx:
        rows, distinct = exact[category]
        assert item_rows == rows
        assert estimate >= 0 and abs(estimate - distinct) <= 0.05 * distinct


def test_approx_distinct_persons_within_five_percent(spark, sf01):
    approx = {r[0]: (r[1], r[2]) for r in reports.approx_distinct_customers_by_state(spark, sf01).collect()}
    orders = sp.silver_orders(spark, sf01).filter("order_status = 'delivered'")
    exact = (
        orders.join(sp.silver_customers(spark, sf01), "customer_id")
        .groupBy("customer_state")
        .agg(F.count(F.lit(1)), F.count_distinct("customer_unique_id"))
        .collect()
    )
    assert {r[0] for r in exact} == set(approx)
    for state, n, persons in exact:
        assert approx[state][0] == n
        assert abs(approx[state][1] - persons) <= 0.05 * persons


def test_price_quantiles_rank_within_one_percent(spark, sf01):
    items = reports.categorized_items(spark, sf01).filter("price IS NOT NULL")
    prices: dict[str, list[float]] = {}
    for category, price in items.select("product_category_name", "price").collect():
        prices.setdefault(category, []).append(price)
    got = reports.price_quantiles_by_category(spark, sf01).collect()
    assert {r[0] for r in got} == set(prices)
    for category, n, *values in got:
        group = prices[category]
        assert n == len(group)
        for qv, value in zip((0.5, 0.9, 0.99), values):
            assert value in group
            rank = sum(1 for p in group if p <= value)
            assert qv * n - 0.01 * n - 1e-9 <= rank <= qv * n + 0.01 * n + 1e-9 or rank >= qv * n and all(
                p >= value for p in group if sum(1 for x in group if x <= p) >= qv * n
            )


def test_chunked_transitions_equal_a_plain_scan(spark, tmp_path):
    import datetime as dt
    import json
    import random
    from collections import Counter

    # Made-up topic records: one busy order over several hours, a quiet one, NULL and padded statuses,
    # and re-sent copies under new offsets.
    rng = random.Random(7)
    statuses = ["created", "approved", " Shipped", "DELIVERED", None]
    rows = []
    offset = 0
    start = dt.datetime(2024, 1, 1, 0, 0, 0)
    for oid, n in (("hot", 400), ("quiet", 3)):
        for _ in range(n):
            ts = start + dt.timedelta(minutes=rng.randrange(0, 600))
            payload = json.dumps({"order_id": oid, "order_status": rng.choice(statuses)}).encode()
            rows.append((payload, "t", rng.randrange(3), offset, ts, 0))
            offset += 1
    df = spark.createDataFrame(rows, "value binary, topic string, partition int, offset long, timestamp timestamp, "
                                     "timestampType int")
    df.write.parquet(str(tmp_path / "order_events.parquet"))
    got = {(r.from_status, r.to_status): r.transitions
           for r in reports.order_status_transitions(spark, str(tmp_path)).collect()}

    def norm(s):
        return None if s is None else s.strip().lower()

    want = Counter()
    for oid in ("hot", "quiet"):
        seq = sorted((r for r in rows if json.loads(r[0])["order_id"] == oid), key=lambda r: (r[4], r[2], r[3]))
        for a, b in zip(seq, seq[1:]):
            want[(norm(json.loads(a[0])["order_status"]), norm(json.loads(b[0])["order_status"]))] += 1
    assert got == dict(want)
