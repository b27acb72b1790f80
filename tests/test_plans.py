"""Physical plan shape: what a result-only check cannot see."""

from __future__ import annotations

import contextlib
import io
import re

from shoplake.plans import reports
from shoplake.plans import stream_profile as sp


def _explain(df, **kwargs) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(**kwargs)
    return out.getvalue()


def plan_text(df) -> str:
    return _explain(df)


def optimized_text(df) -> str:
    text = _explain(df, extended=True)
    return text[text.index("== Optimized Logical Plan =="):text.index("== Physical Plan ==")]


def test_winner_per_key_limits_before_the_shuffle(spark, sf001):
    text = plan_text(sp.silver_order_items(spark, sf001))
    partial = text.find("Partial")
    assert "WindowGroupLimit" in text and partial != -1
    # The partial top-1 sits below (after, in the printed tree) the exchange.
    assert text.find("Exchange") < partial


def test_scans_push_filters_and_prune_columns(spark, sf001):
    text = plan_text(sp.gold_revenue_by_category(spark, sf001))
    assert "StringEndsWith(landing_file,order_items_dataset.csv)" in text
    events = re.search(r"ReadSchema: struct<([^>]*)>", plan_text(sp.order_events_decoded(spark, sf001)))
    assert events is not None
    assert set(events.group(1).split(",")) == {"value:binary", "timestamp:timestamp", "partition:int",
                                               "offset:bigint"}


def test_no_cartesian_products(spark, sf001):
    for fn in (sp.gold_revenue_by_region, reports.seller_to_customer_state_flows, reports.review_score_by_category,
               reports.payment_reconciliation, reports.orphan_references, reports.hot_product_daily_sales):
        text = plan_text(fn(spark, sf001))
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, fn.__name__


def test_fail_gate_is_not_bypassed_by_pushed_predicates(spark, sf001):
    text = optimized_text(sp.gold_revenue_by_category(spark, sf001))
    orders_scan = [line for line in text.splitlines() if "order_purchase_timestamp" in line and "Relation" in line]
    assert orders_scan
    filters = [line for line in text.splitlines() if "raise_error" in line]
    assert filters and all("isnotnull(order_id" not in line.split("raise_error")[0] for line in filters)


def test_aggregates_are_partial_before_shuffle(spark, sf001):
    text = plan_text(reports.geolocation_zip_centroids(spark, sf001))
    assert text.count("HashAggregate") >= 4
