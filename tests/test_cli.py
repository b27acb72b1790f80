"""The command line exposes every report that takes a session and a landing folder."""

from __future__ import annotations

from shoplake.__main__ import report_functions


def test_report_names():
    names = set(report_functions())
    assert {"gold_revenue_by_category", "payment_reconciliation", "quality_rule_counts",
            "review_response_times", "silver_orders"} <= names
    assert not any(n.startswith("_") for n in names)
    assert "stream_silver" not in names and "stream_bronze" not in names
