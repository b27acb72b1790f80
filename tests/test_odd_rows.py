"""Queries that do not depend on current orders run over tables with nulls, repeats and bad values."""

from __future__ import annotations

import pytest

from shoplake.plans import batch_profile as bp
from shoplake.plans import jobs, reports
from shoplake.plans import stream_profile as sp
from tests.conftest import assert_same_rows, duck_connect

CASES = [
    (sp.order_events_decoded, sp.ORDER_EVENTS_DECODE_SQL),
    (sp.quality_rule_counts, sp.QUALITY_RULE_COUNTS_SQL),
    (sp.quality_rejected_rows, sp.QUALITY_REJECTED_ROWS_SQL),
    (sp.order_status_profile, sp.ORDER_STATUS_PROFILE_SQL),
    (sp.customer_email_check, sp.CUSTOMER_EMAIL_CHECK_SQL),
    (reports.raw_duplicate_report, reports.RAW_DUPLICATE_REPORT_SQL),
    (reports.geolocation_zip_centroids, reports.GEOLOCATION_ZIP_CENTROIDS_SQL),
    (reports.order_status_transitions, reports.ORDER_STATUS_TRANSITIONS_SQL),
    (reports.review_response_times, reports.REVIEW_RESPONSE_TIMES_SQL),
    (jobs.batch_silver_customers, bp.BATCH_SILVER_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables_match_reference_sql(spark, odd, fn, sql):
    assert_same_rows(fn(spark, odd), duck_connect(odd), sql)


def test_quality_counts_see_the_missing_purchase_times(spark, odd):
    counts = {(r.dataset, r.rule): r.violations for r in sp.quality_rule_counts(spark, odd).collect()}
    assert counts[("orders", "valid_purchase_timestamp")] > 0
