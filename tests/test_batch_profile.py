"""Batch profile jobs: silver and gold against reference SQL, reruns and late arrivals."""

from __future__ import annotations

import pytest

from shoplake.plans import batch_profile as bp
from shoplake.plans import jobs
from tests.conftest import assert_same_rows, duck_connect

SILVER = [
    (jobs.batch_silver_order_items, bp.BATCH_SILVER_ORDER_ITEMS_SQL),
    (jobs.batch_silver_order_payments, bp.BATCH_SILVER_ORDER_PAYMENTS_SQL),
    (jobs.batch_silver_customers, bp.BATCH_SILVER_CUSTOMERS_SQL),
    (jobs.batch_silver_products, bp.BATCH_SILVER_PRODUCTS_SQL),
]


@pytest.mark.parametrize("fn,sql", SILVER, ids=[c[0].__name__ for c in SILVER])
def test_silver_matches_reference_sql(spark, sf001, fn, sql):
    assert_same_rows(fn(spark, sf001), duck_connect(sf001), sql)


def test_silver_orders_apart_from_clock(spark, sf001):
    df = jobs.batch_silver_orders(spark, sf001)
    assert df.columns[-2:] == ["_silver_time", "_quality_flag"]
    assert_same_rows(df.drop("_silver_time"), duck_connect(sf001), bp.BATCH_SILVER_ORDERS_FLAGGED_SQL)


GOLD = [
    (jobs.batch_gold_revenue_by_category, bp.BATCH_GOLD_REVENUE_BY_CATEGORY_SQL),
    (jobs.batch_gold_revenue_by_region, bp.BATCH_GOLD_REVENUE_BY_REGION_SQL),
    (jobs.batch_gold_monthly_trends, bp.BATCH_GOLD_MONTHLY_TRENDS_SQL),
    (jobs.batch_gold_payment_breakdown, bp.BATCH_GOLD_PAYMENT_BREAKDOWN_SQL),
]


@pytest.mark.parametrize("fn,sql", GOLD, ids=[c[0].__name__ for c in GOLD])
def test_gold_apart_from_clock(spark, sf001, fn, sql):
    df = fn(spark, sf001)
    assert df.columns[-1] == "_gold_time"
    assert_same_rows(df.drop("_gold_time"), duck_connect(sf001), sql)


def test_late_upsert_equals_one_run_over_all_files(spark, sf001):
    late = jobs.batch_silver_late_upsert(spark, sf001).drop("_silver_time")
    assert_same_rows(late, duck_connect(sf001), bp.BATCH_SILVER_ORDERS_FLAGGED_SQL)


def test_rerun_doubles_bronze_and_keeps_silver_and_gold(spark, sf001):
    rows = jobs.batch_daily_rerun(spark, sf001).collect()
    assert len(rows) == 18
    for layer, _, first, second in rows:
        assert second == (2 * first if layer == "bronze" else first)


def test_silver_rerun_keeps_null_key_rows_once(spark, sf001):
    assert_same_rows(jobs.batch_silver_rerun(spark, sf001), duck_connect(sf001), bp.BATCH_SILVER_CUSTOMERS_SQL)


def test_ingest_counts_and_file_audit(spark, sf001):
    counts = {r.table_name: r.row_count for r in jobs.batch_ingest_bronze(spark, sf001).collect()}
    con = duck_connect(sf001)
    assert counts["orders"] == con.execute("SELECT count(*) FROM shop_orders").fetchone()[0]
    assert counts["product_category_name_translation"] == con.execute(
        "SELECT count(*) FROM category_translation").fetchone()[0]
    audit = jobs.bronze_file_audit(spark, sf001)
    per_table = {r[0]: r[1] for r in audit.groupBy("table_name").sum("rows").collect()}
    assert per_table == counts


COUNTS = [
    (jobs.batch_ingest_bronze, jobs.BATCH_INGEST_BRONZE_SQL),
    (jobs.batch_ingest_rerun, jobs.BATCH_INGEST_RERUN_SQL),
    (jobs.bronze_file_audit, jobs.BRONZE_FILE_AUDIT_SQL),
    (jobs.batch_daily_run, jobs.BATCH_DAILY_RUN_SQL),
]


@pytest.mark.parametrize("fn,sql", COUNTS, ids=[c[0].__name__ for c in COUNTS])
def test_job_counts_match_reference_sql(spark, sf001, fn, sql):
    assert_same_rows(fn(spark, sf001), duck_connect(sf001), sql)


def test_ingest_from_a_csv_landing_folder(spark, tmp_path):
    import os

    from shoplake.sources.tables import TableStore

    landing = tmp_path / "landing"
    landing.mkdir()
    # Made-up landing files: a quoted multi-line review and an extra column that passes through.
    (landing / "2024-01-01_order_reviews_dataset.csv").write_text(
        'review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date,'
        'review_answer_timestamp\nr1,o1,5, Top ,"linha um\r\nlinha, dois",2024-01-01 00:00:00,2024-01-02 10:00:00\n',
        encoding="utf-8",
    )
    (landing / "2024-01-01_sellers_dataset.csv").write_text(
        "seller_id,seller_zip_code_prefix,seller_city,seller_state,seller_phone\ns1,01310,sao paulo,SP,123\n",
        encoding="utf-8",
    )
    store = TableStore(spark, str(tmp_path / "lake"))
    jobs.ingest_landing_dir(store, str(landing), ["order_reviews", "sellers"])
    review = store.read_appended("bronze", "order_reviews").first()
    assert review.review_comment_message == "linha um\r\nlinha, dois"
    assert review.review_comment_title == " Top "
    assert review._source_file == "2024-01-01_order_reviews_dataset.csv"
    seller = store.read_appended("bronze", "sellers").first()
    assert (seller.seller_zip_code_prefix, seller.seller_phone) == ("01310", "123")
    assert os.path.isdir(tmp_path / "lake" / "bronze" / "sellers")
