"""Incremental loads: file discovery, topic decoding, restart safety and CSV header binding."""

from __future__ import annotations

import os
import tempfile

import pytest

from shoplake.plans import silver
from shoplake.plans import stream_profile as sp
from shoplake.sources.events import kafka_options
from shoplake.sources.feeds import FEEDS, read_landing_csv
from shoplake.sources.tables import new_run_root
from shoplake.streaming.pipeline import StreamPipeline, fresh_pipeline, stream_bronze_orders
from tests.conftest import assert_same_rows, duck_connect, normalized_rows


def test_bronze_orders_stream_equals_reference(spark, sf001):
    assert_same_rows(stream_bronze_orders(spark, sf001), duck_connect(sf001), silver.BRONZE_ORDERS_SQL)


def test_incremental_run_equals_batch_silver_and_rerun_adds_nothing(spark, sf001):
    pipeline = fresh_pipeline(spark, sf001, "test-stream")
    pipeline.run()
    for name in ("orders", "customers", "order_items", "order_payments", "products"):
        assert normalized_rows(pipeline.silver(name).collect()) == normalized_rows(
            sp.stream_silver(spark, sf001, name).collect()
        )
    first = sorted(tuple(r) for r in pipeline.table_counts().collect())
    recorded = {(r.dataset, r.rule): r.violations for r in pipeline.rule_counts().collect()}
    expected = {(r.dataset, r.rule): r.violations for r in sp.quality_rule_counts(spark, sf001).collect()}
    assert recorded == expected
    assert pipeline.quarantine().count() == sp.rejected_bronze_rows(spark, sf001).count()
    gold_versions = pipeline.store.versions("gold", "gold_monthly_trends")
    pipeline.run()
    assert pipeline.store.versions("gold", "gold_monthly_trends") == gold_versions
    assert sorted(tuple(r) for r in pipeline.table_counts().collect()) == first


def test_fail_rule_stops_before_silver_is_written(spark, odd):
    # The odd tables hold order rows without a purchase time.
    pipeline = fresh_pipeline(spark, odd, "test-fail")
    pipeline.run_bronze()
    with pytest.raises(Exception, match="valid_purchase_timestamp"):
        pipeline.run_silver()
    assert not pipeline.store.exists("silver", "silver_orders")


def _write_csv(directory: str, name: str, text: str) -> None:
    with open(os.path.join(directory, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_csv_landing_keeps_text_and_lineage(spark):
    directory = tempfile.mkdtemp(prefix="run-")
    # Made-up landing files for the test.
    _write_csv(directory, "2024-01-01_order_payments_dataset.csv",
               'order_id,payment_sequential,payment_type,payment_installments,payment_value\n'
               'a1,1, boleto,,0010.50\n"a2",2,"credit_card","3",""\n')
    _write_csv(directory, "2024-01-01_orders_dataset.csv", "order_id\nzz\n")
    rows = read_landing_csv(spark, directory, FEEDS["order_payments"]).orderBy("order_id").collect()
    assert [tuple(r)[:5] for r in rows] == [("a1", "1", " boleto", None, "0010.50"), ("a2", "2", "credit_card", "3", None)]
    assert {r._source_file for r in rows} == {"2024-01-01_order_payments_dataset.csv"}


def test_csv_with_reordered_header_is_rejected(spark):
    directory = tempfile.mkdtemp(prefix="run-")
    # Made-up landing file whose columns are out of order.
    _write_csv(directory, "x_order_payments_dataset.csv",
               "payment_value,order_id,payment_sequential,payment_type,payment_installments\n9.5,a,1,pix,1\n")
    with pytest.raises(Exception):
        read_landing_csv(spark, directory, FEEDS["order_payments"]).collect()


def test_csv_stream_pipeline_lands_new_files_once(spark):
    landing = tempfile.mkdtemp(prefix="run-")
    # Made-up landing file with one product per row.
    _write_csv(landing, "d1_products_dataset.csv",
               "product_id,product_category_name,product_name_lenght,product_description_lenght,product_photos_qty,"
               "product_weight_g,product_length_cm,product_height_cm,product_width_cm\np1,casa ,10,20,1,100,1,2,3\n")
    pipeline = StreamPipeline(spark, new_run_root(spark, "test-csv"), landing, csv=True)
    pipeline.run_bronze(["products"])
    _write_csv(landing, "d2_products_dataset.csv",
               "product_id,product_category_name,product_name_lenght,product_description_lenght,product_photos_qty,"
               "product_weight_g,product_length_cm,product_height_cm,product_width_cm\np1,moveis,11,20,1,100,1,2,3\n")
    pipeline.run_bronze(["products"])
    pipeline.run_bronze(["products"])
    assert pipeline.bronze("products").count() == 2
    pipeline.run_silver(["products"])
    rows = pipeline.silver("products").collect()
    assert len(rows) == 1 and rows[0].product_id == "p1"


def test_kafka_options_are_secured_and_start_earliest():
    # Made-up endpoint and credentials for the test.
    options = kafka_options("broker:9092", "orders", "user", "secret")
    assert options["startingOffsets"] == "earliest"
    assert options["failOnDataLoss"] == "false"
    assert options["kafka.security.protocol"] == "SASL_SSL"
    assert 'username="user"' in options["kafka.sasl.jaas.config"]


def test_first_seen_flow_keeps_first_rows_across_runs(spark, sf001):
    from shoplake.plans import stream_profile

    # Two arrivals split at the middle of the order files' arrival range.
    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    bounds = orders.selectExpr("min(landed_at) AS lo", "max(landed_at) AS hi").first()
    cut = bounds.lo + (bounds.hi - bounds.lo) / 2
    landing = tempfile.mkdtemp(prefix="run-")
    staging = tempfile.mkdtemp(prefix="run-")

    def stage(df, name):
        out = os.path.join(staging, name)
        df.coalesce(1).write.parquet(out)
        return os.path.join(out, [f for f in os.listdir(out) if f.endswith(".parquet")][0])

    p1 = stage(orders.filter(orders.landed_at < cut), "p1")
    p2 = stage(orders.filter(orders.landed_at >= cut), "p2")
    os.rename(stage(spark.read.parquet(f"{sf001}/order_events.parquet"), "ev"),
              os.path.join(landing, "p1_order_events.parquet"))
    os.rename(p1, os.path.join(landing, "p1_shop_orders.parquet"))
    pipeline = StreamPipeline(spark, new_run_root(spark, "test-first-seen"), landing)
    pipeline.run_bronze(["orders"])
    pipeline.run_silver_first_seen(["orders"])
    os.rename(p2, os.path.join(landing, "p2_shop_orders.parquet"))
    pipeline.run_bronze(["orders"])
    pipeline.run_silver_first_seen(["orders"])
    got = normalized_rows(pipeline.silver_first_seen("orders").collect())
    want = normalized_rows(stream_profile.silver_orders_first_seen(spark, sf001).collect())
    assert got == want


STORED = [
    ("stored_silver_orders_first_seen", "SILVER_ORDERS_FIRST_SEEN_SQL"),
    ("stored_silver_order_items_first_seen", "SILVER_ORDER_ITEMS_FIRST_SEEN_SQL"),
    ("stored_silver_order_payments", "SILVER_ORDER_PAYMENTS_SQL"),
]


@pytest.mark.parametrize("fn,sql", STORED, ids=[s[0] for s in STORED])
def test_stored_silver_matches_reference(spark, sf001, fn, sql):
    from shoplake.streaming import pipeline as p

    assert_same_rows(getattr(p, fn)(spark, sf001), duck_connect(sf001), getattr(silver, sql))


def test_stored_gold_matches_reference(spark, sf001):
    from shoplake.plans import gold
    from shoplake.streaming import pipeline as p

    df = p.stored_gold_payment_breakdown(spark, sf001)
    assert_same_rows(df, duck_connect(sf001), gold.GOLD_PAYMENT_BREAKDOWN_SQL)
    values = [r.total_value for r in df.collect()]
    assert values == sorted(values, reverse=True)


def test_deltas_and_compaction_give_the_one_shot_result(spark, sf001, monkeypatch):
    from shoplake.streaming import silver as streaming_silver

    monkeypatch.setattr(streaming_silver, "COMPACT_EVERY", 2)
    lines = spark.read.parquet(f"{sf001}/order_lines.parquet")
    cuts = sorted(r[0] for r in lines.select("landed_at").distinct().collect())
    edges = [cuts[0], cuts[len(cuts) // 4], cuts[len(cuts) // 2], cuts[3 * len(cuts) // 4], None]
    landing = tempfile.mkdtemp(prefix="run-")
    staging = tempfile.mkdtemp(prefix="run-")
    pipeline = StreamPipeline(spark, new_run_root(spark, "test-deltas"), landing)
    for i in range(4):
        part = lines.filter(lines.landed_at >= edges[i])
        if edges[i + 1] is not None:
            part = part.filter(lines.landed_at < edges[i + 1])
        out = os.path.join(staging, f"p{i}")
        part.coalesce(1).write.parquet(out)
        name = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        os.rename(os.path.join(out, name), os.path.join(landing, f"p{i}_order_lines.parquet"))
        pipeline.run_bronze(["order_items"])
        pipeline.run_silver(["order_items"])
    store = pipeline.store
    assert store.versions("silver", "silver_order_items")[-1] > 0
    got = normalized_rows(pipeline.silver("order_items").collect())
    assert got == normalized_rows(sp.silver_order_items(spark, sf001).collect())


def test_store_never_overwrites_a_failed_attempt(spark):
    from shoplake.sources.tables import TableStore

    root = tempfile.mkdtemp(prefix="run-")
    store = TableStore(spark, root)
    # A folder left by an interrupted write of version 0 (no commit marker).
    os.makedirs(os.path.join(root, "silver", "t", "_v00000000"))
    with open(os.path.join(root, "silver", "t", "_v00000000", "part-0.parquet"), "w") as f:
        f.write("partial")
    df = spark.createDataFrame([("a", 1)], "k string, v int")
    assert store.write_version("silver", "t", df, version=0) == 0
    assert os.path.exists(os.path.join(root, "silver", "t", "_v00000000", "part-0.parquet"))
    assert [tuple(r) for r in store.read("silver", "t").collect()] == [("a", 1)]
    assert store.write_version("silver", "t", df, version=0) == 0
    assert store.versions("silver", "t") == [0]


def test_pipeline_on_an_empty_landing_folder_then_first_files(spark, sf001):
    landing = tempfile.mkdtemp(prefix="run-")
    pipeline = StreamPipeline(spark, new_run_root(spark, "test-empty"), landing)
    pipeline.run_bronze(["products"])
    pipeline.run_silver(["products"])
    assert not pipeline.store.exists("silver", "silver_products")
    staging = tempfile.mkdtemp(prefix="run-")
    spark.read.parquet(f"{sf001}/products.parquet").coalesce(1).write.parquet(os.path.join(staging, "p"))
    part = [f for f in os.listdir(os.path.join(staging, "p")) if f.endswith(".parquet")][0]
    os.rename(os.path.join(staging, "p", part), os.path.join(landing, "d1_products.parquet"))
    pipeline.run_bronze(["products"])
    pipeline.run_silver(["products"])
    assert normalized_rows(pipeline.silver("products").collect()) == normalized_rows(
        sp.silver_products(spark, sf001).collect())


def test_reports_over_stored_silver_equal_reports_over_raw_feeds(spark, sf001):
    from shoplake.plans import reports

    pipeline = fresh_pipeline(spark, sf001, "test-reports")
    pipeline.run()
    for fn in (reports.payment_reconciliation, reports.revenue_by_seller, reports.review_score_by_category,
               reports.orphan_references, sp.gold_revenue_by_region, sp.invalid_email_by_state):
        assert normalized_rows(fn(spark, pipeline).collect()) == normalized_rows(fn(spark, sf001).collect()), fn


def test_live_topic_ingest_round_trips_every_record(spark, sf001):
    from shoplake.streaming.pipeline import live_topic_ingest

    landed = live_topic_ingest(spark, sf001)
    decoded = sp.order_events_decoded(spark, sf001)
    fields = [c for c in decoded.columns if not c.startswith("_kafka_partition")]
    assert normalized_rows(landed.select(*fields).collect()) == normalized_rows(decoded.select(*fields).collect())
    assert landed.filter("_source_file IS NOT NULL").count() == 0
    assert landed.filter("_ingestion_time <> _kafka_timestamp").count() == 0


def test_stream_rule_counts_record_one_batch(spark, sf001):
    from shoplake.streaming.pipeline import STREAM_RULE_COUNTS_SQL, stream_rule_counts

    assert_same_rows(stream_rule_counts(spark, sf001), duck_connect(sf001), STREAM_RULE_COUNTS_SQL)


def test_full_refresh_replaces_the_tables_under_the_same_root(spark, monkeypatch):
    from shoplake.streaming.pipeline import full_refresh

    # Made-up landing files: the first is withdrawn before the refresh.
    header = ("product_id,product_category_name,product_name_lenght,product_description_lenght,product_photos_qty,"
              "product_weight_g,product_length_cm,product_height_cm,product_width_cm\n")
    landing, root = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    _write_csv(landing, "d1_products_dataset.csv", header + "p1,casa,10,20,1,100,1,2,3\n")

    def products_only(pipeline):
        pipeline.run_bronze(["products"])
        pipeline.run_silver(["products"])

    def stored(pipeline):
        return sorted(r.product_id for r in pipeline.silver("products").collect())

    monkeypatch.setattr(StreamPipeline, "run", products_only)
    StreamPipeline(spark, root, landing, csv=True).run()
    _write_csv(landing, "d1_products_dataset.csv", header + "p2,casa,10,20,1,100,1,2,3\n")

    def failing(pipeline):
        products_only(pipeline)
        raise RuntimeError("stopped")

    monkeypatch.setattr(StreamPipeline, "run", failing)
    pipeline = StreamPipeline(spark, root, landing, csv=True)
    with pytest.raises(RuntimeError, match="stopped"):
        full_refresh(pipeline)
    assert stored(pipeline) == stored(StreamPipeline(spark, root, landing, csv=True)) == ["p1"]

    monkeypatch.setattr(StreamPipeline, "run", products_only)
    assert stored(full_refresh(pipeline)) == ["p2"]
    _write_csv(landing, "d3_products_dataset.csv", header + "p3,casa,10,20,1,100,1,2,3\n")
    later = StreamPipeline(spark, root, landing, csv=True)
    later.run()
    assert stored(later) == ["p2", "p3"]
