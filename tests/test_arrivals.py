"""Loads that must not lose, shift or repeat rows, whatever arrives and whatever fails. All rows are made up."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shoplake.functions.text import parse_double, parse_int
from shoplake.plans import jobs
from shoplake.sources.events import decode_order_events
from shoplake.sources.feeds import FEEDS, landed_table, read_landing_csv
from shoplake.sources.tables import TableStore, new_run_root
from shoplake.streaming import silver as streaming_silver
from shoplake.streaming.bronze import BRONZE_TABLES, landed_file_flow, run_flow, topic_flow
from shoplake.streaming.pipeline import StreamPipeline


def folder():
    return tempfile.mkdtemp(prefix="run-")


def test_streams_and_batches_find_the_same_files(spark, sf001):
    landing = folder()
    products = spark.read.parquet(f"{sf001}/products.parquet")
    products.repartition(3).write.parquet(f"{landing}/products.parquet")
    products.limit(5).write.parquet(f"{landing}/day2_products.parquet")
    pipeline = StreamPipeline(spark, new_run_root(spark, "test-parts"), landing)
    pipeline.run_bronze(["products"])
    total = products.count() + 5
    assert pipeline.bronze("products").count() == total == landed_table(spark, landing, "products").count()


def test_csv_columns_bind_by_each_files_own_header(spark):
    landing = folder()
    files = {
        "d1_sellers_dataset.csv": "seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,01000,sao paulo,SP\n",
        "d2_sellers_dataset.csv": "seller_state,seller_id,extra\nRJ,s2,more\n",
    }
    for name, text in files.items():
        with open(os.path.join(landing, name), "w", encoding="utf-8") as file:
            file.write(text)
    store = TableStore(spark, folder())
    jobs.ingest_landing_dir(store, landing, ["sellers"])
    rows = store.read_appended("bronze", "sellers").orderBy("seller_id").collect()
    assert [(r.seller_id, r.seller_city, r.seller_state, r.extra) for r in rows] == [("s1", "sao paulo", "SP", None), ("s2", None, "RJ", "more")]
    assert read_landing_csv(spark, landing, FEEDS["geolocation"], strict_header=False).count() == 0


def test_numbers_and_events_are_read_strictly(spark):
    texts = spark.createDataFrame([("5\n",), ("1e400",), (" 5 ",)], "t string")
    assert [tuple(r) for r in texts.select(parse_int("t"), parse_double("t")).collect()] == [(None, None), (None, None), (5, 5.0)]
    values = ["{'order_id':'o1'}", '{"order_id":"o1"} junk', ' {"order_id":"o1"} ']
    events = spark.createDataFrame([(v,) for v in values], "value string").select(
        F.col("value").cast("binary").alias("value"), F.current_timestamp().alias("timestamp"), F.lit(0).alias("partition"), F.lit(0).alias("offset"))
    assert [r.order_id for r in decode_order_events(events).collect()] == [None, None, "o1"]


def test_a_flow_can_join_later(spark, sf001):
    late, once = (StreamPipeline(spark, new_run_root(spark, "test-flows"), sf001) for _ in range(2))
    run_flow(late.store, BRONZE_TABLES["orders"], "events", topic_flow(spark, sf001))
    late.run_silver(["orders"])
    run_flow(late.store, BRONZE_TABLES["orders"], "files", landed_file_flow(spark, sf001, "orders"))
    late.run_silver(["orders"])
    once.run_bronze(["orders"])
    once.run_silver(["orders"])
    assert late.silver("orders").exceptAll(once.silver("orders")).count() == 0
    assert late.silver("orders").count() == once.silver("orders").count()


@pytest.mark.parametrize("broken", ["_commit", "_record"])
def test_a_repeated_batch_records_quality_once(spark, sf001, monkeypatch, broken):
    pipeline = StreamPipeline(spark, new_run_root(spark, "test-replay"), sf001)
    pipeline.run_bronze(["order_items"])

    def fail(*args):
        raise OSError("disk lost")

    with monkeypatch.context() as patch:
        patch.setattr(streaming_silver, broken, fail)
        with pytest.raises(Exception, match="disk lost"):
            pipeline.run_silver(["order_items"])
    pipeline.run_silver(["order_items"])
    clean = StreamPipeline(spark, new_run_root(spark, "test-replay"), sf001)
    clean.run_bronze(["order_items"])
    clean.run_silver(["order_items"])
    assert pipeline.quarantine().count() == clean.quarantine().count() > 0
    assert sorted(map(tuple, pipeline.rule_counts().collect())) == sorted(map(tuple, clean.rule_counts().collect()))


def test_gold_catches_up_after_a_failure(spark, sf001, monkeypatch):
    pipeline = StreamPipeline(spark, new_run_root(spark, "test-gold"), sf001)

    def fail(self):
        raise OSError("disk lost")

    with monkeypatch.context() as patch:
        patch.setattr(StreamPipeline, "run_gold", fail)
        with pytest.raises(OSError):
            pipeline.run()
    pipeline.run()
    assert pipeline.store.read("gold", "gold_revenue_by_category").count() > 0
    versions = pipeline.store.versions("gold", "gold_revenue_by_category")
    pipeline.run()
    assert pipeline.store.versions("gold", "gold_revenue_by_category") == versions
