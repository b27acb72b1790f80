"""Strict typing, named tables and strict decoding of order events."""

from __future__ import annotations

import pytest

from shoplake.plans import jobs, typing_check
from shoplake.sources.events import decode_order_events
from shoplake.sources.named_tables import NamedTables
from shoplake.sources.tables import TableStore, new_run_root
from shoplake.streaming.bronze import TOPIC_RECORD_SCHEMA
from shoplake.streaming.pipeline import StreamPipeline
from tests.conftest import assert_same_rows, duck_connect


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_unreadable_texts_match_reference_sql(spark, request, name):
    folder = request.getfixturevalue(name)
    assert_same_rows(typing_check.unreadable_silver_texts(spark, folder), duck_connect(folder), typing_check.UNREADABLE_SILVER_TEXTS_SQL)


def test_a_strict_run_publishes_nothing(spark, sf001, odd):
    assert typing_check.unreadable_silver_texts(spark, odd).count() > 0
    pipeline = StreamPipeline(spark, new_run_root(spark, "test-strict"), odd, strict=True)
    with pytest.raises(typing_check.UnreadableText, match="can't be typed"):
        pipeline.run()
    assert pipeline.rule_counts().count() == pipeline.quarantine().count() == 0
    with pytest.raises(FileNotFoundError):
        pipeline.silver("orders")
    readable = StreamPipeline(spark, new_run_root(spark, "test-strict"), sf001, strict=True)
    readable.run_bronze(["customers"])
    readable.run_silver(["customers"])
    assert readable.silver("customers").count() > 0

    store = TableStore(spark, new_run_root(spark, "test-strict"))
    with pytest.raises(typing_check.UnreadableText):
        jobs.run_daily(store, odd, strict=True)
    assert not any(store.exists("silver", t) for t in ("orders", "orders_items", "customers"))


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_the_daily_run_fills_named_tables(spark, sf001, file_format):
    found = jobs.named_tables_run(spark, sf001, file_format).collect()
    counts = {(r.layer, r.table_name): r.row_count for r in found}
    expected = {tuple(r)[:2]: r[2] for r in duck_connect(sf001).sql(jobs.BATCH_DAILY_RUN_SQL).fetchall()}
    assert counts == expected and len(counts) == 18
    types = {(r.table_name, r.column_name): r.data_type for r in found if r.layer == "silver"}
    assert types["orders", "order_purchase_timestamp"] == "timestamp" and types["customers", "customer_zip_code_prefix"] == "int"
    nulls = duck_connect(sf001).sql("SELECT count(*) FROM sellers WHERE seller_state IS NULL").fetchall()[0][0]
    assert [r.null_rows for r in found if (r.layer, r.table_name, r.column_name) == ("bronze", "sellers", "seller_state")] == [nulls]


def test_a_named_table_is_replaced_by_a_query_that_reads_it(spark):
    tables = NamedTables(spark, new_run_root(spark, "test-names"))
    tables.append("gold", "made_up", spark.range(3))
    tables.append("gold", "made_up", spark.range(3, 5))
    before = tables.read("gold", "made_up")
    tables.overwrite("gold", "made_up", before.filter("id > 1"))
    assert sorted(r.id for r in spark.table("gold.made_up").collect()) == [2, 3, 4]
    tables.overwrite("gold", "made_up", spark.table("gold.made_up").selectExpr("id", "'x' AS more"))
    assert spark.table("gold.made_up").columns == ["id", "more"]
    other = NamedTables(spark, new_run_root(spark, "test-names"))
    assert not other.exists("gold", "made_up")


def test_only_a_single_object_is_an_order_event(spark):
    # Made-up record values; the first three are whole.
    values = ['{"order_id":"o1"}', ' {"order_id": "o1", "meta": {"a": [1]}}\n', '{"x": "}{", "order_id":"o1"}', '{"order_id":"o1"}{}', '{"order_id":"o1"} junk }',
              '{"order_id":"o1"},{"order_id":"o2"}', '[{"order_id":"o1"}]', '{"order_id":"o1"', '"o1"', "", None, "{'order_id':'o1'}", '{"order_id":"o1"}]', '{"order_id":"o1"}] [']
    rows = [(None, None if v is None else bytearray(v.encode()), "t", 0, k, None, 0) for k, v in enumerate(values)]
    found = decode_order_events(spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)).collect()
    assert [k for k, r in enumerate(found) if r.order_id is not None] == [0, 1, 2]
