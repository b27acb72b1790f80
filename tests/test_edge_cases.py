"""Edge cases on small built rows, run through the stream and batch plans.

All ids, times and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from shoplake.operators.keyed import upsert
from shoplake.operators.quality import violation_counts
from shoplake.plans import batch_profile as bp
from shoplake.plans import gold, silver
from shoplake.sources.events import decode_order_events

T1 = dt.datetime(2024, 1, 1, 1, 0, 0)
T2 = dt.datetime(2024, 1, 2, 1, 0, 0)

ORDER_SCHEMA = (
    "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
    "order_approved_at string, order_delivered_carrier_date string, order_delivered_customer_date string, "
    "order_estimated_delivery_date string, _ingestion_time timestamp, _source_file string, "
    "_kafka_timestamp timestamp, _kafka_offset bigint"
)
ITEM_SCHEMA = (
    "order_id string, order_item_id string, product_id string, seller_id string, shipping_limit_date string, "
    "price string, freight_value string, _ingestion_time timestamp, _source_file string"
)
PRODUCT_SCHEMA = (
    "product_id string, product_category_name string, product_name_lenght string, "
    "product_description_lenght string, product_photos_qty string, product_weight_g string, "
    "product_length_cm string, product_height_cm string, product_width_cm string, "
    "_ingestion_time timestamp, _source_file string"
)


def order(oid, status, arrived, purchase="2024-01-01 10:00:00", approved="2024-01-01 11:00:00",
          delivered="2024-01-05 10:00:00", customer="c1"):
    return (oid, customer, status, purchase, approved, None, delivered, "2024-01-10 00:00:00", arrived,
            "f_orders_dataset.csv", None, None)


def item(oid, n, price, arrived, product="p1", freight="1.00", limit="2024-01-03 00:00:00"):
    return (oid, n, product, "s1", limit, price, freight, arrived, "f_order_items_dataset.csv")


def product(pid, category, arrived=T1):
    return (pid, category, "10", "20", "1", "100", "1", "2", "3", arrived, "f_products_dataset.csv")


def stream_silver(spark, name, rows, schema):
    return silver.current_rows(silver.SPECS[name], spark.createDataFrame(rows, schema))


def test_total_orders_counts_item_rows(spark):
    orders = stream_silver(spark, "orders", [order("o1", "delivered", T1)], ORDER_SCHEMA)
    items = stream_silver(spark, "order_items", [item("o1", str(n), "10.00", T1) for n in (1, 2, 3)], ITEM_SCHEMA)
    products = stream_silver(spark, "products", [product("p1", "casa")], PRODUCT_SCHEMA)
    row = gold.revenue_by_category(items, orders, products).first()
    assert (row.product_category_name, row.total_orders, row.total_revenue) == ("casa", 3, 30.0)


def test_item_numbers_are_unique_only_within_an_order(spark):
    rows = [item("o1", "1", "10.00", T1), item("o2", "1", "12.00", T1)]
    assert stream_silver(spark, "order_items", rows, ITEM_SCHEMA).count() == 2
    batch = bp.deduplicated(bp.ORDER_ITEMS, spark.createDataFrame(rows, ITEM_SCHEMA))
    assert batch.count() == 2


def test_later_status_wins_but_first_seen_keeps_the_first(spark):
    rows = [order("o1", "shipped", T1, delivered=None), order("o1", "delivered", T2)]
    bronze = spark.createDataFrame(rows, ORDER_SCHEMA)
    assert silver.current_rows(silver.ORDERS, bronze).first().order_status == "delivered"
    assert silver.first_seen_rows(silver.ORDERS, bronze).first().order_status == "shipped"


def test_bad_first_price_hides_the_line_only_under_first_seen(spark):
    rows = [item("o1", "1", "0.00", T1), item("o1", "1", "10.00", T2)]
    bronze = spark.createDataFrame(rows, ITEM_SCHEMA)
    assert silver.current_rows(silver.ORDER_ITEMS, bronze).first().price == 10.0
    assert silver.first_seen_rows(silver.ORDER_ITEMS, bronze).count() == 0


def test_older_shipping_limit_never_replaces_the_winner(spark):
    rows = [item("o1", "1", "10.00", T1, limit="2024-01-05 00:00:00"),
            item("o1", "1", "99.00", T2, limit="2024-01-04 00:00:00")]
    assert stream_silver(spark, "order_items", rows, ITEM_SCHEMA).first().price == 10.0


def test_unparsable_price_dropped_null_freight_kept_and_counted(spark):
    rows = [item("o1", "1", "n/a", T1), item("o1", "2", " 5.00", T1, freight=None)]
    bronze = spark.createDataFrame(rows, ITEM_SCHEMA)
    kept = silver.current_rows(silver.ORDER_ITEMS, bronze).collect()
    assert [(r.order_item_id, r.price, r.freight_value) for r in kept] == [("2", 5.0, None)]
    counts = {r.rule: r.violations for r in violation_counts(
        silver.cleaned(silver.ORDER_ITEMS, bronze), silver.ORDER_ITEMS.rules, "order_items").collect()}
    assert counts == {"non_null_order_id": 0, "positive_price": 1, "valid_freight": 1}


def test_missing_purchase_time_fails_stream_but_is_dropped_by_batch(spark):
    rows = [order("o1", "delivered", T1), order("o2", "delivered", T1, purchase="n/a")]
    bronze = spark.createDataFrame(rows, ORDER_SCHEMA)
    with pytest.raises(Exception, match="valid_purchase_timestamp"):
        silver.current_rows(silver.ORDERS, bronze).collect()
    batch = bp.deduplicated(bp.ORDERS, bronze.drop("_kafka_timestamp", "_kafka_offset"))
    assert [r.order_id for r in batch.collect()] == ["o1"]


def test_event_decoding_bad_extra_and_missing_fields(spark):
    # Made-up topic records: a malformed value, extra and missing fields, spaces and reordering.
    values = [
        b"{bad",
        b'{"customer_id": "c1", "order_id":"o1", "channel":"app", "meta":{"v":2}, "order_status":" SHIPPED"}',
        None,
    ]
    records = spark.createDataFrame(
        [(v, "t", 0, i, T1, 0) for i, v in enumerate(values)],
        "value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    rows = decode_order_events(records).orderBy("_kafka_offset").collect()
    assert all(rows[0][c] is None for c in range(8))
    assert (rows[1].order_id, rows[1].customer_id, rows[1].order_status) == ("o1", "c1", " SHIPPED")
    assert rows[1].order_approved_at is None
    assert all(rows[2][c] is None for c in range(8))


def test_quality_flag_first_match(spark):
    rows = [order("o1", "delivered", T1, approved=None, delivered=None),
            order("o2", "delivered", T1, delivered=None), order("o3", "delivered", T1)]
    flags = {r.order_id: r._quality_flag for r in stream_silver(spark, "orders", rows, ORDER_SCHEMA).collect()}
    assert flags == {"o1": "missing_approval", "o2": "not_delivered", "o3": "ok"}


def test_padded_status_counts_in_stream_gold_only(spark):
    rows = [order("o1", " Delivered ", T1)]
    items_rows = [item("o1", "1", "10.00", T1)]
    stream_orders = stream_silver(spark, "orders", rows, ORDER_SCHEMA)
    stream_items = stream_silver(spark, "order_items", items_rows, ITEM_SCHEMA)
    assert gold.monthly_trends(stream_items, stream_orders).count() == 1
    batch_orders = bp.silver_source(bp.ORDERS, spark.createDataFrame(rows, ORDER_SCHEMA))
    batch_items = bp.deduplicated(bp.ORDER_ITEMS, spark.createDataFrame(items_rows, ITEM_SCHEMA))
    assert gold.monthly_trends(batch_items, batch_orders).count() == 0


def test_unknown_product_and_null_category_become_uncategorized(spark):
    orders = stream_silver(spark, "orders", [order("o1", "delivered", T1)], ORDER_SCHEMA)
    items = stream_silver(spark, "order_items", [item("o1", "1", "10.00", T1, product="px"),
                                                 item("o1", "2", "5.00", T1, product="pn")], ITEM_SCHEMA)
    products = stream_silver(spark, "products", [product("pn", None)], PRODUCT_SCHEMA)
    assert products.count() == 0
    rows = gold.revenue_by_category(items, orders, products).collect()
    assert [(r.product_category_name, r.total_orders) for r in rows] == [("uncategorized", 2)]


def test_zip_prefix_loses_leading_zeros(spark):
    rows = [("c1", "u1", "01310", "sao paulo", " SP", "a@b.co", T1, "f_customers_dataset.csv")]
    schema = ("customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
              "customer_city string, customer_state string, customer_email string, "
              "_ingestion_time timestamp, _source_file string")
    row = stream_silver(spark, "customers", rows, schema).first()
    assert (row.customer_zip_code_prefix, row.customer_state) == (1310, "SP")


def test_null_key_merged_twice_gives_one_row(spark):
    rows = [(None, "u1", "01310", "x", "SP", None, T1, "f_customers_dataset.csv")]
    schema = ("customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
              "customer_city string, customer_state string, customer_email string, "
              "_ingestion_time timestamp, _source_file string")
    source = bp.deduplicated(bp.CUSTOMERS, spark.createDataFrame(rows, schema))
    merged = upsert(upsert(source, source, bp.CUSTOMERS.keys), source, bp.CUSTOMERS.keys)
    assert merged.count() == 1


def test_batch_average_counts_null_payments(spark):
    orders = bp.silver_source(bp.ORDERS, spark.createDataFrame([order("o1", "delivered", T1)], ORDER_SCHEMA))
    payments = bp.deduplicated(bp.ORDER_PAYMENTS, spark.createDataFrame(
        [("o1", "1", "boleto", "1", "10.00", T1, "f"), ("o1", "2", "boleto", "1", None, T1, "f")],
        "order_id string, payment_sequential string, payment_type string, payment_installments string, "
        "payment_value string, _ingestion_time timestamp, _source_file string",
    ))
    row = gold.payment_breakdown(payments, orders).first()
    assert (row.total_transactions, row.total_value, row.avg_transaction_value) == (2, 10.0, 5.0)


def test_stale_snapshot_replaces_row_in_batch_merge(spark):
    newer = bp.silver_source(bp.ORDERS, spark.createDataFrame([order("o1", "delivered", T1)], ORDER_SCHEMA))
    stale = bp.silver_source(bp.ORDERS, spark.createDataFrame(
        [order("o1", "shipped", T2, delivered=None)], ORDER_SCHEMA))
    merged = upsert(newer, stale, ["order_id"]).collect()
    assert [(r.order_id, r.order_status) for r in merged] == [("o1", "shipped")]
