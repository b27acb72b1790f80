"""Customer history and order progress: reference SQL, late and repeated arrivals, restarts."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest

from shoplake.sources.tables import TableStore, new_run_root
from shoplake.streaming import history
from shoplake.streaming.bronze import landed_schema, run_bronze
from tests.conftest import assert_same_rows, duck_connect


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_match_reference_sql(spark, request, name):
    folder = request.getfixturevalue(name)
    assert_same_rows(history.customer_history(spark, folder), duck_connect(folder), history.CUSTOMER_HISTORY_SQL)
    assert_same_rows(history.stream_order_progress_by_hour(spark, folder), duck_connect(folder), history.STREAM_ORDER_PROGRESS_BY_HOUR_SQL)


def day(n, hour=0):
    return dt.datetime(2024, 1, n, hour, tzinfo=dt.timezone.utc)


#: Made-up customer files: day of arrival, then id, person, zip prefix, city, state and e-mail of each row.
FILES = {
    1: [("c1", "ann", "01000", "Rio", "RJ", None), ("c2", "bo", "2", "Rio", "RJ", "b@x.y")],
    2: [("c1", "ann", "1000", "Bahia", "BA", None), (None, "who", "1", "Rio", "RJ", None)],
    3: [("c1", "ann", "1000", "Rio", " RJ ", None), ("c2", "bo", "2", "Rio", "RJ", "b@x.y")],
}


@pytest.mark.parametrize("order", [[1, 2, 3], [3, 1, 2], [1, 3, 3, 2]])
def test_a_late_or_repeated_file_gives_the_same_history(spark, order):
    landing, store = tempfile.mkdtemp(prefix="run-"), TableStore(spark, new_run_root(spark, "test-history"))
    schema = landed_schema("shop_customers")
    for step, n in enumerate(order):
        rows = [(*row, "customers_dataset.csv", day(n)) for row in FILES[n]]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{landing}/{step}-shop_customers.parquet")
        run_bronze(store, landing, ["customers"])
        history.extend_customer_history(store)
    found = {(r.customer_id, r.customer_city, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current)
             for r in history.stored_customer_history(store).collect()}
    assert found == {("c1", "Rio", 1, 2, False), ("c1", "Bahia", 2, 3, False), ("c1", "Rio", 3, None, True), ("c2", "Rio", 1, None, True)}


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 1, 0], [2, 0, 1, 1]])
def test_an_earlier_event_moves_an_order_to_an_earlier_hour(spark, order):
    # Made-up topic records: order, status, day and hour.
    events = [[("o1", "Shipped ", 5, 3), ("o2", None, 5, 3)], [("o1", "shipped", 4, 7), ("o2", "shipped", 4, 7)], [("o1", "shipped", 6, 1), (None, "shipped", 1, 1)]]
    landing, store = tempfile.mkdtemp(prefix="run-"), TableStore(spark, new_run_root(spark, "test-progress"))
    for step, n in enumerate(order):
        rows = [(None, bytearray(json.dumps({"order_id": o, "order_status": s}).encode()), "orders", n, k, day(d, h), 0) for k, (o, s, d, h) in enumerate(events[n])]
        spark.createDataFrame(rows, landed_schema("order_events")).coalesce(1).write.parquet(f"{landing}/{step}-order_events.parquet")
        history.extend_order_progress(store, landing)
    found = {(r.hour_start.astimezone(dt.timezone.utc), r.status, r.orders) for r in history.order_progress_by_hour(store).collect()}
    assert found == {(day(4, 7), "shipped", 2), (day(5, 3), None, 1)}
