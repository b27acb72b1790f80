"""Unit tests of the column functions and table operators on small built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplake.functions.email import email_is_valid
from shoplake.functions.text import parse_double, parse_int, parse_utc_timestamp, utc_month, utc_year
from shoplake.operators.keyed import apply_changes, first_per_key, latest_per_key, upsert
from shoplake.operators.quality import Rule, enforce, rejected_rows, violation_counts


def test_timestamp_shapes(spark):
    rows = [("2023-01-05 10:11:12",), ("2023-01-05T10:11:12",), (" 2023-01-05 ",), ("2023-02-30",),
            ("n/a",), (None,), ("2023-1-5",), ("2023-01-05 10:11",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_utc_timestamp("s")).collect()]
    assert got[:3] == [dt.datetime(2023, 1, 5, 10, 11, 12), dt.datetime(2023, 1, 5, 10, 11, 12),
                       dt.datetime(2023, 1, 5)]
    assert got[3:] == [None] * 5


def test_calendar_parts_are_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([("2023-12-31 23:30:00",)], "s string").select(parse_utc_timestamp("s").alias("t"))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert tuple(df.select(utc_year("t"), utc_month("t")).first()) == (2023, 12)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_numbers(spark):
    rows = [(" 158.23",), ("-5.00",), ("0.00",), ("n/a",), (None,), ("1.5d",), ("NaN",), ("3.0",), ("01310",)]
    df = spark.createDataFrame(rows, "s string")
    assert [r[0] for r in df.select(parse_double("s")).collect()] == [
        158.23, -5.0, 0.0, None, None, None, None, 3.0, 1310.0]
    assert [r[0] for r in df.select(parse_int("s")).collect()] == [
        None, None, None, None, None, None, None, None, 1310]


def test_email_pattern(spark):
    valid = ["a.b+c@x.co", "a@b.co\n", "ABC_9%@Mail-1.example.COM"]
    invalid = [None, "", "a@b", "a@b.c", "a b@x.co", "é@x.co", "a@b.co\r\n", " a@b.co", "a@b.co\n\n"]
    df = spark.createDataFrame([(v,) for v in valid + invalid], "e string")
    got = [r[0] for r in df.select(email_is_valid("e")).collect()]
    assert got == [True] * len(valid) + [False] * len(invalid)


RULES = (
    Rule("non_null_id", "id IS NOT NULL", "drop"),
    Rule("positive", "v > 0", "drop"),
    Rule("has_time", "t IS NOT NULL", "fail"),
    Rule("small", "v < 100", "warn"),
)


def test_rule_counts_treat_null_as_violation(spark):
    df = spark.createDataFrame([("a", 5, 1), (None, None, 1), ("b", 500, 1)], "id string, v int, t int")
    counts = {r.rule: r.violations for r in violation_counts(df, RULES, "d").collect()}
    assert counts == {"non_null_id": 1, "positive": 1, "has_time": 0, "small": 2}
    kept = enforce(df, RULES, "d").collect()
    assert sorted(r.id for r in kept) == ["a", "b"]
    rejected = rejected_rows(df, RULES, "d").collect()
    assert [r.failed_rules for r in rejected] == [["non_null_id", "positive"]]


def test_fail_beats_drop(spark):
    # The only failing row would also be dropped; the run must still fail.
    df = spark.createDataFrame([("a", 5, 1), (None, 5, None)], "id string, v int, t int")
    with pytest.raises(Exception, match="has_time"):
        enforce(df, RULES, "d").collect()


def test_latest_per_key_null_loses_and_null_keys_group(spark):
    df = spark.createDataFrame(
        [("k", None, "x"), ("k", 1, "a"), ("k", 1, "b"), (None, 2, "n1"), (None, 3, "n2")],
        "k string, s int, v string",
    )
    got = {r.k: (r.s, r.v) for r in latest_per_key(df, ["k"], ["s"]).collect()}
    assert got == {"k": (1, "b"), None: (3, "n2")}
    first = {r.k: (r.s, r.v) for r in first_per_key(df, ["k"], ["s"]).collect()}
    assert first == {"k": (1, "a"), None: (2, "n1")}


def test_upsert_source_wins_and_null_keys_match(spark):
    target = spark.createDataFrame([("a", 5), (None, 1), ("b", 2)], "k string, v int")
    source = spark.createDataFrame([("a", 3), (None, None)], "k string, v int")
    got = sorted(upsert(target, source, ["k"]).collect(), key=repr)
    assert sorted(got, key=repr) == sorted([("a", 3), (None, None), ("b", 2)], key=repr)
    again = upsert(upsert(target, source, ["k"]), source, ["k"])
    assert again.count() == 3


def test_apply_changes_keeps_higher_sequence(spark):
    target = spark.createDataFrame([("a", 5, "new")], "k string, seq int, v string")
    late = spark.createDataFrame([("a", 3, "old"), ("b", 1, "x")], "k string, seq int, v string")
    got = {r.k: r.v for r in apply_changes(target, late, ["k"], ["seq"]).collect()}
    assert got == {"a": "new", "b": "x"}


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(0, 3)), st.sampled_from("xyz")),
    min_size=1, max_size=12,
)


@settings(max_examples=15, deadline=None)
@given(rows=rows_strategy, split=st.integers(0, 12))
def test_changes_in_any_split_give_one_result(spark, rows, split):
    schema = "k string, s int, v string"
    whole = spark.createDataFrame(rows, schema)
    first = spark.createDataFrame(rows[:split], schema)
    rest = spark.createDataFrame(rows[split:], schema)
    stepwise = apply_changes(latest_per_key(first, ["k"], ["s"]), rest, ["k"], ["s"])
    once = latest_per_key(whole, ["k"], ["s"])
    assert sorted(stepwise.collect(), key=repr) == sorted(once.collect(), key=repr)
    replay = apply_changes(once, whole, ["k"], ["s"])
    assert sorted(replay.collect(), key=repr) == sorted(once.collect(), key=repr)


def test_kept_plus_rejected_is_everything(spark, sf001):
    from shoplake.plans import silver
    from shoplake.plans.stream_profile import stream_bronze

    for name, spec in silver.SPECS.items():
        if name == "orders":
            continue
        clean = silver.cleaned(spec, stream_bronze(spark, sf001, name))
        kept = enforce(clean, spec.rules, spec.dataset).count()
        rejected = rejected_rows(clean, spec.rules, spec.dataset).count()
        assert kept + rejected == clean.count()
        assert clean.filter(F.lit(True)).count() == stream_bronze(spark, sf001, name).count()


def test_left_lookup_matches_left_join_with_null_keys(spark):
    from shoplake.operators.keyed import left_lookup

    rows = spark.createDataFrame([("a", 1), (None, 2), ("b", 3), (None, 4)], "k string, v int")
    lookup = spark.createDataFrame([("a", "A"), (None, "N")], "k string, name string")
    got = [tuple(r) for r in left_lookup(rows, lookup, "k").select("k", "v", "name").collect()]
    want = [tuple(r) for r in rows.join(lookup, "k", "left").select("k", "v", "name").collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_duplicate_counts_distinguish_null_empty_and_text(spark):
    from shoplake.plans.reports import _duplicate_counts

    rows = [("a", None), ("a", None), ("a", ""), ("a", "null"), ("a", " null"), ("A", None), (None, None),
            (None, None), ('a"', "x"), ("a", '"x')]
    df = spark.createDataFrame(rows, "c1 string, c2 string")
    r = _duplicate_counts(df, "t").first()
    assert (r.total_rows, r.distinct_rows, r.duplicate_rows) == (10, 8, 2)


@settings(max_examples=15, deadline=None)
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(["a", "b"])),
                               st.one_of(st.none(), st.integers(-2, 200))), min_size=0, max_size=20))
def test_kept_and_rejected_partition_the_input(spark, rows):
    rules = (Rule("non_null_id", "id IS NOT NULL", "drop"), Rule("positive", "v > 0", "drop"),
             Rule("small", "v < 100", "warn"))
    df = spark.createDataFrame(rows, "id string, v int")
    kept = enforce(df, rules, "d").collect()
    rejected = rejected_rows(df, rules, "d").collect()
    assert len(kept) + len(rejected) == len(rows)
    counts = {r.rule: r.violations for r in violation_counts(df, rules, "d").collect()}
    assert counts["non_null_id"] == sum(1 for r in rejected if "non_null_id" in r.failed_rules)
    assert counts["positive"] == sum(1 for r in rejected if "positive" in r.failed_rules)
