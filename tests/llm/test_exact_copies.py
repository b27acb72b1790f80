"""Exact copies against plain grouping, also where hashes clash and keys are crowded."""

import pytest
from pyspark.sql import functions as F

from shoplake.llm import exact_copies, lookups
from tests.conftest import assert_same_rows, duck_connect

ROWS = [
    (1, "a"), (2, "b"), (3, "a"), (4, None), (5, ""), (6, "A"), (7, "a "), (8, "a"), (9, "word " * 50_000), (10, "word " * 50_000),
    (11, "é"), (12, "é"), (12, "é"), (None, "a"), (None, "only here"), (None, "without ids"), (None, "without ids"), (13, "ab"),
]


@pytest.fixture(params=["all broadcast", "crowded keys only"])
def join_limits(request, monkeypatch):
    if request.param != "all broadcast":
        monkeypatch.setattr(lookups, "BROADCAST_ROWS", 1)
        monkeypatch.setattr(lookups, "CROWDED_ROWS", 2)


def expected():
    groups = {}
    for doc_id, text in ROWS:
        groups.setdefault(text or "", []).append(doc_id)
    out = []
    for doc_id, text in ROWS:
        group = groups[text or ""]
        keep = max((i for i in group if i is not None), default=None)
        out.append((doc_id, keep, len(group), doc_id == keep))
    return sorted(out, key=repr)


@pytest.mark.parametrize("hash_of", [exact_copies.content_hash, lambda text: F.substring(text, 1, 1)], ids=["md5", "first byte"])
def test_copies_are_equal_byte_for_byte(spark, join_limits, hash_of):
    documents = spark.createDataFrame([(i, t, "x", 1) for i, t in ROWS], "doc_id long, text string, hash string, rows int")
    found = exact_copies.exact_copies(documents, hash_of).collect()
    assert sorted([tuple(row)[:4] for row in found], key=repr) == expected()


def test_empty_table(spark):
    assert exact_copies.exact_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents_match_sql(spark, odd):
    con = duck_connect(odd)
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{odd}/documents.parquet')")
    assert_same_rows(exact_copies.exact_copies_of_documents(spark, odd), con, exact_copies.EXACT_COPIES_SQL)
