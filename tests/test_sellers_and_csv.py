"""Seller reports, reports side by side, and CSV files read by their own headers."""

from __future__ import annotations

import pytest
from shoplake.sources.feeds import FEEDS, arrival_time, land_csv, landed_table, read_landing_csv


def test_csv_text_arrives_as_written_whatever_the_header(spark, tmp_path):
    (tmp_path / "in").mkdir()
    # Made-up sellers: a line break, a separator and quotes within a city, and a file without states.
    (tmp_path / "in" / "d1_sellers_dataset.csv").write_text('seller_city,seller_id,seller_state\n"sao\npaulo, ""centro""",s1,SP\n"",s2,\n')
    (tmp_path / "in" / "d2_sellers_dataset.csv").write_text("seller_id,seller_city\ns3, rio \n")
    land_csv(spark, str(tmp_path / "in"), str(tmp_path / "landed"), arrival_time())
    rows = landed_table(spark, str(tmp_path / "landed"), "sellers")
    assert {(r.seller_id, r.seller_city, r.seller_state, r.landing_file) for r in rows.collect()} == {
        ("s1", 'sao\npaulo, "centro"', "SP", "d1_sellers_dataset.csv"), ("s2", None, None, "d1_sellers_dataset.csv"),
        ("s3", " rio ", None, "d2_sellers_dataset.csv"),
    }
    assert read_landing_csv(spark, str(tmp_path / "in"), FEEDS["products"], strict_header=False).count() == 0
