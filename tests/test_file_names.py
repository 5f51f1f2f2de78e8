"""The object-name rule on hand-picked names."""

from __future__ import annotations

import datetime as dt

import pytest

from aqweave.sources.file_names import parse_file_names, select_year_files

CASES = [
    ("hourly_44201_1999.csv", True, "44201", 1999, "gases"),
    ("Hourly_TEMP_1999.csv", True, "TEMP", 1999, "weather"),
    ("hourly_RH_DP_1999.csv", True, "RH_DP", 1999, "weather"),
    ("hourly_RH_XX_1999.csv", True, "RH_DP", 1999, "weather"),
    ("hourly_88101_1999_v2.csv.gz", True, "88101", 1999, "particulates"),
    ("hourly_42602_2018.csv.bak", True, "42602", 2018, "gases"),
    ("HOURLY_TEMP_1999.csv", False, None, None, None),
    ("daily_TEMP_1999.csv", False, None, None, None),
    ("x/hourly_TEMP_1999.csv", False, None, None, None),
    ("hourly_temp_1999.csv", False, None, None, None),
    ("hourly_SPEC_1999.csv", False, None, None, None),
    ("hourly_PM10SPEC_2016.csv", False, None, None, None),
    ("hourly_TEMP.csv", False, None, None, None),
    ("hourly_RH_1999.csv", False, None, None, None),
    ("hourly_TEMP_19x9.csv", False, None, None, None),
    ("hourly_TEMP_0.csv", False, None, None, None),
    ("_SUCCESS", False, None, None, None),
    ("hourly", False, None, None, None),
    ("", False, None, None, None),
]


@pytest.fixture(scope="module")
def listing(spark):
    ts = dt.datetime(2020, 1, 1)
    rows = [(name, 10, ts, f"e{i}") for i, (name, *_rest) in enumerate(CASES)]
    return spark.createDataFrame(rows, "object_key string, size_bytes bigint, last_modified timestamp, etag string")


def test_rule_cases(listing):
    got = {r.object_key: tuple(r)[1:] for r in parse_file_names(listing).collect()}
    for name, accepted, code, year, family in CASES:
        assert got[name] == (accepted, code, year, family), name


def test_select_years(listing):
    picked = {r.object_key for r in select_year_files(listing, [2018]).collect()}
    assert picked == {"hourly_42602_2018.csv.bak"}
    assert select_year_files(listing, []).count() == 0
    both = select_year_files(listing, [1999, 2018])
    assert both.columns == ["object_key", "code", "source_year", "family", "size_bytes", "last_modified"]
    assert both.count() == 6
