"""The object-name rule on names built from parts, so that the expected answer is known."""

from __future__ import annotations

import datetime as dt
import itertools

from aqweave import catalog
from aqweave.operators.stats import weekly_stats
from aqweave.operators.ingest import ingest_readings
from aqweave.sources.file_names import parse_file_names, tag_source
from aqweave.sources.tables import load_table

STARTS = {"hourly": True, "Hourly": True, "hourlyX": True, "HOURLY": False, "daily": False, "x/hourly": False, "": False}
CODES = {"TEMP": "TEMP", "88101": "88101", "RH_DP": "RH_DP", "RH_XX": "RH_DP", "RH_": "RH_DP", "temp": None, "SPEC": None, "RH": None}
YEARS = {"2015": 2015, " 2017": 2017, "+7": 7, "-3": -3, "0": None, "000": None, "20x8": None, "": None, "99999999999": None}
ENDS = ["", ".csv", ".csv.gz", "_v2.csv", "_", "."]


def test_generated_names(spark):
    expected = {}
    for (start, known), (token, code), (text, year), end in itertools.product(STARTS.items(), CODES.items(), YEARS.items(), ENDS):
        accepted = bool(known and code and year)
        expected[f"{start}_{token}_{text}{end}"] = (accepted, code, year, catalog.FAMILY_OF[code]) if accepted else (False, None, None, None)
    now = dt.datetime(2020, 1, 1)
    listing = spark.createDataFrame([(n, 1, now, "e") for n in expected], "object_key string, size_bytes bigint, last_modified timestamp, etag string")
    got = {r.object_key: tuple(r)[1:] for r in parse_file_names(listing).collect()}
    assert got == expected
    tagged = {r.object_key: (r.code, r.source_year) for r in tag_source(listing, "object_key").collect()}
    assert tagged == {name: fields[1:3] for name, fields in expected.items() if fields[0]}


def test_defining_a_query_runs_no_job(spark, small_dir):
    raw = load_table(spark, small_dir, "hourly_readings")
    spark.sparkContext.setJobGroup("define", "define a query")
    weekly_stats(ingest_readings(raw))
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("define")
