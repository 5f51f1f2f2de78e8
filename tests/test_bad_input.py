"""Damaged archives, odd number texts, site texts that are no number, and re-issued objects."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from aqweave import runs
from aqweave.functions.parsing import finite_double, hour_of
from aqweave.plans.jobs import load_daily
from aqweave.plans.publish import publish
from aqweave.plans.revisions import merge_revisions
from aqweave.operators.ingest import READINGS_DDL, ingest_readings
from aqweave.sources.archives import bad_archives, scan_zip
from aqweave.sources.tables import load_table


def archive(damaged: bool) -> bytearray:
    """A zip of one CSV member; damaging it is deliberate, to test that it is skipped."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("hourly_TEMP_2020.csv", "State Code,County Code\n" + "04,510\n" * 500)
    data = bytearray(out.getvalue())
    if damaged:
        data[60] ^= 0xFF
    return data


def test_damaged_archive_is_reported_and_skipped(spark):
    rows = [("good", archive(False)), ("damaged", archive(True)), ("text", bytearray(b"not a zip")), ("none", None)]
    archives = spark.createDataFrame(rows, "path string, content binary").withColumn("length", F.length("content"))
    assert scan_zip(archives).count() == 500
    assert {r["path"] for r in bad_archives(archives).collect()} == {"damaged", "text", "none"}


def test_only_plain_numbers_and_hours_with_a_colon(spark):
    texts = {"12.5": 12.5, " -3 ": -3.0, "1e2": 100.0, ".5": 0.5, "7.": 7.0, "12.5d": None, "7f": None, "0x1p3": None, "NaN": None, "1e999": None, "": None}
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", finite_double("t")).collect()
    assert {r[0]: r[1] for r in got} == texts
    hours = {"13:00": 13, "07:30": 7, "13": None, "x:00": None, "": None}
    got = spark.createDataFrame([(t,) for t in hours], "t string").select("t", hour_of("t")).collect()
    assert {r[0]: r[1] for r in got} == hours


def test_site_text_that_is_no_number_does_not_stop_the_load(spark, small_dir, scratch):
    readings = ingest_readings(load_table(spark, small_dir, "hourly_readings"))
    whole = load_daily(spark, readings, f"{scratch}/whole", "gases")
    odd = readings.withColumn("site_num", F.when(F.col("date_GMT") < "2017-01-01", F.lit("A12")).otherwise(F.col("site_num")))
    table = load_daily(spark, odd, f"{scratch}/odd", "gases", report_folder=f"{scratch}/reports")
    assert 0 < table.count() == whole.where("date_GMT >= '2017-01-01'").count()
    assert spark.read.parquet(f"{scratch}/reports/rejected").count() > 0


def test_site_texts_with_one_number_stay_two_rows(spark, scratch):
    day = dt.date(2018, 1, 1)
    rows = [(code, 2018, "S", "C", site, 1.0, 2.0, day, 5, value, None) for site, value in (("27", 1.0), ("0027", 3.0)) for code in ("TEMP", "42401")]
    readings = spark.createDataFrame(rows, READINGS_DDL)
    for years in (None, [2018]):
        table = load_daily(spark, readings, f"{scratch}/table", "gases", years, f"{scratch}/reports")
        assert [tuple(r) for r in table.select("gases_rec_id", "site_num", "SO2_avg").orderBy("gases_rec_id").collect()] == [(1, 27, 1.0), (2, 27, 3.0)]


@pytest.mark.parametrize("family", ["gases", "particulates"])
def test_publishing_ignores_the_session_overwrite_mode(spark, small_dir, scratch, family):
    readings = ingest_readings(load_table(spark, small_dir, "hourly_readings"))
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        load_daily(spark, readings, f"{scratch}/published", family)
        staged = load_daily(spark, readings.where("source_year = 2017"), f"{scratch}/staging", family).collect()
        published = publish(spark, f"{scratch}/staging", f"{scratch}/published", family)
        id_col = published.columns[0]
        assert sorted(published.collect()) == sorted(staged)
        assert spark.read.parquet(f"{scratch}/published").select(F.min(id_col)).first()[0] == 1
        files = published.groupBy(F.input_file_name()).agg(F.collect_list(id_col).alias("ids")).collect()
        assert all(r["ids"] == sorted(r["ids"]) for r in files)
        assert publish(spark, f"{scratch}/staging", f"{scratch}/published", family).count() == len(staged)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_merging_a_reissued_object_twice_changes_nothing(spark, small_dir, scratch):
    raw = load_table(spark, small_dir, "hourly_readings")
    first, reissued = raw.where(~F.col("file_name").contains("_v2")), raw.where(F.col("file_name").contains("_v2"))
    merge_revisions(spark, first, f"{scratch}/rows")
    once = sorted(merge_revisions(spark, reissued, f"{scratch}/rows").collect(), key=str)
    assert sorted(merge_revisions(spark, reissued, f"{scratch}/rows").collect(), key=str) == once
    assert sorted(runs.latest_revision_readings(spark, small_dir).collect(), key=str) == once
