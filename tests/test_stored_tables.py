"""Refreshing, publishing and resumable year runs over stored daily tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aqweave.operators.daily import daily_joined
from aqweave.operators.ingest import ingest_readings
from aqweave.plans import jobs, publish
from aqweave.sources.tables import load_table

VALUE_COLS = ["source_year", "state_name", "county_name", "site_num", "date_GMT", "pressure_avg",
              "relative_humidity_avg", "temperature_avg", "winds_avg", "CO_avg", "SO2_avg", "NO2_avg",
              "ozone_avg", "GMT_year", "GMT_month"]


def rows(df, cols=VALUE_COLS):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


@pytest.fixture(scope="module")
def raw(spark, small_dir):
    return load_table(spark, small_dir, "hourly_readings").cache()


@pytest.fixture(scope="module")
def expected(raw):
    return rows(daily_joined(ingest_readings(raw), "gases"))


def _year(col="file_name"):
    return F.regexp_extract(col, r"_(\d{4})", 1).cast("int")


def test_daily_job_loads_all_years(spark, raw, expected, scratch):
    table = jobs.daily_job(spark, raw, f"{scratch}/gases", "gases")
    assert rows(table) == expected
    ids = sorted(r[0] for r in table.select("gases_rec_id").collect())
    assert ids == list(range(1, len(expected) + 1))
    first = sorted(map(tuple, table.collect()))
    again = jobs.daily_job(spark, raw, f"{scratch}/gases", "gases")
    assert sorted(map(tuple, again.collect())) == first


def test_refresh_replaces_only_chosen_years(spark, raw, expected, scratch):
    table = f"{scratch}/gases"
    old = raw.where((_year() <= 2016) | (F.substring("date_gmt", 6, 2) <= "06"))
    before = jobs.daily_job(spark, old, table, "gases")
    kept_before = {tuple(r) for r in before.where("source_year <= 2017").collect()}
    assert kept_before
    after = publish.refresh_years(spark, raw, table, [2018, 2019])
    kept_after = {tuple(r) for r in after.where("source_year <= 2017").collect()}
    assert kept_after == kept_before
    fresh = [r for r in expected if r[0] in (2018, 2019)]
    assert rows(after.where("source_year >= 2018")) == fresh
    ids = [r[0] for r in after.select("gases_rec_id").collect()]
    assert len(ids) == len(set(ids)) and min(ids) > 0
    once = sorted(map(tuple, after.collect()))
    twice = publish.refresh_years(spark, raw, table, [2018, 2019])
    assert sorted(map(tuple, twice.collect())) == once


def test_refresh_removes_a_year_without_rows(spark, raw, scratch):
    table = f"{scratch}/gases"
    jobs.daily_job(spark, raw, table, "gases")
    without_2019 = raw.where(_year() != 2019)
    after = publish.refresh_years(spark, without_2019, table, [2019])
    assert after.where("source_year = 2019").count() == 0
    assert after.where("source_year = 2018").count() > 0


def test_publish_refuses_empty_staging(spark, raw, expected, scratch):
    staging = {"gases": f"{scratch}/staging_g"}
    published = {"gases": f"{scratch}/published_g"}
    jobs.daily_job(spark, raw.where(_year() <= 2016), published["gases"], "gases")
    old = sorted(map(tuple, publish.read_daily(spark, published["gases"], "gases").collect()))
    jobs.daily_job(spark, raw, staging["gases"], "gases")
    staged = sorted(map(tuple, publish.read_daily(spark, staging["gases"], "gases").collect()))
    out = publish.publish_daily(spark, staging, published)
    assert sorted(map(tuple, out.collect())) == staged != old
    assert publish.read_daily(spark, staging["gases"], "gases").count() == 0
    again = publish.publish_daily(spark, staging, published)
    assert sorted(map(tuple, again.collect())) == staged


def test_resume_after_a_stop(spark, raw, expected, scratch, monkeypatch):
    tables = {"gases": f"{scratch}/rg", "particulates": f"{scratch}/rp"}
    progress = f"{scratch}/progress"
    real = jobs.load_daily
    calls = {"n": 0}

    def failing(spark_, readings, path, family, years=None, report_folder=None):
        calls["n"] += 1
        if calls["n"] == 4:
            raise RuntimeError("stopped")
        return real(spark_, readings, path, family, years, report_folder)

    monkeypatch.setattr(publish, "load_daily", failing)
    with pytest.raises(RuntimeError):
        publish.resume_year_run(spark, raw, tables, progress)
    monkeypatch.setattr(publish, "load_daily", real)
    done = publish.finished_years(spark, progress)
    assert len(done) == 1
    final = publish.resume_year_run(spark, raw, tables, progress)
    assert rows(final) == expected
    ids = [r[0] for r in final.select("gases_rec_id").collect()]
    assert len(ids) == len(set(ids))
    final_rows = sorted(map(tuple, final.collect()))
    restarted = publish.resume_year_run(spark, raw, tables, progress)
    assert sorted(map(tuple, restarted.collect())) == final_rows


def test_daily_jobs_load_each_family_from_one_ingest(spark, raw, expected, scratch):
    tables = jobs.daily_jobs(spark, raw, {f: f"{scratch}/{f}" for f in ("gases", "particulates")}, work_folder=f"{scratch}/work")
    assert rows(tables["gases"]) == expected
    assert tables["particulates"].count() > 0
