"""Hand-checked results on the golden rows, read from real CSV objects."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aqweave.operators.daily import daily_joined, daily_mean
from aqweave.operators.hourly import hourly_joined, hourly_wide
from aqweave.operators.ingest import ingest_readings, quarantine_bad_readings
from aqweave.operators.trends import gas_trend, particulate_trend, weather_trend
from aqweave.sources.csv_objects import scan_csv
from tests.fixtures import golden_raw, write_golden_csv

D = dt.date


@pytest.fixture(scope="module")
def raw_csv(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("golden")
    write_golden_csv(str(folder))
    return scan_csv(spark, str(folder))


@pytest.fixture(scope="module")
def readings(raw_csv):
    return ingest_readings(raw_csv).cache()


@pytest.fixture(scope="module")
def catalog_table(spark):
    rows = [("42401", "gases", "SO2", "SO2", "ppb"), ("TEMP", "weather", "temperature", "Temperature", "F"),
            ("88101", "particulates", "PM2point5_FRM", "PM2.5 FRM", "ug")]
    return spark.createDataFrame(rows, "code string, family string, column_name string, label string, unit string")


def test_csv_scan_keeps_trailing_space_and_reads_all_rows(raw_csv):
    assert raw_csv.count() == 21
    names = {r[0] for r in raw_csv.select("parameter_name").collect()}
    assert "Relative Humidity " in names


def test_csv_and_table_rows_agree(spark, raw_csv):
    assert sorted(map(tuple, ingest_readings(raw_csv).collect()), key=str) == \
        sorted(map(tuple, ingest_readings(golden_raw(spark)).collect()), key=str)


def test_daily_gases(readings):
    rows = {(r.site_num, r.date_GMT): r for r in daily_joined(readings, "gases").collect()}
    assert set(rows) == {(27, D(1999, 1, 1)), (9, D(1999, 1, 2)), (27, D(1999, 1, 2)), (27, D(1999, 2, 1))}
    first = rows[(27, D(1999, 1, 1))]
    assert (first.relative_humidity_avg, first.temperature_avg, first.winds_avg, first.SO2_avg) == (60, 32, 5, 3)
    assert first.pressure_avg is None and first.ozone_avg is None
    null_weather = rows[(9, D(1999, 1, 2))]
    assert null_weather.temperature_avg is None and null_weather.SO2_avg == 12
    assert rows[(27, D(1999, 1, 2))].temperature_avg == 40 and rows[(27, D(1999, 1, 2))].SO2_avg == 9
    feb = rows[(27, D(1999, 2, 1))]
    assert (feb.pressure_avg, feb.ozone_avg, feb.GMT_year, feb.GMT_month) == (1010, 0.04, 1999, 2)


def test_daily_particulates(readings):
    rows = daily_joined(readings, "particulates").collect()
    assert len(rows) == 1
    assert (rows[0].site_num, rows[0].date_GMT, rows[0].temperature_avg, rows[0].PM2point5_FRM_avg) == \
        (27, D(1999, 1, 3), 100, 15)


def test_hourly_gases_fan_out(readings):
    rows = hourly_joined(readings, "gases").collect()
    jan1 = [r for r in rows if r.date_GMT == D(1999, 1, 1)]
    assert len(jan1) == 4
    assert sorted((r.temperature, r.SO2, r.SO2_MDL) for r in jan1) == \
        [(30, 2, 0.5), (30, 2, 0.5), (30, 4, 2), (30, 4, 2)]
    assert len([r for r in rows if r.date_GMT == D(1999, 1, 2)]) == 1
    assert len(rows) == 6
    assert len(hourly_joined(readings, "particulates").collect()) == 1


def test_hourly_wide_keeps_null_entries(readings):
    weather = hourly_wide(readings, "weather")
    hour0 = weather.where((F.col("date_GMT") == D(1999, 1, 2)) & (F.col("latitude") == 41.5)).collect()
    assert len(hour0) == 1 and hour0[0].temperature is None


def test_trends(readings, catalog_table):
    gases = daily_joined(readings, "gases")
    so2 = [tuple(r) for r in gas_trend(gases, catalog_table, "connecticut", "NEW HAVEN", "SO2").collect()]
    assert so2 == [(1999, 1, D(1999, 1, 1), "SO2", "ppb", 8.0), (1999, 2, D(1999, 2, 1), "SO2", "ppb", None)]
    temp = [r.value for r in weather_trend(gases, catalog_table, "Connecticut", "New Haven").collect()]
    assert temp == [36.0, None]
    pm = particulate_trend(daily_joined(readings, "particulates"), catalog_table, "Connecticut", "New Haven")
    assert [r.value for r in pm.collect()] == [15.0]
    with pytest.raises(ValueError):
        gas_trend(gases, catalog_table, "Connecticut", "New Haven", "Temperature")


def test_daily_mean_counts_instruments_once_each(readings):
    temp = daily_mean(readings).where((F.col("code") == "TEMP") & (F.col("site_num") == "0027")
                                      & (F.col("date_GMT") == D(1999, 1, 1))).collect()
    assert len(temp) == 1 and temp[0].mean_value == 32 and temp[0].n_values == 3


def test_quarantine_reasons(raw_csv):
    rows = quarantine_bad_readings(raw_csv).collect()
    assert sorted(r.reasons for r in rows) == [["null_county"], ["null_county"]]


def test_reordered_csv_columns_fail_loudly(spark, tmp_path):
    from aqweave import catalog
    from tests.fixtures import csv_text, golden_records
    recs = [rec for code, rec in golden_records() if code == "TEMP"]
    path = tmp_path / "hourly_TEMP_1999.csv"
    path.write_text(csv_text(recs, list(reversed(catalog.RAW_COLUMNS))), encoding="utf-8")
    with pytest.raises(Exception):
        scan_csv(spark, str(tmp_path)).collect()
