"""Forecast errors and weather-adjusted trends against plain Python on small invented days."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from aqweave import runs
from aqweave.operators.ingest import READINGS_DDL
from aqweave.operators.models import forecast_accuracy, weather_adjusted_trend
from tests.test_models import GAS_DDL, PM_DDL, _gas_rows

START = dt.date(2018, 1, 1)


def _readings(values, code="42401", site="1"):
    return [(code, 2018, "S", "C", site, 1.0, 2.0, START + dt.timedelta(days=i), 5, float(v), None) for i, v in values]


def test_steady_growth_is_forecast_exactly(spark):
    rows = _readings((i, 3 + 0.5 * i) for i in range(30))
    (got,) = forecast_accuracy(spark.createDataFrame(rows, READINGS_DDL), held_out_days=10).collect()
    assert (got.code, got.n) == ("42401", 10)
    assert got.mae < 1e-9 and math.isclose(got.repeat_mae, 0.5)


def test_only_neighbouring_days_are_cases(spark):
    rows = _readings([(0, 1), (1, 2), (3, 9), (4, 5)]) + _readings([(4, 1)], site="2") + _readings([(2, 7)], code="88101")
    (got,) = forecast_accuracy(spark.createDataFrame(rows, READINGS_DDL)).collect()
    assert (got.code, got.n, got.mae, got.repeat_mae) == ("42401", 2, 2.5, 2.5)


def test_later_readings_never_change_a_forecast(spark):
    rng = np.random.default_rng(5)
    values = list(enumerate(rng.normal(10, 2, 120)))
    weather = _readings(enumerate(rng.normal(60, 9, 120)), code="TEMP")
    first = forecast_accuracy(spark.createDataFrame(_readings(values[:100]) + weather[:100], READINGS_DDL), 20).first()
    longer = forecast_accuracy(spark.createDataFrame(_readings(values) + weather, READINGS_DDL), 40).first()
    last = forecast_accuracy(spark.createDataFrame(_readings(values) + weather, READINGS_DDL), 20).first()
    assert math.isclose(longer.mae * 40 - last.mae * 20, first.mae * 20, rel_tol=1e-9)


def test_no_readings_give_no_rows(spark):
    assert forecast_accuracy(spark.createDataFrame([], READINGS_DDL)).count() == 0


def test_each_run_keeps_its_errors(spark, small_dir, scratch):
    for _ in range(2):
        result = runs.forecast_accuracy(spark, small_dir, scratch)
    kept = spark.read.parquet(f"{scratch}/forecast_accuracy")
    assert kept.select("run_at").distinct().count() == 2 and kept.count() == 2 * result.count()


def test_trend_without_weather_matches_least_squares(spark):
    rows = _gas_rows(80)
    got = {
        (r.pollutant, r.GMT_month): r
        for r in weather_adjusted_trend(spark, spark.createDataFrame(rows, GAS_DDL), spark.createDataFrame([], PM_DDL)).collect()
    }
    for name, at in (("ozone", 12), ("SO2", 10)):
        full = [r for r in rows if None not in (*r[5:9], r[at])]
        x, y = np.array([r[5:9] for r in full]), np.array([r[at] for r in full])
        beta = np.linalg.lstsq(np.column_stack([np.ones(len(x)), x]), y, rcond=None)[0][1:]
        adjusted, months = y - (x - x.mean(0)) @ beta, defaultdict(list)
        for r, a, o in zip(full, adjusted, y):
            months[r[14]].append((a, o))
        for month, pairs in months.items():
            r = got[name, month]
            assert r.site_days == len(pairs)
            assert (r.adjusted, r.observed) == pytest.approx(tuple(np.mean(pairs, axis=0)), rel=1e-7)
    assert got["CO", 1].site_days == 5 and got["CO", 1].adjusted is None
