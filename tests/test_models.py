"""Models over daily tables against numpy on small invented daily rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from aqweave.operators.models import (
    next_day_forecast, pollutant_by_weather_band, pollutant_weather_correlation, pollutant_weather_regression,
)

GAS_DDL = ("source_year int, state_name string, county_name string, site_num int, date_GMT date, "
           "pressure_avg double, relative_humidity_avg double, temperature_avg double, winds_avg double, "
           "CO_avg double, SO2_avg double, NO2_avg double, ozone_avg double, GMT_year int, GMT_month int")
PM_DDL = ("source_year int, state_name string, county_name string, site_num int, date_GMT date, "
          "pressure_avg double, relative_humidity_avg double, temperature_avg double, winds_avg double, "
          "PM10_mass_avg double, PM2point5_FRM_avg double, PM2point5_nonFRM_avg double, GMT_year int, GMT_month int")


def _gas_rows(n=40, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        d = dt.date(2018, 1, 1) + dt.timedelta(days=i)
        p, h, t, w = 1000 + rng.normal(0, 5), 50 + rng.normal(0, 10), 60 + rng.normal(0, 15), 5 + rng.normal(0, 2)
        ozone = 0.01 + 0.0001 * t - 0.0002 * w + 0.00001 * p + rng.normal(0, 0.001)
        so2 = 2.0 + 0.05 * h + rng.normal(0, 0.3)
        co = 0.3 if i < 5 else None
        no2 = 10.0 if i % 2 == 0 else 10.0
        site = 1 if i % 2 == 0 else 2
        if i == 7:
            t = None
        rows.append((2018, "S", "C", site, d, p, h, t, w, co, so2, no2, ozone, 2018, d.month))
    return rows


@pytest.fixture(scope="module")
def gases(spark):
    return spark.createDataFrame(_gas_rows(), GAS_DDL)


@pytest.fixture(scope="module")
def particulates(spark):
    rows = [(2018, "S", "C", 1, dt.date(2018, 1, 1), 1000.0, 50.0, 61.0, 4.0, 20.0, None, 8.0, 2018, 1),
            (2018, "S", "C", 1, dt.date(2018, 1, 2), 1001.0, 55.0, -3.0, 5.0, 22.0, 9.0, None, 2018, 1)]
    return spark.createDataFrame(rows, PM_DDL)


def _complete(rows, col_index):
    out = []
    for r in rows:
        vals = (r[5], r[6], r[7], r[8], r[col_index])
        if all(v is not None for v in vals):
            out.append(vals)
    return np.array(out, dtype=float)


def test_regression_matches_least_squares(spark, gases, particulates):
    got = {r.pollutant: r for r in pollutant_weather_regression(spark, gases, particulates).collect()}
    rows = _gas_rows()
    for name, idx in (("ozone_avg", 12), ("SO2_avg", 10)):
        data = _complete(rows, idx)
        x = np.column_stack([np.ones(len(data)), data[:, :4]])
        beta, *_ = np.linalg.lstsq(x, data[:, 4], rcond=None)
        resid = data[:, 4] - x @ beta
        r2 = 1 - resid @ resid / ((data[:, 4] - data[:, 4].mean()) ** 2).sum()
        r = got[name]
        assert r.n == len(data)
        for a, b in zip([r.intercept, r.b_pressure, r.b_humidity, r.b_temperature, r.b_winds], beta):
            assert math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(r.r2, r2, rel_tol=1e-6)
    assert got["CO_avg"].n == 5 and got["CO_avg"].intercept is None
    assert got["PM10_mass_avg"].n == 2 and got["PM10_mass_avg"].r2 is None
    assert set(got) == {"CO_avg", "SO2_avg", "NO2_avg", "ozone_avg", "PM10_mass_avg",
                        "PM2point5_FRM_avg", "PM2point5_nonFRM_avg"}


def test_correlation_matches_numpy(gases, particulates):
    got = {(r.site_num, r.pollutant, r.weather): r for r in
           pollutant_weather_correlation(gases, particulates).collect()}
    rows = _gas_rows()
    for site in (1, 2):
        pairs = [(r[10], r[7]) for r in rows if r[3] == site and r[10] is not None and r[7] is not None]
        a = np.array(pairs)
        want = np.corrcoef(a[:, 0], a[:, 1])[0, 1]
        r = got[(site, "SO2_avg", "temperature_avg")]
        assert r.n == len(pairs) and math.isclose(r.r, want, rel_tol=1e-9)
    assert got[(1, "NO2_avg", "pressure_avg")].r is None
    assert got[(1, "PM10_mass_avg", "pressure_avg")].n == 2
    assert got[(1, "PM10_mass_avg", "pressure_avg")].r is None


def test_bands(gases, particulates):
    got = {(r.pollutant, r.band_low): (r.site_days, r.mean_value)
           for r in pollutant_by_weather_band(gases, particulates).collect()}
    assert got[("PM10_mass_avg", 60)] == (1, 20.0)
    assert got[("PM10_mass_avg", -10)] == (1, 22.0)
    assert ("PM2point5_FRM_avg", 60) not in got
    rows = _gas_rows()
    so2 = [r[10] for r in rows if r[7] is not None and math.floor(r[7] / 10) * 10 == 60]
    n, mean = got[("SO2_avg", 60)]
    assert n == len(so2) and math.isclose(mean, sum(so2) / len(so2))


def test_forecast_extrapolates_a_line(spark):
    rows = [(2018, "S", "C", 1, dt.date(2018, 3, d), 1000.0, 50.0, 60.0, 5.0, None, 1.0 + 0.5 * d, None,
             None, 2018, 3) for d in range(1, 11)]
    gases = spark.createDataFrame(rows, GAS_DDL)
    pm = spark.createDataFrame([], PM_DDL)
    out = next_day_forecast(gases, pm).where("pollutant = 'SO2_avg'").collect()
    assert len(out) == 1
    assert out[0].forecast_day == dt.date(2018, 3, 11)
    assert math.isclose(out[0].forecast, 1.0 + 0.5 * 11, rel_tol=1e-9)
