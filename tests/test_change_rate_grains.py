"""Change rates at week and month grain against a pandas brute force over R."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from aqweave.operators.ingest import ingest_readings
from aqweave.operators.stats import change_rate
from aqweave.sources.tables import load_table

SITE = ["code", "state_name", "county_name", "site_num"]


def brute_force(r: pd.DataFrame, grain: str) -> dict:
    r = r.dropna(subset=["state_name", "county_name", "site_num", "date_GMT", "value"]).copy()
    d = pd.to_datetime(r["date_GMT"])
    if grain == "week":
        start = d - pd.to_timedelta(d.dt.weekday, unit="D")
    else:
        start = d.dt.to_period("M").dt.to_timestamp()
    r["period_start"] = start.dt.date
    means = r.groupby(SITE + ["period_start"])["value"].mean().reset_index().sort_values(SITE + ["period_start"])
    out = {}
    for _, g in means.groupby(SITE):
        prev = None
        for row in g.itertuples(index=False):
            key = tuple(getattr(row, c) for c in SITE) + (row.period_start,)
            if prev is None:
                out[key] = (row.value, None, None, None)
            else:
                days = (row.period_start - prev.period_start).days
                elapsed = days // 7 if grain == "week" else (
                    (row.period_start.year - prev.period_start.year) * 12
                    + row.period_start.month - prev.period_start.month)
                change = row.value - prev.value
                out[key] = (row.value, elapsed, change, change / elapsed)
            prev = row
    return out


@pytest.mark.parametrize("grain", ["week", "month"])
def test_grains_match_brute_force(spark, odd_dir, grain):
    r = ingest_readings(load_table(spark, odd_dir, "hourly_readings"))
    expected = brute_force(r.toPandas(), grain)
    got = change_rate(r, grain).collect()
    assert len(got) == len(expected)
    for row in got:
        key = (row.code, row.state_name, row.county_name, row.site_num, row.period_start)
        mean, elapsed, change, per = expected[key]
        assert math.isclose(row.mean_value, mean, rel_tol=1e-9, abs_tol=1e-12)
        assert row.periods_elapsed == elapsed
        if change is None:
            assert row.change is None and row.prev_mean is None
        else:
            assert math.isclose(row.change, change, rel_tol=1e-9, abs_tol=1e-9)
            assert math.isclose(row.change_per_period, per, rel_tol=1e-9, abs_tol=1e-9)
