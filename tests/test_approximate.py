"""Approximate percentiles and distinct counts stay inside their stated error bounds."""

from __future__ import annotations

import math
import os

import pytest

from aqweave import runs
from aqweave.reference_sql import statement
from tests.compare import duckdb_rows


@pytest.fixture(scope="module")
def mid_dir():
    from tests.conftest import data_root
    return os.path.join(data_root(), "sf0.01")


def test_percentile_positions(spark, mid_dir):
    got = runs.monthly_percentiles_approx(spark, mid_dir).collect()
    sql = statement("monthly_percentiles_approx").replace(
        "v[CAST(greatest(1, ceil(0.5 * n)) AS BIGINT)] AS p50", "v AS p50")
    cols, exact = duckdb_rows(mid_dir, sql)
    values = {tuple(r[:5]): r[6] for r in exact}
    for r in got:
        key = (r.code, r.state_name, r.county_name, r.site_num, r.month_start)
        v = values[key]
        n = len(v)
        assert r.n == n
        for q, p in ((0.5, r.p50), (0.9, r.p90), (0.98, r.p98)):
            target = max(1, math.ceil(q * n))
            positions = [i + 1 for i, x in enumerate(v) if x == p]
            assert positions and min(abs(i - target) for i in positions) <= 0.01 * n


def test_distinct_counts(spark, mid_dir):
    got = {(r.code, r.month_start): (r.sites, r.site_hours) for r in runs.distinct_sites_approx(spark, mid_dir).collect()}
    cols, exact = duckdb_rows(mid_dir, statement("distinct_sites_approx"))
    assert len(got) == len(exact)
    for code, month, sites, hours in exact:
        g_sites, g_hours = got[(code, month)]
        for g, e in ((g_sites, sites), (g_hours, hours)):
            if e < 100:
                assert g == e
            else:
                assert abs(g - e) <= 0.05 * e
