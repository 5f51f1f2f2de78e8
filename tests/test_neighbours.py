"""Nearest sites and regional events against direct searches over invented sites."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from aqweave.operators import neighbours
from aqweave.operators.neighbours import daily_nearest_weather, regional_events

SITES = "state_name string, county_name string, site_num string, latitude double, longitude double"
INDEX = "code string, state_name string, county_name string, site_num string, date_GMT date, daily_mean double, aqi double"
READINGS = "code string, state_name string, county_name string, site_num string, date_GMT date, value double"
DAY = dt.date(2018, 1, 1)


def km(a, b):
    (lat, lon), (lat2, lon2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def invented_sites(rng, n):
    """Clusters around the date line, a pole and ordinary places; some share coordinates, some have none."""
    sites = {}
    for i in range(n):
        lat, lon = rng.choice([(10, 179.9), (10, -179.9), (89.7, 0), (40, -75), (41, -75)])
        place = (min(90.0, lat + rng.uniform(-1, 1)), lon + rng.uniform(-1, 1) * (180 if lat > 80 else 1))
        sites[(f"S{i % 3}", f"C{i % 5}", str(i))] = rng.choice([place, place, place, (40.0, -75.0), (None, 3.0)])
    return sites


@pytest.mark.parametrize("pairs_at_once", [50, 1 << 20])
def test_nearest_of_many(monkeypatch, pairs_at_once):
    monkeypatch.setattr(neighbours, "PAIRS_AT_ONCE", pairs_at_once)
    rng = np.random.default_rng(pairs_at_once)
    for n in (1, 5, 17, 400):
        places, others = (np.stack([rng.uniform(-90, 90, k), rng.uniform(-180, 180, k)], 1).round(int(rng.integers(0, 3))) for k in (60, n))
        nearest, distance = neighbours._nearest(places, others)
        every = np.array([[km(p, o) for o in others] for p in places])
        assert np.allclose(distance, every.min(1)) and np.allclose(every[np.arange(60), nearest], distance)


def test_weather_comes_from_the_nearest_site(spark):
    sites = {("A", "x", "1"): (40.0, -75.0), ("A", "x", "2"): (40.1, -75.0), ("B", "x", "1"): (40.1, -75.0), ("A", "x", "3"): (40.5, -75.0), ("A", "x", "4"): None}
    rows = [("42401", *s, DAY, 1.0) for s in sites] + [("TEMP", "B", "x", "1", DAY, 50.0), ("TEMP", "A", "x", "2", DAY, 60.0), ("TEMP", "A", "x", "2", DAY, 62.0)]
    rows += [("TEMP", "A", "x", "3", DAY + dt.timedelta(1), 9.0), ("WIND", "A", "x", "4", DAY, 7.0), ("PRESS", "A", "x", "3", DAY, None)]
    table = spark.createDataFrame([(*s, *(p or (None, None))) for s, p in sites.items()], SITES)
    got = {(r.state_name, r.site_num): r for r in daily_nearest_weather(spark.createDataFrame(rows, READINGS), table).collect()}
    assert len(got) == 5
    near, far, lost = got[("A", "1")], got[("A", "3")], got[("A", "4")]
    assert near.temperature_avg == 61.0 and math.isclose(near.temperature_km, km((40, -75), (40.1, -75)))  # two sites are as near; A comes before B
    assert far.temperature_avg == 61.0 and far.winds_avg is None and far.pressure_avg is None and far.pressure_km is None
    assert (got[("B", "1")].temperature_avg, got[("B", "1")].temperature_km) == (50.0, 0.0)
    assert (lost.temperature_avg, lost.temperature_km, lost.winds_avg, lost.winds_km) == (None, None, 7.0, 0.0)


@pytest.mark.parametrize("radius", [0.0, 30.0, 100.0, 2000.0, 30_000.0])
def test_events_against_a_direct_search(spark, radius):
    rng = random.Random(radius)
    sites = invented_sites(rng, 70)
    bad = [(c, *s, DAY + dt.timedelta(d), rng.random(), 80.0000004 if rng.random() < 0.1 else 81.0) for c in ("a", "b") for s in sites for d in range(25) if rng.random() < 0.08]
    table = spark.createDataFrame([(*s, *p) for s, p in sites.items()], SITES)
    got = sorted(map(tuple, regional_events(spark.createDataFrame(bad, INDEX), table, 80, radius).collect()))

    days, root = [r for r in bad if r[-1] > 80.5], {}

    def find(i):
        while root.setdefault(i, i) != i:
            i = root[i]
        return i

    for i, a in enumerate(days):
        for j, b in enumerate(days[:i]):
            if a[0] == b[0] and abs((a[4] - b[4]).days) <= 1:
                p, q = sites[a[1:4]], sites[b[1:4]]
                if a[1:4] == b[1:4] or (None not in (*p, *q) and km(p, q) <= radius):
                    root[find(i)] = find(j)
    events = {}
    for i, r in enumerate(days):
        events.setdefault(find(i), []).append(r)
    want = []
    for rows in events.values():
        first = min((r[4], *r[1:4]) for r in rows)
        want.append((rows[0][0], *first, max(r[4] for r in rows), len({r[1:4] for r in rows}), len(rows), max(r[5] for r in rows)))
    assert got == sorted(want)


def test_no_bad_days(spark):
    assert regional_events(spark.createDataFrame([], INDEX), spark.createDataFrame([], SITES)).count() == 0
