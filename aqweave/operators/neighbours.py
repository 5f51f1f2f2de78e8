"""Sites near each other: weather borrowed from the nearest site, and events that span several sites."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqweave import catalog
from aqweave.functions.geography import EARTH_RADIUS_KM, cube_of, great_circle_km, straight_km
from aqweave.operators.components import connected_components
from aqweave.operators.daily import not_null

SITE = list(catalog.SITE_KEY)
WEATHER = [catalog.COLUMN_OF[c] for c in catalog.codes_of("weather")]
POLLUTANTS = [catalog.COLUMN_OF[c] for c in catalog.codes_of("gases") + catalog.codes_of("particulates")]
LOOK_AT_FIRST = 8
PAIRS_AT_ONCE = 1 << 20


def _nearest(places: np.ndarray, others: np.ndarray, own: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """For each place the nearest of ``others`` (latitude and longitude in degrees) and its distance in km.

    ``own`` numbers, for each place, one of the others that doesn't count; if no
    other is left, the distance is infinite.  Of equally near ones the first is taken.  Others are looked at from the same
    latitude outwards, twice as many each time, until the difference in latitude
    alone is more than the distance found.
    """
    places, others = np.radians(places), np.radians(others)
    order = np.argsort(others[:, 0], kind="stable")
    latitudes = others[order, 0]
    middle = np.searchsorted(latitudes, places[:, 0])
    nearest, distance = np.zeros(len(places), np.int64), np.full(len(places), np.inf)
    open_, reach = np.arange(len(places)), LOOK_AT_FIRST
    while len(open_):
        for some in np.array_split(open_, 1 + 2 * reach * len(open_) // PAIRS_AT_ONCE):
            at = middle[some][:, None] + np.arange(-reach, reach)
            outside = (at < 0) | (at >= len(order))
            candidates = order[at.clip(0, len(order) - 1)]
            if own is not None:
                outside |= candidates == own[some][:, None]
            (lat, lon), (lat2, lon2) = places[some].T[:, :, None], np.moveaxis(others[candidates], -1, 0)
            h = np.sin((lat2 - lat) / 2) ** 2 + np.cos(lat) * np.cos(lat2) * np.sin((lon2 - lon) / 2) ** 2
            km = np.where(outside, np.inf, 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(h.clip(max=1))))
            distance[some] = km.min(1)
            nearest[some] = np.where(km == distance[some][:, None], candidates, len(order)).min(1)
        edges = np.concatenate([[-np.inf], latitudes, [np.inf]])
        low, high = edges[(middle[open_] - reach).clip(min=0)], edges[(middle[open_] + reach + 1).clip(max=len(order) + 1)]
        gap = np.minimum(places[open_, 0] - low, high - places[open_, 0]) * (EARTH_RADIUS_KM * (1 - 1e-12))
        open_, reach = open_[(gap <= distance[open_]) & (gap < np.inf)], 2 * reach
    return nearest, distance


def _lend_weather(day: pa.Table) -> pa.Table:
    """One day's sites with gaps in their weather filled from the nearest site that has it."""
    day = day.sort_by([(c, "ascending") for c in SITE])
    place = np.stack([day.column(c).to_numpy() for c in ("latitude", "longitude")], 1)
    placed = ~np.isnan(place).any(1)
    for name in WEATHER:
        value = day.column(f"{name}_avg").to_numpy()
        has = ~np.isnan(value)
        km = np.where(has, 0.0, np.nan)
        lenders, borrowers = np.flatnonzero(has & placed), np.flatnonzero(~has & placed)
        if len(lenders) and len(borrowers):
            nearest, distance = _nearest(place[borrowers], place[lenders])
            value = value.copy()
            value[borrowers], km[borrowers] = value[lenders[nearest]], distance
        day = day.set_column(day.schema.get_field_index(f"{name}_avg"), f"{name}_avg", pa.array(value, from_pandas=True))
        day = day.append_column(f"{name}_km", pa.array(km, from_pandas=True))
    return day


def daily_nearest_weather(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Daily means of all pollutants per site, with the weather of the nearest site where a site has none.

    One row per site and GMT day with a mean of some pollutant; source years are
    pooled.  ``*_km`` is the distance to the site that lent a weather mean, 0 for
    the site's own, and both are NULL when no site measured it that day.
    ``sites`` is the result of ``site_catalog``: a site without coordinates neither
    lends nor borrows.  Of equally near sites the first by name lends.

    A day is searched in one group, which holds one row per site of the network
    whatever the number of readings and years.
    """
    key = [*SITE, "date_GMT"]
    codes = [c for f in catalog.FAMILIES for c in catalog.codes_of(f)]
    means = [F.avg(F.when(F.col("code") == c, F.col("value"))).alias(f"{catalog.COLUMN_OF[c]}_avg") for c in codes]
    days = readings.where(F.col("code").isin(*codes) & not_null(*key, "value")).groupBy(*key).agg(*means)
    columns = [*key, *(f"{c}_avg" for c in WEATHER + POLLUTANTS), "latitude", "longitude"]
    placed = days.join(sites.select(*SITE, "latitude", "longitude"), SITE, "left").select(columns)
    kinds = T.StructType([*placed.schema, *(T.StructField(f"{c}_km", T.DoubleType()) for c in WEATHER)])
    measured = F.coalesce(*[F.col(f"{c}_avg") for c in POLLUTANTS]).isNotNull()
    return placed.groupBy("date_GMT").applyInArrow(_lend_weather, kinds).where(measured).select(
        *key, *(f"{c}_avg" for c in WEATHER), *(f"{c}_km" for c in WEATHER), *(f"{c}_avg" for c in POLLUTANTS)
    )


def _nearest_monitors(monitors: pa.Table) -> pa.Table:
    """For every site of one code the nearest other one, as rows of site, other site and distance."""
    monitors = monitors.sort_by([(c, "ascending") for c in SITE])
    place = np.stack([monitors.column(c).to_numpy() for c in ("latitude", "longitude")], 1)
    nearest, km = _nearest(place, place, np.arange(len(place)))
    paired = pa.array(np.isfinite(km))
    others = monitors.select(SITE).take(pa.array(nearest.clip(max=len(place) - 1))).rename_columns([f"near_{c}" for c in SITE])
    columns = [monitors.column("code"), *monitors.select(SITE).columns, *others.columns, pa.array(km)]
    return pa.table(columns, names=["code", *SITE, *others.column_names, "km"]).filter(paired)


def nearest_monitor_agreement(daily_means: DataFrame, sites: DataFrame) -> DataFrame:
    """Compare every monitor with the nearest other site that measures the same code, over their common days.

    ``daily_means`` has one ``daily_mean`` per code, site and GMT day, ``sites``
    is the result of ``site_catalog``.  ``r`` is the correlation of the daily means
    (NULL below three days or where either never changes) and ``mean_difference``
    that of the monitor less its neighbour.  Close neighbours that agree can spare
    one another; those that don't point to a drifting instrument.  Sites without
    coordinates are left out, and so are monitors without a common day; of equally
    near sites the first by name counts.

    Each monitor meets one other, so the work grows with the readings and not with
    the pairs of sites.  The search for neighbours sees a code's sites only.
    """
    known = daily_means.where("daily_mean is not null").select("code", *SITE, "date_GMT", "daily_mean")
    placed = sites.where(not_null("latitude", "longitude")).select(*SITE, "latitude", "longitude")
    monitors = known.select("code", *SITE).distinct().join(placed, SITE).select("code", *SITE, "latitude", "longitude")
    kinds = "code string, " + ", ".join(f"{p}{c} string" for p in ("", "near_") for c in SITE) + ", km double"
    pairs = monitors.groupBy("code").applyInArrow(_nearest_monitors, kinds)
    near = known.select("code", *[F.col(c).alias(f"near_{c}") for c in SITE], "date_GMT", F.col("daily_mean").alias("_near"))
    both = known.join(pairs, ["code", *SITE]).join(near, ["code", *near.columns[1:4], "date_GMT"])
    changing = (F.count("_near") > 2) & (F.max("_near") > F.min("_near")) & (F.max("daily_mean") > F.min("daily_mean"))
    return both.groupBy("code", *SITE, *near.columns[1:4], "km").agg(
        F.count("_near").alias("days"), F.when(changing, F.corr("daily_mean", "_near")).alias("r"),
        F.avg(F.col("daily_mean") - F.col("_near")).alias("mean_difference"),
    )


def regional_events(daily_index: DataFrame, sites: DataFrame, index: float = 80.0, radius_km: float = 100.0) -> DataFrame:
    """Region-wide pollution events: bad days joined across neighbouring sites and successive days.

    A day of a site and code is bad when its index (``daily_index``, the result of
    ``daily_aqi``) is above ``index``.  Bad days of one code belong to the same
    event when they are at most a day and ``radius_km`` apart, directly or through
    others.  ``sites`` is the result of ``site_catalog``; a site without
    coordinates is near no other.  One row per event, named by its first day and the
    first site that was bad then.

    Sites in one small cube of space are all near each other, so they count as
    one place: however dense a network is, only pairs of sites in different cubes
    are compared, and only days of cubes are linked.
    """
    side = max(straight_km(radius_km), 1e-3)
    place = F.when(not_null("latitude", "longitude"), cube_of("latitude", "longitude", side / 3**0.5 * (1 - 1e-9)))
    known = sites.select(*SITE, "latitude", "longitude", F.struct(place.alias("cube"), F.when(place.isNull(), F.struct(*SITE)).alias("site")).alias("place"))
    bad = (
        daily_index.where(F.round("aqi", 6) > index).join(known.select(*SITE, "place"), SITE)
        .select("code", *SITE, "date_GMT", "daily_mean", "place", F.struct("code", "place", "date_GMT").alias("node")).checkpoint()
    )
    nodes = bad.select("code", "place", "date_GMT", "node").distinct()
    next_day = nodes.select("code", "place", F.date_sub("date_GMT", 1).alias("date_GMT"), F.col("node").alias("b"))
    same_place = nodes.join(next_day, ["code", "place", "date_GMT"]).select(F.col("node").alias("a"), "b")

    # Sites near each other in different places: each is sought in its own larger cube and the 26 around it.
    located = known.where("place.cube is not null").withColumn("wide", cube_of("latitude", "longitude", side * (1 + 1e-9)))
    steps = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    around = located
    for axis in "xyz":
        around = around.withColumn("_d", F.explode(steps)).withColumn("wide", F.col("wide").withField(axis, F.col(f"wide.{axis}") + F.col("_d"))).drop("_d")
    a, b = around.alias("a"), located.alias("b")
    apart = great_circle_km(F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude"))
    near = a.join(b, (F.col("a.wide") == F.col("b.wide")) & (F.col("a.place") < F.col("b.place")) & (apart <= radius_km)).select(
        *[F.col(f"a.{c}") for c in SITE], F.struct(*[F.col(f"b.{c}") for c in SITE]).alias("other")
    )
    days_around = F.explode(F.transform(steps, lambda d: F.date_add("date_GMT", d)))
    seen = bad.join(near, SITE).select("code", "other", F.col("node").alias("a"), days_around.alias("date_GMT"))
    others = bad.select("code", F.struct(*SITE).alias("other"), "date_GMT", F.col("node").alias("b"))
    across = seen.join(others, ["code", "other", "date_GMT"]).select("a", "b").distinct()

    events = connected_components(same_place.union(across))
    named = bad.join(events, "node", "left").withColumn("event", F.coalesce("component", "node"))
    start = F.min(F.struct("date_GMT", *SITE))
    return named.groupBy("event").agg(
        F.first("code").alias("code"), start.alias("_s"), F.max("date_GMT").alias("end_day"), F.count_distinct(F.struct(*SITE)).alias("sites"),
        F.count(F.lit(1)).alias("site_days"), F.max("daily_mean").alias("peak_mean"),
    ).select(
        "code", F.col("_s.date_GMT").alias("start_day"), F.col("_s.state_name").alias("start_state"), F.col("_s.county_name").alias("start_county"),
        F.col("_s.site_num").alias("start_site"), "end_day", "sites", "site_days", "peak_mean",
    )
