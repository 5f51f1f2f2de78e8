"""Monthly trends of the daily tables, as the dashboard charts show them.

A month's value is the mean of the parameter's daily site values (each
site-day row counts once whatever its hours), NULL when all are NULL.  Weather
and gas labels read the daily gas table, particulate labels the daily
particulate table.  County lookup ignores letter case only.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqweave import catalog

TREND_COLUMNS = ("GMT_year", "GMT_month", "first_day", "label", "unit", "value")


def county_filter(state: str, county: str) -> Column:
    """State and county equal to the given names, ignoring letter case only."""
    return (F.lower(F.col("state_name")) == F.lower(F.lit(state))) & (
        F.lower(F.col("county_name")) == F.lower(F.lit(county))
    )


def _catalog_rows(parameter_catalog: DataFrame, codes) -> DataFrame:
    """The catalog rows of the given codes: at most one per code, so safe to broadcast."""
    return F.broadcast(
        parameter_catalog.where(F.col("code").isin(*codes)).select("code", "family", "label", "unit")
    )


def parameter_trend(
    daily: DataFrame,
    parameter_catalog: DataFrame,
    state: str,
    county: str,
    label: str,
    families=catalog.FAMILIES,
) -> DataFrame:
    """Monthly mean of one labelled parameter for one county, ascending by month."""
    code = catalog.resolve_label(label, tuple(families))
    measure = f"{catalog.COLUMN_OF[code]}_avg"
    monthly = (
        daily.where(county_filter(state, county))
        .groupBy("GMT_year", "GMT_month")
        .agg(F.min("date_GMT").alias("first_day"), F.avg(measure).alias("value"))
        .withColumn("code", F.lit(code))
    )
    units = _catalog_rows(parameter_catalog, [code]).select("code", "unit")
    return (
        monthly.join(units, "code", "left")
        .select("GMT_year", "GMT_month", "first_day", F.lit(label).alias("label"), "unit", "value")
        .orderBy("GMT_year", "GMT_month")
    )


def gas_trend(daily_gases, parameter_catalog, state, county, label="SO2"):
    """Monthly trend of one gas (CO, SO2, NO2, Ozone) for one county."""
    return parameter_trend(daily_gases, parameter_catalog, state, county, label, ("gases",))


def weather_trend(daily_gases, parameter_catalog, state, county, label="Temperature"):
    """Monthly trend of one weather parameter, read from the daily gas table."""
    return parameter_trend(daily_gases, parameter_catalog, state, county, label, ("weather",))


def particulate_trend(daily_particulates, parameter_catalog, state, county, label="PM2.5 FRM"):
    """Monthly trend of one particulate measure, read from the daily particulate table."""
    return parameter_trend(daily_particulates, parameter_catalog, state, county, label, ("particulates",))


def _monthly_long(daily: DataFrame, codes) -> DataFrame:
    measures = [f"{catalog.COLUMN_OF[c]}_avg" for c in codes]
    monthly = daily.groupBy("state_name", "county_name", "GMT_year", "GMT_month").agg(
        F.min("date_GMT").alias("first_day"), *[F.avg(m).alias(c) for m, c in zip(measures, codes)]
    )
    return monthly.unpivot(
        ["state_name", "county_name", "GMT_year", "GMT_month", "first_day"],
        list(codes), "code", "value",
    )


def county_trends_all(daily_gases: DataFrame, daily_particulates: DataFrame,
                      parameter_catalog: DataFrame) -> DataFrame:
    """Every county's monthly trend for all eleven parameters, with family, label and unit.

    Aggregation happens per county-month before the parameters are turned into
    rows, so the shuffle carries one row per site-day and the unpivot touches
    only the small monthly result.
    """
    gas_side = _monthly_long(daily_gases, catalog.codes_of("weather") + catalog.codes_of("gases"))
    pm_side = _monthly_long(daily_particulates, catalog.codes_of("particulates"))
    labels = _catalog_rows(parameter_catalog, catalog.CODES)
    return (
        gas_side.unionByName(pm_side)
        .join(labels, "code")
        .select("state_name", "county_name", "family", "label", "unit", "GMT_year", "GMT_month",
                "first_day", "value")
    )


def worst_counties_topk(daily_gases: DataFrame, daily_particulates: DataFrame, label: str,
                        year: int, k: int = 10) -> DataFrame:
    """The k counties with the highest annual mean of one pollutant in a GMT year.

    ``rank`` is 1 plus the number of counties with a strictly greater mean, and
    every county tied at place k is kept.  Spark keeps only the k best of each
    partition before it ranks them together.
    """
    code = catalog.resolve_label(label, ("gases", "particulates"))
    table = daily_gases if catalog.FAMILY_OF[code] == "gases" else daily_particulates
    measure = f"{catalog.COLUMN_OF[code]}_avg"
    annual = (
        table.where((F.col("GMT_year") == int(year)) & F.col(measure).isNotNull())
        .groupBy("state_name", "county_name")
        .agg(F.avg(measure).alias("annual_mean"), F.count(measure).alias("site_days"))
    )
    ranked = annual.withColumn("rank", F.rank().over(Window.orderBy(F.desc("annual_mean")))).where(F.col("rank") <= int(k))
    return ranked.select("rank", "state_name", "county_name", "annual_mean", "site_days")


@F.pandas_udf(T.DoubleType())
def _two_sided_p(z: pd.Series) -> pd.Series:
    """Chance that a standard normal value is at least ``z`` away from 0."""
    return z.map(lambda x: math.erfc(x / math.sqrt(2)), na_action="ignore")


def long_term_trends(monthly: DataFrame) -> DataFrame:
    """Change per year of each county and label, free of the seasonal cycle, and its significance.

    ``monthly`` is the result of ``county_trends_all``.  Only values of the same
    month of the year are compared: ``slope`` is the median change per year over
    all such pairs, ``s`` counts rising less falling pairs, and ``p_value`` is
    that of the two-sided seasonal Kendall test, which allows for equal values.
    Labels without two years of any month have no row.  A group holds one value
    per year, so its pairs stay few however much was measured.
    """
    series = ["state_name", "county_name", "label"]
    by_year = F.array_sort(F.collect_list(F.struct("GMT_year", F.round("value", 9).alias("v"))))
    months = monthly.where("value is not null").groupBy(*series, "GMT_month").agg(F.first("unit").alias("unit"), by_year.alias("_y"))

    def spread(k: Column) -> Column:
        return k * (k - 1) * (2 * k + 5)

    equal = lambda a: F.size(F.filter("_y", lambda b: b["v"] == a["v"]))
    ties = F.aggregate("_y", F.lit(0.0), lambda total, a: total + spread(equal(a)) / equal(a))  # each of t equal values adds its share
    later = lambda a: F.filter("_y", lambda b: b["GMT_year"] > a["GMT_year"])
    slopes = F.flatten(F.transform("_y", lambda a: F.transform(later(a), lambda b: (b["v"] - a["v"]) / (b["GMT_year"] - a["GMT_year"]))))
    n = F.size("_y")
    pairs = months.select(*series, "unit", n.alias("_n"), ((spread(n) - ties) / 18).alias("_v"), F.posexplode_outer(slopes).alias("_nth", "_slope"))
    once = F.coalesce("_nth", F.lit(0)) == 0  # a month's own figures count once, whatever its pairs
    whole = pairs.groupBy(*series).agg(
        F.first("unit").alias("unit"), F.sum(F.when(once, F.col("_n"))).alias("months"), F.sum(F.when(once, F.col("_v"))).alias("_v"),
        F.percentile("_slope", 0.5).alias("slope"), F.sum(F.signum("_slope")).cast("long").alias("s"),
    ).where("slope is not null")
    z = F.when(F.col("s") != 0, (F.abs("s") - 1) / F.sqrt("_v")).otherwise(0.0)
    return whole.withColumn("_z", z).select(*series, "unit", "months", "slope", "s", F.round(_two_sided_p("_z"), 6).alias("p_value"))
