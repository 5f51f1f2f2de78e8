"""Hourly alignment at the same coordinates and GMT hour.

Within a family, each code may have several readings at one hourly key (two
instruments, repeated rows); the aligned table holds every combination of one
entry per code, with one NULL entry for a code without rows.  That is the
result of a chain of full outer joins on the key; here it is one aggregation
that gathers each code's entries at the key (a value and, for pollutants, its
own detection limit, kept together in a struct so NULL readings survive)
followed by one ``explode_outer`` per code.  One shuffle instead of one per
join, and the key includes place and hour, so a busy county spreads over many
small groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqweave import catalog
from aqweave.operators.daily import not_null


def _entries(code: str, with_mdl: bool):
    fields = [F.col("value").alias("v")] + ([F.col("mdl").alias("m")] if with_mdl else [])
    return F.collect_list(F.when(F.col("code") == code, F.struct(*fields))).alias(f"_e_{code}")


def _expand(grouped: DataFrame, codes, with_mdl: dict[str, bool]) -> DataFrame:
    out = grouped
    for code in codes:
        out = out.withColumn(f"_e_{code}", F.explode_outer(f"_e_{code}"))
    cols = [F.col(k) for k in catalog.HOURLY_KEY]
    for code in codes:
        name = catalog.COLUMN_OF[code]
        cols.append(F.col(f"_e_{code}.v").alias(name))
        if with_mdl[code]:
            cols.append(F.col(f"_e_{code}.m").alias(f"{name}_MDL"))
    return out.select(*cols)


def _gathered(readings: DataFrame, codes, with_mdl) -> DataFrame:
    return (
        readings.where(F.col("code").isin(*codes) & not_null(*catalog.HOURLY_KEY))
        .groupBy(*catalog.HOURLY_KEY)
        .agg(*[_entries(c, with_mdl[c]) for c in codes])
    )


def hourly_wide(readings: DataFrame, family: str) -> DataFrame:
    """One family's hourly series side by side, every combination of entries per key.

    Pollutant families carry ``<column>_MDL`` beside each value.
    """
    codes = catalog.codes_of(family)
    with_mdl = {c: family != "weather" for c in codes}
    return _expand(_gathered(readings, codes, with_mdl), codes, with_mdl)


def hourly_joined(readings: DataFrame, family: str, years=None) -> DataFrame:
    """Hourly weather joined with one pollutant family (without record ids).

    Keys with at least one weather row and one row of ``family``; rows per key
    are weather combinations times family combinations.  Adds ``GMT_year``,
    ``GMT_month`` and ``GMT_day``.
    """
    if family == "weather":
        raise ValueError("pair weather with 'gases' or 'particulates'")
    if years is not None:
        readings = readings.where(F.col("source_year").isin(*sorted({int(y) for y in years})))
    weather = catalog.codes_of("weather")
    pollutants = catalog.codes_of(family)
    codes = weather + pollutants
    with_mdl = {c: c in pollutants for c in codes}
    gathered = _gathered(readings, codes, with_mdl)
    has_weather = sum((F.size(f"_e_{c}") for c in weather), F.lit(0)) > 0
    has_family = sum((F.size(f"_e_{c}") for c in pollutants), F.lit(0)) > 0
    expanded = _expand(gathered.where(has_weather & has_family), codes, with_mdl)
    return expanded.select(
        "*",
        F.year("date_GMT").alias("GMT_year"),
        F.month("date_GMT").alias("GMT_month"),
        F.dayofmonth("date_GMT").alias("GMT_day"),
    )


def hourly_fanout_report(readings: DataFrame) -> DataFrame:
    """Hourly keys where one code has several readings, which multiply aligned rows.

    ``readings`` is the count at the key, ``distinct_values`` the distinct
    non-NULL values among them.
    """
    return (
        readings.where(not_null(*catalog.HOURLY_KEY))
        .groupBy(*catalog.HOURLY_KEY, "code")
        .agg(F.count(F.lit(1)).alias("readings"), F.count_distinct("value").alias("distinct_values"))
        .where(F.col("readings") > 1)
    )


def site_hourly_means(readings: DataFrame) -> DataFrame:
    """Mean value ``_v`` per code, site and hour, source years and instruments pooled; ``_h`` numbers hours since 1970."""
    return (
        readings.where(not_null(*catalog.SITE_KEY, "date_GMT", "value") & F.col("time_GMT").between(0, 23))
        .groupBy("code", *catalog.SITE_KEY, (F.unix_date("date_GMT") * 24 + F.col("time_GMT")).alias("_h"))
        .agg(F.avg("value").alias("_v"))
    )


def date_and_hour(number: Column) -> list[Column]:
    """``date_GMT`` and ``time_GMT`` of an hour's number."""
    return [F.date_from_unix_date(F.floor(number / 24).cast("int")).alias("date_GMT"), F.pmod(number, F.lit(24)).cast("int").alias("time_GMT")]


def fill_short_gaps(readings: DataFrame, most_hours: int = 3) -> DataFrame:
    """Hourly means per code and site, with gaps of up to ``most_hours`` hours filled in a straight line.

    Models and charts that need an unbroken series read this; ``filled`` marks
    values that nobody measured.  Longer gaps stay.  Source years and instruments
    are pooled first, so the window holds one site's hours for one code.
    """
    site = ["code", *catalog.SITE_KEY]
    by_hour = Window.partitionBy(*site).orderBy("_h")
    steps = F.col("_next") - F.col("_h")
    upto = F.when(steps <= most_hours + 1, steps - 1).otherwise(0)
    following = {"_next": F.lead("_h").over(by_hour), "_next_v": F.lead("_v").over(by_hour)}
    filled = site_hourly_means(readings).withColumns(following).select(
        *site, "_h", "_v", "_next_v", steps.alias("_steps"), F.explode(F.sequence(F.lit(0), upto)).alias("_k")
    )
    hour, between = F.col("_h") + F.col("_k"), F.col("_v") + (F.col("_next_v") - F.col("_v")) * F.col("_k") / F.col("_steps")
    return filled.select(
        *site, *date_and_hour(hour), F.when(F.col("_k") == 0, F.col("_v")).otherwise(between).alias("value"), (F.col("_k") > 0).alias("filled"),
    )
