"""Felt heat from temperature and humidity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqweave import catalog
from aqweave.operators.daily import not_null

# The regression of the heat index on temperature t (degrees Fahrenheit) and relative humidity h (percent): factor, power of t, power of h.
HEAT_TERMS = (
    (-42.379, 0, 0), (2.04901523, 1, 0), (10.14333127, 0, 1), (-0.22475541, 1, 1), (-0.00683783, 2, 0),
    (-0.05481717, 0, 2), (0.00122874, 2, 1), (0.00085282, 1, 2), (-0.00000199, 2, 2),
)


def heat_index(t: Column, h: Column) -> Column:
    """How hot it feels, in degrees Fahrenheit, as weather services define it.

    Below 80 degrees a simple formula does; above, the regression holds, less a
    little in very dry air and more in very humid air.
    """
    simple = (t + 61.0 + (t - 68.0) * 1.2 + h * 0.094) / 2
    mild = (simple + t) / 2
    hot = F.lit(0.0)
    for factor, power_t, power_h in HEAT_TERMS:
        hot = hot + factor * F.pow(t, F.lit(power_t)) * F.pow(h, F.lit(power_h))
    dry = F.when((h < 13) & t.between(80, 112), (13 - h) / 4 * F.sqrt((17 - F.abs(t - 95)) / 17)).otherwise(0.0)
    humid = F.when((h > 85) & t.between(80, 87), (h - 85) / 10 * (87 - t) / 5).otherwise(0.0)
    return F.when(mild < 80, mild).otherwise(hot - dry + humid)


def daily_heat_index(readings: DataFrame) -> DataFrame:
    """Highest heat index of each site and GMT day, and the first hour that reached it.

    Only hours with both a temperature and a relative humidity from 0 to 100 count
    (``hours``); several instruments are averaged first, source years pooled.
    """
    hour = [*catalog.SITE_KEY, "date_GMT", "time_GMT"]

    def mean_of(code: str) -> Column:
        return F.avg(F.when(F.col("code") == code, F.col("value")))

    hours = (
        readings.where(F.col("code").isin("TEMP", catalog.HUMIDITY_CODE) & not_null(*hour, "value"))
        .groupBy(*hour).agg(mean_of("TEMP").alias("_t"), mean_of(catalog.HUMIDITY_CODE).alias("_h"))
        .where(F.col("_t").isNotNull() & F.col("_h").between(0, 100))
        .withColumn("_felt", F.round(heat_index(F.col("_t"), F.col("_h")), 9))
    )
    first_highest = F.min(F.struct(-F.col("_felt"), "time_GMT"))["time_GMT"]
    return hours.groupBy(*hour[:-1]).agg(F.count(F.lit(1)).alias("hours"), F.max("_felt").alias("max_heat_index"), first_highest.alias("hottest_hour"))
