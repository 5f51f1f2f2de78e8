"""Pollutant levels by wind direction, to locate pollution sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqweave import catalog
from aqweave.operators.daily import not_null
from aqweave.operators.ingest import distinct_rows, ingest_readings, type_readings
from aqweave.sources.file_names import tag_source

WIND_DIRECTION_PARAMETER_CODE = "61104"
SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")


def wind_directions(raw: DataFrame) -> DataFrame:
    """Typed readings of wind direction, which the wind files hold beside the speed."""
    rows = tag_source(raw).where(
        (F.col("code") == catalog.WIND_CODE) & (F.col("parameter_code") == WIND_DIRECTION_PARAMETER_CODE)
    )
    return type_readings(distinct_rows(rows.select("code", "source_year", *catalog.RAW_COLUMNS)))


def pollution_rose(raw: DataFrame) -> DataFrame:
    """Pollutant level per code, site and wind sector, from readings of the same site and hour.

    Each pollutant reading pairs with every direction reading of its hour
    (two instruments give two pairs).  Sectors are 45 degrees wide and centred
    on north, north-east and so on; a lower edge belongs to its sector.
    Directions are counted per hour and sector before they meet the
    pollutants, so pairs are weighed and not spelled out.
    """
    hour = [*catalog.SITE_KEY, "date_GMT", "time_GMT"]
    pollutants = catalog.codes_of("gases") + catalog.codes_of("particulates")
    number = F.floor((F.col("value") + 22.5) / 45).cast("int") % len(SECTORS)
    directions = (
        wind_directions(raw).where(F.col("value").between(0, 360) & not_null(*hour))
        .groupBy(*hour, F.array(*map(F.lit, SECTORS))[number].alias("sector"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    levels = ingest_readings(raw).where(F.col("code").isin(*pollutants) & not_null(*hour, "value"))
    return (
        levels.select("code", *hour, "value").join(directions, hour)
        .groupBy("code", *catalog.SITE_KEY, "sector")
        .agg(
            F.sum("_n").alias("pairs"),
            (F.sum(F.col("value") * F.col("_n")) / F.sum("_n")).alias("mean_value"),
            F.max("value").alias("max_value"),
        )
    )
