"""Table rules the stored tables rely on: NOT NULL keys, lengths, unique keys, types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqweave import catalog

# Column length limits of the stored tables.
STATE_MAX = 20
COUNTY_MAX_HOURLY = 20
COUNTY_MAX_DAILY = 40

CHECKED_COLUMNS = ("state_name", "county_name", "site_num", "latitude", "longitude",
                   "date_GMT", "time_GMT")


def check_columns(readings: DataFrame) -> DataFrame:
    """Distinct key values of R that break the stored tables' NOT NULL or length rules.

    ``reasons`` lists, in order: ``null_state``, ``null_county``, ``null_site``,
    ``null_latitude``, ``null_longitude``, ``null_date``, ``null_hour``,
    ``state_over_20``, ``county_over_20``, ``county_over_40``.  Lengths count
    characters, not bytes.
    """
    c = F.col
    checks = [
        F.when(c("state_name").isNull(), F.lit("null_state")),
        F.when(c("county_name").isNull(), F.lit("null_county")),
        F.when(c("site_num").isNull(), F.lit("null_site")),
        F.when(c("latitude").isNull(), F.lit("null_latitude")),
        F.when(c("longitude").isNull(), F.lit("null_longitude")),
        F.when(c("date_GMT").isNull(), F.lit("null_date")),
        F.when(c("time_GMT").isNull(), F.lit("null_hour")),
        F.when(F.char_length("state_name") > STATE_MAX, F.lit(f"state_over_{STATE_MAX}")),
        F.when(F.char_length("county_name") > COUNTY_MAX_HOURLY, F.lit(f"county_over_{COUNTY_MAX_HOURLY}")),
        F.when(F.char_length("county_name") > COUNTY_MAX_DAILY, F.lit(f"county_over_{COUNTY_MAX_DAILY}")),
    ]
    return (
        readings.select(*CHECKED_COLUMNS).distinct()
        .withColumn("reasons", F.array_compact(F.array(*checks)))
        .where(F.size("reasons") > 0)
    )


def check_unique(rows: DataFrame, key=("latitude", "longitude", "date_GMT")) -> DataFrame:
    """Repeats of a declared key within each ``table``: rows and distinct counties per key."""
    return (
        rows.groupBy("table", *key)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct("state_name", "county_name")).alias("counties"),
        )
        .where(F.col("rows") > 1)
    )


def conform_for_export(daily_by_coordinates: DataFrame, family: str = "gases") -> DataFrame:
    """Stored types and precision: latitude to 6 and longitude to 5 decimals, DDL column order."""
    id_col = "gases_rec_id" if family == "gases" else "particulates_rec_id"
    measures = [f"{catalog.COLUMN_OF[c]}_avg" for c in catalog.codes_of("weather") + catalog.codes_of(family)]
    return daily_by_coordinates.select(
        F.col(id_col).cast("long").alias(id_col),
        "state_name", "county_name",
        F.round("latitude", 6).alias("latitude"),
        F.round("longitude", 5).alias("longitude"),
        "date_GMT", *measures,
        F.col("GMT_year").cast("int").alias("GMT_year"),
        F.col("GMT_month").cast("int").alias("GMT_month"),
    )
