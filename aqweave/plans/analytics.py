"""Stored tables for analysts: calendar statistics, change rates and pollutants with complete weather.

Every job stores R once, in a folder of its own run, and builds its tables from
there.  Tables are replaced whole, so a repeated or retried run leaves the same ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqweave import catalog
from aqweave.operators import stats
from aqweave.operators.audits import site_catalog
from aqweave.operators.neighbours import daily_nearest_weather
from aqweave.plans.jobs import materialize_readings
from aqweave.session import scratch_folder
from aqweave.sources.archives import bad_archives, unpack_archives

# Statistic name -> its operator and the column that holds its period.
STATISTICS = {
    "week": (stats.weekly_stats, "week_start"),
    "month": (stats.monthly_stats, "month_start"),
    "hour_of_day": (stats.hour_of_day_stats, "time_GMT"),
    "month_of_year": (stats.month_of_year_stats, "month_of_year"),
}


def _store(table: DataFrame, path: str, *order: str) -> DataFrame:
    """Replace the table at ``path``, rows with an equal first column of ``order`` together and sorted, and return it."""
    table.hint("rebalance", order[0]).sortWithinPartitions(*order).write.mode("overwrite").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def publish_statistics(spark: SparkSession, raw: DataFrame, archives: DataFrame, folder: str) -> DataFrame:
    """Store calendar statistics and monthly change rates over loose and zipped input under ``folder``.

    Rows found both loose and zipped count once.  Archives that can't be read are
    skipped and listed in ``<folder>/bad_archives``.  The tables are
    ``<folder>/<statistic>_stats`` for each of ``STATISTICS``, and
    ``<folder>/monthly_change``.  Returns the rows of the statistics together,
    with their ``statistic`` and ``period`` as text.
    """
    bad_archives(archives).write.mode("overwrite").parquet(f"{folder}/bad_archives")
    work = scratch_folder(spark, "statistics_input")
    unpacked = unpack_archives(archives, f"{work}/unpacked")
    readings = materialize_readings(spark, raw.unionByName(unpacked.select(raw.columns)), work)
    _store(stats.change_rate(readings, "month"), f"{folder}/monthly_change", *catalog.SITE_KEY, "code")
    stored = []
    for name, (statistic, period) in STATISTICS.items():
        table = _store(statistic(readings), f"{folder}/{name}_stats", *catalog.SITE_KEY, "code")
        stored.append(table.select(
            F.lit(name).alias("statistic"), "code", *catalog.SITE_KEY, F.col(period).cast("string").alias("period"),
            "n", "mean", "min_value", "max_value", "stddev",
        ))
    return reduce(DataFrame.unionByName, stored)


def store_nearest_weather(spark: SparkSession, raw: DataFrame, folder: str) -> DataFrame:
    """Store the daily table of all pollutants with complete weather as ``<folder>/daily`` and return it."""
    readings = materialize_readings(spark, raw, scratch_folder(spark, "nearest_weather_input"))
    return _store(daily_nearest_weather(readings, site_catalog(readings)), f"{folder}/daily", "date_GMT", *catalog.SITE_KEY)
