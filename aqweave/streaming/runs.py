"""Streaming jobs run to completion over a folder of input tables.

Each function streams the folder's ``hourly_readings`` table through its job
until all available rows are processed (``availableNow``), then returns the
stored result.  With the same ``run_folder`` a later call goes on where the last one
stopped; without one every call starts anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aqweave.session import scratch_folder
from aqweave.sources.tables import load_table
from aqweave.streaming import jobs


def _source(base: str) -> str:
    """The raw table as a pattern that matches a single file as well as a folder of part files."""
    return f"{base.rstrip('/')}/hourly_readings*.parquet"


def stream_ingest_readings(spark: SparkSession, base: str, run_folder: str | None = None) -> DataFrame:
    """Ingest raw rows as a stream into R, each distinct row once across restarts."""
    folder = run_folder or scratch_folder(spark, "stream_ingest")
    jobs.start_ingest(spark, _source(base), folder).awaitTermination()
    return jobs.readings_of(spark, f"{folder}/rows")


def stream_daily_means(spark: SparkSession, base: str, run_folder: str | None = None) -> DataFrame:
    """Keep per-site daily means current as rows arrive, including late rows for reported days."""
    folder = run_folder or scratch_folder(spark, "stream_daily_means")
    jobs.start_daily_means(spark, _source(base), folder).awaitTermination()
    return jobs.stored_daily_means(spark, folder)


def stream_threshold_alerts(spark: SparkSession, base: str, run_folder: str | None = None) -> DataFrame:
    """Raise hourly limit alerts as rows arrive, each alert once even across restarts."""
    folder = run_folder or scratch_folder(spark, "stream_alerts")
    limits = load_table(spark, base, "alert_limits")
    jobs.start_threshold_alerts(spark, _source(base), limits, folder).awaitTermination()
    return jobs.stored_alerts(spark, folder)


def stream_particulate_nowcast(spark: SparkSession, base: str, run_folder: str | None = None) -> DataFrame:
    """Keep current particulate levels up to date as rows arrive, including late rows."""
    folder = run_folder or scratch_folder(spark, "stream_nowcast")
    jobs.start_particulate_nowcast(spark, _source(base), folder).awaitTermination()
    return jobs.stored_nowcast(spark, folder)


def stream_hourly_gases_weather(spark: SparkSession, base: str, run_folder: str | None = None) -> DataFrame:
    """Keep the hourly weather-and-gas table current as rows arrive."""
    folder = run_folder or scratch_folder(spark, "stream_hourly")
    jobs.start_hourly_gases_weather(spark, _source(base), folder).awaitTermination()
    return jobs.stored_hourly_gases_weather(spark, folder)
