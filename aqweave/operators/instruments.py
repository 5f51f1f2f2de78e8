"""Instruments that measure the same parameter side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqweave import catalog
from aqweave.functions.parsing import finite_double, hour_of, strict_date
from aqweave.operators.daily import not_null
from aqweave.operators.ingest import latest_revision_readings, series_filter


def collocated_instruments(raw: DataFrame) -> DataFrame:
    """Bias and scatter between every two instruments of one code and site, over the hours both measured.

    An instrument is a ``poc``, told apart by its text.  Each reading counts in
    its latest revision only, so a re-issued file is never a second instrument.
    ``bias`` is the mean of b minus a, ``rmsd`` the root of the mean squared
    difference.  Instruments meet hour by hour, and an hour holds no more rows
    than a site has instruments, however many readings the site has.
    """
    hour = ["code", *catalog.SITE_KEY, "date_GMT", "time_GMT"]
    readings = series_filter(latest_revision_readings(raw)).select(
        "code", *catalog.SITE_KEY, "poc", strict_date("date_gmt").alias("date_GMT"), hour_of("time_gmt").alias("time_GMT"),
        finite_double("sample_measurement").alias("value"),
    )
    measured = (
        readings.where(not_null(*hour, "poc", "value")).groupBy(*hour, "poc").agg(F.avg("value").alias("v"))
        .groupBy(*hour).agg(F.array_sort(F.collect_list(F.struct("poc", "v"))).alias("_all"))
        .where(F.size("_all") > 1)
    )
    others = F.filter("_all", lambda b: b["poc"] > F.col("a.poc"))
    pairs = measured.select(*hour, "_all", F.explode("_all").alias("a")).select(*hour, "a", F.explode(others).alias("b"))
    apart = F.col("b.v") - F.col("a.v")
    compared = pairs.groupBy("code", *catalog.SITE_KEY, F.col("a.poc").alias("poc_a"), F.col("b.poc").alias("poc_b")).agg(
        F.count(F.lit(1)).alias("hours"), F.avg("a.v").alias("mean_a"), F.avg("b.v").alias("mean_b"),
        F.avg(apart).alias("_bias"), F.sqrt(F.avg(apart * apart)).alias("_rmsd"),
    )
    return compared.select(
        "code", *catalog.SITE_KEY, "poc_a", "poc_b", "hours", "mean_a", "mean_b",
        F.round("_bias", 9).alias("bias"), F.round(F.greatest("_rmsd", F.abs("_bias")), 9).alias("rmsd"),
    )
