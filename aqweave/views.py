"""Register the readings and the daily tables as views for analysts' SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aqweave.operators.daily import daily_joined


def register_views(spark: SparkSession, readings: DataFrame, prefix: str = "") -> list[str]:
    """Temporary views ``readings``, ``daily_gases_weather`` and ``daily_particulates_weather``.

    Analysts can then query them with ``spark.sql``; the views are lazy, so
    filters in those queries reach the readings scan.
    """
    views = {
        f"{prefix}readings": readings,
        f"{prefix}daily_gases_weather": daily_joined(readings, "gases"),
        f"{prefix}daily_particulates_weather": daily_joined(readings, "particulates"),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
