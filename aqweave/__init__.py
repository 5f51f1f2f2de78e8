"""aqweave: air-quality and weather analytics on Spark.

Raw hourly pollutant and weather readings are cleaned into one long typed
readings table, aligned by place and time into hourly and daily wide tables,
and summarised into trends, calendar statistics, rates of change and limit
warnings.  Every job is a plain ``DataFrame -> DataFrame`` function, so the
same code runs on a laptop and on a cluster.
"""

__all__ = ["catalog"]
