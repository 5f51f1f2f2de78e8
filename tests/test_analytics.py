"""The analysts' stored tables: pooled input, one copy of each row, the same tables after another run."""

from __future__ import annotations

from pyspark.sql import functions as F

from aqweave import runs
from aqweave.operators import stats
from aqweave.operators.ingest import ingest_readings
from aqweave.plans.analytics import STATISTICS, publish_statistics, store_nearest_weather
from aqweave.sources.archives import scan_zip
from aqweave.sources.tables import load_table
from tests.compare import assert_same_rows, normalized


def test_statistics_of_loose_and_zipped_rows(spark, odd_dir, scratch):
    raw, archives = load_table(spark, odd_dir, "hourly_readings"), load_table(spark, odd_dir, "hourly_archives")
    both = raw.unionByName(scan_zip(archives).select(raw.columns))
    # Rows of an archive that also lie loose count once.
    table = publish_statistics(spark, raw.unionByName(scan_zip(archives).limit(500).select(raw.columns)), archives, scratch)
    first = table.collect()
    readings = ingest_readings(both).cache()
    for name, (statistic, period) in STATISTICS.items():
        want = statistic(readings).withColumn(period, F.col(period).cast("string"))
        got = [r[1:] for r in first if r["statistic"] == name]
        assert_same_rows(want.columns, want.collect(), want.columns, got)
    change = stats.change_rate(readings, "month")
    assert_same_rows(change.columns, change.collect(), change.columns, spark.read.parquet(f"{scratch}/monthly_change").select(change.columns).collect())
    assert spark.read.parquet(f"{scratch}/bad_archives").count() > 0
    again = publish_statistics(spark, raw, archives, scratch)
    assert normalized(again.collect()) == normalized(first)


def test_nearest_weather_table_is_replaced(spark, small_dir, scratch):
    raw = load_table(spark, small_dir, "hourly_readings")
    first = store_nearest_weather(spark, raw, scratch).collect()
    assert first and normalized(store_nearest_weather(spark, raw, scratch).collect()) == normalized(first)


def test_counts_add_up_the_same(spark, small_dir):
    table = runs.publish_statistics(spark, small_dir).where("statistic <> 'hour_of_day'")
    totals = table.groupBy("code", "state_name", "county_name", "site_num", "statistic").agg(F.sum("n").alias("n"))
    assert totals.groupBy("code", "state_name", "county_name", "site_num").agg(F.count_distinct("n").alias("k"), F.count("*").alias("m")).where("k <> 1 or m <> 3").count() == 0
