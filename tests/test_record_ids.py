"""Record ids are 1..N without gaps and do not change between runs."""

from __future__ import annotations

from pyspark.sql import functions as F

from aqweave.plans.record_ids import assign_record_ids, assign_unique_ids


def test_gapless_and_deterministic(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("a"), F.floor(F.col("id") / 97).alias("b"),
                                     F.rand(seed=1).alias("v"))
    first = assign_record_ids(df, "rid", ["a", "b"], buckets=16)
    ids = sorted(r.rid for r in first.collect())
    assert ids == list(range(1, 5001))
    again = assign_record_ids(df.repartition(7), "rid", ["a", "b"], buckets=16)
    one = {(r.a, r.b): r.rid for r in first.collect()}
    two = {(r.a, r.b): r.rid for r in again.collect()}
    assert one == two
    assert first.columns == ["rid", "a", "b", "v"]


def test_start_offset_and_empty(spark):
    df = spark.range(10).withColumnRenamed("id", "k")
    start = spark.createDataFrame([(41,)], "m long")
    ids = sorted(r.rid for r in assign_record_ids(df, "rid", ["k"], start=start).collect())
    assert ids == list(range(41, 51))
    assert assign_record_ids(df.where("k < 0"), "rid", ["k"]).count() == 0


def test_unique_ids(spark):
    df = spark.range(1000).repartition(5)
    ids = [r.rid for r in assign_unique_ids(df, "rid", start=100).collect()]
    assert len(set(ids)) == 1000 and min(ids) >= 100
