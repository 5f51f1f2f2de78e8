"""Physical plans: widening by aggregation, no Python in the hot path, pruning of stored R."""

from __future__ import annotations

from aqweave.operators.daily import daily_joined
from aqweave.operators.hourly import hourly_joined
from aqweave.operators.ingest import ingest_readings
from aqweave.plans.jobs import overwrite_table
from aqweave.sources.tables import load_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_and_hourly_widening_use_no_shuffle_join_and_no_python(spark, small_dir):
    r = ingest_readings(load_table(spark, small_dir, "hourly_readings"))
    for df in (daily_joined(r, "gases"), hourly_joined(r, "particulates")):
        plan = _plan(df)
        assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
        assert "EvalPython" not in plan
        assert plan.count("Exchange hashpartitioning") == 2


def test_stored_readings_prune_years_and_columns(spark, small_dir, scratch):
    r = ingest_readings(load_table(spark, small_dir, "hourly_readings"))
    overwrite_table(r, f"{scratch}/r")
    stored = spark.read.parquet(f"{scratch}/r").where("source_year = 2017").select("code", "value")
    plan = _plan(stored)
    assert "PartitionFilters: [isnotnull(source_year" in plan
    assert "ReadSchema: struct<code:string,value:double>" in plan
