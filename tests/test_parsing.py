"""Text to numbers: which texts count, and how often each is read."""

from __future__ import annotations

from aqweave.functions.parsing import finite_double


def test_a_number_is_read_once_and_infinities_are_missing(spark):
    texts = {"5": 5.0, " -1.5e3 ": -1500.0, "0": 0.0, "1e999": None, "-1e999": None, "NaN": None, "12.5d": None, "": None, None: None}
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", finite_double("t").alias("d"))
    assert {r.t: r.d for r in found.collect()} == texts
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("try_cast") == 1
