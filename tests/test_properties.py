"""Properties: repeated or reordered raw rows change nothing; daily keys are unique."""

from __future__ import annotations

from pyspark.sql import functions as F

from aqweave import catalog
from aqweave.operators.daily import daily_joined, daily_joined_pair, daily_mean
from aqweave.operators.hourly import hourly_joined
from aqweave.operators.ingest import ingest_readings
from aqweave.sources.tables import load_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def rounded(df):
    """Doubles rounded to 9 decimals: sums may differ in the last bit with another row order."""
    return df.select(*[F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])


def test_repeats_and_order_change_nothing(spark, odd_dir):
    raw = load_table(spark, odd_dir, "hourly_readings")
    repeated = raw.unionByName(raw.sample(fraction=0.3, seed=11)).unionByName(raw.sample(fraction=0.1, seed=5))
    shuffled = repeated.repartition(7).orderBy(F.rand(seed=3))
    a, b = ingest_readings(raw), ingest_readings(shuffled)
    assert _rows(a) == _rows(b)
    assert _rows(rounded(daily_mean(a))) == _rows(rounded(daily_mean(b)))
    assert _rows(rounded(hourly_joined(a, "gases"))) == _rows(rounded(hourly_joined(b, "gases")))


def test_daily_keys_are_unique_and_pair_equals_single(spark, odd_dir):
    r = ingest_readings(load_table(spark, odd_dir, "hourly_readings"))
    gases, particulates = daily_joined_pair(r)
    for family, table in (("gases", gases), ("particulates", particulates)):
        dup = table.groupBy(*catalog.DAILY_KEY).count().where("count > 1").count()
        assert dup == 0
        single = daily_joined(r, family)
        assert _rows(rounded(table.select(*single.columns))) == _rows(rounded(single))
