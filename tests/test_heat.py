"""The heat index against the published table (degrees Fahrenheit, rounded)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aqweave.operators.heat import heat_index


@pytest.mark.parametrize("temperature, humidity, felt", [(80, 40, 80), (86, 90, 105), (90, 70, 106), (100, 50, 118), (96, 50, 108), (70, 50, 69)])
def test_published_values(spark, temperature, humidity, felt):
    value = spark.range(1).select(heat_index(F.lit(float(temperature)), F.lit(float(humidity)))).first()[0]
    assert abs(value - felt) < 1
