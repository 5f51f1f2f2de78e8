"""Connected components of invented graphs."""

from __future__ import annotations

import random

from aqweave.operators.components import connected_components


def test_long_chain_is_one_component(spark):
    n = 300
    order = random.Random(4).sample(range(n), n)
    links = spark.createDataFrame([*zip(order, order[1:]), (5, 5), (None, 3)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(n)}
