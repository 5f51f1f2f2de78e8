"""Hard negatives against a sort of all products."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from aqweave.llm import hard_negatives as module
from aqweave.llm.hard_negatives import Cells, hard_negatives, train_codebooks

VECTORS = "vec_id long, embedding array<double>, label int"


def expected(vectors, labels, anchors, k=5, percent=80):
    whole, ids = np.floor(256 * vectors), np.arange(len(vectors))
    for a in anchors:
        scores = (whole @ whole[a]).astype(int)
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if i != a and labels[i] == labels[a]][:k]:
            fits = [i for i in order if labels[i] != labels[a] and percent * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            yield from ((a, int(p), n + 1, int(i), int(scores[p]), int(scores[i])) for n, i in enumerate(fits[:k]))


def test_cells_come_by_falling_bound():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(500, 7)) + rng.integers(0, 4, (500, 1))
    cells, seen = Cells(x, train_codebooks(x[:200])), 0
    q, last = rng.normal(size=7), np.inf
    for bound, cell in cells.by_bound(q):
        rows = cells.order[cells.starts[cell] : cells.starts[cell + 1]]
        assert (x[rows] @ q).max() <= bound <= last + 1e-6
        last, seen = bound, seen + len(rows)
    assert seen == 500


@pytest.mark.parametrize("block_rows", [40, 16_384])
@pytest.mark.parametrize("spread", [0.3, 3.0])
def test_against_all_products(spark, monkeypatch, block_rows, spread):
    for name, value in {"BLOCK_ROWS": block_rows, "ROWS_AT_ONCE": 20, "ANCHOR_ROWS": 3}.items():
        monkeypatch.setattr(module, name, value)
    rng = np.random.default_rng(4)
    middle = rng.normal(size=(12, 9))
    vectors = middle[rng.integers(0, 12, 600)] + spread * rng.normal(size=(600, 9))
    vectors[100:160] = vectors[100]  # many equal rows, as ties
    labels = np.where(rng.random(600) < 0.4, 0, rng.integers(0, 8, 600))
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(vectors, labels))]
    rows += [(1000, None, 1), (1010, [1.0, None], 1), (1020, [float("nan")] * 9, 1), (None, [1.0] * 9, 1), (1030, [1.0] * 9, None)]
    df = spark.createDataFrame(rows, VECTORS).withColumn("id", F.lit("clash")).withColumn("v", F.lit("clash"))
    got = sorted(map(tuple, hard_negatives(df, F.col("vec_id") % 10 == 0).collect()))
    assert got == sorted(expected(vectors, labels, range(0, 600, 10)))


def test_few_rows(spark):
    df = spark.createDataFrame([(1, [1.0], 1), (2, [1.0, 0.0], 1), (3, [0.9], 2), (4, [0.1], 2), (5, [], 3)], VECTORS)
    assert sorted(map(tuple, hard_negatives(df, F.col("vec_id") == 1).collect())) == [(1, 2, 1, 3, 65536, 58880)]
    for none in (df.where("false"), df.where("vec_id = 5"), df.where("label = 1")):
        assert hard_negatives(none, F.lit(True)).count() == 0
