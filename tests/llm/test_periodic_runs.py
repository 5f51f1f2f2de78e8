"""Common extensions and periodic runs against direct searches."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from aqweave.llm import periodic_runs as module
from aqweave.llm.common_extensions import CommonExtensions
from aqweave.llm.periodic_runs import find_runs, periodic_runs


@pytest.mark.parametrize("n", [1, 2, 20, 21, 22, 90])
@pytest.mark.parametrize("kinds", [1, 2, 5])
def test_extensions_of_all_pairs(n, kinds):
    rng = np.random.default_rng(n)
    for values in (rng.integers(0, kinds, n), np.tile(rng.integers(0, kinds, n // 7 + 1), 9)):
        n = len(values)
        agree = np.zeros((n + 1, n + 1), int)
        for i in reversed(range(n)):
            for j in reversed(range(n)):
                agree[i, j] = agree[i + 1, j + 1] + 1 if values[i] == values[j] else 0
        a, b = (x.ravel() for x in np.meshgrid(np.arange(n), np.arange(n)))
        a, b = a[a != b], b[a != b]
        assert (CommonExtensions(values).length(a, b) == agree[a, b]).all()


def expected(words):
    """Extend every pair of places with an equal word, for every period."""
    found = {}
    for p in range(1, len(words)):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(6, 4 * p):
                found.setdefault((i, j + p - i), p)
            i = j + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up_text(rng):
    """Random words with loops, some of them inside others."""
    words = []
    while len(words) < rng.randrange(1, 150):
        loop = [rng.choice("abcd") for _ in range(rng.choice([1, 1, 2, 3, 5, 9, 30]))]
        loop = loop * rng.randrange(1, 5) + [rng.choice("abcd")] * rng.randrange(3)
        words += loop * rng.randrange(1, 7)
    return words


@pytest.mark.parametrize("at_once", [50, 2_000_000])
def test_runs_against_a_direct_search(monkeypatch, at_once):
    monkeypatch.setattr(module, "PAIRS_AT_ONCE", at_once)
    rng = random.Random(at_once)
    texts = [made_up_text(rng) for _ in range(150)] + [["a"] * n for n in range(9)]
    got = find_runs([np.array([ord(w) for w in t], np.int64) for t in texts])
    assert [list(map(tuple, runs.tolist())) for runs in got] == [expected(t) for t in texts]


def test_texts_keep_one_period(documents):
    rng = random.Random(8)
    rows = [(i, rng.choice([" ", "\n", " \t"]).join(made_up_text(rng))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, " \n"), (103, "é " * 20_000), (103, "é " * 20_000), (None, "x y " * 4 + "z")]
    df = documents(*rows).withColumn("runs", F.lit("clash"))
    want = []
    for i, t in rows:
        words = (t or "").split()
        runs = expected(words) if len(words) < 5000 else [(0, len(words), 1)]
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        want.append((i, runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["text"]) for r in periodic_runs(df).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert periodic_runs(df.where("false")).count() == 0
