"""Repeated passages against a direct count of all windows."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aqweave.llm.repeated_passages import levels, remove_repeated_passages


def expected(rows, window):
    words = [(i, (t or "").encode().split()) for i, t in rows]
    seen = Counter(tuple(w[i : i + window]) for _, w in words for i in range(len(w) - window + 1))
    for doc, w in words:
        gone = [False] * len(w)
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i : i + window])] > 1:
                gone[i : i + window] = [True] * window
        yield doc, len(w), sum(gone), b" ".join(x for x, g in zip(w, gone) if not g).decode()


def check(df, rows, window):
    got = sorted(map(tuple, remove_repeated_passages(df, window).collect()), key=repr)
    assert got == sorted(expected(rows, window), key=repr)


def test_levels_at_most_double():
    assert levels(35) == [9, 18, 35]
    assert levels(5) == [5]


@pytest.mark.parametrize("window", [5, 12, 35])
def test_random_texts_with_copied_passages(documents, window):
    rng = random.Random(window)
    words = [f"w{i}" for i in range(40)] + ["é", "a b"]
    passage = [rng.choice(words) for _ in range(60)]
    rows = []
    for i in range(120):
        text = [rng.choice(words) for _ in range(rng.randrange(80))]
        a, b = sorted(rng.sample(range(61), 2))
        at = rng.randrange(len(text) + 1)
        rows.append((i, rng.choice([" ", "\n", " \t"]).join(text[:at] + passage[a:b] * (i % 3) + text[at:])))
    check(documents(*rows), rows, window)


def test_odd_rows(documents):
    periodic = " ".join(["a", "b"] * 60)
    rows = [(1, None), (2, ""), (3, "  \n "), (4, periodic), (5, "a b c"), (None, "x " * 50), (6, "unique " + " ".join(map(str, range(99)))), (6, "unique " + " ".join(map(str, range(99)))), (7, "z" * 5000)]
    df = documents(*rows).withColumn("_row", F.lit("clash")).withColumn("bucket", F.lit(1))
    check(df, rows, 35)


def test_empty_table(documents):
    assert remove_repeated_passages(documents().where("false")).count() == 0
