"""The digest index against plain sets, and exact duplicates against a direct grouping."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from aqweave.llm import exact_duplicates as module
from aqweave.llm.cuckoo import CuckooFilter
from aqweave.llm.exact_duplicates import exact_duplicates, text_digests, update_index, without_duplicates


def test_filter_follows_a_set():
    rng, live, digests = np.random.default_rng(1), set(), CuckooFilter()
    for step in range(40):
        keys = np.unique(rng.integers(0, 1 << (14 if step % 2 else 62), rng.integers(0, 5000), dtype=np.uint64))
        assert digests.add(keys).tolist() == [k in live for k in keys.tolist()]
        live |= set(keys.tolist())
        gone = keys[:: int(rng.integers(1, 4))]
        digests.remove(np.append(gone, np.uint64(1 << 63)))
        live -= set(gone.tolist())
        assert digests.stored.tolist() == sorted(live) and np.count_nonzero(digests.slots) == len(live)
        assert digests.find(digests.stored).all() and not digests.find(gone).any()


def test_index_is_kept_and_updated(spark, scratch):
    table = lambda keys: spark.createDataFrame([(k,) for k in keys], "digest long").repartition(3)
    show = lambda index: (sorted(k for r in index.collect() for k in r["keys"]), sorted(k for r in index.collect() for k in r["known"]))
    spread = [(k - 50) * 10**17 for k in range(90)]
    update_index(None, table([*spread[:60], *spread[:5], None])).write.parquet(f"{scratch}/1")
    first = spark.read.parquet(f"{scratch}/1")
    assert show(first) == (spread[:60], spread[:5])
    second = (spread[10:], spread[50:60])
    assert show(update_index(first, table(spread[50:]), removed=table(spread[:10]))) == second
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 7)
    try:
        assert show(update_index(first, table(spread[50:]), removed=table(spread[:10]))) == second
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def test_index_of_texts(documents):
    first, second = documents((1, "a b"), (2, "c"), (3, None)), documents((4, "ab"), (5, "d"), (6, " "))
    index = update_index(None, text_digests(first)).cache()
    known = update_index(index, text_digests(second), removed=text_digests(documents((7, "c")))).cache()
    assert sum(len(r["known"]) for r in known.collect()) == 2 and sum(len(r["keys"]) for r in known.collect()) == 3


def expected(rows):
    groups = defaultdict(list)
    plain = lambda t: (t or "").translate(dict.fromkeys(b" \t\n\x0b\x0c\r"))
    for i, t in rows:
        groups[plain(t)].append((-len(t or ""), i is None, i))
    for i, t in rows:
        same = groups[plain(t)]
        best = min(same, key=lambda r: (r[0], r[1], r[2] or 0))
        yield i, best[2], len(same), (-len(t or ""), i is None, i) == best, hashlib.sha256(plain(t).encode()).hexdigest()


@pytest.mark.parametrize("limit", [0, 100_000])
def test_against_a_direct_grouping(documents, monkeypatch, limit):
    monkeypatch.setattr(module, "BROADCAST_ROWS", limit)
    rng = random.Random(3)
    rows = [(i, rng.choice(["", " ", "\n\t"]).join(rng.choice("abé") for _ in range(rng.randrange(7)))) for i in range(400)]
    rows += [(i, "one text with very many copies" + " " * (i % 3)) for i in range(400, 700)]
    rows += [(800, None), (801, ""), (802, " "), (803, "x" * 300_000), (804, "x" * 300_000), (None, "without id"), (900, "without  id")]
    rng.shuffle(rows)
    df = documents(*rows).withColumn("_text", F.lit("clash")).withColumn("digest", F.lit(1))
    assert sorted(map(tuple, exact_duplicates(df).collect()), key=repr) == sorted(expected(rows), key=repr)


def test_repeated_rows_and_empty_table(documents):
    df = documents((1, "a b"), (1, "a b"), (2, "ab"), (3, "c"))
    assert sorted(map(tuple, exact_duplicates(df).drop("text_sha256").collect())) == [(1, 1, 3, True), (1, 1, 3, True), (2, 1, 3, False), (3, 3, 1, True)]
    assert exact_duplicates(df.where("false")).count() == 0
    assert sorted(r["text"] for r in without_duplicates(df.where("doc_id > 1")).collect()) == ["ab", "c"]
