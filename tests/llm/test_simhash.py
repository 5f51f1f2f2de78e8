"""Fingerprints, Golay-code keys and groups of near-duplicates."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from aqweave.llm.simhash import decode, fingerprint, fingerprint_links, keys_of, links_in_bucket, near_duplicates, without_near_duplicates
from aqweave.operators.components import connected_components


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    h = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def slow_groups(values, max_bits=3):
    """The smallest position linked to each value."""
    root = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= max_bits and root[j] > root[i]:
                    root[j], changed = root[i], True
    return root


def test_every_number_is_near_one_code_word():
    assert set(np.bincount(decode(np.arange(1 << 23)), minlength=4096)) == {2048}


def test_close_fingerprints_share_a_key():
    rng = random.Random(1)
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), rng.randrange(4)):
            b ^= 1 << bit
        keys, owners = keys_of(np.array([a, b], np.uint64))
        assert set(keys[owners == 0]) & set(keys[owners == 1])


def test_large_bucket_is_linked_whole():
    rng = random.Random(2)
    chain = [rng.getrandbits(64)]
    for _ in range(3000):
        chain.append(chain[-1] ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    prints = np.unique(np.array(chain, np.uint64))
    a, b = links_in_bucket(np.zeros(len(prints), np.uint64), prints, 3)
    assert len(a) == len(prints) - 1 and len(set(b.tolist())) == 1


def test_texts_match_a_direct_fingerprint():
    for text in ("", None, "one", "Two words", "a b c", "ÉA b c d A B C", "x y z " * 400):
        assert fingerprint(None if text is None else text.encode()) == slow_fingerprint(text)


def test_links_connect_what_a_full_comparison_does(spark):
    rng = random.Random(3)
    values = []
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 8)):
            values.append(value)
            for bit in rng.sample(range(64), rng.randrange(1, 5)):
                value ^= 1 << bit
    values = sorted(set(values))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    component = {r["node"]: r["component"] for r in connected_components(links).collect()}
    expected = slow_groups(values)
    got = [component.get(v, v) for v in signed]
    assert len(set(zip(got, expected))) == len(set(got)) == len(set(expected))


def test_groups_of_documents(documents):
    rng = random.Random(5)
    long = [f"word{rng.randrange(500)}" for _ in range(400)]
    near = [*long[:200], "changed", *long[201:]]
    rows = [(9, " ".join(long)), (4, " ".join(long).upper()), (7, " ".join(near)), (1, None), (2, ""), (3, " \n"), (8, "quite another text"), (8, "quite another text"), (None, "no id here")]
    df = documents(*rows).withColumn("row", F.lit(1)).withColumn("fingerprint", F.lit("clash"))
    prints = [slow_fingerprint(t) for _, t in rows]
    root = slow_groups(prints)
    ids = {r: min((d for (d, _), s in zip(rows, root) if s == r and d is not None), default=None) for r in root}
    expected = sorted(((d, p, ids[r]) for (d, _), p, r in zip(rows, prints, root)), key=repr)
    assert sorted(((r[0], r[1] % (1 << 64), r[2]) for r in near_duplicates(df).collect()), key=repr) == expected
    kept = without_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=repr) == sorted(set(ids.values()), key=repr)


def test_empty_table(documents):
    assert near_duplicates(documents().where("false")).count() == 0
