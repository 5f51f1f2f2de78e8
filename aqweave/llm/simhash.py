"""Near-duplicate documents by SimHash fingerprints, found with Golay-code keys.

The binary Golay code puts every 23-bit number within three bits of exactly one
of 4,096 code words.  Decoding a number and its 23 neighbours names one or six
code words, and two numbers that differ in two bits or fewer have a code word in
common.  A 64-bit fingerprint is cut into two halves, each of a 23-bit segment
and a 9-bit rest.  Where two fingerprints differ in three bits or fewer, then

* one half is equal, or each half has one or two differing bits, so that both
  segments share a code word, and then
* one of the two rests is equal, or both rests differ in one bit, and with one
  bit left one of the two segments is equal.

Each case gives keys that the two fingerprints share.  Fingerprints that share
a key are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqweave.llm.batches import flat, slices, utf8
from aqweave.llm.exchange import bucket_count, by_bucket, to_buckets
from aqweave.llm.words import mixed
from aqweave.operators.components import connected_components
from aqweave.session import checkpoint_root

MAX_BITS = 3
SEED = 42
GENERATOR = 0xAE3  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
DIRECT = 2048


def _parity(messages: np.ndarray) -> np.ndarray:
    """The 11 check bits of 12-bit messages."""
    rest = messages.astype(np.int64) << 11
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - 11), 0)
    return rest


_CHECK = _parity(np.arange(4096))
_ERRORS = np.zeros(2048, np.int64)  # the error of three bits or fewer that each syndrome stands for
for _bits in (c for k in range(4) for c in combinations(range(23), k)):
    _error = sum(1 << b for b in _bits)
    _ERRORS[(_error & 2047) ^ _CHECK[_error >> 11]] = _error


def decode(segments: np.ndarray) -> np.ndarray:
    """The index of the code word nearest to each 23-bit number."""
    return (segments ^ _ERRORS[(segments & 2047) ^ _CHECK[segments >> 11]]) >> 11


def code_words(segments: np.ndarray) -> np.ndarray:
    """Up to six different code words near each 23-bit number; -1 fills the places left."""
    near = np.sort(decode(segments[:, None] ^ np.concatenate(([0], 1 << np.arange(23)))), axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    return -np.sort(-near, axis=1)[:, :6]


def keys_of(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of each fingerprint, and the number of the fingerprint each key belongs to."""
    halves = [(prints & np.uint64(0xFFFFFFFF)).astype(np.int64), (prints >> np.uint64(32)).astype(np.int64)]
    (seg_a, rest_a), (seg_b, rest_b) = [(h & 0x7FFFFF, h >> 23) for h in halves]
    words_a, words_b = code_words(seg_a), code_words(seg_b)
    pairs = (words_a[:, :, None] << 12 | words_b[:, None, :]).reshape(len(prints), -1)
    none = ((words_a < 0)[:, :, None] | (words_b < 0)[:, None, :]).reshape(len(prints), -1)
    kinds = [
        (halves[0][:, None], False), (halves[1][:, None], False),
        (pairs << 9 | rest_a[:, None], none), (pairs << 9 | rest_b[:, None], none),
        (seg_a[:, None] << 12 | words_b, words_b < 0), (seg_b[:, None] << 12 | words_a, words_a < 0),
    ]
    keys, owners = [], []
    for kind, (values, unused) in enumerate(kinds):
        used = ~np.broadcast_to(unused, values.shape)
        keys.append(mixed((values[used] + (kind + 1 << 40)).astype(np.uint64)))
        owners.append(np.nonzero(used)[0])
    return np.concatenate(keys), np.concatenate(owners)


def _close(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (by position) that differ in few enough bits and connect all that such pairs connect."""
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i in range(0, len(prints), 256):
        near = np.bitwise_count(prints[i : i + 256, None] ^ prints[None, i:]) <= max_bits
        x, y = np.nonzero(near)
        a.append(x[y > x] + i)
        b.append(y[y > x] + i)
    a, b = np.concatenate(a), np.concatenate(b)
    root = _roots(len(prints), a, b)
    other = np.flatnonzero(root != np.arange(len(prints)))
    return other, root[other]


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that each of ``n`` positions is linked to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b):
            np.minimum.at(new, root[side], low)
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def links_in_bucket(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints linked through a shared key, as few links as connect them all."""
    order = np.lexsort((prints, keys))
    keys, prints = keys[order], prints[order]
    new = np.concatenate(([True], (keys[1:] != keys[:-1]) | (prints[1:] != prints[:-1])))
    keys, prints = keys[new], prints[new]
    nodes, at = np.unique(prints, return_inverse=True)
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(starts, len(keys)))
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for lag in range(1, 8):  # small groups, all at once
        for first in (starts[(sizes > lag + i) & (sizes <= 8)] + i for i in range(8 - lag)):
            near = np.bitwise_count(prints[first] ^ prints[first + lag]) <= max_bits
            a.append(at[first[near]])
            b.append(at[first[near] + lag])
    for start, size in zip(starts[sizes > 8], sizes[sizes > 8]):
        group, of = prints[start : start + size], at[start : start + size]
        if size <= DIRECT:
            parts = [np.arange(size)]
        else:  # of four 16-bit parts, one is equal wherever three bits or fewer differ
            parts = []
            for shift in (0, 16, 32, 48):
                part = group >> np.uint64(shift) & np.uint64(0xFFFF)
                by = np.argsort(part, kind="stable")
                parts += np.split(by, np.flatnonzero(np.diff(part[by])) + 1)
        for part in parts:
            if len(part) > 1:
                x, y = _close(group[part], max_bits)
                a.append(of[part[x]])
                b.append(of[part[y]])
    root = _roots(len(nodes), np.concatenate(a), np.concatenate(b))
    linked = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[linked], nodes[root[linked]]


_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The bits set in over half of the XXH64 values of a text's shingles (A-Z in lower case); 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends.tolist()[shingle - 1 :] or [len(line)]
    digest = xxhash.xxh64_intdigest
    h = np.array([digest(line[a:b], SEED) for a, b in zip(starts, ends)], np.uint64)
    counts = np.zeros((8, 8), np.int64)  # by bit of a byte, then byte
    for i in range(0, len(h), 255):  # eight counters of a byte each in one 64-bit sum
        part = h[i : i + 255]
        for bit in range(8):
            counts[bit] += np.atleast_1d((part >> np.uint64(bit) & _LANES).sum(dtype=np.uint64)).view(np.uint8)
    over = counts * 2 > len(h)
    return sum(1 << (8 * byte + bit) for bit in range(8) for byte in range(8) if over[bit, byte])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``row`` (a hash of id and text) and ``fingerprint`` (a signed 64-bit number) of every row's whole text."""

    def fingers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = np.array([fingerprint(t, shingle) for t in utf8(batch.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row"), pa.array(prints.view(np.int64))], names=["doc_id", "row", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), _row_key(), "text").mapInArrow(fingers, "doc_id long, row long, fingerprint long")


def _row_key():
    return F.xxhash64("doc_id", "text").alias("row")


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` (3 at most) of each other.

    ``prints`` holds each different ``fingerprint`` once.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"the keys find fingerprints that differ in {MAX_BITS} bits or fewer")
    buckets = bucket_count(prints.sparkSession)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy().view(np.uint64)
            for i in range(0, len(values), 10_000):
                part = values[i : i + 10_000]
                keys, owners = keys_of(part)
                order, starts = by_bucket(keys, buckets)
                keys, owned, offsets = keys[order].view(np.int64), part[owners[order]].view(np.int64), pa.array(starts.astype(np.int32))
                columns = [pa.array(np.arange(buckets, dtype=np.int32)), pa.ListArray.from_arrays(offsets, pa.array(keys)), pa.ListArray.from_arrays(offsets, pa.array(owned))]
                yield pa.RecordBatch.from_arrays(columns, names=["bucket", "keys", "prints"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(flat(b.column("keys")), flat(b.column("prints"))) for b in batches if b.num_rows]
        if found:
            keys, owned = (np.concatenate(x).view(np.uint64) for x in zip(*found))
            if len(keys):
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in links_in_bucket(keys, owned, max_bits)], names=["a", "b"])

    spread_out = prints.select("fingerprint").mapInArrow(spread, "bucket int, keys array<long>, prints array<long>")
    return to_buckets(spread_out, buckets).mapInArrow(link, "a long, b long")


def _grouped(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """``doc_id``, ``row``, ``fingerprint`` and ``component_id`` of every row."""
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, shingle).checkpoint()
    different = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = connected_components(fingerprint_links(different, max_bits))
    grouped = different.join(groups, different["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(grouped.join(smallest, "component").select("fingerprint", "component", "component_id"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """Each document with its fingerprint and the group of near-duplicates it belongs to.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per input row: ``doc_id``, ``fingerprint`` and ``component_id``,
    the smallest ``doc_id`` reachable over links between fingerprints that
    differ in ``max_bits`` bits or fewer.  Null texts, and texts without words,
    have fingerprint 0 and are linked like any other.  A group whose ids are
    all null has a null ``component_id``.

    Equal fingerprints are merged before any are compared, so exact copies
    cost nothing more, whatever their number.
    """
    return _grouped(docs, shingle, max_bits).select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest ``doc_id``.

    Of rows that repeat that id, one stays; nulls count as the largest id.
    """
    rows = _grouped(docs, shingle, max_bits)
    kept = rows.groupBy("component").agg(F.min_by("row", F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("row")).select("row")
    keyed = docs.select(_row_key(), F.struct("*").alias("doc"))
    return keyed.join(kept, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")
