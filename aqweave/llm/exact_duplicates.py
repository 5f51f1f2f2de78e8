"""Find texts that are the same but for white space.

An index of live digests tells which texts may have a copy.  It is a set of cuckoo
filters, one for each bucket of digests, and only digests travel to it.  Only texts
whose digest was already live are then compared in full, so the many texts without a
copy stay in the task that reads them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqweave.llm.batches import flat, lists
from aqweave.llm.cuckoo import SLOTS, CuckooFilter
from aqweave.llm.exchange import bucket_count, by_bucket, to_buckets
from aqweave.session import checkpoint_root

INDEX = "bucket int, buckets int, keys array<long>, slots binary, known array<long>"
CHANGES = "bucket int, change string, keys array<long>, slots binary"
KEYS_AT_ONCE = 1 << 18
BROADCAST_ROWS = 100_000
NO_KEYS = np.zeros(0, np.uint64)


def without_spaces(text: str = "text") -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), " \t\n\x0b\x0c\r", "")


def text_digests(docs: DataFrame) -> DataFrame:
    """The digests of all texts, as ``update_index`` takes them."""
    return docs.select(F.xxhash64(without_spaces()).alias("digest"))


def _together(arrays: Iterator[np.ndarray], least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct keys of many arrays, ``least`` or more at a time, and how often each was there."""
    waiting, size = [], 0
    for keys in arrays:
        waiting.append(keys)
        size += len(keys)
        if size >= least:
            yield np.unique(np.concatenate(waiting), return_counts=True)
            waiting, size, least = [], 0, 2 * least
    if size:
        yield np.unique(np.concatenate(waiting), return_counts=True)


def _changes(digests: DataFrame, change: str, buckets: int) -> DataFrame:
    """Keys as one array per bucket; a key that occurs more often is sent twice, however many copies there are."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, times in _together((b.column(0).drop_null().to_numpy().view(np.uint64) for b in batches), KEYS_AT_ONCE):
            for some in (keys, keys[times > 1]):
                order, cuts = by_bucket(some, buckets)
                columns = [pa.array(np.arange(buckets, dtype=np.int32)), pa.array([change] * buckets), lists(some[order].view(np.int64), np.diff(cuts)), pa.nulls(buckets, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["bucket", "change", "keys", "slots"])

    return digests.mapInArrow(deal, CHANGES)


def update_index(index: DataFrame | None, added: DataFrame, removed: DataFrame | None = None) -> DataFrame:
    """The index of live digests after taking ``removed`` out and then adding ``added``.

    ``added`` and ``removed`` have one column of 64-bit digests, in any order and
    number; nulls are left out.  ``index`` is an earlier result, or None for an
    empty one.  Returns one row per bucket: its live ``keys``, the filter's
    ``slots`` and the keys of ``added`` that were ``known``, being live before or
    added more than once.  Store the result as a table to keep the index.  A task
    holds one bucket of keys, and there are as many buckets as shuffle partitions.
    """
    buckets = bucket_count(added.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, slots, keys = None, None, {"live": [], "remove": [], "add": []}
        for batch in batches:
            for i, change in enumerate(batch.column("change").to_pylist()):
                bucket = batch.column("bucket")[i].as_py()
                keys[change].append(flat(batch.column("keys").slice(i, 1)).view(np.uint64))
                slots = batch.column("slots")[i].as_py() or slots
        if bucket is None:
            return
        slots = np.frombuffer(slots, np.uint16).reshape(-1, SLOTS).copy() if slots else None
        live = CuckooFilter(np.concatenate([NO_KEYS, *keys["live"]]), slots)
        if keys["remove"]:
            live.remove(np.unique(np.concatenate(keys["remove"])))
        known = [some[live.add(some) | (times > 1)] for some, times in _together(keys["add"], KEYS_AT_ONCE)]
        known = np.unique(np.concatenate([NO_KEYS, *known]))
        columns = [
            pa.array([bucket], pa.int32()), pa.array([buckets], pa.int32()), lists(live.stored.view(np.int64), np.array([len(live.stored)])),
            pa.array([live.slots.tobytes()], pa.binary()), lists(known.view(np.int64), np.array([len(known)])),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=["bucket", "buckets", "keys", "slots", "known"])

    changes = _changes(added, "add", buckets)
    if removed is not None:
        changes = changes.union(_changes(removed, "remove", buckets))
    if index is not None:
        kept = index.where(F.col("buckets") == buckets).select("bucket", F.lit("live").alias("change"), "keys", "slots")
        moved = index.where(F.col("buckets") != buckets).select(F.explode("keys"))
        changes = changes.union(kept).union(_changes(moved, "live", buckets))
    return to_buckets(changes, buckets).mapInArrow(apply, INDEX)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For every row the row that stays of all with the same text, white space aside.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  The text
    with the most code points stays, then the smallest id (null last).  Returns one
    row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` of the text without white space.  A null text counts as
    empty.  If the row that stays is itself repeated, id and length included, all
    its repeats are marked ``kept``.

    Texts that may have a copy are grouped by the text itself.  Copies within a
    task are counted there, so a text with very many copies is sent once per task.
    """
    checkpoint_root(docs.sparkSession)
    digest = F.xxhash64(without_spaces())
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.length("text"), F.lit(0)).alias("_length"),
        F.sha2(without_spaces(), 256).alias("text_sha256"), digest.alias("_digest"),
    ).checkpoint()
    known = update_index(None, rows.select("_digest")).select(F.explode("known").alias("_digest")).checkpoint()
    few = known.count() <= BROADCAST_ROWS  # else both joins shuffle
    bounded = F.broadcast if few else lambda df: df

    best = F.max(F.struct("_length", F.col("doc_id").isNotNull(), -F.col("doc_id"), "doc_id"))
    copies = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.length("text"), F.lit(0)).alias("_length"), without_spaces().alias("_text"), digest.alias("_digest"))
    groups = (
        copies.join(bounded(known), "_digest", "left_semi")
        .groupBy("_text").agg(F.count("*").alias("group_size"), best.alias("_best"))
        .select(F.sha2("_text", 256).alias("text_sha256"), "group_size", "_best")
    )
    longest, keep_id = F.col("_best._length"), F.col("_best.doc_id")
    single = F.col("group_size").isNull()
    return rows.join(bounded(groups), "text_sha256", "left").select(
        "doc_id", F.when(single, F.col("doc_id")).otherwise(keep_id).alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (single | (F.col("doc_id").eqNullSafe(keep_id) & (F.col("_length") == longest))).alias("kept"), "text_sha256",
    )


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns (see ``exact_duplicates``).

    Ids must not repeat.
    """
    return docs.join(exact_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi")
