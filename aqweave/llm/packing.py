"""Pack documents into training sequences of a fixed length by best-fit decreasing.

A document longer than a sequence is first cut into full sequences.  What is
left of each document goes, longest first, into the open sequence with the
least room that still holds it; a segment tree indexed by remaining room finds
that sequence in a few steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqweave.llm.batches import slices, utf8
from aqweave.llm.tokens import encoder

BLOCK_TOKENS = 4_000_000
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class OpenSequences:
    """Open sequences by remaining room, in a segment tree of how many lie below each node."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.at: dict[int, list[int]] = {}

    def add(self, room: int, sequence: int) -> None:
        self.at.setdefault(room, []).append(sequence)
        self._change(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) of the tightest sequence with room for ``size``."""
        count, node = self.count, size + self.leaves
        while not count[node]:
            while node & 1:  # a right child has nothing further right below its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.at[room].pop()

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Pieces of documents with their place in sequences of at most ``length`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per piece: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``doc_tokens`` (with the end id), ``sequence_id``, ``offset``
    in the sequence and ``ids`` (little-endian unsigned 32-bit).  Every
    document ends with ``end_id``, so a null or empty text is one token long.
    Repeated rows are packed as often as they occur; an empty table gives no
    rows.

    Each input partition fills its own sequences, so nothing is shuffled, and
    at most one partition's last sequences stay partly empty.  Sequence ids
    hold the partition's number: read documents from a stored table, whose
    partitions are the same each time a task is repeated.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_path), int(end_id).to_bytes(4, "little")
        open_sequences = OpenSequences(length)
        new = iter(range(TaskContext.get().partitionId() << 33, 1 << 63))

        def placed(block):
            rows, rests = [], []
            for doc, ids in block:
                total = len(ids) // 4
                full = total - total % length
                for start in range(0, full, length):
                    rows.append((doc, start, length, total, next(new), 0, ids[4 * start : 4 * (start + length)]))
                if full < total:
                    rests.append((total - full, doc, full, total, ids[4 * full :]))
            rests.sort(key=lambda rest: -rest[0])
            for size, doc, start, total, ids in rests:
                room, sequence = open_sequences.take(size) or (length, next(new))
                rows.append((doc, start, size, total, sequence, length - room, ids))
                if room > size:
                    open_sequences.add(room - size, sequence)
            kinds = (pa.int64(),) * 6 + (pa.binary(),)
            names = [c.split()[0] for c in PIECES.split(", ")]
            for i in range(0, len(rows), 2000):
                columns = zip(*rows[i : i + 2000])
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

        block, tokens = [], 0
        for batch in slices(batches):
            for doc, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text"))):
                block.append((doc, encode(text) + end))
                tokens += len(block[-1][1]) // 4
            if tokens >= BLOCK_TOKENS:
                yield from placed(block)
                block, tokens = [], 0
        yield from placed(block)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)
