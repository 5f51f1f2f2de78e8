"""Store documents as token ids, each compressed alone with one shared dictionary.

Short documents compress badly alone and cannot be read alone when compressed
together.  A zstandard dictionary trained on serialized id arrays gives both.

A stored corpus is a folder with two Parquet tables:

``dictionary``
    one row: ``hash`` (SHA-256, hex) and ``content`` of the dictionary.
``blocks``
    documents in ascending ``doc_id`` order.  ``part`` and ``block`` order the
    blocks; ``first_token`` counts the ids of the part before the block;
    ``dictionary`` is the hash; ``doc_ids``, ``token_counts`` and ``offsets``
    index ``payload``, which holds one zstandard frame per document.  Ids are
    little-endian and ``width`` bytes wide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aqweave.llm.batches import slices, utf8
from aqweave.llm.tokens import encoder

BLOCK_BYTES = 4 << 20
LEVEL = 3
FRAMES = "part int, doc_id long, n_tokens int, frame binary"
BLOCKS = (
    "part int, block int, first_token long, tokens long, dictionary string, width int, "
    "doc_ids array<long>, token_counts array<int>, offsets array<long>, payload binary"
)
_BLOCK_KINDS = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.binary())


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def _serialized(ids: bytes, width: int) -> bytes:
    return ids if width == 4 else np.frombuffer(ids, "<u4").astype("<u2").tobytes()


def train_dictionary(docs: DataFrame, tokenizer_path: str, width: int, sample: int = 1000, size: int = 65536) -> bytes:
    """A dictionary from the ids of at most ``sample`` documents, chosen by the hash of their id.

    From a very long text at most 64 KB of ids are used.  With too few or too
    similar documents to train on, the ids themselves are the dictionary.
    """
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).distinct()
    texts = docs.join(F.broadcast(chosen), "doc_id").select(F.substring("text", 1, 1 << 16).alias("text")).limit(sample)
    encode = encoder(tokenizer_path)
    samples = [x for r in texts.toLocalIterator() if (x := _serialized(encode((r[0] or "").encode()), width)[: 1 << 16])]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[:size] or bytes(8)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1) -> None:
    """Encode every text, append ``end_id`` and store the ids at ``path`` (a new folder).

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A null or
    empty text is stored as its end id.  Repeated rows are stored as often as
    they occur, and rows with a null ``doc_id`` come first.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    width = 2 if max(encoder(tokenizer_path).tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    content = train_dictionary(docs, tokenizer_path, width)
    digest = hashlib.sha256(content).hexdigest()
    spark.createDataFrame([(digest, bytearray(content))], "hash string, content binary").coalesce(1).write.parquet(f"{path}/dictionary")

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    marks = [i / parts for i in range(1, parts)]
    cuts = np.array(docs.select(F.percentile_approx("doc_id", marks, 100 * parts)).first()[0] or [] if marks else [], dtype=np.int64)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_path), int(end_id).to_bytes(4, "little")
        shared = zstandard.ZstdCompressionDict(content)
        shared.precompute_compress(level=LEVEL)  # once, and not for every document
        packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_dict_id=False)
        for batch in slices(batches):
            ids = [encode(text) + end for text in utf8(batch.column("text"))]
            doc_ids = batch.column("doc_id")
            part = np.searchsorted(cuts, doc_ids.fill_null(-(1 << 63)).to_numpy(), side="right")
            columns = [part.astype(np.int32), doc_ids, np.array([len(x) // 4 for x in ids], np.int32), [packer.compress(_serialized(x, width)) for x in ids]]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=_names(FRAMES))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, first, docs_in, counts, frames, size = 0, 0, 0, [], [], [], 0

        def stored():
            offsets = np.concatenate(([0], np.cumsum([len(f) for f in frames]))).tolist()
            row = (part, block, first, sum(counts), digest, width, docs_in, counts, offsets, b"".join(frames))
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, _BLOCK_KINDS)], names=_names(BLOCKS))

        for batch in batches:
            for part, doc, n, frame in zip(*(c.to_pylist() for c in batch.columns)):
                docs_in.append(doc)
                counts.append(n)
                frames.append(frame)
                size += len(frame)
                if size >= BLOCK_BYTES:
                    yield stored()
                    block, first, docs_in, counts, frames, size = block + 1, first + sum(counts), [], [], [], 0
        if frames:
            yield stored()

    (
        docs.mapInArrow(compress, FRAMES)
        .repartitionById(parts, F.col("part"))
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "n_tokens", "frame")
        .mapInArrow(blocks, BLOCKS)
        .write.option("compression", "none")
        .parquet(f"{path}/blocks")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents stored at ``path``: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit.  Filters on ``part`` or ``doc_ids`` of the
    blocks table find single documents without reading the rest.
    """
    dictionary = spark.read.parquet(f"{path}/dictionary").first()
    content, digest = bytes(dictionary["content"]), dictionary["hash"]
    stored = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary"] != digest:
                    raise ValueError(f"a block was written with dictionary {row['dictionary']}, not {digest}")
                payload, offsets, first = memoryview(row["payload"]), row["offsets"], row["first_token"]
                starts = (first + np.cumsum([0, *row["token_counts"][:-1]])).astype(np.int64)
                for i in range(0, len(starts), 500):
                    docs = range(i, min(i + 500, len(starts)))
                    ids = [packer.decompress(payload[offsets[k] : offsets[k + 1]]) for k in docs]
                    if row["width"] == 2:
                        ids = [np.frombuffer(x, "<u2").astype("<u4").tobytes() for x in ids]
                    columns = [
                        pa.array([row["part"]] * len(ids), pa.int32()), pa.array(row["doc_ids"][i : i + 500], pa.int64()),
                        pa.array(starts[i : i + 500]), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, names=["part", "doc_id", "_start", "n_tokens", "ids"])

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    parts = stored.groupBy("part").agg(F.sum("tokens").alias("_tokens"))
    parts = parts.select("part", F.coalesce(F.sum("_tokens").over(before), F.lit(0)).alias("_before"))
    docs = stored.mapInArrow(unpack, "part int, doc_id long, _start long, n_tokens long, ids binary")
    return docs.join(F.broadcast(parts), "part").select("doc_id", (F.col("_before") + F.col("_start")).alias("start"), "n_tokens", "ids")
