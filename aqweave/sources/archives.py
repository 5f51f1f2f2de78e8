"""Hourly CSV rows read straight from zip archives, without unpacking them.

Archives arrive as binary objects (``spark.read.format("binaryFile")`` gives
the same ``path, modificationTime, length, content`` shape as the stored
``hourly_archives`` table).  Spark's CSV reader cannot open zip files, so a
``mapInPandas`` step opens each archive on the executors, streams every
``.csv`` member in bounded chunks and binds columns by header title.  The
work is parallel across archives; the rows then go through the same
built-in ingest as loose objects.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqweave import catalog
from aqweave.sources.csv_objects import column_of_title

RAW_ROW_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in catalog.RAW_COLUMNS]
)

_CHUNK_ROWS = 50_000


def read_archives(spark: SparkSession, path: str, glob: str = "*.zip*") -> DataFrame:
    """Binary archive objects under ``path`` as ``path, modification_time, length, content``."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
        .load(path)
        .withColumnRenamed("modificationTime", "modification_time")
    )


def _member_rows(data: bytes) -> Iterator[pd.DataFrame]:
    with zipfile.ZipFile(io.BytesIO(data)) as archive:
        for info in archive.infolist():
            if info.is_dir():
                continue
            base = info.filename.rsplit("/", 1)[-1]
            if not base.endswith(".csv"):
                continue
            with archive.open(info) as member:
                chunks = pd.read_csv(
                    io.TextIOWrapper(member, encoding="utf-8", newline=""),
                    dtype=str,
                    keep_default_na=False,
                    na_values=[],
                    chunksize=_CHUNK_ROWS,
                )
                for chunk in chunks:
                    chunk.columns = [column_of_title(c) for c in chunk.columns]
                    out = pd.DataFrame(
                        {c: chunk[c] if c in chunk.columns else None for c in catalog.RAW_COLUMNS},
                        index=chunk.index,
                    )
                    out = out.where(out != "", None)
                    out.insert(0, "file_name", base)
                    yield out


def problem_of(data: bytes | None) -> str | None:
    """Why an archive cannot be read whole, or None if it can; every member is tested."""
    if data is None:
        return "no content"
    try:
        with zipfile.ZipFile(io.BytesIO(bytes(data))) as archive:
            bad = archive.testzip()
        return None if bad is None else f"corrupt member {bad}"
    except (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError) as exc:
        return f"not a readable zip archive: {exc}"


def _unzip_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for data in batch["content"]:
            if problem_of(data):
                continue
            yield from _member_rows(bytes(data))


def scan_zip(archives: DataFrame) -> DataFrame:
    """Raw rows of every ``.csv`` member of every valid zip archive.

    Output has the shape of loose raw rows: ``file_name`` (the member's name
    without folders) and the 24 text columns, bound by header title so that
    members with another column order give the same rows.  Objects that are
    not zips, archives with a damaged member and members of other kinds
    contribute nothing; ``bad_archives`` lists the first two.
    """
    return archives.select("content").mapInPandas(_unzip_batches, RAW_ROW_SCHEMA)


@F.pandas_udf(T.StringType())
def _zip_problem(content: pd.Series) -> pd.Series:
    return content.map(problem_of)


def bad_archives(archives: DataFrame) -> DataFrame:
    """Archives that cannot be read, with the reason: ``path, length, problem``."""
    return (
        archives.select("path", "length", _zip_problem("content").alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def unpack_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Unzip every archive once into a stored raw table at ``folder`` and return it.

    Later steps (the object-name rule, repeat removal) read the stored rows
    instead of opening the archives again.
    """
    scan_zip(archives).write.mode("overwrite").parquet(folder)
    return archives.sparkSession.read.schema(RAW_ROW_SCHEMA).parquet(folder)
