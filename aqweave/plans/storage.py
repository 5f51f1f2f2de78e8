"""Stored tables as Parquet folders partitioned by source year.

Replacing chosen years is a dynamic partition overwrite: Spark swaps in the
partitions present in the new rows and leaves every other year untouched.
A chosen year that now yields no rows is emptied with a static partition
overwrite (``INSERT OVERWRITE ... PARTITION (source_year = y)`` selecting
nothing), through a session-scoped external table over the same folder; the
table definition is dropped afterwards and the data stays.  Both are single
Spark write jobs, so a failed attempt leaves the previous files committed and
can simply be repeated.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqweave.session import checkpoint_root

PARTITION = "source_year"


def read_table(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    """The stored table at ``path``, or ``None`` when nothing is stored there yet."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The stored table at ``path``, or an empty table of ``schema``."""
    df = read_table(spark, path, schema)
    if df is None:
        if isinstance(schema, str):
            schema = T._parse_datatype_string(schema)
        return spark.createDataFrame([], schema)
    return df


def present_years(df: DataFrame) -> list[int]:
    """Distinct source years of a table (a short list: one entry per year)."""
    return sorted(r[0] for r in df.select(PARTITION).distinct().collect() if r[0] is not None)


def overwrite_table(df: DataFrame, path: str, keep_order: bool = False) -> None:
    """Replace the whole table at ``path`` with ``df``, partitioned by source year.

    Rows are first brought together by year, in parts of a size that Spark
    picks, so that the number of files follows the data and not the number of
    tasks.  ``keep_order`` writes them as they are arranged.
    """
    df = df if keep_order else df.hint("rebalance", PARTITION)
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(PARTITION).parquet(path)


def _quoted(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def _empty_years(spark: SparkSession, path: str, schema: T.StructType, years) -> None:
    name = f"aqweave_target_{uuid.uuid4().hex}"
    data_cols = [f for f in schema.fields if f.name != PARTITION]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols)
    part_type = schema[PARTITION].dataType.simpleString()
    spark.sql(
        f"CREATE TABLE {name} ({ddl}, `{PARTITION}` {part_type}) USING parquet "
        f"PARTITIONED BY (`{PARTITION}`) LOCATION '{_quoted(path)}'"
    )
    try:
        select_list = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in data_cols)
        for y in years:
            spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION (`{PARTITION}` = {int(y)}) "
                f"SELECT {select_list} WHERE 1 = 0"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def replace_years(spark: SparkSession, df: DataFrame, path: str, years) -> None:
    """Make the rows of ``years`` in the table at ``path`` exactly the rows of ``df``.

    ``df`` must hold only rows of ``years``.  Other years stay as stored; a
    year of ``years`` without rows in ``df`` ends up empty.  The rows are
    checkpointed to the shared checkpoint folder first, so finding the years
    they hold and writing them read one materialised copy instead of
    computing ``df`` twice.
    """
    years = sorted({int(y) for y in years})
    checkpoint_root(spark)
    df = df.checkpoint(eager=True)
    written = present_years(df)
    stray = set(written) - set(years)
    if stray:
        raise ValueError(f"rows of years {sorted(stray)} outside the years being replaced")
    if written:
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PARTITION)
            .parquet(path)
        )
    missing = [y for y in years if y not in written]
    if missing and read_table(spark, path) is not None:
        _empty_years(spark, path, df.schema, missing)


def max_id(df: DataFrame | None, id_col: str) -> DataFrame:
    """One-row table holding the largest id (0 when none), to start new ids after it."""
    if df is None:
        raise ValueError("no table")
    return df.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long").alias("_max"))
