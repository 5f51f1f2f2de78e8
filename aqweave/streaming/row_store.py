"""The stored history of clean raw rows that streaming jobs deduplicate against.

Each micro-batch is tagged by the object-name rule, series-filtered and made
distinct; rows already stored by earlier batches are removed with a
left-anti join on a 64-bit row hash plus exact, NULL-safe equality of every
column, so a copy arriving long after the first (or in a re-issued object)
never counts twice.  The batch's new rows are written to the partition
``batch_id = N`` with a dynamic partition overwrite: replaying batch N after a
restart recomputes the same rows against the same earlier batches and
rewrites the same partition, so nothing is lost or doubled.

The history is partitioned by the month in the rows' GMT date text and by batch
id.  Equal rows share their month, so a batch is compared only with the months
it touches, however long the history is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqweave import catalog
from aqweave.operators.ingest import series_filter
from aqweave.plans.storage import read_table
from aqweave.sources.file_names import tag_source

ROW_COLUMNS = ("code", "source_year", *catalog.RAW_COLUMNS)

RAW_TABLE_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in catalog.RAW_COLUMNS]
)

STORE_SCHEMA = T.StructType(
    [T.StructField("code", T.StringType(), True), T.StructField("source_year", T.IntegerType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in catalog.RAW_COLUMNS]
    + [T.StructField("_row_hash", T.LongType(), True), T.StructField("month", T.StringType(), True)]
    + [T.StructField("batch_id", T.LongType(), True)]
)


def month() -> Column:
    """The year and month of a row's date text, or ``other`` where it does not start with them."""
    return F.when(F.col("date_gmt").rlike("^[0-9]{4}-[0-9]{2}"), F.substring("date_gmt", 1, 7)).otherwise(F.lit("other"))


def clean_batch(raw_batch: DataFrame) -> DataFrame:
    """Accepted, series-filtered, distinct rows of one batch, with their row hash."""
    rows = series_filter(tag_source(raw_batch)).select(*ROW_COLUMNS).distinct()
    return rows.withColumn("_row_hash", F.xxhash64(*ROW_COLUMNS))


def read_store(spark: SparkSession, store: str) -> DataFrame | None:
    return read_table(spark, store, STORE_SCHEMA)


def touched_months(rows: DataFrame) -> list[str]:
    """The months of ``rows``, a short list that the calendar bounds."""
    return [r[0] for r in rows.select(month()).distinct().collect()]


def months_around(months: list[str], before: int = 0, after: int = 0) -> list[str]:
    """The given calendar months with as many ``before`` and ``after`` each; ``other`` is left out."""
    numbers = {int(m[:4]) * 12 + int(m[5:7]) - 1 + step for m in months if m != "other" for step in range(-before, after + 1)}
    return [f"{n // 12:04d}-{n % 12 + 1:02d}" for n in sorted(numbers)]


def new_rows(spark: SparkSession, raw_batch: DataFrame, store: str, batch_id: int) -> DataFrame:
    """Rows of the batch that no earlier batch stored."""
    batch = clean_batch(raw_batch)
    history = read_store(spark, store)
    if history is None:
        return batch
    earlier = history.where((F.col("batch_id") < batch_id) & F.col("month").isin(*touched_months(raw_batch)))
    cond = [batch["_row_hash"] == earlier["_row_hash"]]
    cond += [batch[c].eqNullSafe(earlier[c]) for c in ROW_COLUMNS]
    return batch.join(earlier, cond, "left_anti")


def append_batch(spark: SparkSession, raw_batch: DataFrame, store: str, batch_id: int) -> DataFrame:
    """Store the batch's new rows under ``batch_id`` and return them as stored."""
    rows = new_rows(spark, raw_batch, store, batch_id).withColumns({"month": month(), "batch_id": F.lit(int(batch_id))})
    (
        rows.select(*[f.name for f in STORE_SCHEMA.fields])
        .hint("rebalance", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month", "batch_id")
        .parquet(store)
    )
    return read_store(spark, store).where(F.col("batch_id") == int(batch_id))


def stored_rows(spark: SparkSession, store: str, months: list[str] | None = None) -> DataFrame:
    """Clean rows stored so far (``code, source_year`` and the 24 raw columns), of all months or the given ones."""
    df = read_store(spark, store)
    if df is None:
        return spark.createDataFrame([], STORE_SCHEMA).select(*ROW_COLUMNS)
    if months is not None:
        df = df.where(F.col("month").isin(*months))
    return df.select(*ROW_COLUMNS)
