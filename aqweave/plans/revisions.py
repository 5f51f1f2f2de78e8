"""Merge re-issued objects into a stored table of raw readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aqweave import catalog
from aqweave.operators.ingest import latest_versions, tagged_rows
from aqweave.plans.storage import read_or_empty
from aqweave.session import checkpoint_root

PARTITIONS = ["source_year", "code"]


def merge_revisions(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Upsert raw rows into the readings stored at ``path`` and return the table.

    Each reading keeps its latest version.  Only the source years and codes
    that ``raw`` holds are read and rewritten, so merging the same rows again
    changes nothing and other partitions stay as they are.
    """
    checkpoint_root(spark)
    rows = tagged_rows(raw)
    stored = read_or_empty(spark, path, rows.schema).select(rows.columns)
    touched = stored.join(rows.select(*PARTITIONS).distinct(), PARTITIONS, "left_semi").select(rows.columns)
    merged = latest_versions(rows.union(touched), raw.count() + stored.count()).checkpoint()  # before its own partitions are replaced
    (
        merged.hint("rebalance", *PARTITIONS)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITIONS).parquet(path)
    )
    return read_or_empty(spark, path, rows.schema).select("code", "source_year", *catalog.RAW_COLUMNS)
