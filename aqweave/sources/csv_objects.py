"""Loose hourly CSV objects as raw text rows.

Every field is read as text (no inference), so nothing is lost before the
repeat check, which looks at every column.  Columns are bound by header name:
with ``enforceSchema=False`` Spark compares each object's header with the
expected titles, so an object whose columns are in another order fails loudly
instead of being misread by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqweave import catalog


def title_of(column: str) -> str:
    """CSV header title of a raw column (``date_of_last_change`` -> ``Date of Last Change``)."""
    special = {"poc": "POC", "mdl": "MDL", "date_gmt": "Date GMT", "time_gmt": "Time GMT",
               "units_of_measure": "Units of Measure", "date_of_last_change": "Date of Last Change"}
    if column in special:
        return special[column]
    return " ".join(w.capitalize() for w in column.split("_"))


def column_of_title(title: str) -> str:
    """Raw column name of a CSV header title: lower case, spaces to underscores."""
    return "_".join(title.strip().lower().split())


RAW_TEXT_SCHEMA = T.StructType(
    [T.StructField(title_of(c), T.StringType(), True) for c in catalog.RAW_COLUMNS]
)


def scan_csv(spark: SparkSession, paths: str | list[str], glob: str | None = None) -> DataFrame:
    """Raw rows of hourly CSV objects: ``file_name`` plus the 24 text columns.

    ``file_name`` is the object's base name, which the object-name rule reads.
    Empty fields are NULL.  Compressed objects (``.gz``) are read transparently.
    """
    reader = (
        spark.read.schema(RAW_TEXT_SCHEMA)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.csv(paths)
    return df.select(
        F.col("_metadata.file_name").alias("file_name"),
        *[F.col(f"`{title_of(c)}`").alias(c) for c in catalog.RAW_COLUMNS],
    )
