"""The load jobs: raw objects to stored daily and hourly tables.

Each job materialises R once (partitioned by source year, in a run folder
under the shared checkpoint folder), so the joined tables, the checks and
the reports all read the same narrow typed table instead of re-parsing and
re-deduplicating raw text.  Stored tables are partitioned by source year and
refreshed year by year (see ``storage``); record ids are deterministic, so a
repeated load writes identical rows.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqweave import catalog
from aqweave.operators.table_rules import check_columns, check_unique
from aqweave.operators.daily import coordinate_table_keys, daily_joined, joined_measure_columns
from aqweave.operators.hourly import hourly_joined
from aqweave.operators.ingest import (
    READINGS_COLUMNS, clean_raw, quarantine_from_typed, typed_with_source_text,
)
from aqweave.plans.record_ids import assign_record_ids, assign_unique_ids
from aqweave.plans.storage import (
    max_id, overwrite_table, read_or_empty, read_table, replace_years,
)
from aqweave.session import checkpoint_root, scratch_folder

DAILY_ID = {"gases": "gases_rec_id", "particulates": "particulates_rec_id"}
HOURLY_ID = {"gases": "gases_record_id", "particulates": "particulates_record_id"}


def daily_columns(family: str) -> list[str]:
    return [DAILY_ID[family], "source_year", "state_name", "county_name", "site_num", "date_GMT",
            *joined_measure_columns(family), "GMT_year", "GMT_month"]


def hourly_columns(family: str) -> list[str]:
    cols = [HOURLY_ID[family], *catalog.HOURLY_KEY]
    for c in catalog.codes_of("weather"):
        cols.append(catalog.COLUMN_OF[c])
    for c in catalog.codes_of(family):
        cols += [catalog.COLUMN_OF[c], f"{catalog.COLUMN_OF[c]}_MDL"]
    return cols + ["GMT_year", "GMT_month", "GMT_day"]


def _numbered_sites(spark: SparkSession, staged: DataFrame, report_folder: str) -> DataFrame:
    """Staged rows whose site text is a number; the others are stored under ``<report_folder>/rejected``.

    The staged table is checkpointed, so that reporting, checking and
    numbering its rows read one copy.
    """
    checkpoint_root(spark)
    staged = staged.checkpoint()
    staged.where("site_num is null").write.mode("overwrite").parquet(f"{report_folder}/rejected")
    return staged.where("site_num is not null")


def write_readings(readings: DataFrame, path: str, years=None) -> None:
    """Store R partitioned by source year, replacing ``years`` (default: the whole table)."""
    if years is None:
        overwrite_table(readings, path)
    else:
        replace_years(readings.sparkSession, readings, path, years)


def materialize_readings(spark: SparkSession, raw: DataFrame, folder: str | None = None,
                         years=None) -> DataFrame:
    """Ingest raw rows into R, store it by source year and return the stored table.

    The stored table also keeps the raw text of the date, hour and
    measurement, so the quarantine report (``<folder>/quarantine``, rows that
    cannot join the aligned tables, with reasons) is read from it instead of
    deduplicating the raw rows a second time.  Readers of R select its eleven
    columns and Parquet skips the rest.
    """
    folder = folder or scratch_folder(spark, "readings")
    if years is not None:
        years = sorted({int(y) for y in years})
        named = [F.col("file_name").contains(str(abs(y))) for y in years]  # lets the scan skip other years' objects
        raw = raw.where(reduce(or_, named, F.lit(False)))
    typed = typed_with_source_text(clean_raw(raw))
    if years is not None:
        typed = typed.where(F.col("source_year").isin(*years))
    overwrite_table(typed, f"{folder}/readings")
    stored = read_or_empty(spark, f"{folder}/readings", typed.schema)
    overwrite_table(quarantine_from_typed(stored), f"{folder}/quarantine")
    return stored.select(*READINGS_COLUMNS)


def report_table_rules(readings: DataFrame, family: str, report_folder: str) -> None:
    """Store which key values of R break the stored tables' rules and which coordinate keys repeat."""
    check_columns(readings).write.mode("overwrite").parquet(f"{report_folder}/check_columns")
    check_unique(coordinate_table_keys(readings, (family,))).write.mode("overwrite").parquet(f"{report_folder}/check_unique")


def load_daily(spark: SparkSession, readings: DataFrame, path: str, family: str, years=None,
               report_folder: str | None = None) -> DataFrame:
    """Recompute source years of a stored daily joined table from R and return the table.

    ``years`` defaults to every source year in R, and then the whole table is
    replaced.  With chosen years, only their partitions change; a chosen year
    that R no longer holds is emptied.  Ids of new rows follow the largest id
    of the kept rows, numbered without gaps in key order.  Sites are told apart
    by their text, so ``27`` and ``0027`` stay two rows with one site number.
    """
    id_col = DAILY_ID[family]
    if years is None:
        staged = _numbered_sites(spark, daily_joined(readings, family), report_folder or scratch_folder(spark, "reports"))
        if report_folder:
            report_table_rules(readings, family, report_folder)
        with_ids = assign_record_ids(staged, id_col, catalog.DAILY_KEY, start=1, then_by=joined_measure_columns(family))
        overwrite_table(with_ids.select(*daily_columns(family)), path)
    else:
        years = sorted({int(y) for y in years})
        staged = _numbered_sites(spark, daily_joined(readings, family, years), report_folder or scratch_folder(spark, "reports"))
        if report_folder:
            report_table_rules(readings.where(F.col("source_year").isin(*years)), family, report_folder)
        stored = read_table(spark, path)
        if stored is None:
            start = 1
        else:
            kept = stored.where(~F.col("source_year").isin(*years))
            start = max_id(kept, id_col).first()[0] + 1
        with_ids = assign_record_ids(staged, id_col, catalog.DAILY_KEY, start=start, then_by=joined_measure_columns(family))
        replace_years(spark, with_ids.select(*daily_columns(family)), path, years)
    return read_or_empty(spark, path, with_ids.schema).select(*daily_columns(family))


def load_hourly(spark: SparkSession, readings: DataFrame, path: str, family: str, years=None) -> DataFrame:
    """Recompute source years of a stored hourly joined table from R and return the table.

    Hourly ids are distinct and positive, not gapless, which costs no extra
    shuffle on the largest table; new ids start after the kept rows' largest.
    """
    id_col = HOURLY_ID[family]
    if years is None:
        joined = hourly_joined(readings, family)
        with_ids = assign_unique_ids(joined, id_col, start=1)
        overwrite_table(with_ids.select(*hourly_columns(family)), path)
    else:
        years = sorted({int(y) for y in years})
        joined = hourly_joined(readings, family, years)
        stored = read_table(spark, path)
        start = 1
        if stored is not None:
            start = max_id(stored.where(~F.col("source_year").isin(*years)), id_col).first()[0] + 1
        with_ids = assign_unique_ids(joined, id_col, start=start)
        replace_years(spark, with_ids.select(*hourly_columns(family)), path, years)
    return read_or_empty(spark, path, with_ids.schema).select(*hourly_columns(family))


def daily_job(spark: SparkSession, raw: DataFrame, staging: str, family: str, years=None,
              work_folder: str | None = None) -> DataFrame:
    """The daily job: raw rows to a staged daily joined table, refreshed by source year."""
    work_folder = work_folder or scratch_folder(spark, f"daily_{family}")
    readings = materialize_readings(spark, raw, work_folder, years)
    return load_daily(spark, readings, staging, family, years, report_folder=f"{work_folder}/reports")


def daily_jobs(spark: SparkSession, raw: DataFrame, staging: dict[str, str], years=None,
               work_folder: str | None = None) -> dict[str, DataFrame]:
    """The daily job for each family in ``staging``, ingesting the raw rows they share once."""
    work_folder = work_folder or scratch_folder(spark, "daily")
    readings = materialize_readings(spark, raw, work_folder, years)
    return {
        family: load_daily(spark, readings, path, family, years, report_folder=f"{work_folder}/reports/{family}")
        for family, path in staging.items()
    }


def hourly_job(spark: SparkSession, raw: DataFrame, path: str, family: str, years=None,
               work_folder: str | None = None) -> DataFrame:
    """The hourly job: raw rows to a stored hourly joined table, refreshed by source year."""
    work_folder = work_folder or scratch_folder(spark, f"hourly_{family}")
    readings = materialize_readings(spark, raw, work_folder, years)
    return load_hourly(spark, readings, path, family, years)


__all__ = [
    "daily_job", "daily_jobs", "hourly_job", "load_daily", "load_hourly", "materialize_readings",
    "report_table_rules", "write_readings",
]
