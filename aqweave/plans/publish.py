"""Publishing staged daily tables, yearly refreshes and resumable year runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqweave.plans.jobs import daily_columns, load_daily, materialize_readings
from aqweave.plans.storage import overwrite_table, present_years, read_table
from aqweave.session import scratch_folder
from aqweave.sources.file_names import tag_source

DAILY_DDL = {
    "gases": (
        "gases_rec_id bigint, state_name string, county_name string, site_num int, date_GMT date, "
        "pressure_avg double, relative_humidity_avg double, temperature_avg double, winds_avg double, "
        "CO_avg double, SO2_avg double, NO2_avg double, ozone_avg double, GMT_year int, GMT_month int, "
        "source_year int"
    ),
    "particulates": (
        "particulates_rec_id bigint, state_name string, county_name string, site_num int, "
        "date_GMT date, pressure_avg double, relative_humidity_avg double, temperature_avg double, "
        "winds_avg double, PM10_mass_avg double, PM2point5_FRM_avg double, PM2point5_nonFRM_avg double, "
        "GMT_year int, GMT_month int, source_year int"
    ),
}


class EmptyStagingError(RuntimeError):
    """Staging holds no rows, so publishing would wipe the published table."""


def read_daily(spark: SparkSession, path: str, family: str) -> DataFrame:
    """A stored daily table in its column order; empty when nothing is stored."""
    from pyspark.sql import types as T
    schema = T._parse_datatype_string(DAILY_DDL[family])
    df = read_table(spark, path, schema)
    if df is None:
        df = spark.createDataFrame([], schema)
    return df.select(*daily_columns(family))


def order_by_record_id(df: DataFrame, id_col: str) -> DataFrame:
    """Rows range-partitioned and sorted by record id, so stored files follow id order."""
    return df.repartitionByRange(id_col).sortWithinPartitions(id_col)


def publish(spark: SparkSession, staging: str, published: str, family: str) -> DataFrame:
    """Replace the published table with staging, ids included, then empty staging.

    Empty staging is refused and the published table is returned unchanged.
    Staging is cleared last, so a publish that fails part way can simply be
    run again and gives the same result.
    """
    staged = read_daily(spark, staging, family)
    if staged.limit(1).count() == 0:
        return read_daily(spark, published, family)
    id_col = daily_columns(family)[0]
    overwrite_table(order_by_record_id(staged, id_col), published, keep_order=True)
    empty = spark.createDataFrame([], staged.schema)
    overwrite_table(empty, staging)
    return read_daily(spark, published, family)


def publish_daily(spark: SparkSession, staging: dict[str, str], published: dict[str, str]) -> DataFrame:
    """Publish both daily tables (gases, particulates); returns the published gas table.

    Families with empty staging are left as published.
    """
    for family in ("gases", "particulates"):
        if family in staging:
            publish(spark, staging[family], published[family], family)
    return read_daily(spark, published["gases"], "gases")


def refresh_years(spark: SparkSession, raw: DataFrame, table: str, years, family: str = "gases") -> DataFrame:
    """Recompute the chosen source years of a stored daily table from current raw rows.

    Other years keep their rows and ids; a chosen year that no longer yields
    rows is removed.  Refreshing twice equals refreshing once.
    """
    readings = materialize_readings(spark, raw, scratch_folder(spark, "refresh"), years)
    return load_daily(spark, readings, table, family, years)


def finished_years(spark: SparkSession, progress: str) -> set[int]:
    """Years recorded as finished in a run's progress folder."""
    done = read_table(spark, progress, "source_year int, finished_at timestamp")
    if done is None:
        return set()
    return {r[0] for r in done.select("source_year").distinct().collect()}


def resume_year_run(spark: SparkSession, raw: DataFrame, tables: dict[str, str], progress: str,
                    years=None) -> DataFrame:
    """Process source years one after another into both daily tables, resumably.

    After each year both tables hold that year's partition and the year is
    recorded in ``progress``; a restarted run skips recorded years and redoes
    an unfinished one, whose partitions are simply replaced again.  Returns
    the gas table.
    """
    done = finished_years(spark, progress)
    years = present_years(tag_source(raw.select("file_name"))) if years is None else sorted({int(y) for y in years})
    years = [year for year in years if year not in done]
    if not years:
        return read_daily(spark, tables["gases"], "gases")
    readings = materialize_readings(spark, raw, scratch_folder(spark, "year_run"), years)
    for year in years:
        for family, path in tables.items():
            load_daily(spark, readings, path, family, [year])
        (
            spark.createDataFrame([(year,)], "source_year int")
            .withColumn("finished_at", F.current_timestamp())
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("source_year").parquet(progress)
        )
    return read_daily(spark, tables["gases"], "gases")


def monthly_refresh_cycle(spark: SparkSession, raw: DataFrame, archives_raw: DataFrame | None,
                          staging: dict[str, str], published: dict[str, str]) -> DataFrame:
    """The scheduled cycle: reload every source year, validate, publish both daily tables.

    Loose raw rows and rows read from zip archives are pooled into one R.
    Staging is rebuilt whole (years no longer present disappear), checked,
    and published; rerunning on unchanged input gives the same tables.
    """
    pooled = raw.select(*raw.columns)
    if archives_raw is not None:
        pooled = pooled.unionByName(archives_raw.select(*raw.columns))
    work = scratch_folder(spark, "monthly_cycle")
    readings = materialize_readings(spark, pooled, work)
    for family in ("gases", "particulates"):
        load_daily(spark, readings, staging[family], family, None, report_folder=f"{work}/reports/{family}")
    return publish_daily(spark, staging, published)
