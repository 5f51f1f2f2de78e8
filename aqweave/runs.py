"""Ready-to-run jobs over a folder of stored input tables.

Each function takes a session and the folder holding the input tables
(``hourly_readings``, ``hourly_archives``, ``file_listing``,
``parameter_catalog``, ``alert_limits``, one Parquet table each) and returns
the job's result as a DataFrame.  Jobs that store tables write them to a new
run folder under the shared checkpoint folder and return what they stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from aqweave.operators import (
    air_index, audits, daily, heat, hourly, ingest, instruments, models, neighbours, stats, table_rules, trends, warnings, wind_rose,
)
from aqweave.plans import analytics, jobs, publish
from aqweave.plans.record_ids import assign_record_ids
from aqweave.plans.revisions import merge_revisions
from aqweave.session import checkpoint_root, scratch_folder
from aqweave.sources import file_names
from aqweave.sources.archives import bad_archives, unpack_archives
from aqweave.sources.tables import load_table

# Default county of the trend charts, and the league table's defaults.
TREND_STATE = "Ashdale"
TREND_COUNTY = "Harrowgate Basin"
LEAGUE_LABEL = "Ozone"
LEAGUE_YEAR = 2017
LEAGUE_K = 10
SELECTED_YEARS = (2017, 2018)
REFRESHED_SINCE = dt.datetime(2019, 8, 1, tzinfo=dt.timezone.utc)


def _raw(spark, base):
    return load_table(spark, base, "hourly_readings")


def _r(spark, base):
    return ingest.ingest_readings(_raw(spark, base))


def _gases(spark, base):
    return daily.daily_joined(_r(spark, base), "gases")


def _particulates(spark, base):
    return daily.daily_joined(_r(spark, base), "particulates")


# Object names and raw rows.

def parse_file_names(spark: SparkSession, base: str) -> DataFrame:
    """Decide for every listed object whether it is an hourly input, and its code, year and family."""
    return file_names.parse_file_names(load_table(spark, base, "file_listing"))


def select_year_files(spark: SparkSession, base: str) -> DataFrame:
    """List the accepted hourly objects of the chosen years, routed to their family, as one run reads them."""
    return file_names.select_year_files(load_table(spark, base, "file_listing"), SELECTED_YEARS)


def ingest_readings(spark: SparkSession, base: str) -> DataFrame:
    """Turn raw hourly rows into the typed readings table R, stored by source year with a quarantine report."""
    return jobs.materialize_readings(spark, _raw(spark, base), scratch_folder(spark, "ingest"))


def ingest_zip_archives(spark: SparkSession, base: str) -> DataFrame:
    """Read hourly CSV rows straight from zip archives into R, reporting archives that are not valid zips."""
    archives = load_table(spark, base, "hourly_archives")
    folder = scratch_folder(spark, "ingest_zip")
    bad_archives(archives).write.mode("overwrite").parquet(f"{folder}/bad_archives")
    return jobs.materialize_readings(spark, unpack_archives(archives, f"{folder}/unpacked"), folder)


def dedup_readings(spark: SparkSession, base: str) -> DataFrame:
    """Remove repeated raw rows per code and year, comparing every raw column, before anything is dropped."""
    return ingest.dedup_readings(_raw(spark, base))


def latest_revision_readings(spark: SparkSession, base: str) -> DataFrame:
    """Keep each hourly reading only in its most recently revised version across re-issued objects."""
    return merge_revisions(spark, _raw(spark, base), scratch_folder(spark, "revisions"))


def quarantine_bad_readings(spark: SparkSession, base: str) -> DataFrame:
    """Set aside rows that cannot join the aligned tables, with the reasons, so they can be fixed."""
    table = scratch_folder(spark, "quarantine")
    ingest.quarantine_bad_readings(_raw(spark, base)).write.parquet(table)
    return spark.read.parquet(table)


def duplicate_rows_report(spark: SparkSession, base: str) -> DataFrame:
    """Count, per input object, repeated rows and rows also present in another object of its code and year."""
    return audits.duplicate_rows_report(_raw(spark, base))


def revision_audit(spark: SparkSession, base: str) -> DataFrame:
    """Count, per code and year, re-issued readings and readings whose value changed."""
    return audits.revision_audit(_raw(spark, base))


def parameter_year_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Show which parameters each source year holds, so missing files or families show up early."""
    return audits.parameter_year_coverage(_r(spark, base))


def site_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Catalog monitoring sites: usual coordinates, coordinate pairs, active period, codes and rows."""
    return audits.site_catalog(_r(spark, base))


def source_year_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Find site-days whose rows come from files of two source years (kept as separate partial rows)."""
    return audits.source_year_overlap(_r(spark, base))


def coordinate_drift(spark: SparkSession, base: str) -> DataFrame:
    """List sites that reported several coordinate pairs, with when each pair was used."""
    return audits.coordinate_drift(_r(spark, base))


def reporting_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Find runs of days without a usable value between reporting days, per parameter and site."""
    return audits.reporting_gaps(_r(spark, base))


def county_coverage_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Find runs of days on which no site of a county reported a parameter: outages of whole networks."""
    return audits.county_coverage_gaps(_r(spark, base))


def refresh_impact(spark: SparkSession, base: str, since: dt.datetime = REFRESHED_SINCE) -> DataFrame:
    """List the daily means that objects modified since a given time add or change."""
    return audits.refresh_impact(_raw(spark, base), load_table(spark, base, "file_listing"), since)


def qualified_day_means(spark: SparkSession, base: str) -> DataFrame:
    """Daily means with and without readings taken under special circumstances, such as a fire nearby."""
    return audits.qualified_day_means(_raw(spark, base))


def collocated_instruments(spark: SparkSession, base: str) -> DataFrame:
    """Compare instruments that measure the same parameter side by side at one site: bias and scatter."""
    return instruments.collocated_instruments(_raw(spark, base))


# Daily alignment.

def daily_mean(spark: SparkSession, base: str) -> DataFrame:
    """Mean of each parameter per site and GMT day, kept apart by source year."""
    return daily.daily_mean(_r(spark, base))


def daily_weather(spark: SparkSession, base: str) -> DataFrame:
    """Wide daily weather table: the four weather means per site-day side by side."""
    return daily.daily_wide(_r(spark, base), "weather")


def daily_gases(spark: SparkSession, base: str) -> DataFrame:
    """Wide daily gas table: the four gas means per site-day side by side."""
    return daily.daily_wide(_r(spark, base), "gases")


def daily_particulates(spark: SparkSession, base: str) -> DataFrame:
    """Wide daily particulate table: the three particulate means per site-day side by side."""
    return daily.daily_wide(_r(spark, base), "particulates")


def daily_gases_weather(spark: SparkSession, base: str) -> DataFrame:
    """The daily gas job: raw rows to a validated, staged daily weather-and-gas table with record ids."""
    staging = scratch_folder(spark, "staging_gases")
    return jobs.daily_job(spark, _raw(spark, base), staging, "gases")


def daily_particulates_weather(spark: SparkSession, base: str) -> DataFrame:
    """The daily particulate job: raw rows to a validated, staged daily weather-and-particulate table."""
    staging = scratch_folder(spark, "staging_particulates")
    return jobs.daily_job(spark, _raw(spark, base), staging, "particulates")


def daily_nearest_weather(spark: SparkSession, base: str, run_folder: str | None = None) -> DataFrame:
    """Stored daily table of all pollutants, with the nearest site's weather where a site has none.

    A later call with the same ``run_folder`` replaces the table there.
    """
    return analytics.store_nearest_weather(spark, _raw(spark, base), run_folder or scratch_folder(spark, "nearest_weather"))


def _by_coordinates(spark, base, family):
    table = daily.daily_by_coordinates(_r(spark, base), family)
    id_col = jobs.DAILY_ID[family]
    return assign_record_ids(table, id_col, ("state_name", "county_name", "latitude", "longitude", "date_GMT"))


def daily_by_coordinates_gases(spark: SparkSession, base: str) -> DataFrame:
    """Daily weather and gas means keyed by place instead of site, the shape the trend charts read."""
    return _by_coordinates(spark, base, "gases")


def daily_by_coordinates_particulates(spark: SparkSession, base: str) -> DataFrame:
    """Daily weather and particulate means keyed by place instead of site."""
    return _by_coordinates(spark, base, "particulates")


def county_daily_means(spark: SparkSession, base: str) -> DataFrame:
    """County value of each parameter per day, averaging its sites equally."""
    return daily.county_daily_means(_r(spark, base))


def assign_record_ids_daily(spark: SparkSession, base: str) -> DataFrame:
    """Number the rows of the daily gas table 1..N without gaps, as the stored tables require."""
    from aqweave import catalog
    table = _gases(spark, base)
    return assign_record_ids(table, "gases_rec_id", catalog.DAILY_KEY).select(*jobs.daily_columns("gases"))


def check_columns(spark: SparkSession, base: str) -> DataFrame:
    """Report key values that would break the stored tables' NOT NULL and length rules, with reasons."""
    return table_rules.check_columns(_r(spark, base))


def check_unique(spark: SparkSession, base: str) -> DataFrame:
    """Find repeats of the coordinate-keyed daily tables' natural key (latitude, longitude, GMT date)."""
    return table_rules.check_unique(daily.coordinate_table_keys(_r(spark, base)))


def conform_for_export(spark: SparkSession, base: str) -> DataFrame:
    """Coerce the coordinate-keyed gas table to the stored types and precision before export."""
    return table_rules.conform_for_export(_by_coordinates(spark, base, "gases"), "gases")


# Hourly alignment.

def hourly_weather(spark: SparkSession, base: str) -> DataFrame:
    """Align the four weather series at the same coordinates and GMT hour."""
    return hourly.hourly_wide(_r(spark, base), "weather")


def hourly_gases(spark: SparkSession, base: str) -> DataFrame:
    """Align the four gas series, each value with its own detection limit, at the same place and hour."""
    return hourly.hourly_wide(_r(spark, base), "gases")


def hourly_particulates(spark: SparkSession, base: str) -> DataFrame:
    """Align the three particulate series, each value with its own detection limit, at the same place and hour."""
    return hourly.hourly_wide(_r(spark, base), "particulates")


def hourly_gases_weather(spark: SparkSession, base: str) -> DataFrame:
    """The hourly gas job: raw rows to a stored table of weather and gas readings at the same place and hour."""
    return jobs.hourly_job(spark, _raw(spark, base), scratch_folder(spark, "hourly_gases"), "gases")


def hourly_particulates_weather(spark: SparkSession, base: str) -> DataFrame:
    """The hourly particulate job: raw rows to a stored weather-and-particulate hourly table."""
    return jobs.hourly_job(spark, _raw(spark, base), scratch_folder(spark, "hourly_particulates"),
                           "particulates")


def hourly_fanout_report(spark: SparkSession, base: str) -> DataFrame:
    """Find hourly keys where one code has several readings, which multiply aligned rows."""
    return hourly.hourly_fanout_report(_r(spark, base))


def fill_short_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Hourly means per parameter and site, with gaps of up to three hours filled in a straight line."""
    return hourly.fill_short_gaps(_r(spark, base))


# Warnings.

def hourly_exceedances(spark: SparkSession, base: str) -> DataFrame:
    """List every hourly reading above an hourly limit of its parameter."""
    return warnings.hourly_exceedances(_r(spark, base), load_table(spark, base, "alert_limits"))


def threshold_warnings(spark: SparkSession, base: str) -> DataFrame:
    """Warn of site-days whose daily mean exceeds a daily limit."""
    return warnings.threshold_warnings(_r(spark, base), load_table(spark, base, "alert_limits"))


def exceedance_days_by_county(spark: SparkSession, base: str) -> DataFrame:
    """Count, per county, limit and year, the days on which some site exceeded a daily limit."""
    return warnings.exceedance_days_by_county(threshold_warnings(spark, base))


def exceedance_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Group a site's limit exceedances into episodes of consecutive days."""
    return warnings.exceedance_episodes(threshold_warnings(spark, base))


def daily_aqi(spark: SparkSession, base: str) -> DataFrame:
    """Daily air quality index and category per site and pollutant."""
    return air_index.daily_aqi(_r(spark, base), load_table(spark, base, "aqi_breakpoints"))


def ozone_design_values(spark: SparkSession, base: str) -> DataFrame:
    """Yearly ozone figures per site as air-quality standards define them, to judge compliance."""
    return air_index.ozone_design_values(_r(spark, base))


def county_air_report(spark: SparkSession, base: str) -> DataFrame:
    """Yearly report per county: days in each index category, the worst day and the main pollutant."""
    return air_index.county_air_report(daily_aqi(spark, base))


def particulate_nowcast(spark: SparkSession, base: str) -> DataFrame:
    """Current particulate level per site and hour, weighting recent hours more when levels change fast."""
    return air_index.particulate_nowcast(_r(spark, base))


def regional_events(spark: SparkSession, base: str, index: float = 80.0, radius_km: float = 100.0) -> DataFrame:
    """Region-wide pollution events: bad days joined across neighbouring sites and successive days."""
    checkpoint_root(spark)
    readings = _r(spark, base).checkpoint()  # read for the index and for the sites
    index_days = air_index.daily_aqi(readings, load_table(spark, base, "aqi_breakpoints"))
    return neighbours.regional_events(index_days, audits.site_catalog(readings), index, radius_km)


def particulate_design_values(spark: SparkSession, base: str) -> DataFrame:
    """Yearly fine particulate figures per site as air-quality standards define them, to judge compliance."""
    return air_index.particulate_design_values(_r(spark, base))


def nearest_monitor_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Compare every monitor with the nearest site that measures the same, to find redundant or drifting ones."""
    checkpoint_root(spark)
    readings = _r(spark, base).checkpoint()  # read for the daily means and for the sites
    return neighbours.nearest_monitor_agreement(warnings.site_daily_means(readings), audits.site_catalog(readings))


def daily_heat_index(spark: SparkSession, base: str) -> DataFrame:
    """Highest heat index of each site and day, from temperature and humidity of the same hour."""
    return heat.daily_heat_index(_r(spark, base))


def pollution_rose(spark: SparkSession, base: str) -> DataFrame:
    """Pollutant levels by wind direction at each site, to locate pollution sources."""
    return wind_rose.pollution_rose(_raw(spark, base))


# Statistics.

def weekly_stats(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, min, max and standard deviation per parameter, site and GMT week."""
    return stats.weekly_stats(_r(spark, base))


def monthly_stats(spark: SparkSession, base: str) -> DataFrame:
    """The same statistics per parameter, site and calendar month over all hourly values."""
    return stats.monthly_stats(_r(spark, base))


def hour_of_day_stats(spark: SparkSession, base: str) -> DataFrame:
    """The same statistics per parameter, site and GMT hour of the day (the daily cycle)."""
    return stats.hour_of_day_stats(_r(spark, base))


def local_hour_profile(spark: SparkSession, base: str) -> DataFrame:
    """Daily cycle per parameter and site in local time, working days apart from weekends."""
    return stats.local_hour_profile(_raw(spark, base))


def month_of_year_stats(spark: SparkSession, base: str) -> DataFrame:
    """The same statistics per parameter, site and month of the year (the seasonal cycle)."""
    return stats.month_of_year_stats(_r(spark, base))


def change_rate(spark: SparkSession, base: str) -> DataFrame:
    """Change of each parameter's daily mean at each site since its previous reported day."""
    return stats.change_rate(_r(spark, base), "day")


def data_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Share of each month's hours for which a site reported a usable value of each parameter."""
    return stats.data_completeness(_r(spark, base))


def annual_site_summary(spark: SparkSession, base: str) -> DataFrame:
    """Yearly summary per site and parameter: amount measured, active days and levels reached."""
    return stats.annual_site_summary(_r(spark, base))


def below_detection_share(spark: SparkSession, base: str) -> DataFrame:
    """Share of pollutant readings below their detection limit per site, parameter and month."""
    return stats.below_detection_share(_r(spark, base))


def sensor_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Flag hourly readings far from their site's monthly median, as candidates for instrument faults."""
    return stats.sensor_anomalies(_r(spark, base), 5.0)


def monthly_percentiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 98th percentiles per parameter, site and month."""
    return stats.monthly_percentiles_approx(_r(spark, base))


def distinct_sites_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct reporting sites and site-hours per parameter and month."""
    return stats.distinct_sites_approx(_r(spark, base))


def publish_statistics(spark: SparkSession, base: str, run_folder: str | None = None) -> DataFrame:
    """Scheduled load of the analysts' tables: calendar statistics and monthly change rates over loose and zipped input.

    A later call with the same ``run_folder`` replaces the tables there.
    """
    folder = run_folder or scratch_folder(spark, "statistics")
    return analytics.publish_statistics(spark, _raw(spark, base), load_table(spark, base, "hourly_archives"), folder)


# Trends and models.

def gas_trend(spark: SparkSession, base: str) -> DataFrame:
    """Monthly SO2 trend of the default county, as the dashboard chart shows it."""
    return trends.gas_trend(_gases(spark, base), load_table(spark, base, "parameter_catalog"),
                            TREND_STATE, TREND_COUNTY, "SO2")


def weather_trend(spark: SparkSession, base: str) -> DataFrame:
    """Monthly temperature trend of the default county, read from the daily gas table."""
    return trends.weather_trend(_gases(spark, base), load_table(spark, base, "parameter_catalog"),
                                TREND_STATE, TREND_COUNTY, "Temperature")


def particulate_trend(spark: SparkSession, base: str) -> DataFrame:
    """Monthly PM2.5 FRM trend of the default county, read from the daily particulate table."""
    return trends.particulate_trend(_particulates(spark, base), load_table(spark, base, "parameter_catalog"),
                                    TREND_STATE, TREND_COUNTY, "PM2.5 FRM")


def county_trends_all(spark: SparkSession, base: str) -> DataFrame:
    """Every county's monthly trend for all eleven parameters, with family, label and unit."""
    gases, particulates = daily.daily_joined_pair(_r(spark, base))
    return trends.county_trends_all(gases, particulates, load_table(spark, base, "parameter_catalog"))


def long_term_trends(spark: SparkSession, base: str) -> DataFrame:
    """Long-term change per year of every county's parameters, free of the seasonal cycle, and its significance."""
    return trends.long_term_trends(county_trends_all(spark, base))


def worst_counties_topk(spark: SparkSession, base: str) -> DataFrame:
    """The counties with the highest annual mean of one pollutant in a year (league table)."""
    gases, particulates = daily.daily_joined_pair(_r(spark, base))
    return trends.worst_counties_topk(gases, particulates, LEAGUE_LABEL, LEAGUE_YEAR, LEAGUE_K)


def pollutant_weather_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Correlation of each pollutant with each weather mean per site over daily rows."""
    return models.pollutant_weather_correlation(*daily.daily_joined_pair(_r(spark, base)))


def pollutant_by_weather_band(spark: SparkSession, base: str) -> DataFrame:
    """Mean pollutant level per 10-degree daily temperature band over all sites."""
    return models.pollutant_by_weather_band(*daily.daily_joined_pair(_r(spark, base)))


def pollutant_weather_regression(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares model of each pollutant's daily mean on the four daily weather means."""
    return models.pollutant_weather_regression(spark, *daily.daily_joined_pair(_r(spark, base)))


def weather_adjusted_trend(spark: SparkSession, base: str) -> DataFrame:
    """Monthly pollutant trend per county with the influence of weather taken out."""
    checkpoint_root(spark)
    pair = daily.daily_joined_pair(_r(spark, base).checkpoint())  # read by the fit and by the trend
    return models.weather_adjusted_trend(spark, *pair)


def next_day_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Next-day forecast of each pollutant per site from its daily means and weather so far."""
    return models.next_day_forecast(*daily.daily_joined_pair(_r(spark, base)))


def forecast_accuracy(spark: SparkSession, base: str, run_folder: str | None = None) -> DataFrame:
    """Error of the next-day forecast on the last year of data, beside that of repeating the last value.

    Each call adds its errors to ``<run_folder>/forecast_accuracy`` under the time
    it ran, so that runs can be compared.
    """
    folder = run_folder or scratch_folder(spark, "forecasts")
    run = f"{folder}/forecast_accuracy/run_at={dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S.%f}"
    models.forecast_accuracy(_r(spark, base)).write.parquet(run)
    return spark.read.parquet(run)


# Stored-table cycles.

def resume_year_run(spark: SparkSession, base: str, run_folder: str | None = None) -> DataFrame:
    """Process source years one after another into both daily tables, resuming after a stop.

    A later call with the same ``run_folder`` does only the unfinished years.
    """
    folder = run_folder or scratch_folder(spark, "year_run_tables")
    tables = {"gases": f"{folder}/gases", "particulates": f"{folder}/particulates"}
    return publish.resume_year_run(spark, _raw(spark, base), tables, f"{folder}/progress")


def monthly_refresh_cycle(spark: SparkSession, base: str) -> DataFrame:
    """Scheduled cycle: reload all years from loose and zipped input, validate, publish both daily tables."""
    folder = scratch_folder(spark, "monthly_cycle_tables")
    staging = {f: f"{folder}/staging/{f}" for f in ("gases", "particulates")}
    published = {f: f"{folder}/published/{f}" for f in ("gases", "particulates")}
    archives = unpack_archives(load_table(spark, base, "hourly_archives"), f"{folder}/unpacked")
    return publish.monthly_refresh_cycle(spark, _raw(spark, base), archives, staging, published)
