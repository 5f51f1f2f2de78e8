"""Repeat checks on wide rows: rows are dealt out before they are grouped, in parts that follow their number."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from aqweave import catalog
from aqweave.operators import ingest
from aqweave.operators.audits import revision_audit
from aqweave.operators.stats import data_completeness
from aqweave.operators.wind_rose import wind_directions

COLUMNS = ["file_name", *catalog.RAW_COLUMNS]


def readings(spark, *changes):
    """Ozone readings made up for the test, each with some fields changed."""
    usual = dict.fromkeys(COLUMNS) | {"file_name": "hourly_44201_2018.csv", "site_num": "0001", "parameter_code": "44201", "date_gmt": "2018-01-01", "time_gmt": "01:00"}
    return spark.createDataFrame([tuple((usual | c)[k] for k in COLUMNS) for c in changes], ", ".join(f"{k} string" for k in COLUMNS))


@pytest.mark.parametrize("job", [ingest.dedup_readings, ingest.clean_raw, ingest.latest_revision_readings, revision_audit])
def test_rows_are_dealt_out_before_they_are_grouped(spark, job):
    plan = job(readings(spark, {}, {}))._jdf.queryExecution().executedPlan().toString()
    first_read = plan[plan.rindex("Exchange"):]
    assert "Aggregate" not in first_read and "Sort" not in first_read


@pytest.mark.parametrize("job", [ingest.dedup_readings, ingest.clean_raw, ingest.latest_revision_readings, revision_audit, wind_directions])
def test_parts_are_small_without_counting_rows_first(spark, job):
    raw = readings(spark, {}, {})
    spark.sparkContext.setJobGroup(job.__name__, "define a query")
    plan = job(raw)._jdf.queryExecution().executedPlan().toString()
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(job.__name__)
    assert re.findall(r"hashpartitioning\(.*?, (\d+)\)", plan)[-1] == str(ingest.MOST_PARTS)


def test_a_day_of_a_site_stays_together(spark):
    rows = ingest.distinct_rows(readings(spark, {}, {}), ingest.ROWS_A_PART)
    assert rows.count() == 1
    plan = rows._jdf.queryExecution().executedPlan().toString()
    (dealt_by,) = re.findall(r"hashpartitioning\((.*?), \d+\)", plan)
    assert re.sub(r"#\d+", "", dealt_by) == "state_name, county_name, site_num, date_gmt"


def test_hours_are_gathered_by_day_before_they_are_shuffled(spark):
    hours = [(1, 1, 5.0), (1, 1, 6.0), (1, 2, None), (1, 99, 1.0), (2, 1, 5.0), (2, None, 5.0)]
    made_up = [("44201", "S", "C", "1", dt.date(2018, 2, day), hour, value) for day, hour, value in hours]
    made_up.append(("44201", "S", "C", "1", dt.date(2018, 3, 1), 1, None))
    found = data_completeness(spark.createDataFrame(made_up, "code string, state_name string, county_name string, site_num string, date_GMT date, time_GMT int, value double"))
    assert "time_GMT" not in "".join(re.findall(r"hashpartitioning\(.*", found._jdf.queryExecution().executedPlan().toString()))
    assert sorted((r.month_start.month, r.hours_reported) for r in found.collect()) == [(2, 3), (3, 0)]


def test_parts_follow_the_number_of_rows(spark):
    def parts(rows: int) -> int:
        plan = ingest.dealt_out(spark.range(5), rows)._jdf.queryExecution().executedPlan().toString()
        return int(re.search(r"hashpartitioning\(id#\d+L, (\d+)\)", plan)[1])

    assert parts(10) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert parts(ingest.ROWS_A_PART) == max(2, spark.sparkContext.defaultParallelism)
    assert parts(50 * ingest.ROWS_A_PART) == 51
    assert parts(10**10) == ingest.MOST_PARTS


def test_revised_readings_are_counted_with_missing_values(spark):
    raw = readings(
        spark, {"sample_measurement": "1"}, {"sample_measurement": None}, {"site_num": None}, {"site_num": None},
        {"site_num": "2", "date_of_last_change": "2019-01-01"}, {"site_num": "2"},
    )
    assert [tuple(r) for r in revision_audit(raw).collect()] == [("44201", 2018, 3, 1, 1)]
