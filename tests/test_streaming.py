"""Streaming jobs over files arriving in two phases equal the batch jobs over all rows.

The input is the small stored raw table cut into shuffled files, with some
rows repeated in later files (as re-issued objects would), so late rows for
days already reported and late copies both occur.  The stream is stopped
after the first phase and restarted from its checkpoint for the second.
"""

from __future__ import annotations

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aqweave.operators.air_index import particulate_nowcast
from aqweave.operators.daily import daily_mean
from aqweave.operators.hourly import hourly_joined
from aqweave.operators.ingest import ingest_readings
from aqweave.sources.tables import load_table
from aqweave.streaming import jobs
from aqweave.streaming import runs as stream_runs
from aqweave.streaming.row_store import append_batch, months_around, stored_rows


def _rows(df, cols=None):
    df = df.select(*(cols or df.columns))
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def chunks(small_dir):
    table = pd.read_parquet(os.path.join(small_dir, "hourly_readings.parquet"))
    shuffled = table.sample(frac=1.0, random_state=7).reset_index(drop=True)
    parts = [shuffled.iloc[i::4].reset_index(drop=True) for i in range(4)]
    repeats = parts[0].iloc[:200]
    parts[3] = pd.concat([parts[3], repeats], ignore_index=True)
    return parts


def _land(folder, parts, start):
    for i, part in enumerate(parts, start=start):
        pq.write_table(pa.Table.from_pandas(part, preserve_index=False), os.path.join(folder, f"part-{i:03d}.parquet"))


def _run_in_two_phases(tmp_path, chunks, start_job):
    source = tmp_path / "landing"
    source.mkdir()
    folder = str(tmp_path / "job")
    _land(str(source), chunks[:2], 0)
    start_job(str(source), folder).awaitTermination()
    _land(str(source), chunks[2:], 2)
    start_job(str(source), folder).awaitTermination()
    return folder


@pytest.fixture(scope="module")
def raw(spark, small_dir):
    return load_table(spark, small_dir, "hourly_readings")


def test_stream_ingest(spark, tmp_path, chunks, raw):
    folder = _run_in_two_phases(tmp_path, chunks, lambda s, f: jobs.start_ingest(spark, s, f, files_per_batch=1))
    assert _rows(jobs.readings_of(spark, f"{folder}/rows")) == _rows(ingest_readings(raw))


def test_stream_daily_means(spark, tmp_path, chunks, raw):
    folder = _run_in_two_phases(tmp_path, chunks, lambda s, f: jobs.start_daily_means(spark, s, f, files_per_batch=1))
    got = _rows(jobs.stored_daily_means(spark, folder).withColumn("mean_value", F.round("mean_value", 9)))
    want = _rows(daily_mean(ingest_readings(raw)).withColumn("mean_value", F.round("mean_value", 9)))
    assert got == want


def test_stream_nowcast(spark, tmp_path, chunks, raw):
    folder = _run_in_two_phases(tmp_path, chunks, lambda s, f: jobs.start_particulate_nowcast(spark, s, f, files_per_batch=1))
    got, want = (df.withColumn("nowcast", F.round("nowcast", 9)) for df in (jobs.stored_nowcast(spark, folder), particulate_nowcast(ingest_readings(raw))))
    assert _rows(got) == _rows(want) != []


def test_late_hour_changes_the_next_month(spark, tmp_path, raw):
    # Invented hourly rows around the end of a year; the last hour of December comes late.
    row = raw.where("file_name like 'hourly_88101_20%' and sample_measurement is not null").limit(1)
    hours = [("2018-12-31", h, 10) for h in range(20, 24)] + [("2019-01-01", h, 50) for h in range(4)]
    rows = row.select("*", F.explode(F.array(*[F.struct(F.lit(d).alias("d"), F.lit(f"{h:02d}:00").alias("h"), F.lit(str(v)).alias("v")) for d, h, v in hours])).alias("_x"))
    rows = rows.select("*", "_x.*").withColumns({"date_gmt": F.col("d"), "time_gmt": F.col("h"), "sample_measurement": F.col("v")}).select(raw.columns)
    source, folder = str(tmp_path / "landing"), str(tmp_path / "job")
    late = F.col("time_gmt") == "23:00"
    for part in (rows.where(~late), rows.where(late)):
        part.write.mode("append").parquet(source)
        jobs.start_particulate_nowcast(spark, source, folder).awaitTermination()
    got = jobs.stored_nowcast(spark, folder)
    assert _rows(got) == _rows(particulate_nowcast(ingest_readings(rows))) and got.agg(F.max("hours")).first()[0] == 8


def test_months_around():
    assert months_around(["2018-12", "other", "2019-01"], before=1, after=1) == ["2018-11", "2018-12", "2019-01", "2019-02"]
    assert months_around(["other"]) == []


def test_stream_hourly_gases_weather(spark, tmp_path, chunks, raw):
    folder = _run_in_two_phases(
        tmp_path, chunks, lambda s, f: jobs.start_hourly_gases_weather(spark, s, f, files_per_batch=2))
    got = jobs.stored_hourly_gases_weather(spark, folder)
    want = hourly_joined(ingest_readings(raw), "gases")
    cols = [c for c in got.columns if c != "gases_record_id"]
    assert _rows(got, cols) == _rows(want, cols)
    ids = [r[0] for r in got.select("gases_record_id").collect()]
    assert len(ids) == len(set(ids))


def test_replayed_batch_changes_nothing(spark, tmp_path, raw):
    store = str(tmp_path / "rows")
    first = raw.where(F.col("date_gmt") < "2017-01-01")
    second = raw
    append_batch(spark, first, store, 0)
    append_batch(spark, second, store, 1)
    once = _rows(stored_rows(spark, store))
    append_batch(spark, second, store, 1)
    assert _rows(stored_rows(spark, store)) == once
    assert _rows(ingest_readings(raw)) == _rows(jobs.readings_of(spark, store))


@pytest.mark.parametrize("name", ["stream_ingest_readings", "stream_daily_means", "stream_threshold_alerts", "stream_particulate_nowcast", "stream_hourly_gases_weather"])
def test_registered_streams_read_tables_stored_as_folders(spark, tmp_path, small_dir, chunks, name):
    base = tmp_path / "tables"
    (base / "hourly_readings.parquet").mkdir(parents=True)
    _land(str(base / "hourly_readings.parquet"), chunks[:3], 0)
    load_table(spark, small_dir, "alert_limits").write.parquet(str(base / "alert_limits.parquet"))
    run = getattr(stream_runs, name)
    folder = str(tmp_path / "run")
    run(spark, str(base), folder)
    _land(str(base / "hourly_readings.parquet"), chunks[3:], 3)
    resumed = run(spark, str(base), folder)
    assert resumed.count() == run(spark, small_dir).count() > 0


def test_late_rows_rewrite_only_their_month(spark, tmp_path, raw):
    source, folder = str(tmp_path / "landing"), str(tmp_path / "job")
    whole = hourly_joined(ingest_readings(raw), "gases")
    day = whole.agg(F.max("date_GMT")).first()[0]
    late = F.col("date_gmt") == str(day)
    raw.where(~late).write.parquet(source)
    jobs.start_hourly_gases_weather(spark, source, folder).awaitTermination()
    table = tmp_path / "job" / "hourly_gases_weather"
    before = {p: p.stat().st_mtime_ns for p in table.rglob("*.parquet")}
    raw.where(late).write.mode("append").parquet(source)
    jobs.start_hourly_gases_weather(spark, source, folder).awaitTermination()
    after = {p: p.stat().st_mtime_ns for p in table.rglob("*.parquet")}
    changed = {p.parent for p, _ in before.items() ^ after.items()}
    assert before and {(p.parent.name, p.name) for p in changed} == {(f"GMT_year={day.year}", f"GMT_month={day.month}")}
    assert jobs.stored_hourly_gases_weather(spark, folder).count() == whole.count()
