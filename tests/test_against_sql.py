"""Every job with a DuckDB statement of its result gives exactly that result.

The statements are written independently of the Spark code: the aligned
tables as chains of joins, the statistics with DuckDB's own aggregates.
"""

from __future__ import annotations

import pytest

from aqweave import runs
from aqweave.streaming import runs as stream_runs
from aqweave.reference_sql import all_statements, row_statements
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

STATEMENTS = all_statements()


def job(name):
    return getattr(runs, name, None) or getattr(stream_runs, name)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    expected_cols, expected = duckdb_rows(base, STATEMENTS[name])
    actual_cols, actual = spark_rows(job(name)(spark, base))
    assert_same_rows(actual_cols, actual, expected_cols, expected)


ROW_STATEMENTS = row_statements()


@pytest.mark.parametrize("name", sorted(ROW_STATEMENTS))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stored_job_rows_match_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    expected_cols, expected = duckdb_rows(base, ROW_STATEMENTS[name])
    table = job(name)(spark, base)
    id_col = table.columns[0]
    ids = [r[0] for r in table.select(id_col).collect()]
    assert len(ids) == len(set(ids)) and all(i > 0 for i in ids)
    actual_cols, actual = spark_rows(table.drop(id_col))
    assert_same_rows(actual_cols, actual, expected_cols, expected)
