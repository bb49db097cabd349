"""Every job with a plain SQL statement of its result matches DuckDB over the same tables."""

from __future__ import annotations

import pytest
from compare import diff, duckdb_over, rows_of_duckdb, rows_of_spark

import taxlot.jobs as jobs
from taxlot.plans.duckdb_sql import JOB_SQL

NAMES = sorted(JOB_SQL)


def _check(spark, data_dir, name):
    df = getattr(jobs, name)(spark, data_dir)
    cols, expected = rows_of_duckdb(duckdb_over(data_dir), JOB_SQL[name])
    assert df.columns == cols
    got = rows_of_spark(df)
    assert got == expected, diff(got, expected)


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb_at_sf001(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb_on_odd_rows(spark, odd, name):
    _check(spark, odd, name)
