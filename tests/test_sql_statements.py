"""Each job with a SQL statement of its result must return exactly the rows DuckDB returns."""

import os

import pytest

from tests.oracle import duckdb_rows, jobs_with_sql, same_rows

JOBS = jobs_with_sql()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_root, name, scale):
    data_dir = os.path.join(data_root, scale)
    fn, sql = JOBS[name]
    df = fn(spark, data_dir)
    got = df.collect()
    cols, types, expected = duckdb_rows(data_dir, sql)
    assert df.columns == cols
    assert [t for _, t in df.dtypes] == types
    ok, only_spark, only_sql = same_rows(got, expected)
    assert ok, f"only in Spark: {only_spark}; only in SQL: {only_sql}"


def test_every_statement_has_a_job():
    assert len(JOBS) >= 55
