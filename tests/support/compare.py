"""Helpers for comparing Spark results against DuckDB."""

import math
from pathlib import Path

import duckdb

from martwright.statements import expand_subqueries, get_job_statement
from tests.support.extracts import SCHEMAS


def run_sql(folder, sql):
    """Run a SQL statement in DuckDB over an extract's tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(str(Path(folder) / f"{name}.parquet")).create_view(
                name
            )
        return connection.sql(expand_subqueries(sql)).to_arrow_table()


def fetch_sql_rows(folder, sql):
    return _to_sorted_tuples(run_sql(folder, sql))


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples, sorted so that the order is independent of the query plan."""
    return _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def assert_matches_statement(result_df, job, folder):
    actual = result_df.toArrow()
    expected = run_sql(folder, get_job_statement(job))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(
        _to_sorted_tuples(actual), _to_sorted_tuples(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _to_sorted_tuples(table):
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
