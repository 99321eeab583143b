"""Assertion helpers for comparing results with each other and with reference SQL queries."""

import math
from pathlib import Path

import duckdb


def run_sql(query, data_dir):
    """Run a DuckDB query over the Parquet tables in a directory and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_matches_sql(result_df, query, data_dir):
    """Assert that a DataFrame has the same columns and rows as the result of a SQL query."""
    columns, rows = run_sql(query, data_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), rows)


def assert_same_rows(actual, expected):
    """Assert that two collections contain the same rows in any order, with a relative float tolerance of 1e-9."""
    actual, expected = (
        sorted(map(tuple, rows), key=_non_float_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert _is_close(got, wanted), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _non_float_sort_key(row):
    return [repr(value) for value in row if not isinstance(value, float)]


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return got == wanted


def get_final_plan(df):
    """Execute a DataFrame and return the final physical plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )
