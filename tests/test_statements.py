"""Test that every query matches its SQL statement on sample and edge-case tables, and handles empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from matchloom.plans.index import discover_queries, load_sql_statements
from tests.compare import assert_same_rows, run_sql

QUERIES = discover_queries()
STATEMENTS = load_sql_statements()


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a (columns, rows) future per selected case. Planning dominates small queries, so they run concurrently."""

    def run_query(name, data_dir):
        df = QUERIES[name](spark, data_dir)
        return df.columns, df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_query_matches_sql_statement(request, results, tables, name):
    expected_columns, expected_rows = run_sql(
        STATEMENTS[name], request.getfixturevalue(tables)
    )
    actual_columns, actual_rows = results[name, tables].result()
    assert expected_rows
    assert actual_columns == expected_columns
    assert_same_rows(actual_rows, expected_rows)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_query_handles_empty_tables(results, tables, name):
    _, rows = results[name, tables].result()
    if name == "queue_depth":
        assert [row.pending for row in rows] == [0] * 15
    else:
        assert rows == []
