"""Compare every query that has an exact result against its reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from crossline.operators.skew import HOT_KEY_ROWS_SETTING
from crossline.plans.catalog import discover_queries
from tests.support import assert_same_rows, run_sql, get_reference_sql

QUERIES = discover_queries()
QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.fixture(scope="module")
def folders(medium_dir, awkward_dir, empty_dir):
    return {
        "market": medium_dir,
        "awkward_with_hot_keys": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the selected queries, run concurrently because each small job leaves most cores idle."""

    def run_query(name: str, data: str) -> tuple[list[str], list]:
        session = spark.newSession()
        if data == "awkward_with_hot_keys":
            session.conf.set(HOT_KEY_ROWS_SETTING, "5")
        result_df = QUERIES[name](session, folders[data])
        return result_df.columns, result_df.collect()

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["market", "awkward_with_hot_keys"])
@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(results, folders, name, data):
    expected_columns, expected_rows = run_sql(folders[data], get_reference_sql(name))
    columns, rows = results[name, data].result()
    assert expected_rows, "the tables should exercise every query"
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows(results, name, data):
    _, rows = results[name, data].result()
    assert rows == []
