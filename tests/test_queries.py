"""Compare each query with its reference SQL on realistic, messy and empty datasets."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from inspect import getmodule

import pytest

from candlewick.queries.registry import all_queries
from tests.compare import Result, assert_matches_sql, connect_duckdb

QUERIES = all_queries()
SQL = {
    name: getattr(getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
    for name in QUERIES
}
WITH_SQL = [name for name in QUERIES if SQL[name]]
WITHOUT_SQL = [name for name in QUERIES if not SQL[name]]

# Nearly every key in the messy dataset is treated as hot, which exercises the skew-handling path.
SPARK_FIXTURE_BY_DATASET = {
    "medium_data": "spark",
    "messy_data": "skewed_spark",
    "empty_data": "spark",
}


@pytest.fixture(scope="module")
def results(request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected queries concurrently, since query planning dominates their runtime."""

    def run_query(name: str, session, data_dir: str) -> Result:
        return Result.of(QUERIES[name](session, data_dir))

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool, futures = ThreadPoolExecutor(6), {}
    for item in selected_tests:
        name, data = item.callspec.params["name"], item.callspec.params["data"]
        session, data_dir = map(
            request.getfixturevalue, (SPARK_FIXTURE_BY_DATASET[data], data)
        )
        futures[name, data] = pool.submit(run_query, name, session, data_dir)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("data", SPARK_FIXTURE_BY_DATASET)
def test_matches_sql(request, results, name, data):
    connection = connect_duckdb(request.getfixturevalue(data))
    assert_matches_sql(results[name, data].result(), connection, SQL[name])


@pytest.mark.parametrize("name", WITHOUT_SQL)
@pytest.mark.parametrize("data", ["messy_data"])
def test_estimates_contain_no_nan(results, name, data):
    assert all(
        value == value for row in results[name, data].result().rows for value in row
    )


@pytest.mark.parametrize("name", WITHOUT_SQL)
@pytest.mark.parametrize("data", ["empty_data"])
def test_estimates_are_empty_for_empty_input(results, name, data):
    assert results[name, data].result().rows == []
