"""Test each query against its reference DuckDB SQL statement, where one exists."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import vacantia
from tests.helpers import assert_matches_sql, collect_tuples
from vacantia.catalog import discover_batch_queries
from vacantia.statements import statement

QUERIES = discover_batch_queries()
QUERIES_WITH_SQL = {
    path.stem for path in Path(vacantia.__file__).parent.glob("*/sql/*.sql")
} & {*QUERIES}


@pytest.fixture(scope="module")
def results(request, spark, tables):
    """Run the selected queries and return their futures, keyed by query name.

    The queries run concurrently because each is too small to use all cores on its own.
    """

    def run_query(name):
        result_df = QUERIES[name](spark, tables)
        return result_df.dtypes, collect_tuples(result_df)

    tests = (test for test in request.session.items if "results" in test.fixturenames)
    query_names = sorted({test.callspec.params["name"] for test in tests})
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", sorted(QUERIES_WITH_SQL))
def test_query_matches_reference_sql(results, tables, name):
    assert_matches_sql(*results[name].result(), statement(name), tables)


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - QUERIES_WITH_SQL - {"approx_column_cardinality"})
)
def test_query_without_reference_sql_handles_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
