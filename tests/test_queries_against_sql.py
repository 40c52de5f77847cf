"""Check that every query with reference SQL returns exactly the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_tables_equal, run_sql
from varloom.plans.catalog import get_expected_sql, get_named_queries

QUERIES = get_named_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_expected_sql(query)]


@pytest.fixture(scope="module")
def outcomes(spark, request):
    """Yield a future of (actual, expected) per selected test, keyed by dataset and query name.

    Query planning dominates the runtime on tables this small, so queries run concurrently.
    """

    def compute_results(tables, query):
        expected_sql = get_expected_sql(query)
        return query(spark, tables).toArrow(), expected_sql and run_sql(
            tables, expected_sql
        )

    selected = [item for item in request.session.items if item.path == request.path]
    cases = [
        (item.callspec.params["dataset"], item.callspec.params["name"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (dataset, name): pool.submit(
            compute_results, request.getfixturevalue(dataset), QUERIES[name]
        )
        for dataset, name in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("dataset", ["odd_tables", "sample_tables"])
def test_query_matches_reference_sql(outcomes, dataset, name):
    actual, expected = outcomes[dataset, name].result()
    assert expected.num_rows > 0
    assert_tables_equal(actual, expected)
