"""Run every query on sample, edge-case and empty tables, comparing to reference SQL if defined."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from tillworks.queries import all_queries, sql

QUERIES = all_queries()
STATEMENTS = sql.load_statements()


def check(spark, name: str, data_dir: str) -> None:
    result_df = QUERIES[name](spark, data_dir)
    if name in STATEMENTS:
        assert_matches_sql(result_df, data_dir, STATEMENTS[name])
    else:
        result_df.collect()


@pytest.fixture(scope="module")
def outcomes(spark, request):
    """Yield futures for the selected checks, run concurrently as planning dominates small queries."""
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.function is test_query
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, tables): pool.submit(check, spark, name, request.getfixturevalue(tables))
        for name, tables in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(outcomes, name, tables):
    outcomes[name, tables].result()


def test_every_sql_statement_has_a_matching_query():
    assert set(STATEMENTS) <= set(QUERIES)
