"""Test every catalog query against its reference SQL, on both edge-case and empty tables."""

import pytest

from tests.support import assert_matches_sql, connect_duckdb, run_checks_concurrently
from zonesift.queries.catalog import get_all_queries, get_reference_sql

QUERIES = get_all_queries()


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_folder, empty_folder):
    def check_query(name: str, tables: str) -> None:
        folder = {"odd": odd_folder, "empty": empty_folder}[tables]
        result_df = QUERIES[name](spark, folder)
        reference_sql = get_reference_sql(QUERIES[name])
        if reference_sql:
            assert_matches_sql(result_df, connect_duckdb(folder), reference_sql)
        else:
            assert bool(result_df.collect()) == (tables == "odd")

    yield from run_checks_concurrently(request, check_query)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_query_matches_reference_sql(request, comparisons, name, tables):
    comparisons[request.node.name].result()


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
