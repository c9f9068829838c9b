"""Every query that has a ``.sql`` file gives the same result as that file does in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from riskloom.plans.index import discover_queries
from riskloom.plans.plain_sql import has_plain_sql
from tests.support import assert_matches_plain_sql, large_table_paths

QUERIES = {
    name: query for name, query in discover_queries().items() if has_plain_sql(name)
}


@pytest.fixture(scope="module", params=["awkward_dir", "sample_dir", "empty_dir"])
def comparisons(request, spark):
    """Return a completed comparison future per selected query. They run concurrently, as one leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def compare(name):
        assert_matches_plain_sql(QUERIES[name](spark, data_dir), name, data_dir)

    code_path_context = (
        large_table_paths(spark) if request.param == "awkward_dir" else nullcontext()
    )
    with code_path_context, ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(compare, name)
            for name in QUERIES
            if name in selected_names
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_plain_sql(comparisons, name):
    comparisons[name].result()
