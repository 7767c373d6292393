"""Test each query against its reference SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from matchmart.catalog import get_all_queries
from tests.support import assert_equals_sql

# Approximate and ML queries have no exact result; see test_estimates.py and test_learning.py.
APPROXIMATE_QUERIES = ("approx_distinct_players", "approx_innings_quantiles")
EXACT_QUERIES = {
    name: query
    for name, query in get_all_queries().items()
    if name not in APPROXIMATE_QUERIES
    and not query.__module__.startswith("matchmart.learning")
}
EXTRACTS = ("awkward", "sample", "skewed", "empty")


def compare_with_sql(spark, folder: str, name: str) -> None:
    query = EXACT_QUERIES[name]
    sql_module = import_module(query.__module__.replace(".queries", ".sql"))
    assert_equals_sql(query(spark, folder), folder, getattr(sql_module, name.upper()))


@pytest.fixture(scope="module")
def comparisons(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since each query uses only one core on small inputs."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    pool, futures = ThreadPoolExecutor(6), {}
    for extracts, name in ((case["extracts"], case["name"]) for case in cases):
        folder = request.getfixturevalue(f"{extracts}_folder")
        futures[extracts, name] = pool.submit(compare_with_sql, spark, folder, name)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_QUERIES)
@pytest.mark.parametrize("extracts", EXTRACTS)
def test_query_matches_reference_sql(comparisons, extracts, name):
    comparisons[extracts, name].result()
