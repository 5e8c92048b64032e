"""Compare every named query with its reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from punctual.catalog import QUERIES
from tests.compare import check_query


@pytest.fixture(scope="module")
def checks(request, spark, snapshots):
    """Run the selected test cases concurrently, since a single case leaves most cores idle."""
    items = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["name"], item.callspec.params["snapshot"])
        for item in items
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, snapshot): pool.submit(
            check_query, QUERIES[name], spark, snapshots[snapshot]
        )
        for name, snapshot in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("snapshot", ["ordinary", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(checks, name, snapshot):
    checks[name, snapshot].result()
