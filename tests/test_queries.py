"""Test each query against its equivalent SQL, where one exists."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from frostline.plans.catalog import discover_queries
from frostline.plans.sql import get_equivalent_sql
from frostline.session import overridden
from tests.comparing import assert_same_rows, run_sql
from tests.tables import SPLIT_SETTINGS

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if get_equivalent_sql(query)
}

# The edge-case ("odd") tables run with hot-key splitting, and their streams restart twice.
SETTINGS = {"small": {}, "odd": SPLIT_SETTINGS, "empty": {}}


@pytest.fixture(scope="module")
def folders(small_dir, odd_dir, empty_dir) -> dict[str, str]:
    return {"small": small_dir, "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since Spark overhead dominates on small tables."""

    def run_query(name: str, tables: str) -> pa.Table:
        session = spark.newSession()
        with overridden(session, SETTINGS[tables]):
            return QUERIES[name](session, folders[tables]).toArrow()

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_items
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SETTINGS)
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_equivalent_sql(results, folders, name, tables):
    expected = run_sql(get_equivalent_sql(QUERIES[name]), folders[tables])
    assert expected.num_rows or tables == "empty"
    assert_same_rows(results[name, tables].result(), expected)
