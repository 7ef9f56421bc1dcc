"""Check each catalog query against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pytest

from starsift.plans.catalog import QUERIES, get_expected_sql
from starsift.sources import files
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def results(request, spark):
    """Run the selected queries in a thread pool and yield the dataset name, its path and futures by query name."""
    folder = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(name: str):
        return QUERIES[name](spark, str(folder)).toArrow()

    query_names = [case["name"] for case in cases if case["results"] == request.param]
    # Force the "awkward" dataset through the large-table code paths, so both paths are checked against the SQL.
    small_bytes = 0 if request.param == "awkward" else files.SMALL_BYTES
    with mock.patch.object(files, "SMALL_BYTES", small_bytes), ThreadPoolExecutor(
        4
    ) as pool:
        yield request.param, folder, {
            name: pool.submit(run_query, name) for name in query_names
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_and_matches_reference_sql_if_defined(results, name):
    dataset_name, folder, futures = results
    rows = futures[name].result()
    if sql := get_expected_sql(name):
        assert_same_rows(rows, run_sql(folder, sql))
    # No word in the "awkward" dataset appears in enough distinct texts to be included in a theme.
    elif dataset_name == "empty" or (dataset_name, name) == (
        "awkward",
        "discover_topics",
    ):
        assert rows.num_rows == 0
    else:
        assert rows.num_rows > 0
