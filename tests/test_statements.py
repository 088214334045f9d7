"""Check that every analysis with a reference SQL query matches that query's columns, types and rows.

Each runs on the sample dataset, on edge-case data with hot keys split, and on empty tables.
"""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.checks import LARGE_DATA_CONF, assert_matches_sql, settings
from tests.support.period import run_catalog_entry
from wardtally.statements import load_query, list_query_names


def compare(spark, name, source, tuning):
    is_ordered = re.search("^ORDER BY", load_query(name), re.MULTILINE) is not None
    with settings(spark, tuning):
        assert_matches_sql(
            run_catalog_entry(spark, name, source), name, source, is_ordered
        )


@pytest.fixture(scope="module")
def comparisons(request, spark, sample, awkward, empty):
    """Yield futures for the selected cases, run concurrently because such small inputs leave most cores idle."""
    inputs = {
        "sample": (sample, {}),
        "awkward": (awkward, LARGE_DATA_CONF),
        "empty": (empty, {}),
    }
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                compare, spark.newSession(), case["name"], *inputs[case["tables"]]
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", list_query_names())
def test_result_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
