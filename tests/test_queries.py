"""Test every named query that can be expressed in SQL against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gustline.plans import expected
from gustline.plans.registry import get_named_queries
from tests.support import assert_matches_sql, collect_rows

QUERIES = get_named_queries()
STATEMENTS = expected.load_statements()
CASES = [
    (kind, name) for kind in ("fleet", "odd", "awkward", "empty") for name in STATEMENTS
]
# The "awkward" archive has a timestamp that ORC cannot store; test_evolution.py runs this case with and without it.
CASES.remove(("awkward", "bronze_format_migration"))


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since job latency dominates query time on small tables."""

    def compare_with_sql(name, data_dir):
        assert_matches_sql(QUERIES[name](spark, data_dir), STATEMENTS[name], data_dir)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (kind, name): pool.submit(
                compare_with_sql, name, request.getfixturevalue(f"{kind}_dir")
            )
            for kind, name in ((case["kind"], case["name"]) for case in cases)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("kind, name", CASES)
def test_query_matches_reference_sql(request, comparisons, kind, name):
    if not request.getfixturevalue(f"{kind}_dir"):
        pytest.skip(f"the data folder has no archive {kind}")
    comparisons[kind, name].result()


@pytest.mark.parametrize(
    "name", ["device_counts", "stream_device_counts", "hub_to_live_counts"]
)
def test_counts_are_in_code_point_order_with_null_first(spark, awkward_dir, name):
    first_id, *device_ids = (
        device for device, _ in collect_rows(QUERIES[name](spark, awkward_dir))
    )
    assert first_id is None
    assert device_ids == sorted(device_ids)


def test_windowed_counts_are_sorted_by_window(spark, awkward_dir):
    window_starts = [
        row[1]
        for row in collect_rows(QUERIES["stream_windowed_counts"](spark, awkward_dir))
    ]
    assert window_starts == sorted(window_starts)
