"""Tests that every named query runs on typical, edge-case and empty tables and matches its reference SQL, if any."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from tests.awkward_data import awkward_folder, empty_folder
from tests.compare import assert_matches_sql
from tillstar.errors import DataError
from tillstar.plans.publishing import REPORTS
from tillstar.registry import load_expected_sql, get_named_queries
from tillstar.session import overridden

QUERIES = get_named_queries()
ORDERED_QUERIES = {*REPORTS, "raw_preview"}
QUERIES_REQUIRING_FIVE_AGES = {"age_quartile_groups", "flat_customer_table"}


def check(spark, name, kind, data_dir):
    query = QUERIES[name]
    expected_sql = load_expected_sql(QUERIES[name])
    if kind == "empty" and name in QUERIES_REQUIRING_FIVE_AGES:
        with pytest.raises(DataError, match="not all different"):
            query(spark, data_dir)
    elif expected_sql:
        assert_matches_sql(
            query(spark, data_dir),
            data_dir,
            expected_sql,
            ordered=name in ORDERED_QUERIES,
        )
    else:
        assert query(spark, data_dir).collect() or kind == "empty"


@pytest.fixture(
    scope="module", params=["typical", "awkward", "awkward_as_if_large", "empty"]
)
def checks(request, spark, medium_data, large_input_settings, tmp_path_factory):
    """Yield futures for the selected query checks on one dataset. They run in threads, as each mostly waits on Spark."""
    kind = request.param
    build_data_dir, spark_conf = {
        "typical": (lambda _: medium_data, {}),
        "awkward": (awkward_folder, {}),
        "awkward_as_if_large": (partial(awkward_folder, seed=3), large_input_settings),
        "empty": (empty_folder, {}),
    }[kind]
    data_dir = build_data_dir(tmp_path_factory.mktemp(kind))
    cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    query_names = [case["name"] for case in cases if case["checks"] == kind]
    # Use a time zone with daylight saving time to verify that results do not depend on the session time zone.
    with overridden(
        spark, {**spark_conf, "spark.sql.session.timeZone": "America/Los_Angeles"}
    ):
        pool = ThreadPoolExecutor(max_workers=4)
        yield {
            name: pool.submit(check, spark, name, kind, data_dir)
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_expected_results(checks, name):
    checks[name].result()
