"""Scalability tests: scan pruning, shuffle counts, single-partition bottlenecks and fault tolerance."""

import re
import threading

import pytest

from tests.compare import (
    assert_matches_sql,
    collect_executed_plans,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.samples import table, write_feed_file
from tillstar.operators.joins import estimate_size_bytes
from tillstar.preparation.cleaning import clean
from tillstar.registry import load_expected_sql, get_named_queries
from tillstar.session import overridden
from tillstar.sources.tables import read_star
from tillstar.streaming.feed import deduplicate_events, read_feed_stream
from tillstar.warehouse.build import build_star

QUERIES = get_named_queries()
LOSSES = 3


def get_scanned_columns(plan):
    """Return the set of columns read by each scan in the plan."""
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("promo_discount_agreement", [{"discount_applied", "promo_code_used"}]),
        ("aov_moving_average", [{"purchase_id", "purchase_amount"}]),
        (
            "seasonal_rank_shift",
            [{"product_id", "season", "purchase_amount"}, {"product_id", "category"}],
        ),
        (
            "cohort_retention",
            [{"event_id", "customer_id", "purchased_at", "purchase_amount"}],
        ),
        (
            "clv_portfolio",
            [
                {"customer_id", "estimated_clv", "loyalty_segment"},
                {"customer_id", "age_group", "subscription_status"},
            ],
        ),
    ],
)
def test_scans_only_required_tables_and_columns(spark, small_data, name, scans):
    assert (
        get_scanned_columns(get_physical_plan(QUERIES[name](spark, small_data)))
        == scans
    )


def test_filters_are_pushed_down_even_through_salted_joins(
    spark, small_data, either_size
):
    pushed_filters = "".join(
        re.findall(
            r"PushedFilters: .*",
            get_physical_plan(QUERIES["filtered_sales_measures"](spark, small_data)),
        )
    )
    assert "In(season, [Fall,Summer])" in pushed_filters
    assert "EqualTo(gender,Female)" in pushed_filters


def test_preview_pushes_down_source_row_filter(spark, small_data):
    assert "LessThanOrEqual(source_row," in get_physical_plan(
        QUERIES["raw_preview"](spark, small_data)
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("purchase_features", 0),
        ("staged_conform_types", 0),
        ("staged_rule_violations", 0),
        ("column_profile", 1),
        ("customer_dimension", 1),
        ("aov_moving_average", 1),
        ("sales_target_status", 1),
        ("nps_proxy_by_product", 1),
    ],
)
def test_number_of_shuffles(spark, small_data, name, expected):
    assert (
        count_shuffles(get_physical_plan(QUERIES[name](spark, small_data))) == expected
    )


@pytest.mark.parametrize(
    "name", ["running_total_sales", "pareto_curve", "rfm_scores", "product_dimension"]
)
def test_global_ordering_avoids_single_partition_python_udfs_and_cross_joins(
    spark, small_data, as_if_large, name
):
    plan = get_physical_plan(QUERIES[name](spark, small_data))
    assert not re.search("SinglePartition|Python|CartesianProduct|NestedLoopJoin", plan)


@pytest.mark.parametrize(
    ("source_rows", "renumbered"),
    [([1, 2, 3], False), ([1, 2, 4], True), ([0, 2, 3], True), ([2, 3, 4], True)],
)
def test_purchases_are_renumbered_unless_source_rows_are_contiguous_from_one(
    spark, source_rows, renumbered
):
    raw_df = table(
        spark,
        "raw_purchases",
        *({"source_row": row, "customer_id": row} for row in source_rows),
    )
    fact_df = build_star(clean(raw_df)).fact
    assert collect_sorted_rows(fact_df, "purchase_id", "customer_id") == list(
        enumerate(source_rows, start=1)
    )
    assert (
        bool(
            re.search(r"windowspecdefinition\(.*source_row", get_physical_plan(fact_df))
        )
        == renumbered
    )


def test_category_sales_rank_scans_fact_table_once(spark, small_data):
    scans = get_scanned_columns(
        get_physical_plan(QUERIES["category_sales_rank"](spark, small_data))
    )
    assert sum("purchase_amount" in columns for columns in scans) == 1


def test_deduplicates_events_without_python_udfs(spark, tmp_path, capsys):
    write_feed_file(
        tmp_path / "inbox", "stuck_shop", *[{"event_id": 1}] * 5_000, {"event_id": 2}
    )
    writer = deduplicate_events(
        read_feed_stream(spark, str(tmp_path / "inbox"))
    ).writeStream.format("noop")
    stream = writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "checkpoint")
    )
    stream.awaitTermination()
    (state,) = stream.lastProgress.stateOperators
    assert (state.numRowsUpdated, state.customMetrics["numDroppedDuplicateRows"]) == (
        2,
        4_999,
    )
    stream.explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)


@pytest.mark.parametrize(
    ("name", "source", "scans"),
    [
        ("etl_star_all_purchases", "raw_purchases", 4),
        ("flat_customer_table", "raw_purchases", 4),
        ("dashboard_refresh", "fact_purchases", 3),
        ("rfm_segments", "clv_cents", 2),
    ],
)
def test_number_of_scans_of_largest_input(spark, small_data, name, source, scans):
    # Disable AQE, which would list each scan in both the initial and the final plan.
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        plans = collect_executed_plans(spark, lambda: QUERIES[name](spark, small_data))
    nodes = (node for plan in plans for node in plan.split("\n\n"))
    source_scans = [
        columns
        for node in nodes
        if source in node
        for columns in get_scanned_columns(node)
    ]
    assert len(source_scans) == scans, source_scans


def test_large_customer_dimension_is_joined_after_aggregation_without_salting(
    spark, small_data
):
    shipping_bytes = estimate_size_bytes(read_star(spark, small_data)["dim_shipping"])
    with overridden(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(shipping_bytes)}
    ):
        report_df = QUERIES["shipping_economics"](spark, small_data)
        assert "_salt" not in get_physical_plan(report_df)
        assert_matches_sql(
            report_df, small_data, load_expected_sql(QUERIES["shipping_economics"])
        )


@pytest.mark.parametrize(
    "name", ["etl_star_all_purchases", "stream_shipping_economics"]
)
def test_recovers_from_lost_shuffle_and_cache_blocks(
    spark, small_data, as_if_large, name
):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    finished = threading.Event()
    injected_failures = []

    def simulate_executor_loss():
        while len(injected_failures) < LOSSES and not finished.wait(0.7):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(spark._jsc.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, False)
            injected_failures.append(name)

    fault_injector = threading.Thread(target=simulate_executor_loss)
    fault_injector.start()
    try:
        assert_matches_sql(
            QUERIES[name](spark, small_data),
            small_data,
            load_expected_sql(QUERIES[name]),
        )
    finally:
        finished.set()
        fault_injector.join()
    assert injected_failures
