"""Tests for measure edge cases and parity between the general evaluator and the single-pass visuals."""

import pytest

from tests.compare import assert_same_rows, collect_stage_metrics, collect_sorted_rows
from tests.samples import create_star_schema
from tillstar.measures import visuals
from tillstar.measures.evaluation import evaluate
from tillstar.measures.queries import OVERVIEW_SELECTIONS
from tillstar.measures.subtotals import compute_measures_with_subtotals
from tillstar.session import overridden
from tillstar.sources.tables import read_star


@pytest.fixture(scope="module")
def star(spark, small_data):
    return read_star(spark, small_data)


def test_moving_average_window_spans_101_purchase_ids(spark, tmp_path):
    star = create_star_schema(
        spark, tmp_path, [{"purchase_amount": amount} for amount in range(1, 103)]
    )
    assert collect_sorted_rows(visuals.compute_moving_avg_order_value(star))[-2:] == [
        (101, 101, 51.0),
        (102, 101, 52.0),
    ]


def test_sales_status_target_threshold_is_exclusive(spark, tmp_path):
    star = create_star_schema(
        spark, tmp_path, [{"purchase_amount": 50_000}, {"purchase_amount": "50000.01"}]
    )
    assert collect_sorted_rows(evaluate(star, ["sales_status"], ["purchase_id"])) == [
        (1, "#C8102E"),
        (2, "#107C41"),
    ]


def test_tied_categories_share_a_rank_and_leave_a_gap(spark, tmp_path):
    purchases = [
        {"product_id": 1},
        {"product_id": 2},
        {"product_id": None, "purchase_amount": 1},
    ]
    star = create_star_schema(
        spark, tmp_path, purchases, dim_products=[{"category": "A"}, {"category": "B"}]
    )
    assert collect_sorted_rows(
        evaluate(star, ["category_sales_rank"], ["category"])
    ) == [("A", 1), ("B", 1), (None, 3)]
    assert collect_sorted_rows(
        evaluate(star, ["category_sales_rank"], ["category"], {"category": [None]})
    ) == [(None, 3)]


def test_running_total_and_moving_average_match_evaluator(star, either_size):
    expected_df = evaluate(
        star, ["running_total_sales", "aov_moving_average"], ["purchase_id"]
    )
    actual_df = visuals.compute_cumulative_sales(star).join(
        visuals.compute_moving_avg_order_value(star), "purchase_id"
    )
    assert_same_rows(
        actual_df.select(*expected_df.columns).collect(), expected_df.collect()
    )


def test_discount_split_matches_evaluator(star):
    expected_df = evaluate(
        star, ["promo_sales_ratio"], ["category", "discount_applied"]
    )
    split_df = visuals.compute_discount_split(star, ["category"]).where(
        "discount_slice != 'all'"
    )
    actual_df = split_df.selectExpr(
        "category", "discount_slice = 'discounted'", "promo_sales_ratio"
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_summary_cards_match_evaluator(star):
    cards_df = visuals.build_summary_cards(star, OVERVIEW_SELECTIONS)
    measures = cards_df.columns[1:]
    expected = [
        (name, *evaluate(star, measures, (), filters).first())
        for name, filters in OVERVIEW_SELECTIONS.items()
    ]
    assert_same_rows(cards_df.collect(), expected)


@pytest.mark.parametrize(
    "by", [["age_group", "payment_method"], ["season"], ["gender"]]
)
def test_subtotals_match_evaluator(star, by):
    measures = ["total_revenue", "total_customers", "repeat_purchase_rate"]
    totals_df = compute_measures_with_subtotals(star, measures, by)
    for level, group_columns in [(0, by), (1, by[:-1]), (2 ** len(by) - 1, [])]:
        actual_df = totals_df.where(f"total_level = {level}").select(
            *group_columns, *measures
        )
        assert_same_rows(
            actual_df.collect(), evaluate(star, measures, group_columns).collect()
        )


@pytest.mark.parametrize("purchases", [1_000, 3_000])
def test_subtotals_task_count_scales_with_purchase_count(spark, tmp_path, purchases):
    star = create_star_schema(
        spark, tmp_path, [{"customer_id": i // 2} for i in range(purchases)]
    )
    with overridden(spark, {"spark.tillstar.maxCellsPerTask": "200"}):
        totals_df = compute_measures_with_subtotals(
            star, ["order_count", "total_customers"], ["category", "season"]
        )
    assert (
        max(
            stage.numTasks()
            for stage in collect_stage_metrics(spark, lambda: totals_df)
        )
        == 4 * purchases // 200
    )
    assert (
        collect_sorted_rows(totals_df, "order_count", "total_customers")
        == [(purchases, purchases // 2)] * 4
    )


def test_invalid_requests_raise_descriptive_errors(star):
    with pytest.raises(ValueError, match="profit"):
        evaluate(star, ["profit"])
    with pytest.raises(ValueError, match="no column named region"):
        evaluate(star, ["aov"], ["region"])
    with pytest.raises(TypeError, match="list of values"):
        evaluate(star, ["aov"], filters={"season": "Fall"})
    with pytest.raises(ValueError, match="own purchases"):
        compute_measures_with_subtotals(star, ["running_total_sales"], ["season"])
