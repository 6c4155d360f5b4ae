"""Approximate queries match the exact results within their documented error bounds."""

import numpy as np
import pytest

from tests.compare import create_duckdb_connection, collect_sorted_rows
from tests.samples import create_star_schema
from tillstar.measures.queries import approx_customer_reach
from tillstar.measures.subtotals import (
    build_reach_sketches,
    estimate_reach_with_subtotals,
)
from tillstar.profiling.queries import approx_frequent_values, approx_numeric_quartiles
from tillstar.reports.queries import approx_pareto_tiers


@pytest.fixture(scope="module", params=["awkward", "sf0.001", "sf0.1"])
def data_dir(request, data_root, awkward_data):
    return (
        awkward_data if request.param == "awkward" else str(data_root / request.param)
    )


def test_quartile_rank_error_is_within_one_percent(spark, data_dir):
    estimates = {
        tuple(row[:3]): row
        for row in approx_numeric_quartiles(spark, data_dir).collect()
    }
    for column in (
        "customer_id",
        "age",
        "purchase_amount",
        "review_rating",
        "previous_purchases",
    ):
        sql = f"SELECT category, list({column}::DOUBLE) FROM raw_purchases WHERE {column} IS NOT NULL GROUP BY ALL"
        for category, value_list in (
            create_duckdb_connection(data_dir).sql(sql).fetchall()
        ):
            values = np.array(value_list)
            rows = [
                estimates.pop((category, column, percentile))
                for percentile in (25, 50, 75)
            ]
            assert (
                values.min()
                <= rows[0].estimate
                <= rows[1].estimate
                <= rows[2].estimate
                <= values.max()
            )
            for row in rows:
                assert row.value_count == len(values)
                assert (values < row.estimate).sum() <= (
                    row.quantile_pct + 1
                ) / 100 * len(values) + 1
                assert (values <= row.estimate).sum() >= (
                    row.quantile_pct - 1
                ) / 100 * len(values) - 1
    assert not estimates


def test_frequent_values_have_no_false_negatives_or_false_positives(spark, data_dir):
    result_rows = approx_frequent_values(spark, data_dir).collect()
    for column in ("customer_id", "item_purchased", "location", "color"):
        sql = f"SELECT {column}::VARCHAR, count(*) FROM raw_purchases WHERE {column} IS NOT NULL GROUP BY ALL"
        counts = dict(create_duckdb_connection(data_dir).sql(sql).fetchall())
        total = sum(counts.values())
        estimates = {
            row.frequent_value: row for row in result_rows if row.column_name == column
        }
        assert estimates.keys() >= {
            value for value, count in counts.items() if count >= 0.01 * total
        }
        for value, row in estimates.items():
            assert row.value_count == total
            assert counts[value] >= 0.005 * total
            assert abs(row.count_estimate - counts[value]) <= 0.0025 * total


def test_spend_cutoffs_have_bounded_rank_error_and_exact_tier_totals(spark, data_dir):
    sql = "SELECT sum(purchase_amount) FROM fact_purchases WHERE customer_id IS NOT NULL GROUP BY customer_id"
    spends = [
        spend for (spend,) in create_duckdb_connection(data_dir).sql(sql).fetchall()
    ]
    rows = approx_pareto_tiers(spark, data_dir).orderBy("top_percent").collect()
    assert [row.top_percent for row in rows] == [20, 50]
    for row in rows:
        top_spends = [spend for spend in spends if spend >= row.spend_cutoff]
        assert (row.total_customers, row.customers_in_top, row.revenue_in_top) == (
            len(spends),
            len(top_spends),
            sum(top_spends),
        )
        assert row.spend_cutoff in top_spends
        assert (
            len(top_spends) - top_spends.count(row.spend_cutoff)
            <= (row.top_percent + 0.5) / 100 * len(spends) + 1
        )
        assert len(top_spends) >= (row.top_percent - 0.5) / 100 * len(spends) - 1


def test_customer_reach_is_within_five_percent_at_every_grouping_level(spark, data_dir):
    sql = """
        SELECT grouping(category, season), category, season, count(*), count(DISTINCT customer_id),
               count(DISTINCT customer_id) FILTER (previous_purchases > 0)
        FROM fact_purchases JOIN dim_products USING (product_id)
        WHERE customer_id IS NOT NULL
        GROUP BY CUBE (category, season)
    """
    exact = {
        row[:4]: row[4:]
        for row in create_duckdb_connection(data_dir).sql(sql).fetchall()
    }
    estimated = {
        row[:4]: row[4:] for row in approx_customer_reach(spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    for group, counts in exact.items():
        assert estimated[group] == pytest.approx(counts, rel=0.05, abs=3)


def test_merged_sketches_count_each_customer_once(spark, tmp_path):
    star = create_star_schema(
        spark,
        tmp_path,
        [{"previous_purchases": 0}, {"customer_id": 2, "previous_purchases": 0}],
    )
    sketches_df = build_reach_sketches(star, ["season"])
    reach_df = estimate_reach_with_subtotals(sketches_df.union(sketches_df), ["season"])
    assert collect_sorted_rows(reach_df) == [(0, "Fall", 4, 2, 0), (1, None, 4, 2, 0)]
