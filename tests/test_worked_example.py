"""End-to-end tests that run nine purchases from CSV to reports and measures, checked against hand-computed values."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.samples import EXAMPLE_LINES, HEADER, write_csv_dir
from tillstar.measures.evaluation import evaluate
from tillstar.plans.etl import run_etl
from tillstar.reports import merchandising, operations, pareto, rfm
from tillstar.warehouse.schema import STRICT_SCHEMA


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("example")
    source_dir = write_csv_dir(base_dir / "csv", purchases=[HEADER, *EXAMPLE_LINES])
    return run_etl(
        spark, source_dir, str(base_dir / "out"), schema=STRICT_SCHEMA
    ).require_warehouse()


def plain(df):
    """Collect rows as tuples in order, converting decimals to floats and truncating strings to their first word."""

    def normalize(value):
        return (
            float(value)
            if isinstance(value, Decimal)
            else value.split()[0] if isinstance(value, str) else value
        )

    return [tuple(map(normalize, row)) for row in df.collect()]


def test_fact_rows(star):
    columns = [
        "product_id",
        "review_rating",
        "sentiment_class",
        "loyalty_segment",
        "estimated_clv",
    ]
    assert plain(
        star.fact.orderBy("purchase_id").select(*columns, "estimated_annual_spend")
    ) == [
        (1, 1.00, "Detractor", "New", 100, 5214.29),
        (1, 3.00, "Detractor", "New", 450, 2346.43),
        (2, 3.10, "Passive", "Regular", 480, 2085.71),
        (2, 4.00, "Passive", "Regular", 1200, 973.33),
        (3, 4.10, "Promoter", "Loyal", 960, 243.33),
        (4, 5.00, "Promoter", "Loyal", 1500, 202.78),
        (3, 3.55, "Passive", "Brand", 1240, 40.00),
        (5, 3.78, "Passive", "Brand", 2020, 243.33),
    ]
    assert collect_sorted_rows(star.fact, "purchase_id", "customer_id") == [
        (key, key) for key in range(1, 9)
    ]


def test_surrogate_keys_are_assigned_in_first_seen_order(star):
    assert collect_sorted_rows(star["dim_locations"]) == [
        (1, "Ohio"),
        (2, "Utah"),
        (3, "Iowa"),
    ]
    assert collect_sorted_rows(star["dim_shipping"]) == [
        (1, "Express"),
        (2, "Standard"),
        (3, "Pickup"),
    ]
    assert collect_sorted_rows(star["dim_payment"]) == [
        (1, "Card"),
        (2, "Cash"),
        (3, "Wallet"),
    ]


def test_revenue_tiers(star):
    assert plain(pareto.revenue_tiers(star)) == [
        ("Top", 2, 190, 36.54, 95.00),
        ("Bottom", 4, 170, 32.69, 42.50),
        ("Mid", 2, 160, 30.77, 80.00),
    ]


def test_rfm(star):
    def collect_rfm_codes(**options):
        return [
            row.rfm_combined_code
            for row in rfm.compute_purchase_scores(star, **options)
            .orderBy("purchase_id")
            .collect()
        ]

    assert collect_rfm_codes() == [111, 111, 222, 223, 332, 434, 443, 344]
    assert [code // 100 for code in collect_rfm_codes(frequent_scores_high=True)] == [
        4,
        3,
        4,
        2,
        1,
        2,
        1,
        3,
    ]
    assert plain(rfm.segment_sizes(star)) == [
        ("Champions", 3, 37.5, 1, 1),
        ("Lost", 2, 25, 1, 1),
        ("Needs", 2, 25, 1, 1),
        ("Loyal", 1, 12.5, 0, 0),
    ]


def test_rank_shifts(star):
    assert plain(merchandising.rank_shifts(star).drop("rank_momentum")) == [
        ("Fall", "Clothing", 60, 1, "2", -30),
        ("Spring", "Clothing", 100, 1, "N/A", 0),
        ("Spring", "Footwear", 80, 2, "N/A", 0),
        ("Summer", "Footwear", 130, 1, "2", 50),
        ("Summer", "Clothing", 90, 2, "1", -10),
        ("Winter", "Clothing", 40, 1, "1", -20),
        ("Winter", "Accessories", 20, 2, "N/A", 0),
    ]


def test_size_demand(star):
    assert plain(merchandising.size_demand(star)) == [
        ("Accessories", "M", 1, 20, "Green"),
        ("Clothing", "M", 2, 190, "Blue"),
        ("Clothing", "S", 2, 100, "Blue"),
        ("Footwear", "L", 3, 210, "Black"),
    ]


def test_nps_proxy_counts_rating_of_four_as_promoter(star):
    assert plain(
        operations.promotion_matrix(star).select(
            "loyalty_segment", "discount_applied", "nps_proxy_pct"
        )
    ) == [
        ("Brand", False, 0),
        ("Loyal", False, 100),
        ("Loyal", True, 100),
        ("New", False, -100),
        ("New", True, -100),
        ("Regular", False, 0),
        ("Regular", True, 100),
    ]


def test_shipping_comparison(star):
    assert plain(operations.shipping_comparison(star)) == [
        ("Express", 3, 76.67, 3.03, 33.33),
        ("Standard", 3, 70.00, 3.52, 66.67),
        ("Pickup", 2, 40.00, 3.94, 0.00),
    ]


def test_all_measures_on_unfiltered_and_empty_selections(star):
    title = "Executive Financial Summary - All Genders | Season: "
    expected_unfiltered = (
        520,
        8,
        65.0,
        230 / 520,
        7950,
        993.75,
        0.875,
        0.125,
        520,
        65.0,
        1,
        "#C8102E",
        title + "All Seasons",
    )
    assert_same_rows(evaluate(star).collect(), [expected_unfiltered])
    expected_empty = (
        None,
        0,
        0.0,
        0.0,
        None,
        None,
        0.0,
        0.0,
        None,
        0.0,
        1,
        "#C8102E",
        title,
    )
    assert_same_rows(
        evaluate(star, filters={"season": ["Monsoon"]}).collect(), [expected_empty]
    )


@pytest.mark.parametrize(
    ("measure", "by", "filters", "expected"),
    [
        (
            "promo_sales_ratio",
            ["discount_applied"],
            {},
            [(False, 230 / 290), (True, 1.0)],
        ),
        ("promo_sales_ratio", [], {"discount_applied": [False]}, [(230 / 290,)]),
        (
            "repeat_purchase_rate",
            ["gender"],
            {"previous_purchases": [0]},
            [("Male", 2.0)],
        ),
        (
            "nps_proxy",
            ["category"],
            {"review_rating": [1, 5]},
            [("Clothing", -1.0), ("Footwear", 2.0)],
        ),
        (
            "running_total_sales",
            ["purchase_id"],
            {"season": ["Summer"]},
            [(2, 90), (4, 170), (6, 220)],
        ),
        (
            "running_total_sales",
            ["location_name"],
            {},
            [("Iowa", 500), ("Ohio", 460), ("Utah", 520)],
        ),
        (
            "aov_moving_average",
            ["purchase_id"],
            {"season": ["Summer"]},
            [(2, 95.0), (4, 87.5), (6, 460 / 6)],
        ),
        (
            "category_sales_rank",
            ["category"],
            {},
            [("Accessories", 3), ("Clothing", 1), ("Footwear", 2)],
        ),
        (
            "category_sales_rank",
            ["category"],
            {"category": ["Footwear"]},
            [("Footwear", 2)],
        ),
        ("category_sales_rank", [], {"category": ["Footwear", "Accessories"]}, [(2,)]),
        (
            "category_sales_rank",
            ["season"],
            {"category": ["Footwear"]},
            [("Spring", 2), ("Summer", 1)],
        ),
        (
            "total_customers",
            ["customer_id"],
            {"payment_method": ["Wallet"]},
            [(4, 1), (7, 1)],
        ),
    ],
)
def test_measures_that_override_filter_context(star, measure, by, filters, expected):
    assert_same_rows(evaluate(star, [measure], by, filters).collect(), expected)


@pytest.mark.parametrize(
    ("by", "filters", "expected"),
    [
        (
            [],
            {"gender": ["Male", "Female"], "season": ["Winter"]},
            [" | Season: Winter"],
        ),
        (
            [],
            {"gender": ["Other", "Unknown"], "season": ["Fall", "Winter"]},
            ["Other | Season: Winter"],
        ),
        (["season"], {"gender": ["Other"]}, ["Other | Season: Winter"]),
        (
            ["age"],
            {"gender": ["Male", "Female"], "age": [18]},
            ["Male | Season: All Seasons"],
        ),
    ],
)
def test_title_shows_filter_value_only_when_exactly_one_matches(
    star, by, filters, expected
):
    titles = collect_sorted_rows(
        evaluate(star, ["executive_title"], by, filters), "executive_title"
    )
    assert titles == [
        (f"Executive Financial Summary - {suffix}",) for suffix in expected
    ]


def test_filters_accept_column_expressions(star):
    assert collect_sorted_rows(
        evaluate(star, ["order_count"], filters={"age": col("age").between(26, 60)})
    ) == [(4,)]
