"""Hand-computed cases, including ties and nulls, that catch errors shared by a query and its reference SQL."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.samples import write_data_dir
from tillstar.errors import DataError
from tillstar.registry import get_named_queries

TOP = "Top 20% (High Value Customers)"
MID = "Mid 20%-50% (Core Customers)"
TAIL = "Bottom 50% (Long Tail Customers)"
# Total spend for six customers: 100 for customer 1, 50 for the null customer ID, then 30, 30, 20 and 10.
SAMPLE_PURCHASES = [
    {"customer_id": 1, "purchase_amount": 60, "discount_applied": True},
    {"customer_id": 1, "purchase_amount": 40, "product_id": None},
    {"customer_id": None, "purchase_amount": 50},
    *(
        {"customer_id": cid, "purchase_amount": amount}
        for cid, amount in enumerate([30, 30, 20, 10], start=2)
    ),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on rows given as overrides of a valid default row."""
    return lambda name, **tables: get_named_queries()[name](
        spark, write_data_dir(tmp_path, **tables)
    )


def rows(columns, *values):
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def test_pareto_curve_gives_tied_customers_the_same_rank(run):
    expected = [
        (1, 100, 100, 0),
        (2, 30, 210, 0.4),
        (3, 30, 210, 0.4),
        (4, 20, 230, 0.8),
        (5, 10, 240, 1),
    ]
    expected += [(None, 50, 150, 0.2)]
    assert collect_sorted_rows(
        run("pareto_curve", fact_purchases=SAMPLE_PURCHASES)
    ) == [(*row[:3], 240, row[3]) for row in expected]


def test_tier_category_mix_counts_the_null_category_but_not_the_null_customer(run):
    assert_same_rows(
        run("pareto_tier_category_mix", fact_purchases=SAMPLE_PURCHASES).collect(),
        [
            (TOP, "Tops", 1, 110, 110 / 150, 60 / 110),
            (TOP, None, 1, 40, 40 / 150, 0.0),
            (MID, "Tops", 2, 60, 1.0, 0.0),
            (TAIL, "Tops", 2, 30, 1.0, 0.0),
        ],
    )


def test_raw_to_pareto_tiers_keeps_first_row_per_customer_even_with_null_amount(run):
    amounts = [
        (1, 50),
        (1, 900),
        (2, None),
        (2, 800),
        (None, 700),
        (3, 50),
        (4, 20),
        (5, 5),
    ]
    raw_rows = rows("customer_id purchase_amount", *amounts)
    assert collect_sorted_rows(run("raw_to_pareto_tiers", raw_purchases=raw_rows)) == [
        (TAIL, 2, 25, 20, 12.5),
        (TOP, 2, 100, 80, 50),
    ]


def test_raw_to_pareto_tiers_raises_on_invalid_amount_in_dropped_row(run):
    with pytest.raises(DataError):
        run("raw_to_pareto_tiers", raw_purchases=[{}, {"purchase_amount": 0}])


def test_rfm_segments_score_latest_purchase_and_break_ties_by_id(run):
    columns = "customer_id purchase_frequency_days previous_purchases estimated_clv"
    latest = [
        (1, 365, 1, 5),
        (2, 30, 9, 50),
        (3, 30, 9, 40),
        (4, 7, 1, 5),
        (5, 7, 20, 90),
    ]
    fact_rows = rows(columns, (1, 7, 99, 999), (None, 7, 50, 500), *latest)
    assert [
        (*row[:4], row[4].split()[0])
        for row in collect_sorted_rows(
            run("rfm_customer_segments", fact_purchases=fact_rows)
        )
    ] == [
        (1, 1, 1, 1, "Lost"),
        (2, 1, 2, 3, "Lost"),
        (3, 2, 3, 2, "Loyal"),
        (4, 3, 1, 1, "Promising"),
        (5, 4, 4, 4, "Champions"),
    ]


def test_customer_summary_includes_customers_without_purchases_products_or_observed_ratings(
    run,
):
    fact_rows = [
        {"review_rating": 2, "discount_applied": True},
        {"review_rating": 5, "product_id": 2},
        *[
            {
                "review_rating_imputed": True,
                "product_id": None,
                "loyalty_segment": "Loyal",
            }
        ]
        * 2,
        {"customer_id": 2, "review_rating_imputed": True, "product_id": None},
        {"customer_id": None},
    ]
    products = [{}, {"category": "Coats"}]
    result_df = run(
        "customer_summary",
        fact_purchases=fact_rows,
        dim_customers=[{}] * 3,
        dim_products=products,
    )
    assert collect_sorted_rows(result_df) == [
        (1, "Adult", 4, 1, 40, 3.5, "Coats", 4, "Loyal"),
        (2, "Adult", 1, 0, 10, None, None, 5, "New"),
        (3, "Adult", 0, 0, 0, None, None, None, None),
    ]


def test_loyalty_migration_compares_first_and_latest_purchase_of_returning_customers(
    run,
):
    histories = {
        1: ["New", "Regular", "Loyal"],
        2: ["New", "New"],
        3: ["New"],
        None: ["New", "Loyal"],
    }
    segments = [
        (cid, segment) for cid, history in histories.items() for segment in history
    ]
    result_df = run(
        "loyalty_migration",
        fact_purchases=rows("customer_id loyalty_segment", *segments),
    )
    assert collect_sorted_rows(result_df) == [
        ("New", "Loyal", 1, 0.5, 30),
        ("New", "New", 1, 0.5, 20),
    ]


def test_cohort_retention_deduplicates_sales_and_skips_empty_months(run):
    january = datetime(2025, 1, 31, 23, 59)
    march = datetime(2025, 3, 1)
    sales = [
        (1, 1, january, 10),
        (2, 2, january, 10),
        *[(3, 1, march, 5)] * 2,
        (4, 1, march, 1),
        (5, 3, march, 7),
    ]
    invalid_sales = [(6, 3, january, 0), (7, None, january, 9), (8, 2, None, 9)]
    feed_rows = rows(
        "event_id customer_id purchased_at purchase_amount", *sales, *invalid_sales
    )
    result_df = run("cohort_retention", purchase_feed=feed_rows)
    assert collect_sorted_rows(result_df) == [
        (date(2025, 1, 1), 0, 2, 2, 20, 1),
        (date(2025, 1, 1), 2, 1, 2, 6, 0.5),
        (date(2025, 3, 1), 0, 1, 1, 7, 1),
    ]


def test_stated_frequency_uses_latest_value_and_allows_twice_the_interval(run):
    weekly = [(1, 2), (1, 29), (2, 1), (2, 21), (3, 1)]
    sales = [
        (1, 1, "Annually"),
        *((cid, day, "Weekly") for cid, day in weekly),
        (4, 1, "Daily"),
    ]
    events = ((cid, datetime(2025, 3, day), label) for cid, day, label in sales)
    result_df = run(
        "stated_frequency_check",
        purchase_feed=rows("customer_id purchased_at frequency_of_purchases", *events),
    )
    assert collect_sorted_rows(result_df) == [
        (7, 3, 2, 17, 0.5),
        (None, 1, 0, None, None),
    ]


def test_heatmap_groups_unrecognized_seasons_as_other(run):
    sales = [
        (1, "Red", "Fall"),
        (1, "Red", "fall"),
        (1, "Red", "Spring"),
        (1, "red", "Winter"),
        (None, "Red", "Summer"),
    ]
    assert collect_sorted_rows(
        run(
            "seasonal_color_heatmap",
            fact_purchases=rows("product_id color season", *sales),
        )
    ) == [
        ("Tops", "M", "Red", 1, 0, 1, 0, 1, 0.75),
        ("Tops", "M", "red", 0, 0, 0, 1, 0, 0.25),
    ]


def test_top_products_groups_by_location_name_and_product_id(run):
    sales = [
        (4, 1, 6),
        (4, 2, 6),
        (3, 1, 10),
        (2, 2, 10),
        (1, 1, 10),
        (None, 1, 99),
        (3, None, 99),
    ]
    fact_rows = rows("product_id location_id purchase_amount", *sales)
    result_df = run(
        "top_products_by_location",
        fact_purchases=fact_rows,
        dim_products=[{}] * 4,
        dim_locations=[{}] * 2,
    )
    columns = ("product_rank", "product_id", "revenue", "units_sold")
    assert collect_sorted_rows(result_df, *columns) == [
        (1, 4, 12, 2),
        (2, 1, 10, 1),
        (3, 2, 10, 1),
    ]


def test_lift_counts_distinct_buyers_among_customers_with_any_product(run):
    baskets = {
        1: [1, 2, 2, 3],
        2: [1, 2, 3],
        3: [1, 2],
        4: [1],
        5: [3],
        6: [None],
        None: [1, 2, 3],
    }
    fact_rows = rows(
        "customer_id product_id",
        *((cid, product_id) for cid, basket in baskets.items() for product_id in basket)
    )
    assert collect_sorted_rows(
        run("product_affinity_pairs", fact_purchases=fact_rows)
    ) == [(1, 2, 3, 4, 3, 1.25)]


def test_preview_orders_by_source_row_and_preserves_nulls(run):
    raw_rows = [
        {"source_row": row_number, "age": None}
        for row_number in (50, -3, 7, 2**40, 8, 9, 60)
    ]
    result_df = run("raw_preview", raw_purchases=raw_rows).select("source_row", "age")
    assert result_df.collect() == [
        (row_number, None) for row_number in (-3, 7, 8, 9, 50)
    ]


def test_profile_counts_only_null_as_missing(run):
    result_df = run(
        "column_profile",
        raw_purchases=[{"gender": gender} for gender in ("", "NA", None, None)],
    )
    assert collect_sorted_rows(result_df.where("null_count > 0")) == [
        ("gender", 3, "string", 2, 2)
    ]
    assert collect_sorted_rows(result_df.where("column_position = 6")) == [
        ("purchase_amount", 6, "decimal(10,2)", 4, 0)
    ]


def test_describe_numeric_uses_interpolated_quartiles_and_sample_stddev(run):
    values = [(10, None, 3), *((age, None, None) for age in (10, 20, 60, None))]
    raw_rows = rows("age review_rating previous_purchases", *values)
    result_df = run("describe_numeric", raw_purchases=raw_rows).where("value_count < 5")
    assert_same_rows(
        result_df.collect(),
        [
            ("age", 4, 25.0, (1700 / 3) ** 0.5, 10.0, 10.0, 15.0, 30.0, 60.0),
            ("previous_purchases", 1, 3.0, None, *[3.0] * 5),
            ("review_rating", 0, *[None] * 7),
        ],
    )


def test_describe_categorical_breaks_mode_ties_by_lowest_code_point(run):
    raw_rows = [
        {"color": color, "size": None}
        for color in ("red", "red", "Tan", "Tan", "Tan ", None, None, None)
    ]
    result_df = run("describe_categorical", raw_purchases=raw_rows).where(
        "value_count < 8"
    )
    assert collect_sorted_rows(result_df) == [
        ("color", 5, 3, "Tan", 2),
        ("size", 0, 0, None, None),
    ]


def test_duplicate_customers_includes_null_customer_id(run):
    purchases = [
        (1, 30, 10),
        (1, 30, "2.50"),
        (1, None, None),
        (2, 30, 10),
        (None, None, 10),
        (None, None, None),
    ]
    result_df = run(
        "duplicate_customers",
        raw_purchases=rows("customer_id age purchase_amount", *purchases),
    )
    assert collect_sorted_rows(result_df) == [
        (1, 1, 2, Decimal("2.50"), 2),
        (None, 5, 1, 0, 1),
    ]


def test_required_values_check_allows_null_foreign_keys_and_empty_strings(run):
    purchases = [{"size": "", "product_id": None}, {"size": None}, {"size": None}]
    result_df = run(
        "staged_required_values",
        staged_customers=[{"customer_id": None}],
        staged_purchases=purchases,
    )
    assert collect_sorted_rows(result_df.where("violations > 0")) == [
        ("staged_customers", "customer_id", 1, 1),
        ("staged_purchases", "size", 2, 2),
    ]
    assert (
        collect_sorted_rows(result_df.where("violations = 0"), "first_stage_row")
        == [(None,)] * 16
    )


def test_duplicate_keys_compare_unrounded_values_and_ignore_null_keys(run):
    amounts = [
        (5, "1.001"),
        (5, "1.002"),
        (6, None),
        (6, None),
        (7, 1),
        (None, 1),
        (None, 1),
    ]
    purchases = rows("purchase_id purchase_amount", *amounts)
    result_df = run(
        "staged_duplicate_keys", staged_customers=[{}], staged_purchases=purchases
    )
    assert collect_sorted_rows(result_df) == [
        ("staged_customers", 1, 1, 1, True, 1, 1),
        ("staged_purchases", 5, 2, 2, False, 1, 2),
        ("staged_purchases", 6, 2, 1, False, 3, 4),
    ]


def test_validation_rules_use_inclusive_bounds_and_unrounded_values(run):
    customers = [
        {"age": 18},
        {"age": 120, "gender": None},
        {"age": 121, "gender": "female"},
    ]
    purchases = [
        {"review_rating": "5.001", "purchase_amount": "0.001", "estimated_clv": 0},
        {"season": "Fall "},
    ]
    assert collect_sorted_rows(
        run(
            "staged_rule_violations",
            staged_customers=customers,
            staged_purchases=purchases,
        )
    ) == [
        ("staged_customers", 3, "age", "range"),
        ("staged_customers", 3, "gender", "domain"),
        ("staged_purchases", 1, "review_rating", "range"),
        ("staged_purchases", 2, "season", "domain"),
    ]


def test_orphan_keys_include_customers_present_only_in_staging(run):
    purchases = [
        {"customer_id": None},
        {"customer_id": 2, "payment_id": 2},
        {"customer_id": 2},
    ]
    result_df = run(
        "staged_orphan_keys",
        staged_customers=[{"customer_id": 2}],
        staged_purchases=purchases,
    )
    assert collect_sorted_rows(result_df) == [
        ("customer_id", 2, 2, 2),
        ("payment_id", 2, 1, 2),
    ]
