"""Tests all thirteen measures against a row-by-row reference implementation, using unusual groupings and filters."""

import pytest

from tests.compare import assert_same_rows
from tillstar.measures.evaluation import evaluate
from tillstar.sources.tables import read_star
from tillstar.warehouse.schema import DIMENSIONS

SELECTIONS = [
    ([], {}),
    ([], {"gender": ["Female", "Nobody"], "season": ["Fall"], "category": ["Shoes"]}),
    (["customer_id"], {"gender": ["Female", "Male"]}),
    (["review_rating", "previous_purchases"], {"discount_applied": [False]}),
    (
        ["category", "discount_applied"],
        {"category": ["Coats", None], "review_rating": [3], "previous_purchases": [0]},
    ),
    (["item_name"], {"season": ["Fall", "Monsoon"], "location_id": [1, None]}),
    (["purchase_amount", "gender"], {"age": [18, 40, 120]}),
    (
        ["age_group", "payment_method", "season"],
        {"gender": ["Male", ""], "subscription_status": [True]},
    ),
]


@pytest.fixture(scope="module")
def star(spark, awkward_data):
    return read_star(spark, awkward_data)


def apply_filters(rows, *conditions, lifted=None):
    """Return the rows matching all filters, ignoring filters on missing columns and on the ``lifted`` column."""
    filters = [
        (column, values)
        for condition in conditions
        for column, values in condition.items()
        if column != lifted
    ]
    return [
        row
        for row in rows
        if all(row[column] in values for column, values in filters if column in row)
    ]


def revenue(rows):
    return sum(row.purchase_amount for row in rows)


def share(numerator, denominator):
    return float(numerator / denominator) if denominator else 0.0


def buyers(rows):
    return len({row.customer_id for row in rows} - {None})


def label(rows, column, active_filters, default_label):
    values = {row[column] for row in rows}
    return (
        default_label
        if column not in active_filters
        else values.pop() if len(values) == 1 else ""
    )


def compute_expected_measures(purchases, customers, group, filters):
    def filter_purchases(ignored_column):
        return apply_filters(purchases, group, filters, lifted=ignored_column)

    group_rows = filter_purchases(None)
    max_purchase_id = max(row.purchase_id for row in group_rows)
    window_rows = [
        row
        for row in purchases
        if max_purchase_id - 100 <= row.purchase_id <= max_purchase_id
    ]
    rows_per_category = (
        apply_filters(filter_purchases("category"), {"category": [category]})
        for category in {row.category for row in purchases}
    )
    gender = label(
        apply_filters(customers, group, filters),
        "gender",
        group | filters,
        "All Genders",
    )
    season = label(group_rows, "season", group | filters, "All Seasons")
    lifetime_value = sum(row.estimated_clv for row in group_rows)
    return (
        revenue(group_rows),
        len(group_rows),
        share(revenue(group_rows), len(group_rows)),
        share(
            revenue(
                row
                for row in filter_purchases("discount_applied")
                if row.discount_applied
            ),
            revenue(group_rows),
        ),
        lifetime_value,
        share(lifetime_value, len(group_rows)),
        share(
            buyers(
                row
                for row in filter_purchases("previous_purchases")
                if row.previous_purchases > 0
            ),
            buyers(group_rows),
        ),
        share(
            sum(
                (row.review_rating >= 4) - (row.review_rating <= 3)
                for row in filter_purchases("review_rating")
            ),
            len(group_rows),
        ),
        revenue(
            row
            for row in apply_filters(purchases, filters)
            if row.purchase_id <= max_purchase_id
        ),
        share(revenue(window_rows), len(window_rows)),
        1
        + sum(
            revenue(category_rows) > revenue(group_rows)
            for category_rows in rows_per_category
        ),
        "#107C41" if revenue(group_rows) > 50_000 else "#C8102E",
        f"Executive Financial Summary - {gender} | Season: {season}",
    )


@pytest.mark.parametrize(
    ("by", "filters"), SELECTIONS, ids=lambda columns: "+".join(columns) or "none"
)
def test_measures_match_reference_implementation(star, by, filters):
    purchases = star.purchases(
        *(column for table in DIMENSIONS for column in table.attributes)
    ).collect()
    customers = star.customers.collect()
    group_keys = {
        tuple(row[column] for column in by) for row in apply_filters(purchases, filters)
    }
    expected = [
        (
            *key,
            *compute_expected_measures(
                purchases,
                customers,
                {column: [value] for column, value in zip(by, key)},
                filters,
            ),
        )
        for key in group_keys
    ]
    assert expected
    assert_same_rows(evaluate(star, by=by, filters=filters).collect(), expected)
