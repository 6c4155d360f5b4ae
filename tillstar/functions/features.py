"""Row-level business features derived from purchase columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    try_divide,
    try_element_at,
    when,
)

from tillstar.functions.arithmetic import MONEY_TYPE, as_column

# Bucket labels and their inclusive upper bounds. The last age bucket is unbounded.
AGE_GROUPS = ("Young Adult", "Adult", "Middle-aged", "Senior")
AGE_UPPER_BOUNDS = (25, 40, 60)
SENTIMENTS = ("Detractor", "Passive", "Promoter")
SENTIMENT_UPPER_BOUNDS = (3, 4, 5)
LOYALTY_SEGMENTS = ("New", "Regular", "Loyal", "Brand Advocate")
LOYALTY_UPPER_BOUNDS = (4, 14, 29, 100)

# Rating thresholds for the promoter score. Unlike in the sentiment buckets, exactly 4 counts as a promoter.
IS_PROMOTER = "review_rating >= 4"
IS_DETRACTOR = "review_rating <= 3"

# Days between purchases for each purchase frequency label.
FREQUENCY_DAYS = {
    "Weekly": 7,
    "Bi-Weekly": 14,
    "Fortnightly": 14,
    "Monthly": 30,
    "Quarterly": 90,
    "Every 3 Months": 90,
    "Annually": 365,
}
DEFAULT_FREQUENCY_DAYS = 30
DAYS_PER_YEAR = 365


def bucketize(
    value: Column | str, upper_bounds: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the first bucket whose upper bound is at least ``value``, or null for a null value.

    With one more label than bounds, values above the last bound get the last label. Otherwise they map to null.
    """
    value = as_column(value)
    case_expr = when(value.isNull(), None)
    for upper_bound, label in zip(upper_bounds, labels):
        case_expr = case_expr.when(value <= upper_bound, label)
    return (
        case_expr.otherwise(labels[-1])
        if len(labels) > len(upper_bounds)
        else case_expr
    )


def age_group(age: Column | str) -> Column:
    """Map an age to its fixed age group. A null age defaults to the last group."""
    return coalesce(bucketize(age, AGE_UPPER_BOUNDS, AGE_GROUPS), lit(AGE_GROUPS[-1]))


def frequency_to_days(
    frequency: Column | str, default: int | None = DEFAULT_FREQUENCY_DAYS
) -> Column:
    """Map a frequency label to days between purchases, or ``default`` if it is null or has no exact match."""
    days_by_frequency = create_map(
        *(lit(item) for pair in FREQUENCY_DAYS.items() for item in pair)
    )
    return coalesce(try_element_at(days_by_frequency, frequency), lit(default))


def estimated_clv(amount: Column | str, previous_purchases: Column | str) -> Column:
    """Estimate customer lifetime value, assuming every previous purchase had the same amount as this one."""
    return (
        as_column(amount) * (as_column(previous_purchases).cast("bigint") + 1)
    ).try_cast(MONEY_TYPE)


def estimated_annual_spend(
    amount: Column | str, frequency_days: Column | str
) -> Column:
    """Estimate annual spend from the amount and purchase frequency. Returns null if undefined or on overflow."""
    return try_divide(as_column(amount) * DAYS_PER_YEAR, frequency_days).try_cast(
        "decimal(12,2)"
    )


def sentiment_class(rating: Column | str) -> Column:
    """Return the sentiment class for a rating in (0, 5], otherwise null."""
    return when(
        as_column(rating) > 0, bucketize(rating, SENTIMENT_UPPER_BOUNDS, SENTIMENTS)
    )


def loyalty_segment(previous_purchases: Column | str) -> Column:
    """Return the loyalty segment for 0 to 100 previous purchases, otherwise null."""
    return when(
        as_column(previous_purchases) >= 0,
        bucketize(previous_purchases, LOYALTY_UPPER_BOUNDS, LOYALTY_SEGMENTS),
    )


def derive_purchase_features(
    amount_col: str = "purchase_amount", rating_col: str = "review_rating"
) -> dict[str, Column]:
    """Return the features derived from a purchase's amount and rating, keyed by warehouse column name."""
    return {
        "estimated_clv": estimated_clv(amount_col, "previous_purchases"),
        "estimated_annual_spend": estimated_annual_spend(
            amount_col, "purchase_frequency_days"
        ),
        "sentiment_class": sentiment_class(rating_col),
    }
