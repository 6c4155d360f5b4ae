"""Enrich purchases with derived columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tillstar.errors import DataError
from tillstar.functions import features
from tillstar.operators.quantiles import ValueCounts

FEATURE_COLUMNS = (
    "age_group",
    "purchase_frequency_days",
    "estimated_clv",
    "estimated_annual_spend",
    "sentiment_class",
    "loyalty_segment",
)


def add_features(purchases: DataFrame) -> DataFrame:
    """Add the six business features. All are row-level, so this also works on a streaming DataFrame."""
    customer_features = {
        "age_group": features.age_group("age"),
        "purchase_frequency_days": features.frequency_to_days("frequency_of_purchases"),
        "loyalty_segment": features.loyalty_segment("previous_purchases"),
    }
    return purchases.withColumns(customer_features).withColumns(
        features.derive_purchase_features()
    )


def quantile_bin(
    column: str, value_counts: ValueCounts, labels: Sequence[str]
) -> Column:
    """Bin ``column`` by the quantiles of the ungrouped ``value_counts``. Equal values always get the same label.

    Raises:
        DataError: the bin edges are not unique, so a bin would be empty.
    """
    probabilities = {
        f"edge_{index}": index / len(labels) for index in range(len(labels) + 1)
    }
    edges = list(value_counts.quantiles(probabilities).first())
    if len(set(edges)) < len(edges):
        raise DataError(
            f"cannot cut into {len(labels)} equal-share bands: the edges {edges} are not all different"
        )
    return features.bucketize(column, edges[1:-1], labels)
