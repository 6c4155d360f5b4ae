"""Base aggregates from which measures are derived. Each is shared by all measures that use it."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tillstar.functions.arithmetic import cents_type
from tillstar.functions.features import IS_DETRACTOR, IS_PROMOTER


@dataclass(frozen=True)
class BaseAggregate:
    """An aggregate over purchases whose partial results can be merged.

    Attributes:
        sql: the SQL aggregate expression.
        combine: the SQL function that merges partial results.
        counts_customers: whether ``sql`` is a 0/1 flag per customer, which is summed only across customers.
        overrides: the column on which the aggregate has its own predicate. That predicate replaces any filter or
            grouping on the column, so filtering to full-price purchases leaves discounted revenue unchanged.
    """

    sql: str
    combine: str = "sum"
    counts_customers: bool = False
    overrides: str | None = None


# Monetary amounts are aggregated in whole cents. The {cents} type placeholder is resolved per session.
AMOUNT_CENTS_SQL = "CAST(purchase_amount * 100 AS {cents})"

BASE_AGGREGATES = {
    "_revenue": BaseAggregate(f"sum({AMOUNT_CENTS_SQL})"),
    "_orders": BaseAggregate("count(*)"),
    "_clv": BaseAggregate("sum(CAST(estimated_clv * 100 AS {cents}))"),
    "_clv_rows": BaseAggregate("count(estimated_clv)"),
    "_promo_revenue": BaseAggregate(
        f"sum(if(discount_applied, {AMOUNT_CENTS_SQL}, NULL))",
        overrides="discount_applied",
    ),
    "_promoters": BaseAggregate(f"count_if({IS_PROMOTER})", overrides="review_rating"),
    "_detractors": BaseAggregate(
        f"count_if({IS_DETRACTOR})", overrides="review_rating"
    ),
    "_given_ratings": BaseAggregate("count_if(NOT review_rating_imputed)"),
    "_given_net": BaseAggregate(
        f"sum(if(review_rating_imputed, 0, int({IS_PROMOTER}) - int({IS_DETRACTOR})))"
    ),
    "_customers": BaseAggregate(
        "max(int(customer_id IS NOT NULL))", counts_customers=True
    ),
    "_repeat_customers": BaseAggregate(
        "max(int(customer_id IS NOT NULL AND previous_purchases > 0))",
        counts_customers=True,
        overrides="previous_purchases",
    ),
    "_last_purchase": BaseAggregate("max(purchase_id)", combine="max"),
    "_lowest_season": BaseAggregate("min(season)", combine="min"),
    "_highest_season": BaseAggregate("max(season)", combine="max"),
}


def tally(
    purchases: DataFrame, by: Sequence[str], agg_names: Sequence[str]
) -> DataFrame:
    """Compute the given base aggregates per group, pre-aggregating by customer for distinct customer counts."""
    if not any(BASE_AGGREGATES[name].counts_customers for name in agg_names):
        return purchases.groupBy(*by).agg(*_build_aggregate_columns(agg_names))
    return (
        aggregate_per_customer(purchases, by, agg_names)
        .groupBy(*by)
        .agg(*merge_partial_aggregates(agg_names))
    )


def aggregate_per_customer(
    purchases: DataFrame, by: Sequence[str], agg_names: Sequence[str]
) -> DataFrame:
    """Compute the given base aggregates per group and customer."""
    return purchases.groupBy(*dict.fromkeys([*by, "customer_id"])).agg(
        *_build_aggregate_columns(agg_names)
    )


def merge_partial_aggregates(
    agg_names: Iterable[str], within_customer: bool = False
) -> list[Column]:
    """Return expressions that merge partial aggregates, either across customers or within a single customer."""

    def get_merge_function(name: str) -> str:
        return (
            "max"
            if within_customer and BASE_AGGREGATES[name].counts_customers
            else BASE_AGGREGATES[name].combine
        )

    return [expr(f"{get_merge_function(name)}({name}) AS {name}") for name in agg_names]


def _build_aggregate_columns(agg_names: Iterable[str]) -> list[Column]:
    return [
        expr(f"{BASE_AGGREGATES[name].sql.format(cents=cents_type())} AS {name}")
        for name in agg_names
    ]
