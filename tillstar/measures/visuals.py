"""Datasets for dashboard visuals that show several selections at once. Each uses one scan of the fact table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, struct, when

from tillstar.functions.arithmetic import cents, from_cents, money_sum
from tillstar.measures.definitions import (
    ALL_GENDERS,
    ALL_SEASONS,
    MOVING_SPAN,
    SALES_TARGET,
    get_measure_expressions,
    sales_status_sql,
)
from tillstar.measures.selection import Filters, Selection
from tillstar.measures.tallies import tally
from tillstar.operators.joins import null_safe_join
from tillstar.operators.ordering import prepare_ordered
from tillstar.operators.sequences import compute_rolling_sums
from tillstar.warehouse.star import Star


def compute_cumulative_sales(star: Star) -> DataFrame:
    """Return each purchase with its running revenue total, overall and within its season."""
    purchases = prepare_ordered(
        star.fact.select("purchase_id", "season", "purchase_amount"), ["purchase_id"]
    )
    cumulative = purchases.running_sums(
        {"running_total_sales": cents("purchase_amount")}
    )
    cumulative = cumulative.running_sums(
        {"season_running_total": cents("purchase_amount")}, within=["season"]
    ).rows
    totals = (
        from_cents(name).alias(name)
        for name in ("running_total_sales", "season_running_total")
    )
    return cumulative.select("purchase_id", "season", "purchase_amount", *totals)


def compute_moving_avg_order_value(star: Star, span: int = MOVING_SPAN) -> DataFrame:
    """Return the order count and average order value over each purchase and the preceding ``span`` ids."""
    rolling_sums = compute_rolling_sums(
        star.fact, "purchase_id", cents("purchase_amount"), span
    )
    return rolling_sums.toDF("purchase_id", "_span_orders", "_span_revenue").selectExpr(
        "purchase_id",
        "int(_span_orders) AS orders_in_span",
        *get_measure_expressions(["aov_moving_average"])
    )


def compute_target_status(
    star: Star, columns: Sequence[str], target: float = SALES_TARGET
) -> DataFrame:
    """Return revenue and its status colour against ``target`` for each value of the given string ``columns``."""
    unpivoted = star.purchases(*columns).unpivot(
        "purchase_amount", list(columns), "slice_by", "slice_value"
    )
    revenue = unpivoted.groupBy("slice_by", "slice_value").agg(
        money_sum("purchase_amount").alias("total_revenue")
    )
    return revenue.withColumn(
        "sales_status", expr(sales_status_sql("total_revenue", str(target)))
    )


def compute_discount_split(star: Star, by: Sequence[str]) -> DataFrame:
    """Compute each group's promo sales ratio for all, discounted and full-price purchases.

    The ratio's own predicate overrides the split, so all three use the group's discounted revenue as the numerator.
    """
    slices = {
        "all": "true",
        "discounted": "discount_applied",
        "full_price": "NOT discount_applied",
    }
    sums = (
        F.sum(when(expr(predicate), cents("purchase_amount"))).alias(name)
        for name, predicate in slices.items()
    )
    groups = (
        star.purchases(*by)
        .groupBy(*by)
        .agg(*sums)
        .withColumn("_promo_revenue", col("discounted"))
    )
    unpivoted = groups.unpivot(
        [*by, "_promo_revenue"], list(slices), "discount_slice", "_revenue"
    )
    measure_exprs = get_measure_expressions(
        ["total_revenue", "promo_revenue", "promo_sales_ratio"]
    )
    return unpivoted.where("_revenue IS NOT NULL").selectExpr(
        *by, "discount_slice", *measure_exprs
    )


def build_summary_cards(star: Star, selections: Mapping[str, Filters]) -> DataFrame:
    """Return the overview title, revenue, order count and average order value for each named set of filters."""
    by_name = {name: Selection((), filters) for name, filters in selections.items()}
    columns = list(
        dict.fromkeys(
            column for selection in by_name.values() for column in selection.columns
        )
    )
    partials = tally(star.purchases(*columns), columns, ["_revenue", "_orders"])
    cards = partials.agg(
        array(
            *(
                _build_card_struct(name, selection)
                for name, selection in by_name.items()
            )
        ).alias("cards")
    )

    customer_cols = [
        column
        for column in star.customers.columns
        if column in columns or column == "gender"
    ]
    labels = (
        _selected_value_label(selection.only(customer_cols), "gender", ALL_GENDERS)
        for selection in by_name.values()
    )
    genders = (
        star.customers.select(*customer_cols)
        .distinct()
        .agg(array(*labels).alias("genders"))
    )

    zipped = null_safe_join(cards, genders, on=[]).selectExpr(
        "inline(arrays_zip(cards, genders))"
    )
    measure_exprs = get_measure_expressions(
        ["executive_title", "total_revenue", "order_count", "aov"]
    )
    return zipped.selectExpr("cards.*", "genders AS _gender_label").selectExpr(
        "selection_name", *measure_exprs
    )


def _build_card_struct(name: str, selection: Selection) -> Column:
    totals = (
        F.sum(when(selection.condition, col(column))).alias(column)
        for column in ("_revenue", "_orders")
    )
    season_label = _selected_value_label(selection, "season", ALL_SEASONS)
    return struct(
        lit(name).alias("selection_name"), season_label.alias("_season_label"), *totals
    )


def _selected_value_label(
    selection: Selection, column: str, default_label: str
) -> Column:
    """Return an aggregate for the single selected value of a filtered ``column``; null for zero or multiple values."""
    if column not in selection.filters:
        return lit(default_label)
    selected_value = when(selection.condition, col(column))
    return when(F.min(selected_value) == F.max(selected_value), F.min(selected_value))
