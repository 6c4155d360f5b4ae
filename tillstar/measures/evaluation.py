"""Evaluate measures for each group of a selection.

Most measures come from one shared aggregation of the filtered purchases. The rest need rows outside their group:
filtered-out purchases, earlier purchases or other categories. Each of those has its own small subplan, which is
added only when the measure is requested.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, col, count, desc, expr, lit, rank

from tillstar.functions.arithmetic import cents
from tillstar.measures.definitions import (
    ALL_GENDERS,
    ALL_SEASONS,
    DASHBOARD_MEASURES,
    MOVING_SPAN,
    SALES_TARGET,
    get_measure_expressions,
    get_measure_inputs,
)
from tillstar.measures.selection import Filters, Selection
from tillstar.measures.tallies import BASE_AGGREGATES, tally
from tillstar.operators.joins import null_safe_join
from tillstar.operators.sequences import (
    filter_to_nearby_blocks,
    compute_running_sums_at,
    compute_rolling_sums,
)
from tillstar.storage import materialize
from tillstar.warehouse.star import Star


def evaluate(
    star: Star,
    measures: Iterable[str] = tuple(DASHBOARD_MEASURES),
    by: Sequence[str] = (),
    filters: Filters | None = None,
    *,
    sales_target: float = SALES_TARGET,
    moving_span: int = MOVING_SPAN,
) -> DataFrame:
    """Return one row per ``by`` group of the purchases matching ``filters``, with a column for each measure.

    Any fact or dimension column can be grouped by or filtered on. A purchase with no matching dimension row has
    nulls in that dimension's columns, and nulls form their own group. Without ``by`` the result is exactly one row,
    in which an empty selection gives null sums, and counts and ratios of 0.

    Args:
        sales_target: the revenue threshold for ``sales_status``.
        moving_span: the lookback for ``aov_moving_average``, in ids before the group's last purchase.
    """
    measures = list(measures)
    inputs = get_measure_inputs(measures)
    selection = Selection(tuple(by), dict(filters or {}))
    if (
        "_season_label" in inputs
        and "season" in selection.filters
        and "season" not in selection.by
    ):
        inputs += ["_lowest_season", "_highest_season"]

    purchases = star.purchases(
        *selection.columns, *(["category"] if "_category_rank" in inputs else [])
    )
    agg_names = [
        name for name in BASE_AGGREGATES if name in inputs or name == "_orders"
    ]
    if "_category_rank" in inputs:
        groups = _aggregate_and_rank_groups(purchases, selection, agg_names)
    else:
        groups = _aggregate_groups(purchases, selection, agg_names)
    if "_last_purchase" in inputs:
        groups = _with_running_and_rolling_sums(
            materialize(groups), star, selection, inputs, moving_span
        )
    if "_gender_label" in inputs:
        groups = _with_gender_label(groups, star, selection).withColumn(
            "_season_label", _season_label(selection)
        )
    return groups.withColumn("_target", lit(sales_target)).selectExpr(
        *selection.by, *get_measure_expressions(measures)
    )


def _aggregate_groups(
    purchases: DataFrame, selection: Selection, agg_names: Sequence[str]
) -> DataFrame:
    """Compute base aggregates per group. Each ignores any grouping or filter on the column it overrides."""
    aggs_by_override: dict[str | None, list[str]] = {}
    for name in agg_names:
        column = BASE_AGGREGATES[name].overrides
        aggs_by_override.setdefault(
            column if column in selection.columns else None, []
        ).append(name)
    groups = tally(
        purchases.where(selection.condition), selection.by, aggs_by_override.pop(None)
    )
    for column, names in aggs_by_override.items():
        relaxed = selection.without(column)
        groups = null_safe_join(
            groups,
            tally(purchases.where(relaxed.condition), relaxed.by, names),
            relaxed.by,
        )
    return groups


def _aggregate_and_rank_groups(
    purchases: DataFrame, selection: Selection, agg_names: Sequence[str]
) -> DataFrame:
    """Compute base aggregates and rank each group's revenue against all categories, including filtered-out ones.

    The rank is 1 plus the number of categories with higher revenue under the rest of the selection.
    """
    relaxed = selection.without("category")
    window = Window.partitionBy(*relaxed.by)
    # Also aggregate filtered-out categories to avoid a second scan, unless that would shuffle all their customers.
    too_costly = "category" in selection.filters and any(
        BASE_AGGREGATES[name].counts_customers for name in agg_names
    )
    if "category" in selection.by and not too_costly:
        all_categories = _aggregate_groups(
            purchases, Selection(selection.by, relaxed.filters), agg_names
        )
        ranked = all_categories.withColumn(
            "_category_rank", rank().over(window.orderBy(desc("_revenue")))
        )
        return ranked.where(selection.only(["category"]).condition)

    # Union the groups with the category totals and count the preceding categories. Groups sort first on ties.
    groups = _aggregate_groups(purchases, selection, agg_names)
    totals = tally(
        purchases.where(relaxed.condition), [*relaxed.by, "category"], ["_revenue"]
    )
    unioned = groups.unionByName(
        totals.selectExpr(*relaxed.by, "_revenue", "1 AS _rival"),
        allowMissingColumns=True,
    )
    num_preceding = count("_rival").over(
        window.orderBy(desc("_revenue"), asc_nulls_first("_rival"))
    )
    return unioned.withColumn("_category_rank", (num_preceding + 1).cast("int")).where(
        "_rival IS NULL"
    )


def _with_running_and_rolling_sums(
    groups: DataFrame,
    star: Star,
    selection: Selection,
    inputs: Sequence[str],
    span: int,
) -> DataFrame:
    """Add running and rolling sums as of each group's last purchase. Nearby purchases are read once for both.

    Running revenue covers all groups but respects the filters; the rolling sums ignore the selection.
    """
    last_ids = groups.selectExpr("_last_purchase AS purchase_id")
    purchases = star.purchases(*selection.filters).select(
        "purchase_id",
        cents("purchase_amount").alias("cents"),
        selection.condition.alias("selected"),
    )
    nearby = materialize(
        filter_to_nearby_blocks(purchases, "purchase_id", last_ids, span)
    )
    if "_running_revenue" in inputs:
        sums = compute_running_sums_at(
            purchases.where("selected"),
            "purchase_id",
            "cents",
            last_ids,
            nearby.where("selected"),
        )
        groups = groups.join(
            sums.toDF("_last_purchase", "_running_revenue"), "_last_purchase", "left"
        )
    if "_span_revenue" in inputs:
        sums = compute_rolling_sums(nearby, "purchase_id", "cents", span, at=last_ids)
        groups = groups.join(
            sums.toDF("_last_purchase", "_span_orders", "_span_revenue"),
            "_last_purchase",
            "left",
        )
    return groups


def _with_gender_label(
    groups: DataFrame, star: Star, selection: Selection
) -> DataFrame:
    """Add the gender label: the single gender among the selected customers, including those with no purchases."""
    if "gender" not in selection.columns:
        return groups.withColumn("_gender_label", lit(ALL_GENDERS))
    if "gender" in selection.by:
        return groups.withColumn("_gender_label", col("gender"))
    customer_selection = selection.only(star.customers.columns)
    grouped_customers = star.customers.where(customer_selection.condition).groupBy(
        *customer_selection.by
    )
    labels = grouped_customers.agg(
        expr("if(min(gender) = max(gender), min(gender), NULL) AS _gender_label")
    )
    return null_safe_join(groups, labels, customer_selection.by)


def _season_label(selection: Selection) -> Column:
    """Return the season label expression: the single season among the group's purchases."""
    if "season" not in selection.columns:
        return lit(ALL_SEASONS)
    if "season" in selection.by:
        return col("season")
    return expr("if(_lowest_season = _highest_season, _lowest_season, NULL)")
