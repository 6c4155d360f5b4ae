"""Pareto analysis of revenue concentration among the highest-spending customers.

Customers with equal spend share a rank, so only distinct spend values need to be sorted.
Purchases with a null customer ID are treated as one additional customer unless stated otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    percentile_approx,
    row_number,
    when,
)

from tillstar.functions.arithmetic import (
    MONEY_TYPE,
    cents,
    from_cents,
    money_sum,
    percent,
    safe_divide,
)
from tillstar.functions.features import bucketize
from tillstar.operators.groups import (
    aggregate_to_rows,
    first_per_key,
    coalesce_for_sketching,
)
from tillstar.operators.joins import skew_aware_join
from tillstar.operators.ordering import prepare_ordered
from tillstar.quality.purchases import CHECKS, raise_on_fatal_values
from tillstar.storage import materialize
from tillstar.warehouse.star import Star

# Tier labels and inclusive upper percentile bounds for the first two tiers (0 is the highest spender).
TIER_LABELS = (
    "Top 20% (High Value Customers)",
    "Mid 20%-50% (Core Customers)",
    "Bottom 50% (Long Tail Customers)",
)
TIER_THRESHOLDS = (0.20, 0.50)
SPEND_COLUMN = "total_customer_spend"


def compute_customer_spend(fact_df: DataFrame) -> DataFrame:
    """Sum purchase amounts per customer as ``total_customer_spend``."""
    return fact_df.groupBy("customer_id").agg(
        money_sum("purchase_amount").alias(SPEND_COLUMN)
    )


def compute_first_purchase_spend(
    raw_df: DataFrame, order_by: str = "source_row"
) -> DataFrame:
    """Return spend from the first export row per non-null customer ID. Raise if any amount is not positive."""
    raise_on_fatal_values({"bad_amounts": raw_df.where(CHECKS["bad_amounts"]).count()})
    first_purchases = first_per_key(
        raw_df.select("customer_id", order_by, "purchase_amount"),
        ["customer_id"],
        order_by,
    )
    return first_purchases.dropna().select(
        "customer_id", col("purchase_amount").cast(MONEY_TYPE).alias(SPEND_COLUMN)
    )


def compute_spend_distribution(spend_df: DataFrame) -> DataFrame:
    """Return one row per distinct spend value, with its customer count, cumulative spend, percentile and tier."""
    spend_levels = materialize(
        spend_df.groupBy(SPEND_COLUMN).agg(
            count("*").alias("spenders"),
            count("customer_id").alias("customers"),
            money_sum(SPEND_COLUMN).alias("revenue"),
        )
    )
    num_levels, total_spenders, total_revenue = spend_levels.agg(
        count("*"), F.sum("spenders"), F.sum("revenue")
    ).first()
    by_spend_desc = prepare_ordered(
        spend_levels.withColumn("negated", -col(SPEND_COLUMN)), ["negated"], num_levels
    )
    cumulative_df = by_spend_desc.running_sums(
        {"spenders_so_far": "spenders", "running_spend": "revenue"}
    ).rows
    percentile = safe_divide(
        col("spenders_so_far") - col("spenders"), lit((total_spenders or 0) - 1)
    )
    return cumulative_df.drop("negated").withColumns(
        {
            "running_spend": col("running_spend").cast(MONEY_TYPE),
            "total_company_revenue": lit(total_revenue).cast(MONEY_TYPE),
            "customer_percentile": percentile,
            "customer_tier": bucketize(percentile, TIER_THRESHOLDS, TIER_LABELS),
        }
    )


def summarize_tiers(spend_df: DataFrame) -> DataFrame:
    """Return customer count, revenue, revenue share and mean spend per tier, sorted by descending revenue."""
    revenue = money_sum("revenue")
    by_tier = compute_spend_distribution(spend_df).groupBy("customer_tier")
    return by_tier.agg(
        F.sum("customers").alias("total_customers"),
        revenue.alias("total_revenue_generated"),
        percent(revenue, F.max("total_company_revenue")).alias(
            "revenue_contribution_pct"
        ),
        (revenue / F.sum("spenders"))
        .cast(MONEY_TYPE)
        .alias("average_spend_per_customer"),
    ).orderBy(desc("total_revenue_generated"), "customer_tier")


def revenue_tiers(star: Star) -> DataFrame:
    """Summarize warehouse revenue for the top 20%, middle 30% and bottom 50% of customers by spend."""
    return summarize_tiers(compute_customer_spend(star.fact))


def compute_concentration_curve(star: Star) -> DataFrame:
    """Return each customer's spend and percentile, with the cumulative spend of all who spent at least as much."""
    spend_df = materialize(compute_customer_spend(star.fact))
    curve_df = compute_spend_distribution(spend_df).select(
        SPEND_COLUMN, "running_spend", "total_company_revenue", "customer_percentile"
    )
    return skew_aware_join(
        spend_df, curve_df, [SPEND_COLUMN], spread_by="customer_id"
    ).select("customer_id", *curve_df.columns)


def compute_tier_category_mix(star: Star) -> DataFrame:
    """Return customer count, revenue, share of tier revenue and discounted revenue share per tier and category."""
    category_spend = star.purchases("category").groupBy("customer_id", "category")
    category_spend = category_spend.agg(
        F.sum(cents("purchase_amount")).alias("cents"),
        F.sum(when(col("discount_applied"), cents("purchase_amount"))).alias(
            "discounted_cents"
        ),
    )
    # Window partitions stay small: each customer has one row per category, regardless of purchase count.
    customer_window = Window.partitionBy("customer_id").orderBy("category")
    unbounded_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    category_spend = materialize(
        category_spend.withColumns(
            {
                SPEND_COLUMN: from_cents(F.sum("cents").over(unbounded_window)),
                "cell": row_number().over(customer_window),
            }
        )
    )
    tiers = compute_spend_distribution(category_spend.where("cell = 1")).select(
        SPEND_COLUMN, "customer_tier"
    )
    by_tier_category = skew_aware_join(
        category_spend, tiers, [SPEND_COLUMN], spread_by="customer_id"
    ).groupBy("customer_tier", "category")
    revenue = F.sum("cents")
    return by_tier_category.agg(
        count("customer_id").alias("customers"),
        from_cents(revenue).alias("revenue"),
        safe_divide(
            revenue, F.sum(revenue).over(Window.partitionBy("customer_tier"))
        ).alias("tier_revenue_share"),
        safe_divide(F.sum("discounted_cents"), revenue).alias("promo_sales_ratio"),
    )


def estimate_spend_cutoffs(
    star: Star, top_percents: Sequence[int] = (20, 50), accuracy: int = 1000
) -> DataFrame:
    """Estimate the spend cutoff for each top percentage of customers using approximate percentiles.

    Null customer IDs are excluded. The relative rank error of a cutoff is at most ``1 / accuracy``.
    Customer counts and revenue at or above each cutoff are exact.
    """
    spend_df = materialize(
        compute_customer_spend(star.fact.where("customer_id IS NOT NULL"))
    )
    # The sketch's doubles represent integer cents exactly, so each cutoff is an actual customer's spend.
    quantiles = [1 - top_percent / 100 for top_percent in top_percents]
    cutoff_cents = (
        coalesce_for_sketching(spend_df)
        .agg(percentile_approx(cents(SPEND_COLUMN), quantiles, accuracy))
        .first()[0]
    )
    cutoffs = [
        f"CAST({value} * 0.01 AS {MONEY_TYPE})"
        for value in cutoff_cents or [0] * len(top_percents)
    ]
    row_exprs = (
        {
            "top_percent": str(top_percent),
            "total_customers": "count(*)",
            "spend_cutoff": cutoff,
            "customers_in_top": f"count_if({SPEND_COLUMN} >= {cutoff})",
            "revenue_in_top": f"CAST(sum(if({SPEND_COLUMN} >= {cutoff}, {SPEND_COLUMN}, NULL)) AS {MONEY_TYPE})",
        }
        for top_percent, cutoff in zip(top_percents, cutoffs)
    )
    return aggregate_to_rows(spend_df, row_exprs).where("total_customers > 0")
