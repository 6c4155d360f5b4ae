"""Recency, frequency and monetary (RFM) scoring and customer segmentation.

The data has no purchase dates, so the typical number of days between purchases is used as a proxy for recency.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, lit

from tillstar.functions.arithmetic import percent
from tillstar.operators.groups import last_per_key
from tillstar.operators.ordering import ntiles
from tillstar.storage import materialize
from tillstar.warehouse.star import Star

NUM_QUARTILES = 4
SCORE_SOURCE_COLUMNS = {"r_score": "days", "f_score": "history", "m_score": "clv_cents"}
# Cast all three inputs to the same integer type so that they can be ranked together.
_SCORE_INPUT_EXPRESSIONS = (
    "bigint(purchase_frequency_days) AS days",
    "bigint(previous_purchases) AS history",
    "bigint(estimated_clv * 100) AS clv_cents",
)

# Inclusive (min, max) ranges of the R, F and M scores for each segment. The first matching segment applies.
SEGMENTS = {
    "Champions (Frequent, Loyal, High Spend)": ((3, 4), (3, 4), (3, 4)),
    "Loyal Customers (Regular, Moderate-High Spend)": ((2, 4), (3, 4), (2, 4)),
    "Promising (Recent Buyers, Low Frequency)": ((3, 4), (1, 2), (1, 4)),
    "At-Risk Value (High Value but Inactive)": ((1, 2), (3, 4), (3, 4)),
    "Lost Customers (Infrequent, Low Spend)": ((1, 1), (1, 2), (1, 4)),
    "Needs Attention (Average/Mixed Profile)": ((1, 4), (1, 4), (1, 4)),
}


def with_rfm_scores(
    df: DataFrame,
    tie_breakers: Sequence[str],
    row_count: int,
    frequent_scores_high: bool,
) -> DataFrame:
    """Replace the three input columns with their quartile scores (1 to 4), ranked in ascending order.

    Ascending order gives weekly buyers the lowest recency score. ``frequent_scores_high`` reverses the recency ranking.
    """
    inputs = df.withColumn("days", -col("days")) if frequent_scores_high else df
    scores = ntiles(
        inputs,
        list(SCORE_SOURCE_COLUMNS.values()),
        tie_breakers,
        NUM_QUARTILES,
        row_count,
    )
    return inputs.withColumns(dict(zip(SCORE_SOURCE_COLUMNS, scores))).drop(
        *SCORE_SOURCE_COLUMNS.values()
    )


def assign_segment() -> Column:
    """Return an expression that maps a row's RFM scores to its segment label."""
    cases = []
    for label, score_ranges in SEGMENTS.items():
        condition = " AND ".join(
            f"{score} BETWEEN {low} AND {high}"
            for score, (low, high) in zip(SCORE_SOURCE_COLUMNS, score_ranges)
        )
        cases.append(f"WHEN {condition} THEN '{label}'")
    return expr(f"CASE {' '.join(cases)} END").alias("customer_segment")


def compute_purchase_scores(
    star: Star, frequent_scores_high: bool = False
) -> DataFrame:
    """Return the RFM scores and combined three-digit code for every purchase that has a customer."""
    scored, _ = _score_purchases(star, frequent_scores_high)
    code_sql = "100 * r_score + 10 * f_score + m_score AS rfm_combined_code"
    return scored.selectExpr(
        "purchase_id", "customer_id", "gender", *SCORE_SOURCE_COLUMNS, code_sql
    )


def segment_sizes(star: Star, frequent_scores_high: bool = False) -> DataFrame:
    """Return each segment's purchase count, share and gender breakdown, largest segment first."""
    scored, purchase_count = _score_purchases(star, frequent_scores_high)
    counts_by_score = scored.groupBy(*SCORE_SOURCE_COLUMNS).agg(
        count("*").alias("purchases"),
        count_if(col("gender") == "Male").alias("men"),
        count_if(col("gender") == "Female").alias("women"),
    )
    counts_by_segment = counts_by_score.groupBy(assign_segment()).agg(
        F.sum("purchases").alias("customer_count"),
        percent(F.sum("purchases"), lit(purchase_count).cast("bigint")).alias(
            "customer_share_pct"
        ),
        F.sum("men").alias("male_count"),
        F.sum("women").alias("female_count"),
    )
    return counts_by_segment.orderBy(desc("customer_count"), "customer_segment")


def segment_customers(star: Star) -> DataFrame:
    """Build a campaign list by segmenting each customer on their latest purchase. Frequent buyers score high."""
    purchases = star.fact.where("customer_id IS NOT NULL").selectExpr(
        "customer_id", "purchase_id", *_SCORE_INPUT_EXPRESSIONS
    )
    latest = materialize(
        last_per_key(purchases, ["customer_id"], "purchase_id").drop("purchase_id")
    )
    scored = with_rfm_scores(
        latest, ["customer_id"], latest.count(), frequent_scores_high=True
    )
    return scored.select("customer_id", *SCORE_SOURCE_COLUMNS, assign_segment())


def _score_purchases(star: Star, frequent_scores_high: bool) -> tuple[DataFrame, int]:
    joined = star.purchases("gender", how="inner")
    purchases = materialize(
        joined.selectExpr(
            "purchase_id", "customer_id", "gender", *_SCORE_INPUT_EXPRESSIONS
        )
    )
    purchase_count = purchases.count()
    return (
        with_rfm_scores(
            purchases,
            ["customer_id", "purchase_id"],
            purchase_count,
            frequent_scores_high,
        ),
        purchase_count,
    )
