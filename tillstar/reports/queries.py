"""Named reporting queries over the purchases in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.reports import (
    affinity,
    customers,
    merchandising,
    operations,
    pareto,
    retention,
    rfm,
)
from tillstar.sources.tables import read_star, read_table


def pareto_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revenue for the top 20%, middle 30% and bottom 50% of customers by spend."""
    return pareto.revenue_tiers(read_star(spark, data_dir))


def pareto_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's position on the revenue concentration curve."""
    return pareto.compute_concentration_curve(read_star(spark, data_dir))


def pareto_tier_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each spend tier's revenue by category, including the discounted share."""
    return pareto.compute_tier_category_mix(read_star(spark, data_dir))


def approx_pareto_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate spend cutoffs for the top 20% and top 50% of customers without a full ranking."""
    return pareto.estimate_spend_cutoffs(read_star(spark, data_dir))


def raw_to_pareto_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend tiers directly from the raw export, using the first purchase per customer."""
    return pareto.summarize_tiers(
        pareto.compute_first_purchase_spend(
            read_table(spark, data_dir, "raw_purchases")
        )
    )


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and gender split of the six recency, frequency and monetary (RFM) segments."""
    return rfm.segment_sizes(read_star(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign recency, frequency and monetary quartiles to each purchase."""
    return rfm.compute_purchase_scores(read_star(spark, data_dir))


def rfm_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one RFM segment for campaigns, with frequent buyers scoring high on recency."""
    return rfm.segment_customers(read_star(spark, data_dir))


def seasonal_rank_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories in each season and report season-over-season changes in rank and revenue."""
    return merchandising.rank_shifts(read_star(spark, data_dir))


def size_color_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report units, sales and the best-selling colour for each category and size."""
    return merchandising.size_demand(read_star(spark, data_dir))


def seasonal_color_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report seasonal units sold by category, size and colour for inventory planning."""
    return merchandising.build_color_heatmap(read_star(spark, data_dir))


def top_products_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the three best-selling products at each location in each season."""
    return merchandising.rank_best_sellers(read_star(spark, data_dir))


def promo_nps_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare order value and NPS proxy with and without a discount in each loyalty segment."""
    return operations.promotion_matrix(read_star(spark, data_dir))


def shipping_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare shipping types by volume, order value, rating and share of subscribers."""
    return operations.shipping_comparison(read_star(spark, data_dir))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a profile for every customer, including those with no purchases."""
    return customers.build_customer_profiles(read_star(spark, data_dir))


def loyalty_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loyalty segment transitions between customers' first and latest purchases."""
    return customers.count_loyalty_transitions(read_star(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts, grouped by month of first purchase in the feed."""
    return retention.build_monthly_cohorts(read_table(spark, data_dir, "purchase_feed"))


def stated_frequency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed purchase frequency with the self-reported value used for recency scores and annual spend."""
    return retention.compare_purchase_intervals(
        read_table(spark, data_dir, "purchase_feed")
    )


def product_affinity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs with at least three buyers in common, for cross-selling."""
    return affinity.find_affinity_pairs(read_star(spark, data_dir))
