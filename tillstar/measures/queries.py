"""Named queries that evaluate dashboard measures against the warehouse in a data directory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from tillstar.measures import visuals
from tillstar.measures.definitions import DASHBOARD_MEASURES
from tillstar.measures.evaluation import evaluate
from tillstar.measures.selection import Filters
from tillstar.measures.subtotals import (
    build_reach_sketches,
    estimate_reach_with_subtotals,
    compute_measures_with_subtotals,
)
from tillstar.sources.tables import read_star
from tillstar.storage import resolve_output_folder, write_parquet

# Default filters for the dashboard's pages.
FEMALE_SUBSCRIBER_FILTERS = {
    "gender": ["Female"],
    "subscription_status": [True],
    "season": ["Summer", "Fall"],
}
COLD_SEASON_WEAR_FILTERS = {
    "season": ["Fall", "Winter"],
    "category": ["Coats", "Knitwear", "Shoes"],
}
OVERVIEW_SELECTIONS = {
    "everything": {},
    "women": {"gender": ["Female"]},
    "winter_both": {"gender": ["Male", "Female"], "season": ["Winter"]},
    "men_warm": {"gender": ["Male"], "season": ["Spring", "Summer"]},
    "monsoon": {"season": ["Monsoon"]},
}


def measures_any_selection(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = tuple(DASHBOARD_MEASURES),
    by: Sequence[str] = ("age_group", "category", "discount_applied"),
    filters: Filters = COLD_SEASON_WEAR_FILTERS,
) -> DataFrame:
    """Evaluate measures with any grouping and filters. Defaults to all thirteen for cold-season wear."""
    return evaluate(read_star(spark, data_dir), measures, by, filters)


def filtered_sales_measures(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("location_name", "shipping_type"),
    filters: Filters = FEMALE_SUBSCRIBER_FILTERS,
) -> DataFrame:
    """Return revenue, order count and average order value. Defaults to female subscribers in summer and fall."""
    return evaluate(
        read_star(spark, data_dir), ["total_revenue", "order_count", "aov"], by, filters
    )


def promo_sales_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's discounted share of revenue, overall and split by the discount flag."""
    return visuals.compute_discount_split(read_star(spark, data_dir), ["category"])


def clv_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and average customer lifetime value by age group, subscription status and loyalty segment."""
    by = ["age_group", "subscription_status", "loyalty_segment"]
    return evaluate(
        read_star(spark, data_dir), ["order_count", "total_clv", "average_clv"], by
    )


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact share of customers with previous purchases, by location and season."""
    measures = ["total_customers", "repeat_customers", "repeat_purchase_rate"]
    return evaluate(read_star(spark, data_dir), measures, ["location_name", "season"])


def nps_proxy_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's Net Promoter Score proxy, with and without imputed ratings."""
    measures = ["order_count", "promoters", "detractors", "nps_proxy", "nps_given_only"]
    return evaluate(read_star(spark, data_dir), measures, ["item_name", "category"])


def running_total_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative revenue in purchase id order, overall and within each season."""
    return visuals.compute_cumulative_sales(read_star(spark, data_dir))


def aov_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moving average order value over each purchase and the preceding 100 ids."""
    return visuals.compute_moving_avg_order_value(read_star(spark, data_dir))


def category_sales_rank(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] = ("Shoes", "Coats", "Bags"),
) -> DataFrame:
    """Rank the given categories against all categories by full-price revenue at each location."""
    filters = {
        "category": categories,
        "discount_applied": [False],
        "item_name": isnotnull("item_name"),
    }
    measures = ["total_revenue", "category_sales_rank"]
    return evaluate(
        read_star(spark, data_dir), measures, ["location_name", "category"], filters
    )


def sales_target_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each category, product name and location exceeds the revenue target."""
    return visuals.compute_target_status(
        read_star(spark, data_dir), ["category", "item_name", "location_name"]
    )


def executive_summary_cards(
    spark: SparkSession,
    data_dir: str,
    selections: Mapping[str, Filters] = OVERVIEW_SELECTIONS,
) -> DataFrame:
    """Return the overview page's title and KPIs for each selection."""
    return visuals.build_summary_cards(read_star(spark, data_dir), selections)


def measure_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs by category, season and gender, with all subtotals and the grand total."""
    ratios = ["repeat_purchase_rate", "promo_sales_ratio", "nps_proxy"]
    measures = ["total_revenue", "order_count", "total_customers", *ratios]
    totals = compute_measures_with_subtotals(
        read_star(spark, data_dir), measures, ["category", "season", "gender"]
    )
    return totals.withColumnRenamed("total_customers", "customers")


def approx_customer_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write customer HLL sketches per category and season, and use them to estimate reach for every grouping set."""
    by = ["category", "season"]
    path = f"{resolve_output_folder(spark, output_dir)}/customer_sketches"
    return estimate_reach_with_subtotals(
        write_parquet(build_reach_sketches(read_star(spark, data_dir), by), path), by
    )
