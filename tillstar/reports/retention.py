"""Customer retention and purchase intervals. Uses the feed because the warehouse has no purchase timestamps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    max_by,
    months_between,
    trunc,
    try_divide,
)

from tillstar.functions.arithmetic import cents, from_cents, safe_divide
from tillstar.functions.features import frequency_to_days
from tillstar.warehouse.schema import VALID_AMOUNT

SECONDS_PER_DAY = 86_400


def build_monthly_cohorts(feed_df: DataFrame) -> DataFrame:
    """Compute monthly active customers, orders, revenue and retention rate for each first-purchase-month cohort."""
    by_customer_month = _get_valid_sales(feed_df).groupBy(
        "customer_id", trunc("purchased_at", "month").alias("month")
    )
    monthly_activity = by_customer_month.agg(
        count("*").alias("orders"), F.sum("cents").alias("cents")
    )
    # Window partitions stay small: each customer has one row per month, regardless of purchase count.
    cohort_activity = monthly_activity.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    cohort_age = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_stats = cohort_activity.groupBy("cohort_month", cohort_age).agg(
        count("*").alias("active_customers"),
        F.sum("orders").alias("order_count"),
        from_cents(F.sum("cents")).alias("total_revenue"),
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_stats.withColumn(
        "retention_rate", safe_divide("active_customers", cohort_size)
    )


def compare_purchase_intervals(feed_df: DataFrame, tolerance: float = 2.0) -> DataFrame:
    """Compare customers' latest self-reported purchase frequency with their observed purchase intervals.

    Recency scores and annual spend both rely on the self-reported frequency. For each stated interval in days (null
    for an unknown label), return the customer count, the repeat customer count, the average of per-customer mean
    intervals, and the share of repeat customers whose mean is within a factor of ``tolerance`` of the stated interval.
    """
    # Unlike timestamp_diff, subtraction does not apply the session time zone to timezone-naive timestamps.
    span_seconds = (F.max("purchased_at") - F.min("purchased_at")).cast("decimal(20,6)")
    span_days = span_seconds.cast("double") / SECONDS_PER_DAY
    customers = _get_valid_sales(feed_df).groupBy("customer_id")
    customers = customers.agg(
        max_by("stated_days", "event_id").alias("stated_days"),
        try_divide(span_days, count("*") - 1).alias("gap"),
    )
    within_tolerance = (col("gap") / col("stated_days")).between(
        1 / tolerance, tolerance
    )
    return customers.groupBy("stated_days").agg(
        count("*").alias("customers"),
        count("gap").alias("returning_customers"),
        avg("gap").alias("observed_days"),
        avg(within_tolerance.cast("int")).alias("share_as_stated"),
    )


def _get_valid_sales(feed_df: DataFrame) -> DataFrame:
    """Return events with a customer ID, a purchase timestamp and a positive amount, deduplicated by ``event_id``."""
    sales = feed_df.where(
        f"purchase_amount {VALID_AMOUNT} AND customer_id IS NOT NULL AND purchased_at IS NOT NULL"
    )
    return sales.select(
        "event_id",
        "customer_id",
        "purchased_at",
        cents("purchase_amount").alias("cents"),
        frequency_to_days("frequency_of_purchases", default=None).alias("stated_days"),
    ).dropDuplicates(["event_id"])
