"""Streaming sales metrics, computed over deduplicated events with a positive purchase amount."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, desc, expr, lit, rank

from tillstar.functions.arithmetic import money_or_zero, money_sum, safe_divide
from tillstar.measures.definitions import SALES_TARGET, sales_status_sql
from tillstar.operators.groups import last_per_key
from tillstar.operators.joins import skew_aware_join
from tillstar.storage import cached
from tillstar.streaming.feed import IS_LATE, deduplicate_events
from tillstar.streaming.job import StreamJob
from tillstar.streaming.sinks import VersionedTable
from tillstar.warehouse.schema import VALID_AMOUNT, VALID_RATING
from tillstar.warehouse.star import Star


def get_sales_events(feed: DataFrame, *columns: str, where: str = "true") -> DataFrame:
    """Return deduplicated sales that match ``where``, pruning unneeded columns before the shuffle."""
    sales_df = feed.where(f"purchase_amount {VALID_AMOUNT}").where(where)
    return deduplicate_events(
        sales_df.selectExpr("event_id", "purchase_amount", *columns)
    )


def daily_sales(feed: DataFrame, folder: str) -> StreamJob:
    """Aggregate order count, revenue and average order value by purchase date and category.

    Events sent more than 24 hours after the purchase are reported separately.
    """
    keys = ["sales_date", "category"]
    columns = ("to_date(purchased_at) AS sales_date", "category", f"{IS_LATE} AS late")
    sales_df = get_sales_events(feed, *columns, where="purchased_at IS NOT NULL")
    on_time_orders = expr("count_if(NOT late)")
    on_time_revenue = expr("sum(if(late, NULL, purchase_amount))")
    daily_totals_df = sales_df.groupBy(*keys).agg(
        on_time_orders.alias("order_count"),
        money_or_zero(on_time_revenue).alias("total_revenue"),
        safe_divide(on_time_revenue, on_time_orders).alias("aov"),
        count_if("late").alias("late_orders"),
        money_or_zero(expr("sum(if(late, purchase_amount, NULL))")).alias(
            "late_revenue"
        ),
    )
    table = VersionedTable(
        feed.sparkSession,
        f"{folder}/daily_sales",
        lambda df: last_per_key(df, keys, "batch"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(
            batch_df.withColumn("batch", lit(batch_id).cast("bigint")), batch_id
        )

    return StreamJob(
        folder,
        daily_totals_df,
        write_batch,
        lambda: table.read().drop("batch"),
        "update",
    )


def category_leaderboard(
    feed: DataFrame, folder: str, target: float = SALES_TARGET
) -> StreamJob:
    """Rank categories by revenue per season, with order count, discounted sales ratio and status against ``target``."""
    columns = ("season", "category", "discount_applied = 'Yes' AS discounted")
    sales_df = get_sales_events(
        feed, *columns, where="season IS NOT NULL AND category IS NOT NULL"
    )
    revenue = money_sum("purchase_amount")
    totals_df = sales_df.groupBy("season", "category").agg(
        revenue.alias("total_revenue"),
        count("*").alias("order_count"),
        safe_divide(expr("sum(if(discounted, purchase_amount, NULL))"), revenue).alias(
            "promo_sales_ratio"
        ),
    )
    leaderboard_columns = {
        "category_sales_rank": rank().over(
            Window.partitionBy("season").orderBy(desc("total_revenue"))
        ),
        "sales_status": expr(sales_status_sql("total_revenue", str(target))),
    }
    table = VersionedTable(feed.sparkSession, f"{folder}/leaderboard")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(batch_df.withColumns(leaderboard_columns), batch_id)

    return StreamJob(folder, totals_df, write_batch, table.read, "complete")


def shipping_report(feed: DataFrame, folder: str, star: Star) -> StreamJob:
    """Aggregate volume, order value, rating and subscriber ratio by shipping type, for customers in the warehouse.

    The customer dimension is joined per micro-batch, because a stream-static join could not handle the skew
    caused by the walk-in account.
    """
    columns = (
        "customer_id",
        "shipping_type",
        f"if(review_rating {VALID_RATING}, review_rating, NULL) AS rating",
    )
    sales_df = get_sales_events(
        feed, *columns, where="shipping_type IS NOT NULL AND customer_id IS NOT NULL"
    )
    subscriptions_df = star.customers.select("customer_id", "subscription_status")
    table = VersionedTable(
        feed.sparkSession, f"{folder}/shipping_report", _merge_shipping_totals
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            matched_df = skew_aware_join(
                batch_df,
                subscriptions_df,
                ["customer_id"],
                spread_by="event_id",
                how="inner",
            )
            metrics_df = matched_df.selectExpr(
                "shipping_type",
                "1 AS shipment_volume",
                "purchase_amount AS _revenue",
                "rating AS _rating_sum",
                "int(rating IS NOT NULL) AS _ratings",
                "int(subscription_status) AS _subscribers",
            )
            table.write(_merge_shipping_totals(metrics_df), batch_id)

    def read_result() -> DataFrame:
        return table.read().drop("_revenue", "_rating_sum", "_ratings", "_subscribers")

    return StreamJob(folder, sales_df, write_batch, read_result)


def _merge_shipping_totals(totals: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("shipment_volume", "_rating_sum", "_ratings", "_subscribers")
    )
    aggregated_df = totals.groupBy("shipping_type").agg(
        *sum_exprs, money_sum("_revenue").alias("_revenue")
    )
    return aggregated_df.selectExpr(
        "*",
        "double(_revenue) / shipment_volume AS average_order_value",
        "try_divide(_rating_sum, _ratings) AS average_customer_rating",
        "100 * _subscribers / shipment_volume AS subscriber_ratio_pct",
    )
