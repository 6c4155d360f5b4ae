"""Streaming jobs that maintain tables with one row per customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.arithmetic import money_sum
from tillstar.operators.groups import first_per_key
from tillstar.streaming.job import StreamJob
from tillstar.streaming.sales import get_sales_events
from tillstar.streaming.sinks import VersionedTable
from tillstar.warehouse.star import Star


def first_purchases(feed: DataFrame, folder: str) -> StreamJob:
    """Track each customer's purchase with the lowest event ID, regardless of how late it arrives.

    Taking the minimum is idempotent and order-independent, so the output table is the only state needed.
    """

    def get_first_per_customer(df: DataFrame) -> DataFrame:
        return first_per_key(df, ["customer_id"], "event_id")

    purchases_df = feed.select(
        "customer_id", "event_id", "item_purchased", "category", "purchase_amount"
    )
    table = VersionedTable(
        feed.sparkSession, f"{folder}/first_purchases", get_first_per_customer
    )
    return StreamJob(
        folder,
        purchases_df,
        lambda batch_df, batch_id: table.write(
            get_first_per_customer(batch_df), batch_id
        ),
        table.read,
    )


def lifetime_spend(feed: DataFrame, folder: str, star: Star) -> StreamJob:
    """Upsert each customer's order count, total spend and latest event, seeded with the warehouse totals."""
    table = VersionedTable(feed.sparkSession, f"{folder}/lifetime_spend", _merge_spend)
    historical_df = star.fact.where("customer_id IS NOT NULL").selectExpr(
        "customer_id",
        "1 AS order_count",
        "purchase_amount AS total_spend",
        "0 AS feed_orders",
        "CAST(NULL AS struct<purchased_at: timestamp_ntz, event_id: bigint>) AS last_event",
    )
    table.initialize(_merge_spend(historical_df))
    updates_df = get_sales_events(
        feed, "customer_id", "purchased_at", where="customer_id IS NOT NULL"
    ).selectExpr(
        "customer_id",
        "1 AS order_count",
        "purchase_amount AS total_spend",
        "1 AS feed_orders",
        "struct(purchased_at, event_id) AS last_event",
    )

    def read_result() -> DataFrame:
        return table.read().selectExpr(
            "* EXCEPT (last_event)", "last_event.event_id AS last_event_id"
        )

    return StreamJob(
        folder,
        updates_df,
        lambda batch_df, batch_id: table.write(_merge_spend(batch_df), batch_id),
        read_result,
    )


def _merge_spend(rows: DataFrame) -> DataFrame:
    return rows.groupBy("customer_id").agg(
        F.sum("order_count").alias("order_count"),
        money_sum("total_spend").alias("total_spend"),
        F.sum("feed_orders").alias("feed_orders"),
        F.max("last_event").alias("last_event"),
    )
