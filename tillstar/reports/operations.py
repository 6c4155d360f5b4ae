"""Order value and customer satisfaction by discount status and shipping type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, lit

from tillstar.functions.arithmetic import (
    cents,
    from_cents,
    money_sum,
    percent,
    rounded_mean,
)
from tillstar.functions.features import IS_DETRACTOR, IS_PROMOTER
from tillstar.operators.joins import fits_broadcast, skew_aware_join
from tillstar.warehouse.star import Star


def promotion_matrix(star: Star) -> DataFrame:
    """Aggregate order count, average order value, revenue and NPS proxy by loyalty segment and discount status."""
    group_keys = ("loyalty_segment", "discount_applied")
    net_promoters = expr(f"count_if({IS_PROMOTER}) - count_if({IS_DETRACTOR})")
    segment_stats = star.fact.groupBy(*group_keys).agg(
        count("*").alias("total_orders"),
        rounded_mean("purchase_amount", "decimal(10,2)").alias("average_order_value"),
        money_sum("purchase_amount").alias("total_revenue"),
        percent(net_promoters, count("*")).alias("nps_proxy_pct"),
    )
    return segment_stats.orderBy(*group_keys)


def shipping_comparison(star: Star) -> DataFrame:
    """Return volume, mean order value, mean rating and subscriber order share per shipping type, by descending volume."""
    subscriptions = star.customers.select("customer_id", "subscription_status")
    measures = {
        "orders": lit(1),
        "amount": cents("purchase_amount"),
        "rating": cents("review_rating"),
    }
    sales = star.fact.withColumns(measures)
    if not fits_broadcast(subscriptions):
        # Pre-aggregate by customer and shipping type so the walk-in account does not skew the join.
        sales = sales.groupBy("customer_id", "shipping_id").agg(
            *(F.sum(name).alias(name) for name in measures)
        )
    shipments = skew_aware_join(
        sales.join(subscriptions, "customer_id"),
        star["dim_shipping"],
        ["shipping_id"],
        spread_by="customer_id",
        how="inner",
        keys_from=star.fact,
    )
    total_orders = F.sum("orders")
    subscriber_orders = expr("sum(if(subscription_status, orders, 0))")
    shipping_stats = shipments.groupBy("shipping_type").agg(
        total_orders.alias("shipment_volume"),
        (from_cents(F.sum("amount")) / total_orders)
        .cast("decimal(10,2)")
        .alias("average_order_value"),
        (from_cents(F.sum("rating")) / total_orders)
        .cast("decimal(3,2)")
        .alias("average_customer_rating"),
        percent(subscriber_orders, total_orders).alias("subscriber_ratio_pct"),
    )
    return shipping_stats.orderBy(desc("shipment_volume"), "shipping_type")
