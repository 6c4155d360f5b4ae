"""Customer profiles and loyalty segment transitions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    max_by,
    min_by,
    struct,
    zeroifnull,
)

from tillstar.functions.arithmetic import cents, from_cents, safe_divide
from tillstar.operators.groups import most_frequent
from tillstar.warehouse.star import Star


def build_customer_profiles(star: Star) -> DataFrame:
    """Summarize each customer's orders, spend, non-imputed ratings, favourite category and latest loyalty segment.

    Customers with no purchases are included.
    """
    category_stats = (
        star.purchases("category")
        .where("customer_id IS NOT NULL")
        .groupBy("customer_id", "category")
    )
    category_stats = category_stats.agg(
        count("*").alias("orders"),
        count_if("discount_applied").alias("discounted"),
        F.sum(cents("purchase_amount")).alias("spend"),
        expr("sum(if(review_rating_imputed, NULL, review_rating)) AS rating_sum"),
        expr("count_if(NOT review_rating_imputed) AS ratings"),
        F.max(struct("purchase_id", "loyalty_segment")).alias("latest"),
    )
    customer_stats = category_stats.groupBy("customer_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("orders", "discounted", "spend", "rating_sum", "ratings")
        ),
        most_frequent("category", "orders").alias("favorite_category"),
        F.max("latest").alias("latest"),
    )
    return star.customers.join(customer_stats, "customer_id", "left").select(
        "customer_id",
        "age_group",
        zeroifnull("orders").alias("order_count"),
        zeroifnull("discounted").alias("discounted_orders"),
        from_cents(zeroifnull("spend")).alias("total_spend"),
        expr("try_divide(double(rating_sum), ratings) AS average_rating"),
        "favorite_category",
        col("latest.purchase_id").alias("last_purchase_id"),
        "latest.loyalty_segment",
    )


def count_loyalty_transitions(star: Star) -> DataFrame:
    """Count customers by their loyalty segments at first and latest purchase.

    Only repeat customers are included. Shares are relative to all repeat customers with the same first segment.
    """
    customers = star.fact.where("customer_id IS NOT NULL").groupBy("customer_id")
    customers = customers.agg(
        min_by("loyalty_segment", "purchase_id").alias("first_segment"),
        max_by("loyalty_segment", "purchase_id").alias("latest_segment"),
        count("*").alias("orders"),
        F.sum(cents("purchase_amount")).alias("spend"),
    )
    transitions = customers.where("orders > 1").groupBy(
        "first_segment", "latest_segment"
    )
    first_segment_size = F.sum(count("*")).over(Window.partitionBy("first_segment"))
    return transitions.agg(
        count("*").alias("customers"),
        safe_divide(count("*"), first_segment_size).alias("share_of_first_segment"),
        from_cents(F.sum("spend")).alias("total_spend"),
    )
