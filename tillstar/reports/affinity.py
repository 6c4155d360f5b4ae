"""Product affinity analysis: pairs of products bought by the same customers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr, struct

from tillstar.operators.cooccurrence import count_cooccurrences
from tillstar.operators.joins import skew_aware_join
from tillstar.operators.ordering import prepare_ordered
from tillstar.storage import materialize
from tillstar.warehouse.star import Star


def find_affinity_pairs(star: Star, min_customers: int = 3) -> DataFrame:
    """Find product pairs with at least ``min_customers`` buyers in common and compute their lift.

    All customers are included with equal weight, including the walk-in account.
    """
    customer_products = materialize(
        star.fact.select("customer_id", "product_id").dropna().distinct()
    )
    # Prune products below the minimum support, since they cannot appear in a qualifying pair.
    buyer_counts = (
        customer_products.groupBy("product_id")
        .agg(count("*").alias("buyers"))
        .where(col("buyers") >= min_customers)
    )
    by_popularity = prepare_ordered(
        materialize(buyer_counts).withColumn("negated", -col("buyers")),
        ["negated", "product_id"],
    )
    products = by_popularity.row_number("item").rows.select(
        "item", "product_id", "buyers"
    )

    basket_items = skew_aware_join(
        customer_products,
        products.drop("buyers"),
        ["product_id"],
        spread_by="customer_id",
        how="inner",
    )
    pairs = count_cooccurrences(basket_items, "customer_id", "item", min_customers)
    item_lookup = products.select("item", struct("product_id", "buyers"))
    enriched_pairs = pairs.join(item_lookup.toDF("item_a", "one"), "item_a").join(
        item_lookup.toDF("item_b", "other"), "item_b"
    )
    total_customers = customer_products.agg(count_distinct("customer_id")).scalar()
    return enriched_pairs.selectExpr(
        "least(one, other) AS a", "greatest(one, other) AS b", "baskets"
    ).select(
        col("a.product_id").alias("product_a"),
        col("b.product_id").alias("product_b"),
        col("baskets").alias("customers_both"),
        col("a.buyers").alias("customers_a"),
        col("b.buyers").alias("customers_b"),
        (
            expr("double(baskets)")
            * total_customers
            / expr("double(a.buyers) * b.buyers")
        ).alias("lift"),
    )
