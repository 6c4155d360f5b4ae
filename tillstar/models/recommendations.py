"""Item-based recommendations of products that a customer has not yet purchased.

Item affinity is based on co-occurrence in customers' purchase histories. A product's score is its popularity plus its
affinity to each product the customer has purchased. Only candidates that cannot reach the top k are pruned, so the
result matches exhaustive scoring. All counts and scores are integers, which makes them independent of summation
order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    sequence,
    try_divide,
    when,
)

from tillstar.models.holdout import EvaluationResult, is_held_out
from tillstar.operators.cooccurrence import count_cooccurrences
from tillstar.operators.groups import top_per_group
from tillstar.operators.joins import skew_aware_join, hint_shuffle_if_large
from tillstar.operators.ordering import prepare_ordered
from tillstar.operators.top_scores import rank_top_items
from tillstar.session import run_concurrently
from tillstar.storage import materialize

# Pseudo-count added to each product's co-occurrence total to shrink its affinities toward zero.
SHRINKAGE = 100
POPULARITY_WEIGHT = 0.1
SCORE_MULTIPLIER = 10**9
_CUSTOMER_PRODUCT_KEYS = ["customer_id", "product_id"]


def recommend_products(fact: DataFrame, top_k: int = 10) -> EvaluationResult:
    """Recommend ``top_k`` unpurchased products to each customer, or all of them if fewer are available.

    Holdout purchases are used only for evaluation. The metrics are the hit rates of the model and of a popularity
    baseline on (customer, product) pairs that appear only in the holdout set. Ties are broken by lowest product id.
    """
    valid_purchases = fact.where("customer_id IS NOT NULL AND product_id IS NOT NULL")
    first_train_purchase = F.min(
        when(~is_held_out("purchase_id"), col("purchase_id"))
    ).alias("first_bought")
    pairs = materialize(
        valid_purchases.groupBy(*_CUSTOMER_PRODUCT_KEYS).agg(first_train_purchase)
    )
    train_pairs = materialize(
        pairs.where("first_bought IS NOT NULL").select(*_CUSTOMER_PRODUCT_KEYS)
    )
    products = materialize(_rank_by_popularity(train_pairs, train_pairs.count()))
    interactions = skew_aware_join(
        train_pairs, products, ["product_id"], spread_by="customer_id"
    )
    interactions = materialize(interactions.select("customer_id", "place"))
    customers = train_pairs.groupBy("customer_id").agg(count("*").alias("history"))

    def generate_recommendations() -> DataFrame:
        items = products.selectExpr("product_id AS item", "popularity AS base", "place")
        top_items = rank_top_items(
            interactions.toDF("basket", "anchor"),
            items,
            _compute_item_affinities(interactions),
            top_k,
        )
        return materialize(
            top_items.toDF("customer_id", "suggestion_rank", "product_id")
        )

    def evaluate_baseline() -> DataFrame:
        test_pairs = materialize(
            pairs.where("first_bought IS NULL").join(
                hint_shuffle_if_large(customers), "customer_id"
            )
        )
        candidates = _get_popular_candidates(
            test_pairs.select(*customers.columns).distinct(), products, top_k
        )
        baseline = _top_unseen_products(
            candidates.withColumn("score", -col("place")), train_pairs, top_k
        )
        baseline = hint_shuffle_if_large(
            baseline.withColumnRenamed("suggestion_rank", "baseline")
        )
        return materialize(test_pairs.join(baseline, _CUSTOMER_PRODUCT_KEYS, "left"))

    recommendations, test_pairs = run_concurrently(
        fact.sparkSession, [generate_recommendations, evaluate_baseline]
    )
    metrics = test_pairs.join(
        hint_shuffle_if_large(recommendations), _CUSTOMER_PRODUCT_KEYS, "left"
    ).agg(
        count("*").alias("test_pairs"),
        try_divide(count("suggestion_rank"), count("*")).alias("model_hit_rate"),
        try_divide(count("baseline"), count("*")).alias("baseline_hit_rate"),
    )
    return EvaluationResult(recommendations, metrics.first().asDict())


def _rank_by_popularity(train_pairs: DataFrame, pair_count: int) -> DataFrame:
    """Return each product's rank by buyer count (``place``) and its popularity score."""
    buyer_counts = materialize(
        train_pairs.groupBy("product_id").agg((-count("*")).alias("negated"))
    )
    ranked = (
        prepare_ordered(buyer_counts, ["negated", "product_id"])
        .row_number("place")
        .rows
    )
    popularity = _to_integer_score(
        -col("negated") / max(pair_count, 1) * POPULARITY_WEIGHT
    )
    return ranked.select("product_id", "place", popularity.alias("popularity"))


def _compute_item_affinities(interactions: DataFrame) -> DataFrame:
    """Compute affinity weights for co-purchased products, keyed by their popularity ranks (``anchor``, ``place``)."""
    cooccurrences = materialize(
        count_cooccurrences(interactions, "customer_id", "place")
    )
    directed_pairs = cooccurrences.selectExpr(
        "stack(2, item_a, item_b, item_b, item_a) AS (anchor, place)", "baskets"
    )
    totals = materialize(
        directed_pairs.groupBy("anchor").agg(F.sum("baskets").alias("total"))
    )
    affinity = _to_integer_score(col("baskets") / (col("total") + SHRINKAGE)).cast(
        "int"
    )
    return skew_aware_join(
        directed_pairs, totals, ["anchor"], spread_by="place"
    ).select("anchor", "place", affinity.alias("weight"))


def _get_popular_candidates(
    customers: DataFrame, products: DataFrame, top_k: int
) -> DataFrame:
    """Return enough of the most popular products per customer to include ``top_k`` unpurchased ones."""
    candidate_ranks = customers.select(
        "customer_id", explode(sequence(lit(1), col("history") + top_k)).alias("place")
    )
    return skew_aware_join(
        candidate_ranks, products, ["place"], spread_by="customer_id", how="inner"
    )


def _top_unseen_products(
    scored: DataFrame, train_pairs: DataFrame, top_k: int
) -> DataFrame:
    unseen = scored.join(train_pairs.hint("merge"), _CUSTOMER_PRODUCT_KEYS, "left_anti")
    return _top_products_per_customer(unseen, top_k).select(
        "customer_id", "suggestion_rank", "product_id"
    )


def _top_products_per_customer(scored: DataFrame, top_k: int) -> DataFrame:
    return top_per_group(
        scored,
        ["customer_id"],
        [desc("score"), asc("product_id")],
        top_k,
        "suggestion_rank",
    )


def _to_integer_score(fraction: Column) -> Column:
    return floor(fraction * SCORE_MULTIPLIER)
