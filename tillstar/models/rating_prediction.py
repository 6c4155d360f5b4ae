"""Rating prediction, used to impute missing ratings more accurately than the category median."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, lit, when

from tillstar.models.holdout import PREDICTION_SCALE, EvaluationResult, is_held_out
from tillstar.operators.joins import skew_aware_join
from tillstar.preparation.imputation import MedianImputer
from tillstar.session import run_concurrently
from tillstar.storage import materialize
from tillstar.warehouse.star import Star

# Ordered from coarse to fine. Each factor is fitted to the residuals of the preceding ones. Factors in the same pass
# have low combined cardinality, so they can share a single scan of the purchases.
FACTORS_BY_PASS = (
    (("category",), ("shipping_id", "discount_applied"), ("product_id",)),
    (("customer_id",),),
)
SHRINKAGE = 10
LOWEST_RATING = 1
MIDDLE_RATING = 3
HIGHEST_RATING = 5
_IS_TRAINING = "data_role = 'train'"
# Decimal sums are order-independent, which makes the model exactly reproducible.
_ESTIMATE_TYPE = f"decimal(8,{PREDICTION_SCALE})"


def predict_ratings(star: Star) -> EvaluationResult:
    """Predict each purchase's rating, training on observed ratings outside the holdout set.

    The prediction is the global mean plus one effect per factor. Each effect is its group's mean residual, shrunk
    toward 0 with a pseudo-count of ``SHRINKAGE``, so rare levels contribute little and unseen levels nothing.
    The metrics are the holdout RMSE of the model and of the category median baseline.
    """
    data_role = (
        when(col("review_rating_imputed"), "fill")
        .when(is_held_out("purchase_id"), "test")
        .otherwise("train")
    )
    purchases = star.purchases("category").withColumn("data_role", data_role)

    def fit_baseline() -> tuple[MedianImputer, float | None]:
        imputer = MedianImputer.fit(
            purchases.where(_IS_TRAINING).withColumnRenamed(
                "review_rating", "baseline"
            ),
            "baseline",
        )
        return imputer, imputer.known_median

    predictions, (baseline_imputer, fallback_median) = run_concurrently(
        star.spark, [partial(_with_predictions, purchases), fit_baseline]
    )
    holdout = predictions.where("data_role = 'test'").withColumn(
        "baseline", lit(None).cast("double")
    )
    metrics = baseline_imputer.apply(
        holdout, "purchase_id", fallback_median
    ).selectExpr(
        "sqrt(avg(pow(predicted_rating - review_rating, 2))) AS model_rmse",
        "sqrt(avg(pow(baseline - review_rating, 2))) AS baseline_rmse",
    )
    return EvaluationResult(
        predictions.select("purchase_id", "data_role", "predicted_rating"),
        metrics.first().asDict(),
    )


def _with_predictions(purchases: DataFrame) -> DataFrame:
    global_mean = purchases.where(_IS_TRAINING).agg(avg("review_rating")).first()[0]
    estimates = purchases.withColumn(
        "estimate", lit(global_mean or MIDDLE_RATING).cast(_ESTIMATE_TYPE)
    )
    for factors in FACTORS_BY_PASS:
        for factor, effects in _fit_effects(
            estimates.where(_IS_TRAINING), factors
        ).items():
            estimates = _add_effects(
                estimates, effects, factor, "purchase_id", keys_from=purchases
            )
    clipped_rating = expr(
        f"least(greatest(double(estimate), {LOWEST_RATING}), {HIGHEST_RATING})"
    )
    return estimates.withColumn("predicted_rating", clipped_rating)


def _fit_effects(
    training: DataFrame, factors: Sequence[tuple[str, ...]]
) -> dict[tuple[str, ...], DataFrame]:
    """Fit the factors sequentially to the residuals of ``estimate`` and return an effects table for each."""
    group_stats = training.groupBy(
        *(column for factor in factors for column in factor)
    ).agg(
        count("*").alias("ratings"),
        expr("sum(review_rating - estimate) AS error"),
        lit(0).alias("estimate"),
    )
    if len(factors) > 1:
        group_stats = materialize(group_stats)
    effect = expr(
        f"CAST(sum(error - ratings * estimate) / (sum(ratings) + {SHRINKAGE}) AS {_ESTIMATE_TYPE}) AS effect"
    )
    effects_by_factor = {}
    for factor in factors:
        effects_by_factor[factor] = materialize(
            group_stats.groupBy(*factor).agg(effect)
        )
        if factor != factors[-1]:
            group_stats = _add_effects(
                group_stats, effects_by_factor[factor], factor, factors[-1][0]
            )
    return effects_by_factor


def _add_effects(
    df: DataFrame,
    effects: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    joined = skew_aware_join(
        df, effects, join_keys, spread_by=spread_by, keys_from=keys_from
    )
    return joined.withColumn(
        "estimate", expr(f"CAST(estimate + coalesce(effect, 0) AS {_ESTIMATE_TYPE})")
    ).drop("effect")
