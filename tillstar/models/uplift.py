"""Per-customer discount uplift, estimated from a randomized trial."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, when

from tillstar.models.least_squares import compute_within_group_scatter
from tillstar.operators.joins import skew_aware_join
from tillstar.session import run_concurrently
from tillstar.storage import materialize
from tillstar.warehouse.schema import VALID_AMOUNT, VALID_RATING
from tillstar.warehouse.star import Star

# Clip outliers to a plausible range.
_CLIPPED_AGE_SQL = "least(greatest(age, 18), 90)"
_CLIPPED_HISTORY_SQL = "least(greatest(previous_purchases, 0), 100)"
# Covariates that the treatment effect may depend on. Hinge terms make it piecewise linear in age and purchase history.
COVARIATES = {
    "subscriber": "int(subscription_status)",
    "years": _CLIPPED_AGE_SQL,
    **{
        f"years_over_{knot}": f"greatest({_CLIPPED_AGE_SQL} - {knot}, 0)"
        for knot in (40, 60)
    },
    "has_bought": "int(order_count > 0)",
    "history": "mean_history",
    "history_over_30": "greatest(mean_history - 30, 0)",
    "discount_habit": "discounted_orders / greatest(order_count, 1)",
}


def estimate_discount_uplift(
    star: Star, trial: DataFrame, z_score: float = 3.0
) -> DataFrame:
    """Estimate the effect of a discount on order value and rating for each customer.

    Both ``trial`` outcomes are regressed on the discount, the customer covariates and their interactions, with
    product fixed effects. Trial rows with an unknown customer or an invalid outcome are excluded.

    Returns:
        ``spend_uplift`` (a fraction of the full-price order) and ``rating_uplift`` (in points), each with ``_low``
        and ``_high`` confidence bounds at ``z_score`` standard errors, and a ``verdict``. The verdict is the first of
        ``raises_spend``, ``raises_rating_only`` and ``gives_revenue_away`` whose interval excludes 0 in that direction,
        or ``no_clear_effect`` otherwise. The estimates are null if the trial is too small.
    """
    customers = materialize(_build_customer_covariates(star))
    valid_trial = trial.dropna(subset=["product_id", "discount_applied"])
    purchases = materialize(
        skew_aware_join(
            valid_trial, customers, ["customer_id"], spread_by="trial_id", how="inner"
        )
    )
    purchases_by_outcome = {
        "ln(purchase_amount)": purchases.where(f"purchase_amount {VALID_AMOUNT}"),
        "review_rating": purchases.where(f"review_rating {VALID_RATING}"),
    }
    effects = run_concurrently(
        star.spark,
        [
            partial(_fit_discount_effect, df, outcome)
            for outcome, df in purchases_by_outcome.items()
        ],
    )
    uplift_exprs = (
        f"{inverse_transform}({effect_sql} + {sign * z_score}D * {std_error_sql}) AS {name}_uplift{suffix}"
        for name, inverse_transform, (effect_sql, std_error_sql) in zip(
            ("spend", "rating"), ("expm1", "double"), effects
        )
        for suffix, sign in (("", 0), ("_low", -1), ("_high", 1))
    )
    verdict = (
        when(col("spend_uplift_low") > 0, "raises_spend")
        .when(col("rating_uplift_low") > 0, "raises_rating_only")
        .when(col("spend_uplift_high") < 0, "gives_revenue_away")
        .otherwise("no_clear_effect")
    )
    estimates = customers.selectExpr(
        "customer_id", "order_count", "discounted_orders", *uplift_exprs
    )
    return estimates.withColumn("verdict", verdict)


def _build_customer_covariates(star: Star) -> DataFrame:
    purchase_stats = star.fact.groupBy("customer_id").agg(
        count("*").alias("order_count"),
        count_if("discount_applied").alias("discounted_orders"),
        expr(f"avg({_CLIPPED_HISTORY_SQL}) AS mean_history"),
    )
    customers = star.customers.join(purchase_stats, "customer_id", "left").fillna(
        0, purchase_stats.columns[1:]
    )
    covariate_exprs = (f"{sql} AS {name}" for name, sql in COVARIATES.items())
    return customers.selectExpr(
        "customer_id", "order_count", "discounted_orders", *covariate_exprs
    )


def _fit_discount_effect(purchases: DataFrame, outcome: str) -> tuple[str, str]:
    """Return SQL expressions over the covariates for the treatment effect on ``outcome`` and its standard error."""
    modifiers = {
        "discount": "1",
        **{f"discount_by_{name}": name for name in COVARIATES},
    }
    treatment_terms = {
        name: f"int(discount_applied) * {sql}" for name, sql in modifiers.items()
    }
    scatter = compute_within_group_scatter(
        purchases,
        "product_id",
        {**dict(zip(COVARIATES, COVARIATES)), **treatment_terms, "outcome": outcome},
    )
    terms = [*COVARIATES, *treatment_terms]
    coefficients = scatter.coefficients(terms, "outcome")
    covariance = scatter.covariance(terms, "outcome")
    if covariance is None or not scatter.determines(["discount"]):
        return "double(NULL)", "double(NULL)"
    effect_sql = " + ".join(
        f"{coefficients[name]!r}D * {sql}" for name, sql in modifiers.items()
    )
    row_sums = (
        " + ".join(
            f"{covariance[term_a, term_b]!r}D * {modifiers[term_b]}"
            for term_b in modifiers
        )
        for term_a in modifiers
    )
    variance_sql = " + ".join(
        f"{sql} * ({row_sum})" for sql, row_sum in zip(modifiers.values(), row_sums)
    )
    return effect_sql, f"sqrt(abs({variance_sql}))"
