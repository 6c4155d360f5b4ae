"""Regression analysis of order value drivers across the business."""

from pyspark.sql import DataFrame

from tillstar.models.least_squares import compute_within_group_scatter
from tillstar.session import create_small_dataframe
from tillstar.warehouse.schema import VALID_AGE, VALID_AMOUNT
from tillstar.warehouse.star import Star

PREDICTORS = ("discount_applied", "subscription_status", "age", "previous_purchases")


def fit_order_value_regression(star: Star) -> DataFrame:
    """Regress log purchase amount on the predictors, using least squares with product fixed effects.

    Rows with an out-of-range amount, age or purchase history are excluded. The coefficients are null if they are
    not identifiable.
    """
    valid_purchases = star.purchases("age", "subscription_status", how="inner").where(
        f"product_id IS NOT NULL AND purchase_amount {VALID_AMOUNT} AND age {VALID_AGE}"
        " AND previous_purchases BETWEEN 0 AND 100"
    )
    variables = {
        **{term: term for term in PREDICTORS},
        "log_amount": "ln(purchase_amount)",
    }
    scatter = compute_within_group_scatter(valid_purchases, "product_id", variables)
    coefficients = (
        scatter.coefficients(PREDICTORS, "log_amount")
        if scatter.determines(PREDICTORS)
        else {}
    )
    rows = [(term, coefficients.get(term), scatter.rows) for term in PREDICTORS]
    return create_small_dataframe(
        star.spark, rows, "term string, coefficient double, purchases_used bigint"
    )
