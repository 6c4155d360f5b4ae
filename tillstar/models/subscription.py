"""Customer subscription propensity model."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit, when

from tillstar.errors import DataError
from tillstar.models.holdout import PREDICTION_SCALE, EvaluationResult, is_held_out
from tillstar.storage import materialize
from tillstar.warehouse.schema import GENDERS
from tillstar.warehouse.star import Star

# Each shipping type in the training set becomes a separate feature.
MAX_SHIPPING_TYPES = 500
# Expressions averaged over each customer's purchases.
BEHAVIOR_FEATURES = {
    "discount_share": "int(discount_applied)",
    "log_history": "ln(1 + least(greatest(previous_purchases, 0), 100))",
    "history": "least(greatest(previous_purchases, 0), 100)",
    "log_interval": "ln(greatest(purchase_frequency_days, 1))",
    "log_amount": "ln(greatest(purchase_amount, 0.01))",
    "rating": "double(review_rating)",
}
CUSTOMER_FEATURES = {
    "log_orders": "ln(orders)",
    "years": "least(age, 120)",
    **{f"gender_{i}": f"int(gender = '{gender}')" for i, gender in enumerate(GENDERS)},
}
_NON_FEATURE_COLUMNS = ("customer_id", "data_role", "subscription_status", "label")


def score_subscription_propensity(
    star: Star, l2_penalty: float = 0.01
) -> EvaluationResult:
    """Score every customer with at least one purchase, using a logistic regression fitted on the training set.

    The metric is the area under the ROC curve on the holdout set.
    """
    customers = materialize(_build_customer_features(star))
    split_labels = {
        (row.data_role, row.label)
        for row in customers.select("data_role", "label").distinct().collect()
    }
    train_labels = [label for split, label in split_labels if split == "train"]
    # A classifier needs both classes in the training set; otherwise fall back to a constant score.
    propensity = (
        _fit_probability_column(customers, l2_penalty)
        if len(train_labels) == 2
        else lit(train_labels[0] if train_labels else 0.5)
    )
    scored = customers.withColumn("propensity", propensity)

    auc = None
    if split_labels >= {("test", 0), ("test", 1)}:
        auc = BinaryClassificationEvaluator(rawPredictionCol="propensity").evaluate(
            scored.where("data_role = 'test'")
        )
    return EvaluationResult(
        scored.select("customer_id", "data_role", "subscription_status", "propensity"),
        {"auc": auc},
    )


def _fit_probability_column(customers: DataFrame, l2_penalty: float) -> Column:
    """Fit the model and return it as a column expression, which is cheaper than MLlib's vector-based scoring."""
    feature_columns = customers.drop(*_NON_FEATURE_COLUMNS).columns
    assembler = VectorAssembler(inputCols=feature_columns, outputCol="features")
    training = assembler.transform(customers.where("data_role = 'train'"))
    model = LogisticRegression(regParam=l2_penalty, tol=1e-5).fit(training)
    weights = dict(zip(feature_columns, model.coefficients.toArray().tolist()))
    weighted_sum_sql = " + ".join(
        f"{weight!r}D * {name}" for name, weight in weights.items()
    )
    return expr(
        f"round(1 / (1 + exp(-({model.intercept!r}D + {weighted_sum_sql}))), {PREDICTION_SCALE})"
    )


def _build_customer_features(star: Star) -> DataFrame:
    train_shipping_types = (
        star.fact.where(~is_held_out("customer_id"))
        .select("shipping_id")
        .dropna()
        .distinct()
    )
    shipping_ids = sorted(
        row.shipping_id for row in train_shipping_types.take(MAX_SHIPPING_TYPES + 1)
    )
    if len(shipping_ids) > MAX_SHIPPING_TYPES:
        raise DataError(
            f"the purchases use more than {MAX_SHIPPING_TYPES} shipping types"
        )
    purchase_features = BEHAVIOR_FEATURES | {
        f"shipping_{i}": f"int(shipping_id <=> {shipping_id})"
        for i, shipping_id in enumerate(shipping_ids)
    }
    mean_exprs = (
        expr(f"sum({sql}) / count(*)").alias(name)
        for name, sql in purchase_features.items()
    )
    purchase_stats = star.fact.groupBy("customer_id").agg(
        count("*").alias("orders"), *mean_exprs
    )
    return purchase_stats.join(star.customers, "customer_id").select(
        "customer_id",
        when(is_held_out("customer_id"), "test").otherwise("train").alias("data_role"),
        "subscription_status",
        col("subscription_status").cast("double").alias("label"),
        *purchase_features,
        *(expr(sql).alias(name) for name, sql in CUSTOMER_FEATURES.items()),
    )
