"""Named queries that fit models on the warehouse in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.models.category_flow import compute_stationary_shares
from tillstar.models.clusters import cluster_customers
from tillstar.models.holdout import EvaluationResult
from tillstar.models.order_value import fit_order_value_regression
from tillstar.models.rating_bias import compute_adjusted_ratings
from tillstar.models.rating_prediction import predict_ratings
from tillstar.models.recommendations import recommend_products
from tillstar.models.subscription import score_subscription_propensity
from tillstar.models.uplift import estimate_discount_uplift
from tillstar.sources.tables import read_star, read_table
from tillstar.storage import resolve_output_folder, write_parquet


def rfm_kmeans_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Segment customers into six clusters with k-means and write the centroids."""
    clustering = cluster_customers(read_star(spark, data_dir).fact)
    write_parquet(
        clustering.centres,
        f"{resolve_output_folder(spark, output_dir)}/cluster_centres",
    )
    return clustering.customers


def category_long_run_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each category's long-run share of purchases from customer transitions between categories."""
    return compute_stationary_shares(read_star(spark, data_dir))


def rating_bias_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust product ratings by separating product effects from rater bias."""
    return compute_adjusted_ratings(read_star(spark, data_dir).fact)


def rating_imputation_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each purchase's rating to improve on category median imputation."""
    return _write_model_metrics(
        predict_ratings(read_star(spark, data_dir)), output_dir, "rating_errors"
    )


def subscription_propensity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each customer's propensity to subscribe, for targeting invitations."""
    return _write_model_metrics(
        score_subscription_propensity(read_star(spark, data_dir)),
        output_dir,
        "propensity_accuracy",
    )


def order_value_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how discount, subscription, age and purchase history affect order value, controlling for product."""
    return fit_order_value_regression(read_star(spark, data_dir))


def product_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend ten products that each customer has not yet purchased."""
    return _write_model_metrics(
        recommend_products(read_star(spark, data_dir).fact), output_dir, "hit_rates"
    )


def discount_uplift_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate for each customer whether a discount increases spend or ratings, or only reduces revenue."""
    return estimate_discount_uplift(
        read_star(spark, data_dir), read_table(spark, data_dir, "discount_trial")
    )


def _write_model_metrics(
    result: EvaluationResult, output_dir: str | None, table_name: str
) -> DataFrame:
    result.write_figures(
        f"{resolve_output_folder(result.rows.sparkSession, output_dir)}/{table_name}"
    )
    return result.rows
