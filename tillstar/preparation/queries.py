"""Named queries that clean and enrich a data folder's raw export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.features import AGE_GROUPS, age_group
from tillstar.operators.quantiles import ValueCounts
from tillstar.preparation.cleaning import clean
from tillstar.preparation.enrichment import FEATURE_COLUMNS, add_features, quantile_bin
from tillstar.preparation.flat_table import replace_flat_table
from tillstar.preparation.imputation import MedianImputer, build_imputation_report
from tillstar.sources.tables import read_table
from tillstar.storage import resolve_output_folder


def clean_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the export, impute and flag missing ratings, and keep each customer's first row."""
    return clean(read_table(spark, data_dir, "raw_purchases")).rows


def rating_imputation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category's fill value and its mean rating before and after imputation."""
    return build_imputation_report(
        MedianImputer.fit(read_table(spark, data_dir, "raw_purchases"))
    )


def purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the six business features for every purchase in the export."""
    return add_features(read_table(spark, data_dir, "raw_purchases")).select(
        "source_row", *FEATURE_COLUMNS
    )


def age_quartile_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate quartile-based and fixed age groups, which use the same labels but different bin edges."""
    age_counts = ValueCounts.of(
        read_table(spark, data_dir, "raw_purchases").where("age IS NOT NULL"), "age"
    )
    quartile_group = quantile_bin("value", age_counts, AGE_GROUPS)
    return age_counts.counts.groupBy(
        quartile_group.alias("quartile_group"), age_group("value").alias("fixed_group")
    ).agg(
        F.sum("weight").alias("row_count"),
        F.min("value").cast("int").alias("min_age"),
        F.max("value").cast("int").alias("max_age"),
    )


def flat_customer_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the flat exploration table with the minimally preprocessed export."""
    raw = read_table(spark, data_dir, "raw_purchases")
    return replace_flat_table(
        raw, f"{resolve_output_folder(spark, output_dir)}/flat_customers"
    )
