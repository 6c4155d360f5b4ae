"""Named queries that profile a data folder's raw export."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.profiling.columns import (
    compare_columns,
    describe_numbers,
    describe_texts,
    preview,
    profile_columns,
)
from tillstar.profiling.repeats import repeated_customers
from tillstar.profiling.sketches import approximate_quartiles, find_frequent_values
from tillstar.sources.tables import read_table


def raw_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the export."""
    return preview(read_table(spark, data_dir, "raw_purchases"), "source_row")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the export's columns with their data types, non-null counts and null counts."""
    return profile_columns(_read_raw_purchases(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each numeric column, with exact quartiles."""
    return describe_numbers(_read_raw_purchases(spark, data_dir))


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each string column, with its exact distinct count and most frequent value."""
    return describe_texts(_read_raw_purchases(spark, data_dir))


def promo_discount_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the promo column duplicates the discount column."""
    return compare_columns(
        _read_raw_purchases(spark, data_dir), "discount_applied", "promo_code_used"
    )


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate customers and the revenue lost by keeping only their first row."""
    return repeated_customers(read_table(spark, data_dir, "raw_purchases"))


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each numeric column per category, in one pass."""
    return approximate_quartiles(_read_raw_purchases(spark, data_dir), by=["category"])


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which customers, items, locations and colors appear in at least 1% of rows, in one pass."""
    return find_frequent_values(
        _read_raw_purchases(spark, data_dir),
        ["customer_id", "item_purchased", "location", "color"],
    )


def _read_raw_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_purchases").drop("source_row")
