"""Named data quality queries for the warehouse, staging tables and uploaded batches in a data directory."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillstar.preparation.cleaning import normalize_flags
from tillstar.preparation.enrichment import add_features
from tillstar.quality import staging
from tillstar.quality.audit import audit
from tillstar.quality.drift import DRIFT_COLUMNS, compute_value_drift
from tillstar.quality.purchases import validate_batches
from tillstar.quality.reconcile import count_stale_features
from tillstar.quality.rules import LOAD_RULES, STRICT_ONLY_RULES
from tillstar.sources.tables import read_star, read_table
from tillstar.warehouse.build import COLUMN_RENAMES
from tillstar.warehouse.schema import CUSTOMERS, FACT, STRICT_SCHEMA, Table

# Maps each staging table to its target warehouse table.
STAGING_TARGETS = {
    "staged_customers": STRICT_SCHEMA[CUSTOMERS],
    "staged_purchases": STRICT_SCHEMA[FACT],
}


def feed_batch_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded batch and report whether it can be loaded."""
    return validate_batches(read_table(spark, data_dir, "purchase_feed"))


def feed_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column distribution drift between the uploaded purchases and the warehouse."""
    events = read_table(spark, data_dir, "purchase_feed").dropDuplicates(["event_id"])
    incoming_df = add_features(normalize_flags(events)).withColumnsRenamed(
        COLUMN_RENAMES
    )
    return compute_value_drift(
        read_star(spark, data_dir).purchases(*DRIFT_COLUMNS), incoming_df
    )


def strict_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the warehouse rows that violate each strict rule not enforced at load time."""
    return audit(read_star(spark, data_dir), STRICT_ONLY_RULES)


def load_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the warehouse against all load rules: null, length, range and key constraints."""
    return audit(read_star(spark, data_dir), LOAD_RULES)


def derived_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored feature values that are inconsistent with their source columns."""
    return count_stale_features(read_star(spark, data_dir))


def staged_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every required column of the staged rows."""
    return _check_staging_tables(spark, data_dir, staging.missing_values)


def staged_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged keys that are duplicated in staging or already exist in the warehouse."""
    return _check_staging_tables(
        spark,
        data_dir,
        partial(staging.duplicate_keys, star=read_star(spark, data_dir)),
    )


def staged_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every staged value that violates a strict range or allowed-values rule."""
    return _check_staging_tables(spark, data_dir, staging.rule_violations)


def staged_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in staged purchases that have no matching dimension row."""
    staged = read_table(spark, data_dir, "staged_purchases")
    return staging.find_orphan_keys(
        staged, STRICT_SCHEMA[FACT], read_star(spark, data_dir)
    )


def staged_conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the fact table's types and defaults to staged purchases, flagging length and precision overflows."""
    return staging.conform_to_schema(
        read_table(spark, data_dir, "staged_purchases"), STRICT_SCHEMA[FACT]
    )


def _check_staging_tables(
    spark: SparkSession, data_dir: str, check: Callable[[DataFrame, Table], DataFrame]
) -> DataFrame:
    results = (
        check(read_table(spark, data_dir, name), target).select(
            lit(name).alias("table_name"), "*"
        )
        for name, target in STAGING_TARGETS.items()
    )
    return reduce(DataFrame.union, results)
