"""Named queries that build dimensions from the export in ``data_dir``, or apply its pending changes.

``data_dir`` is never modified. Changes are published as versions under ``output_dir``, and jobs that
share an ``output_dir`` build on each other's versions.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillstar.functions.text import parse_yes_no
from tillstar.operators.groups import first_per_key
from tillstar.sources.tables import read_star, read_table
from tillstar.sources.versions import VersionedStore
from tillstar.storage import resolve_output_folder
from tillstar.warehouse.build import build_customers, build_dimension, build_dimensions
from tillstar.warehouse.deletes import delete_customers, delete_unused_members
from tillstar.warehouse.history import replace_customer_history
from tillstar.warehouse.incremental import load_feed
from tillstar.warehouse.members import merge_duplicates
from tillstar.warehouse.merges import (
    append_purchases,
    correct_purchases,
    upsert_customers,
)
from tillstar.warehouse.migration import migrate_to_strict
from tillstar.warehouse.schema import LOAD_SCHEMA
from tillstar.warehouse.summary import refresh_summary
from tillstar.warehouse.versioned import VersionedWarehouse, open_warehouse


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from each customer's first row in the export."""
    raw = read_table(spark, data_dir, "raw_purchases")
    return build_customers(
        raw.withColumn("subscription_status", parse_yes_no("subscription_status"))
    )


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from each customer's first row, assigning ids in order of first appearance."""
    return build_dimension(
        _get_first_customer_rows(spark, data_dir, "item_purchased", "category"),
        LOAD_SCHEMA["dim_products"],
    )


def lookup_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and union the location, shipping and payment dimensions from each customer's first row."""
    first_rows = _get_first_customer_rows(
        spark, data_dir, "location", "shipping_type", "payment_method"
    )
    dimensions = build_dimensions(
        first_rows,
        [
            LOAD_SCHEMA[name]
            for name in ("dim_locations", "dim_shipping", "dim_payment")
        ],
    )
    labelled = (rows.select(lit(name), "*") for name, rows in dimensions.items())
    return reduce(DataFrame.union, labelled).toDF(
        "table_name", "member_id", "member_name"
    )


def staged_append_with_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the staged purchases that satisfy the strict schema, and quarantine the rest with a rejection reason."""
    return append_purchases(
        _open_output_warehouse(spark, data_dir, output_dir),
        read_table(spark, data_dir, "staged_purchases"),
    )


def customer_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert staged customers into the customer dimension."""
    return upsert_customers(
        _open_output_warehouse(spark, data_dir, output_dir),
        read_table(spark, data_dir, "staged_customers"),
    )


def purchase_corrections_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply staged amount and rating corrections, and return the fact columns they can affect."""
    fact = correct_purchases(
        _open_output_warehouse(spark, data_dir, output_dir),
        read_table(spark, data_dir, "staged_purchases"),
    )
    derived_columns = (
        "review_rating_imputed",
        "estimated_clv",
        "estimated_annual_spend",
        "sentiment_class",
    )
    return fact.select(
        "purchase_id", "purchase_amount", "review_rating", *derived_columns, "corrected"
    )


def summary_incremental_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store revenue by product and season, then refresh it incrementally from the corrected purchases."""
    store = VersionedStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/summary_versions"
    )
    return refresh_summary(
        store,
        read_star(spark, data_dir).fact,
        read_table(spark, data_dir, "staged_purchases"),
    )


def feed_incremental_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load the purchase feed, adding new dimension members and continuing the id sequences."""
    return load_feed(
        _open_output_warehouse(spark, data_dir, output_dir),
        read_table(spark, data_dir, "purchase_feed"),
    )


def delete_customers_cascade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested customers, cascading to their purchases."""
    return delete_customers(
        _open_output_warehouse(spark, data_dir, output_dir),
        read_table(spark, data_dir, "delete_requests"),
    )


def delete_dimension_restrict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested products, locations, shipping types and payment methods that no purchase references."""
    requests = read_table(spark, data_dir, "delete_requests")
    return delete_unused_members(
        _open_output_warehouse(spark, data_dir, output_dir), requests
    )


def duplicate_member_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate dimension rows by name, keeping the lowest id and remapping purchases to it."""
    return merge_duplicates(_open_output_warehouse(spark, data_dir, output_dir))


def strict_schema_migration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate the warehouse to the strict schema, quarantine invalid rows and return each purchase's outcome."""
    purchases = migrate_to_strict(_open_output_warehouse(spark, data_dir, output_dir))
    id_columns = ("customer_id", "location_id", "shipping_id", "payment_id")
    return purchases.select("purchase_id", "outcome", *id_columns, "purchase_amount")


def customer_history_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 customer dimension from the feed, with each version's validity period and sales."""
    return replace_customer_history(
        read_table(spark, data_dir, "purchase_feed"),
        resolve_output_folder(spark, output_dir),
    )


def _get_first_customer_rows(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    raw = read_table(spark, data_dir, "raw_purchases")
    return first_per_key(
        raw.select("customer_id", "source_row", *columns), ["customer_id"], "source_row"
    )


def _open_output_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> VersionedWarehouse:
    return open_warehouse(spark, data_dir, resolve_output_folder(spark, output_dir))
