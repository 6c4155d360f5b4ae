"""Schemas, readers and writers for a data directory's Parquet tables, stored as ``<folder>/<name>.parquet``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstar.session import run_concurrently
from tillstar.storage import write_parquet
from tillstar.warehouse.schema import (
    CUSTOMERS,
    DIMENSIONS,
    FACT,
    LOAD_SCHEMA,
    TABLE_NAMES,
)
from tillstar.warehouse.star import Star

# Column names and types of the raw purchase records exported by shops.
PURCHASE_COLUMNS = {
    "customer_id": "bigint",
    "age": "int",
    "gender": "string",
    "item_purchased": "string",
    "category": "string",
    "purchase_amount": "decimal(10,2)",
    "location": "string",
    "size": "string",
    "color": "string",
    "season": "string",
    "review_rating": "double",
    "subscription_status": "string",
    "shipping_type": "string",
    "discount_applied": "string",
    "promo_code_used": "string",
    "previous_purchases": "int",
    "payment_method": "string",
    "frequency_of_purchases": "string",
}

PURCHASE_DDL = ", ".join(
    f"{name} {data_type}" for name, data_type in PURCHASE_COLUMNS.items()
)
_STAGED_PURCHASE_DDL = ", ".join(
    f"{field.name} {'decimal(20,6)' if field.type.startswith('decimal') else field.type}"
    for field in LOAD_SCHEMA[FACT].fields
    if field.name != "review_rating_imputed"
)

SCHEMAS = {
    "raw_purchases": f"source_row bigint, {PURCHASE_DDL}",
    "csv_lines": "line_id bigint, file_name string, line_text string",
    "purchase_feed": (
        f"event_id bigint, batch_id bigint, purchased_at timestamp_ntz, sent_at timestamp_ntz, {PURCHASE_DDL}"
    ),
    "staged_customers": f"stage_row bigint, {LOAD_SCHEMA[CUSTOMERS].ddl}",
    "staged_purchases": f"stage_row bigint, {_STAGED_PURCHASE_DDL}",
    "delete_requests": ", ".join(
        ["request_id bigint", *(f"{table.key} bigint" for table in DIMENSIONS)]
    ),
    "discount_trial": (
        "trial_id bigint, customer_id bigint, product_id bigint, discount_applied boolean,"
        " purchase_amount decimal(10,2), review_rating decimal(3,2)"
    ),
    **{name: table.ddl for name, table in LOAD_SCHEMA.items()},
}


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in a data directory."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from a data directory. The schema is explicit, so no file is opened until an action runs."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_star(spark: SparkSession, folder: str) -> Star:
    """Read the star schema tables from a data directory."""
    return Star(partial(read_table, spark, folder))


def write_star(star: Star, folder: str) -> Star:
    """Write the six tables as Parquet, overwriting existing ones, and return a ``Star`` backed by the new files."""
    writes = (
        partial(write_parquet, df, table_path(folder, name))
        for name, df in star.tables().items()
    )
    return Star.of(dict(zip(TABLE_NAMES, run_concurrently(star.spark, writes))))
