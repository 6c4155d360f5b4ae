"""Full refresh of the warehouse's catalog tables."""

import hashlib
from functools import reduce

from pyspark.sql import DataFrame

from tillstar.quality.audit import enforce_rules
from tillstar.sources.catalog import recreate_tables
from tillstar.warehouse.schema import LOAD_SCHEMA, Schema
from tillstar.warehouse.star import Star


def default_catalog_name(folder: str) -> str:
    """Derive the default catalog database name from a hash of ``folder``."""
    return f"tillstar_{hashlib.sha256(folder.encode()).hexdigest()[:12]}"


def refresh_warehouse(
    star: Star,
    folder: str,
    catalog_name: str | None = None,
    schema: Schema = LOAD_SCHEMA,
) -> Star:
    """Validate ``star`` and recreate the warehouse's catalog tables at ``folder`` from it.

    Raises:
        DataError: ``star`` violates a rule of ``schema``. Raised before any table is dropped.
    """
    enforce_rules(star, schema)
    return recreate_tables(star, catalog_name or default_catalog_name(folder), folder)


def summarize_tables(star: Star) -> DataFrame:
    """Return the row count and the minimum and maximum key of each table."""
    summaries = (
        df.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"min({LOAD_SCHEMA[name].key}) AS min_key",
            f"max({LOAD_SCHEMA[name].key}) AS max_key",
        )
        for name, df in star.tables().items()
    )
    return reduce(DataFrame.union, summaries)
