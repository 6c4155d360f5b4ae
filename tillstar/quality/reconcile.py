"""Reconciliation of warehouse data against an earlier snapshot or recomputed features."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit, xxhash64

from tillstar.functions import features
from tillstar.warehouse.schema import CUSTOMERS, FACT, LOAD_SCHEMA, Table
from tillstar.warehouse.star import Star


def count_row_changes(before: Star, after: Star) -> DataFrame:
    """Count inserted, updated and deleted keys per table, along with the row counts before and after."""
    changes = (
        _count_table_changes(table, before[name], after[name])
        for name, table in LOAD_SCHEMA.items()
    )
    return reduce(DataFrame.union, changes)


def count_stale_features(star: Star) -> DataFrame:
    """Count the rows where each stored feature differs from the value recomputed with its current definition.

    A few sentiment mismatches are expected, because imputed ratings are bucketed before being rounded for storage.
    """
    features_by_table = {
        CUSTOMERS: {"age_group": features.age_group("age")},
        FACT: {
            **features.derive_purchase_features(),
            "loyalty_segment": features.loyalty_segment("previous_purchases"),
        },
    }
    results = []
    for table, feature_exprs in features_by_table.items():
        mismatches = (
            count_if(~_agrees(col(name), expr)).alias(name)
            for name, expr in feature_exprs.items()
        )
        counts_df = star[table].agg(
            lit(table).alias("table_name"),
            count("*").alias("checked_rows"),
            *mismatches
        )
        results.append(
            counts_df.unpivot(
                ["table_name", "checked_rows"],
                list(feature_exprs),
                "column_name",
                "mismatches",
            )
        )
    return reduce(DataFrame.union, results).select(
        "table_name", "column_name", "checked_rows", "mismatches"
    )


def _agrees(stored: Column, derived: Column) -> Column:
    """Test null-safe equality. Stored features are non-nullable, so ``nan`` matches a derived null (no bucket)."""
    return stored.eqNullSafe(derived) | (
        derived.isNull() & (stored.cast("string") == "nan")
    )


def _count_table_changes(
    table: Table, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    # Shuffle a 64-bit hash instead of the full row. xxhash64 skips nulls, so include a null flag for each column.
    row_hash = xxhash64(*table.attributes, *map(isnull, table.attributes))
    old_hash, new_hash = col("old"), col("new")
    joined_df = before_df.select(table.key, row_hash.alias("old")).join(
        after_df.select(table.key, row_hash.alias("new")), table.key, "full"
    )
    return joined_df.agg(
        lit(table.name).alias("table_name"),
        count(old_hash).alias("rows_before"),
        count_if(old_hash.isNull()).alias("inserted"),
        count_if(old_hash != new_hash).alias("updated"),
        count_if(new_hash.isNull()).alias("deleted"),
        count(new_hash).alias("rows_after"),
    )
