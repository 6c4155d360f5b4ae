"""Reference counts and deduplication for the product, location, shipping and payment dimensions."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, zeroifnull

from tillstar.operators.joins import skew_aware_join
from tillstar.session import run_concurrently
from tillstar.storage import materialize
from tillstar.warehouse.schema import FACT, LOOKUP_DIMENSIONS, Table
from tillstar.warehouse.star import Star
from tillstar.warehouse.versioned import Warehouse

MEMBER_KEY = ["table_name", "member_id"]
MERGE_LOG = "member_merges"


def get_referenced_members(rows: DataFrame) -> DataFrame:
    """Unpivot the non-null product, location, shipping and payment ids into ``table_name`` and ``member_id``."""
    id_columns = [col(table.key).alias(table.name) for table in LOOKUP_DIMENSIONS]
    return rows.unpivot([], id_columns, *MEMBER_KEY).where("member_id IS NOT NULL")


def count_member_references(fact: DataFrame) -> DataFrame:
    """Return each referenced dimension member with its purchase count as ``uses``."""
    return (
        get_referenced_members(fact).groupBy(MEMBER_KEY).agg(count("*").alias("uses"))
    )


def deduplicate_dimension(star: Star, table: Table) -> DataFrame:
    """Deduplicate a dimension by its attributes, keeping the lowest id."""
    return (
        star[table.name]
        .groupBy(*table.attributes)
        .agg(F.min(table.key).alias(table.key))
        .select(*table.columns)
    )


def merge_duplicates(warehouse: Warehouse) -> DataFrame:
    """Merge duplicate members into the lowest id to satisfy the strict schema, and remap the fact's foreign keys.

    Attributes must match exactly, so aggregates grouped by name are unchanged.

    Returns:
        A log of each removed member, with its ``kept_id`` and its ``purchases_moved``.
    """
    star = warehouse.star
    id_mappings = run_concurrently(
        star.spark,
        (partial(repeated_members, star, table) for table in LOOKUP_DIMENSIONS),
    )
    table_mappings = zip(LOOKUP_DIMENSIONS, id_mappings)
    removed_members = (
        mapping.select(lit(table.name), "*").toDF(*MEMBER_KEY, "kept_id")
        for table, mapping in table_mappings
    )
    log = reduce(DataFrame.union, removed_members).join(
        count_member_references(star.fact), MEMBER_KEY, "left"
    )
    warehouse.commit(
        replace={
            **{
                table.name: deduplicate_dimension(star, table)
                for table in LOOKUP_DIMENSIONS
            },
            FACT: with_canonical_ids(
                star.fact,
                {mapping.columns[0]: mapping for mapping in id_mappings},
                star.fact,
            ),
            MERGE_LOG: log.select(
                *MEMBER_KEY, "kept_id", zeroifnull("uses").alias("purchases_moved")
            ),
        }
    )
    return warehouse.read(MERGE_LOG)


def with_canonical_ids(
    purchases: DataFrame, id_mappings: Mapping[str, DataFrame], fact: DataFrame
) -> DataFrame:
    """Remap foreign keys in a subset of ``fact``, using :func:`repeated_members` results keyed by column name."""
    rows = purchases
    for key, mapping in id_mappings.items():
        rows = skew_aware_join(
            rows, mapping, [key], spread_by="purchase_id", keys_from=fact
        )
        rows = rows.withColumn(key, coalesce("kept_id", key)).drop("kept_id")
    return rows.select(*purchases.columns)


def repeated_members(star: Star, table: Table) -> DataFrame:
    """Map each duplicate member's key to ``kept_id``, the lowest id with the same attributes."""
    canonical = deduplicate_dimension(star, table).withColumnRenamed(
        table.key, "kept_id"
    )
    joined = skew_aware_join(
        star[table.name],
        canonical,
        table.attributes,
        spread_by=table.key,
        match_nulls=True,
    )
    return materialize(
        joined.where(col(table.key) != col("kept_id")).select(table.key, "kept_id")
    )
