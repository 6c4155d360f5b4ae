"""Migrate a warehouse from the lenient load schema to the strict schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, isnotnull, lit, when

from tillstar.operators.joins import skew_aware_join
from tillstar.quality.audit import enforce_rules
from tillstar.quality.rules import RuleKind, get_table_rules
from tillstar.quality.staging import LOADED
from tillstar.storage import materialize
from tillstar.warehouse.members import (
    deduplicate_dimension,
    repeated_members,
    with_canonical_ids,
)
from tillstar.warehouse.schema import (
    CUSTOMERS,
    FACT,
    LOOKUP_DIMENSIONS,
    STRICT_SCHEMA,
    Table,
)
from tillstar.warehouse.star import Star
from tillstar.warehouse.versioned import Warehouse

UNMIGRATED_CUSTOMERS = "unmigrated_customers"
UNMIGRATED_PURCHASES = "unmigrated_purchases"
_UNIQUE_NAME_DIMENSIONS = [
    table
    for table in LOOKUP_DIMENSIONS
    if STRICT_SCHEMA[table.name].field(table.attributes[0]).unique
]


def migrate_to_strict(warehouse: Warehouse) -> DataFrame:
    """Publish the rows that satisfy the strict schema as one version, and quarantine the rest with their ``outcome``.

    Values are not repaired and keys are not renumbered. Dimension rows that duplicate a unique name are merged into the
    lowest id, and rejecting a customer cascades to their purchases. Quarantines are append-only, so reruns are idempotent.

    Returns:
        Every purchase with its ``outcome``: ``loaded``, ``out_of_range``, ``bad_label`` or ``customer_refused``.

    Raises:
        DataError: the result is still invalid because the warehouse violates a load rule. Nothing is published.
    """
    star = warehouse.star
    is_rejected = isnotnull("outcome")
    customers = star.customers.withColumn(
        "outcome", _get_first_violation(STRICT_SCHEMA[CUSTOMERS])
    )
    rejected_customers = materialize(customers.where(is_rejected))
    rejected_customer_ids = rejected_customers.selectExpr(
        "customer_id", "'customer_refused' AS outcome"
    )
    purchases = skew_aware_join(
        star.fact, rejected_customer_ids, ["customer_id"], spread_by="purchase_id"
    ).select(
        *star.fact.columns,
        coalesce(_get_first_violation(STRICT_SCHEMA[FACT]), "outcome").alias("outcome"),
    )
    id_mappings = {
        table.key: repeated_members(star, table) for table in _UNIQUE_NAME_DIMENSIONS
    }
    migrated_tables = {
        **star.tables(),
        **{
            table.name: deduplicate_dimension(star, table)
            for table in _UNIQUE_NAME_DIMENSIONS
        },
        CUSTOMERS: customers.where(~is_rejected).drop("outcome"),
        FACT: with_canonical_ids(
            purchases.where(~is_rejected).drop("outcome"), id_mappings, star.fact
        ),
    }
    enforce_rules(Star.of(migrated_tables), STRICT_SCHEMA)
    warehouse.commit(
        migrated_tables,
        append={
            UNMIGRATED_CUSTOMERS: rejected_customers,
            UNMIGRATED_PURCHASES: purchases.where(is_rejected),
        },
    )
    return warehouse.star.fact.withColumn("outcome", lit(LOADED)).unionByName(
        warehouse.read(UNMIGRATED_PURCHASES)
    )


def _get_first_violation(table: Table) -> Column:
    def has_violation(kind: RuleKind) -> Column:
        return expr(
            " OR ".join(f"({rule.broken})" for rule in get_table_rules(table, kind))
        )

    return when(has_violation(RuleKind.RANGE), "out_of_range").when(
        has_violation(RuleKind.DOMAIN), "bad_label"
    )
