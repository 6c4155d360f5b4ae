"""Build the fact and dimension tables from denormalized purchases."""

import itertools
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, grouping, when

from tillstar.functions.features import age_group
from tillstar.operators.groups import first_per_key
from tillstar.operators.joins import null_safe_join, skew_aware_join
from tillstar.operators.ordering import Transform, prepare_ordered
from tillstar.preparation.cleaning import CleaningResult
from tillstar.preparation.enrichment import add_features
from tillstar.session import run_concurrently
from tillstar.storage import materialize
from tillstar.warehouse.schema import (
    CUSTOMERS,
    FACT,
    LOAD_SCHEMA,
    LOOKUP_DIMENSIONS,
    Table,
)
from tillstar.warehouse.star import Star

# Maps export column names to warehouse column names.
COLUMN_RENAMES = {"item_purchased": "item_name", "location": "location_name"}


def build_star(cleaned: CleaningResult) -> Star:
    """Derive features from cleaned purchases and build the six star schema tables.

    Purchase ids start at 1 in export order, and dimension keys are assigned in order of first appearance.
    All ids depend only on the input data, so they are deterministic across runs.
    """
    purchases = cleaned.rows
    order_by = cleaned.order_by
    tasks = [
        partial(purchase_numbering, cleaned),
        partial(build_dimensions, purchases, LOOKUP_DIMENSIONS, order_by),
    ]
    assign_ids, dimensions = run_concurrently(purchases.sparkSession, tasks)
    fact = build_fact(cleaned, dimensions, assign_ids).drop(order_by)
    customers = (
        to_customer_dimension(purchases)
        if cleaned.one_per_customer
        else build_customers(purchases, order_by)
    )
    return Star.of({CUSTOMERS: customers, **dimensions, FACT: fact})


def purchase_numbering(cleaned: CleaningResult) -> Transform:
    """Return a transform that adds a consecutive ``purchase_id`` to the cleaned rows, starting at 1."""
    if cleaned.gap_free:
        return lambda rows: rows.withColumn(
            "purchase_id", col(cleaned.order_by).cast("bigint")
        )
    return (
        prepare_ordered(cleaned.rows, [cleaned.order_by], cleaned.report.kept_rows)
        .row_number("purchase_id")
        .apply
    )


def build_fact(
    cleaned: CleaningResult,
    dimensions: Mapping[str, DataFrame],
    assign_ids: Transform,
    id_offset: int = 0,
) -> DataFrame:
    """Build the fact rows, retaining the ordering column. Purchase ids are consecutive from ``id_offset + 1``.

    ``dimensions`` must have exactly one id for each product, location, shipping type and payment method. Assigning
    purchase ids may shuffle, so strings are replaced with surrogate keys before it and features are derived after it.
    """
    purchases = cleaned.rows.withColumnsRenamed(COLUMN_RENAMES)
    order_by = cleaned.order_by
    rows = purchases
    for table in LOOKUP_DIMENSIONS:
        dimension = dimensions[table.name]
        rows = skew_aware_join(
            rows,
            dimension,
            table.attributes,
            spread_by=order_by,
            match_nulls=True,
            keys_from=purchases,
        )
    column_updates = {
        "purchase_id": col("purchase_id") + id_offset,
        # Round ratings last so that sentiment is derived from the unrounded value.
        "review_rating": col("review_rating").cast(
            LOAD_SCHEMA[FACT].field("review_rating").type
        ),
    }
    return (
        add_features(assign_ids(rows))
        .withColumns(column_updates)
        .selectExpr(*LOAD_SCHEMA[FACT].columns, order_by)
    )


def build_customers(purchases: DataFrame, order_by: str = "source_row") -> DataFrame:
    """Build the customer dimension from each customer's first purchase."""
    customer_attributes = purchases.select(
        "customer_id", order_by, "age", "gender", "subscription_status"
    )
    return to_customer_dimension(
        first_per_key(customer_attributes, ["customer_id"], order_by)
    )


def to_customer_dimension(purchases: DataFrame) -> DataFrame:
    """Build the customer dimension from purchases that are already unique by customer."""
    return purchases.withColumn("age_group", age_group("age")).select(
        *LOAD_SCHEMA[CUSTOMERS].columns
    )


def build_dimension(
    purchases: DataFrame,
    table: Table,
    order_by: str = "source_row",
    existing: DataFrame | None = None,
) -> DataFrame:
    """Return a dimension's distinct members, including null, with consecutive ids in order of first appearance.

    If an ``existing`` dimension is given, return only new members, with ids continuing from its maximum id.
    """
    renamed = purchases.withColumnsRenamed(COLUMN_RENAMES)
    members = renamed.groupBy(*table.attributes).agg(
        F.min(order_by).alias("first_seen")
    )
    id_offset = 0
    if existing is not None:
        members = null_safe_join(
            members, existing.select(*table.attributes), table.attributes, "left_anti"
        )
        id_offset = largest_id(existing, table)
    return _assign_surrogate_keys(materialize(members), table, id_offset)


def build_dimensions(
    purchases: DataFrame, tables: Sequence[Table], order_by: str = "source_row"
) -> dict[str, DataFrame]:
    """Build several dimensions in one scan of the purchases, keyed by table name. See :func:`build_dimension`."""
    renamed = purchases.withColumnsRenamed(COLUMN_RENAMES)
    grouping_sets = [list(table.attributes) for table in tables]
    dimension_name = coalesce(
        *(when(grouping(table.attributes[0]) == 0, table.name) for table in tables)
    )
    grouped = renamed.groupingSets(grouping_sets, *itertools.chain(*grouping_sets))
    members = materialize(
        grouped.agg(
            dimension_name.alias("dimension"), F.min(order_by).alias("first_seen")
        )
    )
    row_counts = dict(members.groupBy("dimension").count().collect())

    def build_table(table: Table) -> DataFrame:
        table_members = members.where(col("dimension") == table.name)
        return materialize(
            _assign_surrogate_keys(
                table_members, table, row_count=row_counts.get(table.name, 0)
            )
        )

    dimensions = run_concurrently(
        purchases.sparkSession, (partial(build_table, table) for table in tables)
    )
    return {table.name: rows for table, rows in zip(tables, dimensions)}


def largest_id(rows: DataFrame, table: Table) -> int:
    """Return the table's maximum primary key, or 0 if it is empty."""
    return rows.agg(F.max(table.key)).first()[0] or 0


def _assign_surrogate_keys(
    members: DataFrame, table: Table, id_offset: int = 0, row_count: int | None = None
) -> DataFrame:
    numbered = (
        prepare_ordered(members, ["first_seen"], row_count).row_number("number").rows
    )
    return numbered.select(
        (col("number") + id_offset).alias(table.key), *table.attributes
    )
