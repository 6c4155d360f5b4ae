"""Apply staged rows to the warehouse as appends, upserts and corrections.

Each job publishes a single version, so an interrupted job leaves the previous one in place. Reapplying the same
rows leaves the six warehouse tables and the quarantine tables unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, struct, when

from tillstar.functions import features
from tillstar.operators.groups import last_per_key
from tillstar.operators.joins import hint_shuffle_if_large
from tillstar.quality.rules import get_table_rules
from tillstar.quality.staging import LOADED, conform_to_schema, classify_staged_rows
from tillstar.storage import materialize
from tillstar.warehouse.ledger import DIGEST, get_unprocessed_rows, with_digest
from tillstar.warehouse.schema import (
    CUSTOMERS,
    FACT,
    LOAD_SCHEMA,
    STRICT_SCHEMA,
    VALID_AMOUNT,
    VALID_RATING,
    Schema,
)
from tillstar.warehouse.versioned import Warehouse

PURCHASE_QUARANTINE = "quarantined_purchases"
CUSTOMER_QUARANTINE = "quarantined_customers"
PURCHASE_LEDGER = "judged_purchases"
CUSTOMER_LEDGER = "refused_customers"
CORRECTION = "correction"


def append_purchases(
    warehouse: Warehouse, staged: DataFrame, schema: Schema = STRICT_SCHEMA
) -> DataFrame:
    """Append the staged purchases that pass validation, and return each staged row's outcome.

    Rejected rows are quarantined unchanged, with their outcome. Rows processed by an earlier run keep their
    outcome and are not written again.
    """
    new_rows = get_unprocessed_rows(warehouse, PURCHASE_LEDGER, staged)
    _store_outcomes(
        warehouse,
        new_rows,
        materialize(classify_staged_rows(new_rows, schema[FACT], warehouse.star)),
        schema,
    )
    staged_keys = hint_shuffle_if_large(with_digest(staged).select("stage_row", DIGEST))
    return (
        warehouse.read(PURCHASE_LEDGER)
        .join(staged_keys, ["stage_row", DIGEST], "left_semi")
        .drop(DIGEST)
    )


def merge_purchases(
    draft: Warehouse, staged: DataFrame, schema: Schema = STRICT_SCHEMA
) -> None:
    """Upsert staged purchases: append valid new rows, apply corrections and quarantine the rest.

    A correction references an existing or newly loaded purchase, and has a valid amount and rating.
    """
    new_rows = get_unprocessed_rows(draft, PURCHASE_LEDGER, staged)
    outcomes = materialize(classify_staged_rows(new_rows, schema[FACT], draft.star))
    is_loaded = col("outcome") == LOADED
    known_ids = draft.star.fact.select("purchase_id").union(
        outcomes.where(is_loaded).select("purchase_id")
    )
    corrections = _get_valid_corrections(new_rows).join(
        hint_shuffle_if_large(known_ids), "purchase_id", "left_semi"
    )
    corrections = hint_shuffle_if_large(corrections.select("stage_row", "new_amount"))
    outcome = when(~is_loaded & isnotnull("new_amount"), CORRECTION).otherwise(
        col("outcome")
    )
    outcomes = materialize(
        outcomes.join(corrections, "stage_row", "left").withColumn("outcome", outcome)
    )
    _store_outcomes(draft, new_rows, outcomes, schema)
    correct_purchases(draft, staged)


def upsert_customers(
    warehouse: Warehouse, staged: DataFrame, schema: Schema = LOAD_SCHEMA
) -> DataFrame:
    """Upsert each customer's latest valid staged row into the dimension, and quarantine the invalid rows.

    Returns the updated dimension with a ``merge_action`` of ``inserted``, ``updated`` or ``unchanged``.
    """
    table = schema[CUSTOMERS]
    is_invalid = expr(
        " OR ".join(
            f"({rule.broken})" for rule in get_table_rules(table) if rule.broken
        )
    )
    latest_rows = last_per_key(staged.where(~is_invalid), [table.key], "stage_row")
    attributes = struct(*table.attributes)
    joined = warehouse.star.customers.select(
        table.key, attributes.alias("stored")
    ).join(latest_rows.select(table.key, attributes.alias("staged")), table.key, "full")
    merge_action = "CASE WHEN stored IS NULL THEN 'inserted' WHEN staged != stored THEN 'updated' ELSE 'unchanged' END"
    merged = joined.withColumn("merged", coalesce("staged", "stored"))
    rejected_rows = get_unprocessed_rows(
        warehouse, CUSTOMER_LEDGER, staged.where(is_invalid)
    )
    warehouse.commit(
        replace={
            CUSTOMERS: merged.selectExpr(
                table.key, "merged.*", f"{merge_action} AS merge_action"
            )
        },
        append={
            CUSTOMER_QUARANTINE: rejected_rows.drop(DIGEST),
            CUSTOMER_LEDGER: rejected_rows.select("stage_row", DIGEST),
        },
    )
    return warehouse.read(CUSTOMERS)


def get_latest_corrections(staged: DataFrame) -> DataFrame:
    """Return ``new_amount`` and ``new_rating`` from each purchase's latest staged row in which both are valid."""
    return last_per_key(
        _get_valid_corrections(staged), ["purchase_id"], "stage_row"
    ).drop("stage_row")


def correct_purchases(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Apply amount and rating corrections to existing purchases, and recompute the derived columns.

    Returns the updated fact table with a ``corrected`` flag. No rows are inserted or deleted.
    """
    table = LOAD_SCHEMA[FACT]
    has_changed = expr(
        "coalesce(new_amount != purchase_amount OR new_rating != review_rating, false)"
    )
    corrections = hint_shuffle_if_large(get_latest_corrections(staged))
    joined = warehouse.star.fact.join(corrections, table.key, "left").withColumn(
        "corrected", has_changed
    )
    column_updates = {
        "purchase_amount": col("new_amount"),
        "review_rating": col("new_rating"),
        "review_rating_imputed": expr(
            "review_rating_imputed AND new_rating = review_rating"
        ),
        **features.derive_purchase_features("new_amount", "new_rating"),
    }
    updated = joined.withColumns(
        {
            name: when(
                col("corrected"), value.try_cast(table.field(name).type)
            ).otherwise(col(name))
            for name, value in column_updates.items()
        }
    )
    warehouse.commit(replace={FACT: updated.selectExpr(*table.columns, "corrected")})
    return warehouse.read(FACT)


def _get_valid_corrections(staged: DataFrame) -> DataFrame:
    typed_rows = staged.selectExpr(
        "stage_row",
        "purchase_id",
        f"try_cast(purchase_amount AS {LOAD_SCHEMA[FACT].field('purchase_amount').type}) AS new_amount",
        f"try_cast(review_rating AS {LOAD_SCHEMA[FACT].field('review_rating').type}) AS new_rating",
    )
    return typed_rows.where(
        f"purchase_id IS NOT NULL AND new_amount {VALID_AMOUNT} AND new_rating {VALID_RATING}"
    )


def _store_outcomes(
    warehouse: Warehouse, rows: DataFrame, outcomes: DataFrame, schema: Schema
) -> None:
    classified = rows.join(
        hint_shuffle_if_large(outcomes.select("stage_row", "outcome")), "stage_row"
    )
    outcome = col("outcome")
    warehouse.commit(
        append={
            FACT: conform_to_schema(
                classified.where(outcome == LOADED), schema[FACT]
            ).selectExpr(*schema[FACT].columns),
            PURCHASE_QUARANTINE: classified.where(
                ~outcome.isin(LOADED, CORRECTION)
            ).drop(DIGEST),
            PURCHASE_LEDGER: classified.select(
                "stage_row", DIGEST, "purchase_id", "outcome"
            ),
        }
    )
