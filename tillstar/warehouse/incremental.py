"""Incrementally load the purchase feed into the warehouse."""

from functools import partial

from pyspark.sql import DataFrame

from tillstar.operators.groups import first_per_key
from tillstar.operators.joins import skew_aware_join
from tillstar.operators.ordering import Transform
from tillstar.preparation.cleaning import CleaningResult, clean, normalize_flags
from tillstar.quality.purchases import IS_FATAL
from tillstar.session import run_concurrently
from tillstar.sources.versions import VersionedStore
from tillstar.storage import materialize
from tillstar.warehouse import build
from tillstar.warehouse.members import deduplicate_dimension
from tillstar.warehouse.schema import (
    CUSTOMERS,
    DIMENSIONS,
    FACT,
    LOAD_SCHEMA,
    LOOKUP_DIMENSIONS,
    Table,
)
from tillstar.warehouse.star import Star
from tillstar.warehouse.versioned import VersionedWarehouse

LOADED_EVENTS = "loaded_events"
EVENT_QUARANTINE = "quarantined_events"
# Required to join an event to the dimensions and count it as revenue.
REQUIRED_COLUMNS = (
    "customer_id",
    "item_purchased",
    "category",
    "location",
    "shipping_type",
    "payment_method",
    "purchase_amount",
)


def load_feed(warehouse: VersionedWarehouse, feed: DataFrame) -> DataFrame:
    """Append the feed's new purchases and new dimension members in one version.

    Existing ids never change; new ones continue from the maximum id, in event order. A fatal value quarantines
    its entire batch, and other events are quarantined if they lack a required value. Every event is recorded in
    either the quarantine table or the ledger of loaded events, and is skipped on later runs.

    Returns:
        The ledger of all events loaded so far, with their assigned ids.
    """
    events = materialize(
        _with_rejection_reason(_get_new_events(feed, warehouse.store), feed)
    )
    purchases, new_members = _assign_ids(
        events.where("refusal IS NULL"), warehouse.star
    )
    id_columns = ["purchase_id", *(table.key for table in DIMENSIONS)]
    warehouse.commit(
        append={
            **new_members,
            FACT: purchases.selectExpr(*LOAD_SCHEMA[FACT].columns),
            LOADED_EVENTS: purchases.select(
                "event_id", *id_columns, "purchase_amount", "new_customer"
            ),
            EVENT_QUARANTINE: events.where("refusal IS NOT NULL"),
        }
    )
    return warehouse.read(LOADED_EVENTS)


def _get_new_events(feed: DataFrame, store: VersionedStore) -> DataFrame:
    events = first_per_key(feed, ["event_id"], "sent_at")
    for table_name in (LOADED_EVENTS, EVENT_QUARANTINE):
        if table_name in store:
            events = events.join(store.read(table_name), "event_id", "left_anti")
    return events


def _with_rejection_reason(events: DataFrame, feed: DataFrame) -> DataFrame:
    rejected_batches = (
        feed.where(IS_FATAL)
        .selectExpr("batch_id", "'refused_batch' AS refusal")
        .distinct()
    )
    has_missing_value = " OR ".join(f"{name} IS NULL" for name in REQUIRED_COLUMNS)
    flagged = skew_aware_join(
        events,
        materialize(rejected_batches),
        ["batch_id"],
        spread_by="event_id",
        keys_from=feed,
    )
    return flagged.selectExpr(
        *feed.columns,
        f"coalesce(refusal, if({has_missing_value}, 'missing_value', NULL)) AS refusal",
    )


def _assign_ids(
    valid_events: DataFrame, star: Star
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the valid events as fact rows with ``event_id`` and ``new_customer``, plus each dimension's new rows."""

    def clean_and_prepare_ids() -> tuple[CleaningResult, Transform]:
        cleaned = clean(valid_events, "event_id", one_per_customer=False)
        return cleaned, build.purchase_numbering(cleaned)

    (cleaned, assign_purchase_ids), id_offset, *new_dimension_rows = run_concurrently(
        star.spark,
        [
            clean_and_prepare_ids,
            partial(build.largest_id, star.fact, LOAD_SCHEMA[FACT]),
            *(
                partial(_build_new_members, normalize_flags(valid_events), star, table)
                for table in DIMENSIONS
            ),
        ],
    )
    new_members = {
        table.name: rows for table, rows in zip(DIMENSIONS, new_dimension_rows)
    }
    dimensions = {
        table.name: deduplicate_dimension(star, table).unionByName(
            new_members[table.name]
        )
        for table in LOOKUP_DIMENSIONS
    }
    purchases = build.build_fact(cleaned, dimensions, assign_purchase_ids, id_offset)

    new_customers = new_members[CUSTOMERS].selectExpr("customer_id", "true AS is_new")
    flagged = skew_aware_join(
        purchases,
        new_customers,
        ["customer_id"],
        spread_by="event_id",
        keys_from=valid_events,
    )
    cast_exprs = (
        f"try_cast({field.name} AS {field.type}) AS {field.name}"
        for field in LOAD_SCHEMA[FACT].fields
    )
    return (
        materialize(
            flagged.selectExpr(
                "event_id", *cast_exprs, "is_new IS NOT NULL AS new_customer"
            )
        ),
        new_members,
    )


def _build_new_members(purchases: DataFrame, star: Star, table: Table) -> DataFrame:
    if table.name == CUSTOMERS:
        return materialize(
            build.build_customers(purchases, "event_id").join(
                star.customers, table.key, "left_anti"
            )
        )
    return build.build_dimension(purchases, table, "event_id", star[table.name])
