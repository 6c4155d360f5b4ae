"""SCD Type 2 customer history, which links each purchase to the customer's attributes at the time of purchase."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull, struct, timestamp_micros

from tillstar.functions.arithmetic import money_or_zero, money_sum
from tillstar.functions.text import parse_yes_no
from tillstar.operators.ordering import prepare_ordered
from tillstar.storage import materialize, write_parquet
from tillstar.warehouse.schema import VALID_AMOUNT

TRACKED_COLUMNS = ("age", "gender", "subscription_status")
VERSION_KEY = ["customer_id", "version_number"]
_SORT_COLUMNS = ["customer_id", "micros", "event_id"]
_HAS_CUSTOMER_AND_TIMESTAMP = "customer_id IS NOT NULL AND purchased_at IS NOT NULL"
# Feed timestamps are in UTC. Subtract the epoch because a direct cast would apply the session time zone.
_EPOCH_MICROS = "bigint(CAST(purchased_at - TIMESTAMP_NTZ '1970-01-01' AS decimal(20,6)) * 1000000) AS micros"


def replace_customer_history(feed: DataFrame, output_dir: str) -> DataFrame:
    """Return one row per customer version: consecutive events with the same age, gender and subscription status.

    Overwrites three tables in ``output_dir``: ``customer_versions`` (the returned rows), ``versioned_events``
    (deduplicated events with their ``version_number``) and ``unplaced_events`` (events missing a customer or timestamp).
    """
    write_parquet(
        feed.where(f"NOT ({_HAS_CUSTOMER_AND_TIMESTAMP})").distinct(),
        f"{output_dir}/unplaced_events",
    )
    events = write_parquet(
        _assign_version_numbers(feed.where(_HAS_CUSTOMER_AND_TIMESTAMP)),
        f"{output_dir}/versioned_events",
    )
    valid_amount = expr(f"if(purchase_amount {VALID_AMOUNT}, purchase_amount, NULL)")
    versions = materialize(
        events.groupBy(*VERSION_KEY, *TRACKED_COLUMNS).agg(
            F.min("purchased_at").alias("valid_from"),
            count("*").alias("order_count"),
            money_or_zero(money_sum(valid_amount)).alias("revenue"),
        )
    )
    end_times = versions.selectExpr(
        "customer_id", "version_number - 1 AS version_number", "valid_from AS valid_to"
    )
    history = versions.join(end_times, VERSION_KEY, "left").withColumn(
        "is_current", isnull("valid_to")
    )
    dimension = history.select(
        *VERSION_KEY,
        *TRACKED_COLUMNS,
        "valid_from",
        "valid_to",
        "is_current",
        "order_count",
        "revenue",
    )
    return write_parquet(dimension, f"{output_dir}/customer_versions")


def _assign_version_numbers(feed: DataFrame) -> DataFrame:
    """Add ``version_number``. Both passes are range-partitioned to split the skewed walk-in account across tasks."""
    normalized = feed.withColumn(
        "subscription_status", parse_yes_no("subscription_status")
    )
    columns = (
        "event_id",
        "customer_id",
        expr(_EPOCH_MICROS),
        "purchase_amount",
        struct(*TRACKED_COLUMNS).alias("state"),
    )
    events = materialize(normalized.select(*columns).distinct())
    ordered = prepare_ordered(events, _SORT_COLUMNS)
    with_previous_state = ordered.previous(
        "before", "state", within=["customer_id"]
    ).rows
    with_change_flag = materialize(
        with_previous_state.withColumn(
            "is_new", expr("int(NOT state <=> before)")
        ).drop("before")
    )
    versioned = prepare_ordered(
        with_change_flag, _SORT_COLUMNS, ordered.row_count
    ).running_sums({"version_number": "is_new"}, ["customer_id"])
    purchased_at = timestamp_micros("micros").alias("purchased_at")
    return versioned.rows.select(
        "event_id", *VERSION_KEY, purchased_at, "purchase_amount", "state.*"
    )
