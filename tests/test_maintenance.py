"""Tests for warehouse maintenance: stored results, idempotency and recovery from interrupted runs."""

import re
from datetime import datetime
from decimal import Decimal

import pytest

from tests.compare import (
    collect_executed_plans,
    collect_stage_metrics,
    collect_sorted_rows,
)
from tests.samples import write_data_dir, create_star_schema, table
from tillstar.errors import DataError
from tillstar.plans import maintenance
from tillstar.quality.audit import broken_rules
from tillstar.session import overridden
from tillstar.sources import versions
from tillstar.warehouse.deletes import delete_customers, delete_unused_members
from tillstar.warehouse.history import replace_customer_history
from tillstar.warehouse.incremental import EVENT_QUARANTINE, load_feed
from tillstar.warehouse.members import merge_duplicates
from tillstar.warehouse.merges import (
    CUSTOMER_QUARANTINE,
    PURCHASE_QUARANTINE,
    append_purchases,
    correct_purchases,
    upsert_customers,
)
from tillstar.warehouse.migration import UNMIGRATED_CUSTOMERS, migrate_to_strict
from tillstar.warehouse.summary import refresh_summary
from tillstar.warehouse.versioned import VersionedWarehouse


@pytest.fixture
def reopen(spark, tmp_path):
    """Return a function that reopens the same small warehouse to simulate a new job run."""
    purchases = [
        {"review_rating_imputed": True},
        {"customer_id": 2},
        {"purchase_id": 10, "customer_id": None},
    ]
    products = [{}, {"product_id": 4}, {"product_id": 7, "item_name": "Hat"}]
    base = create_star_schema(
        spark, tmp_path, purchases, dim_customers=[{}, {}, {}], dim_products=products
    )
    return lambda: VersionedWarehouse(spark, base, str(tmp_path / "versions"))


def collect_warehouse_tables(warehouse):
    return {
        name: collect_sorted_rows(df) for name, df in warehouse.star.tables().items()
    }


def stop(*_):
    raise InterruptedError


def test_append_is_idempotent_and_quarantines_invalid_rows_unchanged(spark, reopen):
    rows = [
        {"purchase_id": 11, "purchase_amount": "1.005"},
        {"estimated_clv": "-0.123"},
    ]
    staged_df = table(spark, "staged_purchases", *rows)
    for _ in range(2):
        assert collect_sorted_rows(append_purchases(reopen(), staged_df)) == [
            (1, 11, "loaded"),
            (2, 1, "out_of_range"),
        ]
        assert collect_sorted_rows(reopen().store.read(PURCHASE_QUARANTINE)) == [
            (*collect_sorted_rows(staged_df)[1], "out_of_range")
        ]
    assert collect_sorted_rows(
        reopen().star.fact, "purchase_id", "purchase_amount", "review_rating_imputed"
    ) == [
        (1, 10, True),
        (2, 10, False),
        (10, 10, False),
        (11, Decimal("1.01"), False),
    ]


def test_append_validates_batch_with_reused_stage_row_numbers_and_extends_quarantine(
    spark, reopen
):
    append_purchases(
        reopen(), table(spark, "staged_purchases", {"purchase_id": 11}, {"size": None})
    )
    next_batch_df = table(
        spark, "staged_purchases", {"purchase_id": 12}, {"purchase_id": 11}
    )
    assert collect_sorted_rows(append_purchases(reopen(), next_batch_df)) == [
        (1, 12, "loaded"),
        (2, 11, "duplicate_key"),
    ]
    assert collect_sorted_rows(reopen().read(PURCHASE_QUARANTINE), "outcome") == [
        ("duplicate_key",),
        ("missing_value",),
    ]


def test_upsert_uses_last_valid_row_per_customer(spark, reopen):
    rows = [
        {"age": 41},
        {"age": 42},
        {"age": 17},
        {"customer_id": 2},
        {"customer_id": 8},
        {"customer_id": None},
    ]
    staged_df = table(spark, "staged_customers", *rows)
    assert collect_sorted_rows(
        upsert_customers(reopen(), staged_df), "customer_id", "age", "merge_action"
    ) == [
        (1, 42, "updated"),
        (2, 30, "unchanged"),
        (3, 30, "unchanged"),
        (8, 30, "inserted"),
    ]
    assert collect_sorted_rows(
        reopen().store.read(CUSTOMER_QUARANTINE), "stage_row"
    ) == [(3,), (6,)]
    after_upsert = collect_warehouse_tables(reopen())
    assert set(
        collect_sorted_rows(upsert_customers(reopen(), staged_df), "merge_action")
    ) == {("unchanged",)}
    assert collect_warehouse_tables(reopen()) == after_upsert
    assert collect_sorted_rows(
        reopen().store.read(CUSTOMER_QUARANTINE), "stage_row"
    ) == [(3,), (6,)]


def test_corrections_recompute_derived_columns_and_are_idempotent(spark, reopen):
    rows = [
        {"purchase_amount": 3},
        {"purchase_amount": 0},
        {"purchase_id": 2, "review_rating": 2},
        {"purchase_id": 99},
    ]
    staged_df = table(spark, "staged_purchases", *rows)
    columns = (
        "purchase_id",
        "review_rating_imputed",
        "estimated_clv",
        "estimated_annual_spend",
        "sentiment_class",
    )
    assert collect_sorted_rows(correct_purchases(reopen(), staged_df), *columns) == [
        (1, True, 6, Decimal("36.50"), "Passive"),
        (2, False, 20, Decimal("121.67"), "Detractor"),
        (10, False, 20, 120, "Passive"),
    ]
    after_correction = collect_warehouse_tables(reopen())
    assert correct_purchases(reopen(), staged_df).where("corrected").isEmpty()
    assert collect_warehouse_tables(reopen()) == after_correction


def test_summary_reflects_repeated_revised_and_reverted_corrections(spark, tmp_path):
    fact_df = create_star_schema(
        spark, tmp_path, [{"product_id": None}, {"product_id": None}, {}]
    ).fact
    for amount, changed_count, revenue in [
        (15, 1, 25),
        (15, 1, 25),
        (12, 1, 22),
        (10, 0, 20),
    ]:
        store = versions.VersionedStore(spark, str(tmp_path / "summary"))
        summary_df = refresh_summary(
            store,
            fact_df,
            table(spark, "staged_purchases", {"purchase_amount": amount}),
        )
        assert collect_sorted_rows(summary_df) == [
            (1, "Fall", 1, 10, 0, 10),
            (None, "Fall", 2, 20, changed_count, revenue),
        ]


def test_delete_customers_cascades_to_purchases_and_keeps_anonymous_ones(
    spark, reopen, either_size
):
    before = collect_warehouse_tables(reopen())
    requests_df = table(
        spark, "delete_requests", *({"customer_id": cid} for cid in [1, 1, 3, 9, None])
    )
    log_df = delete_customers(reopen(), requests_df)
    assert collect_sorted_rows(log_df) == [
        (1, 2, "deleted", 1, 10),
        (3, 1, "deleted", 0, 0),
        (9, 1, "not_found", 0, 0),
    ]
    remaining = {
        "dim_customers": before["dim_customers"][1:2],
        "fact_purchases": before["fact_purchases"][1:],
    }
    assert collect_warehouse_tables(reopen()) == before | remaining


def test_delete_customers_handles_null_duplicate_skewed_and_unknown_ids(
    spark, tmp_path, either_size
):
    purchases = [{"customer_id": cid} for cid in [None, 9, 3, *[1, 2] * 500]] + [
        {"purchase_id": 3, "customer_id": 3}
    ]
    base = create_star_schema(
        spark,
        tmp_path,
        purchases,
        dim_customers=[{"customer_id": cid} for cid in [1, 2, 3, 3, None]],
    )
    warehouse = VersionedWarehouse(spark, base, str(tmp_path / "versions"))
    assert (
        collect_sorted_rows(
            delete_customers(warehouse, table(spark, "delete_requests"))
        )
        == []
    )
    requests_df = table(
        spark, "delete_requests", *({"customer_id": cid} for cid in [1, 3, 3, 9, None])
    )
    log_df = delete_customers(warehouse, requests_df)
    assert collect_sorted_rows(log_df) == [
        (1, 1, "deleted", 500, 5_000),
        *[(3, 2, "deleted", 2, 20)] * 2,
        (9, 1, "not_found", 1, 10),
    ]
    assert collect_sorted_rows(warehouse.star.customers, "customer_id") == [
        (2,),
        (None,),
    ]
    assert collect_sorted_rows(warehouse.star.fact, "customer_id") == [
        *[(2,)] * 500,
        (None,),
    ]


def test_delete_customers_samples_purchases_once(spark, reopen, as_if_large):
    requests_df = table(spark, "delete_requests", {"customer_id": 1})
    plans = collect_executed_plans(
        spark, lambda: delete_customers(reopen(), requests_df)
    )
    assert sum(") Sample" in plan for plan in plans) == 1


def test_delete_customers_avoids_full_shuffle_for_small_requests(spark, tmp_path):
    base = create_star_schema(spark, tmp_path, [{}], dim_customers=[{}] * 5_000)
    warehouse = VersionedWarehouse(spark, base, str(tmp_path / "versions"))
    requests_df = table(
        spark, "delete_requests", {"customer_id": 1}, {"customer_id": 2}
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        stages = collect_stage_metrics(
            spark, lambda: delete_customers(warehouse, requests_df)
        )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 50


def test_referenced_dimension_members_are_not_deleted(spark, reopen):
    before = collect_warehouse_tables(reopen())
    requests_df = table(
        spark,
        "delete_requests",
        {"product_id": 1},
        {"product_id": 4, "payment_id": 4},
        {},
    )
    assert collect_sorted_rows(delete_unused_members(reopen(), requests_df)) == [
        ("dim_payment", 4, 0, "not_found"),
        ("dim_products", 1, 3, "refused"),
        ("dim_products", 4, 0, "deleted"),
    ]
    assert collect_warehouse_tables(reopen()) == before | {
        "dim_products": [(1, "Shirt", "Tops"), (7, "Hat", "Tops")]
    }


def test_load_feed_continues_surrogate_keys_and_recovers_from_interruption(
    spark, reopen, monkeypatch
):
    events = [
        *[{"event_id": 1, "customer_id": 9, "age": 70, "item_purchased": "Scarf"}] * 2,
        {"event_id": 2, "customer_id": 9, "review_rating": None, "location": "Utah"},
        {"event_id": 3, "category": None},
        {"event_id": 4, "batch_id": 2, "item_purchased": "Refused"},
        {"event_id": 5, "batch_id": 2, "purchase_amount": 0},
    ]
    before = collect_warehouse_tables(reopen())

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(versions, "publish_text", stop)
        load_feed(reopen(), table(spark, "purchase_feed", *events))
    assert collect_warehouse_tables(reopen()) == before

    load_feed(reopen(), table(spark, "purchase_feed", *events))
    new_event = {
        "event_id": 6,
        "batch_id": 3,
        "customer_id": 9,
        "item_purchased": "Scarf",
    }
    ledger_df = load_feed(reopen(), table(spark, "purchase_feed", *events, new_event))
    assert collect_sorted_rows(
        ledger_df,
        "event_id",
        "purchase_id",
        "product_id",
        "location_id",
        "new_customer",
    ) == [
        (1, 11, 8, 1, True),
        (2, 12, 1, 2, True),
        (6, 13, 8, 1, False),
    ]
    warehouse = reopen()
    assert collect_sorted_rows(
        warehouse.store.read(EVENT_QUARANTINE), "event_id", "refusal"
    ) == [
        (3, "missing_value"),
        (4, "refused_batch"),
        (5, "refused_batch"),
    ]
    assert collect_sorted_rows(warehouse.star.customers)[3:] == [
        (9, 70, "Senior", "Female", False)
    ]
    assert collect_sorted_rows(warehouse.star.fact)[:3] == before["fact_purchases"]
    assert broken_rules(warehouse.star) == []


def test_merging_duplicate_members_preserves_joined_attributes(
    spark, tmp_path, either_size
):
    purchases = [
        {"location_id": 3, "product_id": 2},
        {"location_id": 3},
        {"location_id": 2},
        {"location_id": None},
    ]
    locations = [{}, {"location_name": "ohio"}, {}, {}]
    base = create_star_schema(
        spark,
        tmp_path,
        purchases,
        dim_locations=locations,
        dim_products=[{}, {"category": "Coats"}],
    )
    warehouse = VersionedWarehouse(spark, base, str(tmp_path / "versions"))
    assert collect_sorted_rows(merge_duplicates(warehouse)) == [
        ("dim_locations", 3, 1, 2),
        ("dim_locations", 4, 1, 0),
    ]
    assert collect_sorted_rows(warehouse.star["dim_locations"]) == [
        (1, "Ohio"),
        (2, "ohio"),
    ]
    columns = ("purchase_id", "location_name", "category")
    assert collect_sorted_rows(
        warehouse.star.purchases(*columns), *columns
    ) == collect_sorted_rows(base.purchases(*columns), *columns)
    assert broken_rules(warehouse.star) == []


def test_pending_changes_apply_in_order_and_commit_atomically(
    reopen, tmp_path, monkeypatch
):
    staging_dir = write_data_dir(
        tmp_path / "staging",
        staged_customers=[
            {"customer_id": 8},
            {"customer_id": 2, "age": 50},
            {"customer_id": 3, "age": 50},
        ],
        staged_purchases=[
            {"purchase_id": 11, "customer_id": 8, "product_id": 4},
            {"purchase_id": 11, "purchase_amount": 12},
            {"purchase_id": 12, "customer_id": 2, "product_id": 7},
            {"purchase_id": 10, "purchase_amount": 3},
        ],
        delete_requests=[{"customer_id": 2}, {"product_id": 4}, {"product_id": 7}],
    )
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(maintenance, "delete_unused_members", stop)
        maintenance.apply_pending(reopen(), staging_dir)
    assert reopen().store.version == 0

    changes_df = maintenance.apply_pending(reopen(), staging_dir)
    assert collect_sorted_rows(
        changes_df.where("inserted + updated + deleted > 0")
    ) == [
        ("dim_customers", 3, 1, 1, 1, 3),
        ("dim_products", 3, 0, 0, 1, 2),
        ("fact_purchases", 3, 1, 1, 1, 3),
    ]
    assert reopen().store.version == 1
    assert collect_sorted_rows(
        reopen().star.fact, "purchase_id", "purchase_amount"
    ) == [(1, 10), (10, 3), (11, 12)]
    assert broken_rules(reopen().star) == []
    after_commit = collect_warehouse_tables(reopen())
    maintenance.apply_pending(reopen(), staging_dir)
    assert collect_warehouse_tables(reopen()) == after_commit


def test_correction_does_not_restore_purchase_of_deleted_customer(reopen, tmp_path):
    staging_dir = write_data_dir(
        tmp_path / "staging",
        staged_purchases=[
            {"purchase_id": 2, "customer_id": None},
            {"purchase_amount": 4},
            {"purchase_amount": -1},
        ],
        delete_requests=[{"customer_id": 2}],
    )
    for _ in range(2):
        maintenance.apply_pending(reopen(), staging_dir)
        assert collect_sorted_rows(
            reopen().star.fact, "purchase_id", "purchase_amount"
        ) == [(1, 4), (10, 10)]
        assert collect_sorted_rows(
            reopen().read(PURCHASE_QUARANTINE), "stage_row", "outcome"
        ) == [(3, "out_of_range")]


def test_migration_reports_every_purchase_and_is_atomic_and_idempotent(
    spark, tmp_path, monkeypatch
):
    overrides = [
        {},
        {"customer_id": None},
        {"customer_id": 2},
        {"customer_id": 2, "season": ""},
    ]
    overrides += [{"season": "", "estimated_clv": -1}]
    purchases = [override | {"location_id": 2} for override in overrides]
    dimensions = {
        "dim_customers": [{}, {"age": 121}],
        "dim_locations": [{}, {}],
        "dim_products": [{}, {}],
    }
    base = create_star_schema(spark, tmp_path, purchases, **dimensions)

    def reopen():
        return VersionedWarehouse(spark, base, str(tmp_path / "versions"))

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(versions, "publish_text", stop)
        migrate_to_strict(reopen())
    assert reopen().star.fact.count() == 5
    for _ in range(2):
        assert collect_sorted_rows(
            migrate_to_strict(reopen()), "purchase_id", "outcome", "location_id"
        ) == [
            (1, "loaded", 1),
            (2, "loaded", 1),
            (3, "customer_refused", 2),
            (4, "bad_label", 2),
            (5, "out_of_range", 2),
        ]
        assert collect_sorted_rows(reopen().read(UNMIGRATED_CUSTOMERS)) == [
            (2, 121, "Adult", "Female", False, "out_of_range")
        ]
        assert [len(rows) for rows in collect_warehouse_tables(reopen()).values()] == [
            1,
            2,
            1,
            1,
            1,
            2,
        ]


def test_migration_with_orphan_key_raises_without_committing(spark, tmp_path):
    warehouse = VersionedWarehouse(
        spark,
        create_star_schema(spark, tmp_path, [{"product_id": 9}]),
        str(tmp_path / "versions"),
    )
    with pytest.raises(DataError, match="product_id"):
        migrate_to_strict(warehouse)
    assert warehouse.store.version == 0


def test_customer_history_creates_new_version_when_attributes_revert(
    spark, tmp_path, either_size
):
    states = [(1, "Yes", 10), (2, "yes", 0), (3, None, None), (3, "Yes", 5)]
    events = [
        dict(
            event_id=event_id,
            purchased_at=datetime(2025, 3, day),
            subscription_status=status,
            purchase_amount=amount,
        )
        for event_id, (day, status, amount) in enumerate(states)
    ]
    feed_df = table(
        spark,
        "purchase_feed",
        *reversed(events),
        events[0],
        *[{"event_id": 9, "purchased_at": None}] * 2,
    )
    replace_customer_history(feed_df, str(tmp_path))
    history_df = replace_customer_history(feed_df, str(tmp_path))
    validity_exprs = ("day(valid_from)", "day(valid_to)", "is_current")
    select_exprs = (
        "version_number",
        "subscription_status",
        *validity_exprs,
        "order_count",
        "revenue",
    )
    assert collect_sorted_rows(history_df.selectExpr(*select_exprs)) == [
        (1, True, 1, 2, False, 1, 10),
        (2, None, 2, 3, False, 2, 0),
        (3, True, 3, None, True, 1, 5),
    ]
    versioned_df, unplaced_df = (
        spark.read.parquet(str(tmp_path / f"{kind}_events"))
        for kind in ("versioned", "unplaced")
    )
    assert collect_sorted_rows(versioned_df, "event_id", "version_number") == [
        (0, 1),
        (1, 2),
        (2, 2),
        (3, 3),
    ]
    assert collect_sorted_rows(unplaced_df, "event_id") == [(9,)]


def test_keys_exceeding_threshold_when_uncompressed_are_not_broadcast(spark, tmp_path):
    customer_ids = range(1, 5_001)
    base = create_star_schema(
        spark,
        tmp_path,
        [{"customer_id": cid} for cid in customer_ids],
        dim_customers=[{}] * len(customer_ids),
    )
    staging_dir = write_data_dir(
        tmp_path / "staging",
        staged_purchases=[
            {"purchase_id": 2 * cid, "customer_id": cid} for cid in customer_ids
        ],
        delete_requests=[{"customer_id": cid} for cid in customer_ids[1:]],
    )
    warehouse = VersionedWarehouse(spark, base, str(tmp_path / "versions"))
    # Disable AQE, which may still broadcast inputs that are small according to runtime statistics.
    with overridden(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "100k",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        plans = collect_executed_plans(
            spark, lambda: maintenance.apply_pending(warehouse, staging_dir)
        )
    broadcast_inputs = "".join(
        re.findall(r"\) BroadcastExchange\nInput (.*)", "".join(plans))
    )
    assert "product_id" in broadcast_inputs and not re.search(
        "customer_id|purchase_id|stage_row", broadcast_inputs
    )
    assert collect_sorted_rows(warehouse.star.fact, "purchase_id", "customer_id") == [
        (1, 1)
    ]
