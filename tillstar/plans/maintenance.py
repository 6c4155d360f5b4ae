"""Apply all pending changes to the warehouse in a single commit."""

from pyspark.sql import DataFrame

from tillstar.quality.reconcile import count_row_changes
from tillstar.sources.tables import read_table
from tillstar.warehouse.deletes import delete_customers, delete_unused_members
from tillstar.warehouse.ledger import register_unprocessed_rows
from tillstar.warehouse.merges import merge_purchases, upsert_customers
from tillstar.warehouse.versioned import VersionedWarehouse


def apply_pending(warehouse: VersionedWarehouse, staging_dir: str) -> DataFrame:
    """Apply staged customers, staged purchases and delete requests as a single warehouse version.

    Customers are upserted first so that their purchases are not orphaned. A staged purchase whose id already exists
    is not inserted, but can update the existing row. Deletes run last so that a deleted customer is not reinserted.
    The version records the processed rows, and later runs skip them.

    Returns:
        For each table, the number of rows that were inserted, updated and deleted.
    """
    before = warehouse.star
    with warehouse.one_version() as draft:
        customers, purchases, delete_requests = (
            register_unprocessed_rows(
                draft, f"applied_{name}", read_table(before.spark, staging_dir, name)
            )
            for name in ("staged_customers", "staged_purchases", "delete_requests")
        )
        upsert_customers(draft, customers)
        merge_purchases(draft, purchases)
        delete_customers(draft, delete_requests)
        delete_unused_members(draft, delete_requests)
    return count_row_changes(before, warehouse.star)
