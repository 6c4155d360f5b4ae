"""Track processed staging rows so that jobs are idempotent.

A row is identified by its first column and a hash of all its values. A staging table can therefore be appended to, or
reloaded with different rows that reuse the same row numbers. To reprocess a row, stage it with a new row number.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, xxhash64

from tillstar.operators.joins import hint_shuffle_if_large
from tillstar.storage import materialize
from tillstar.warehouse.versioned import Warehouse

DIGEST = "row_digest"


def with_digest(staged: DataFrame) -> DataFrame:
    """Add the ``DIGEST`` row hash. Null indicators are included because ``xxhash64`` skips nulls."""
    return staged.withColumn(
        DIGEST, xxhash64(*staged.columns, *map(isnull, staged.columns))
    )


def get_unprocessed_rows(
    warehouse: Warehouse, ledger_table: str, staged: DataFrame
) -> DataFrame:
    """Return the staged rows not yet recorded in ``ledger_table``, with their digest."""
    rows = with_digest(staged)
    if ledger_table not in warehouse:
        return rows
    join_keys = [staged.columns[0], DIGEST]
    new_rows = rows.join(
        hint_shuffle_if_large(warehouse.read(ledger_table).select(join_keys)),
        join_keys,
        "left_anti",
    )
    return materialize(new_rows.select(*rows.columns))


def register_unprocessed_rows(
    draft: Warehouse, ledger_table: str, staged: DataFrame
) -> DataFrame:
    """Return the unprocessed rows and record them in the ledger as part of the version that ``draft`` will publish."""
    rows = get_unprocessed_rows(draft, ledger_table, staged)
    draft.commit(append={ledger_table: rows.select(staged.columns[0], DIGEST)})
    return rows.drop(DIGEST)
