"""Group large numbers of small integer key-value pairs without shuffling or sorting one row per pair.

Each ``key`` and ``value`` are bit-packed into one long. The caller partitions the pairs into cells (buckets), whose
count scales with the data. Each cell is shuffled and sorted as an array, which orders its entries by key, then value.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    lit,
    posexplode_outer,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
)

from tillstar.session import overridden, get_shuffle_partitions

CELL_ENTRIES = 1 << 17
TASK_ENTRIES = 1 << 21
# Parquet write options that allow a table to be read in small splits.
SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(1 << 20),
    "parquet.enable.dictionary": "false",
}


@contextmanager
def sized_for_packing(
    spark: SparkSession, stored_bytes: int, entries: int
) -> Iterator[int]:
    """Tune Spark for about ``entries`` pairs read from ``stored_bytes`` of files, and yield the number of cells.

    Tasks collect their arrays in memory, so jobs inside the context are sized to about ``TASK_ENTRIES`` pairs per task.
    """
    num_tasks = max(math.ceil(entries / TASK_ENTRIES), 1)
    conf_overrides = {
        "spark.sql.files.maxPartitionBytes": str(stored_bytes // num_tasks + 1),
        "spark.sql.shuffle.partitions": str(
            max(num_tasks, get_shuffle_partitions(spark))
        ),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(TASK_ENTRIES),
        # Without whole-stage codegen, every exploded row that reads adjacent elements gets its own copy of the array.
        "spark.sql.codegen.wholeStage": "true",
    }
    with overridden(spark, conf_overrides):
        yield max(math.ceil(entries / CELL_ENTRIES), get_shuffle_partitions(spark))


def pack_entries(pairs_df: DataFrame, value_bits: int) -> DataFrame:
    """Pack the pairs into a sorted ``entries`` array per ``cell``.

    Each ``value`` must fit in ``value_bits`` bits, and each ``key`` is truncated to the remaining bits.
    """
    return _collect_sorted_entries(
        pairs_df, shiftleft("key", value_bits).bitwiseOR(col("value"))
    )


def drop_singleton_keys(
    cells: DataFrame, value_bits: int, is_exempt: Column
) -> DataFrame:
    """Drop entries whose key occurs only once in their cell, except in cells where ``is_exempt`` is true."""
    entries_df = cells.select("*", posexplode_outer("entries").alias("place", "entry"))
    position = col("place")
    is_duplicate_key = _matches_previous_key(
        position, value_bits
    ) | _matches_previous_key(position + 1, value_bits)
    return _collect_sorted_entries(
        entries_df.where(is_duplicate_key | is_exempt), col("entry")
    )


def unpack_entries(cells: DataFrame, value_bits: int) -> DataFrame:
    """Return one row per ``cell`` and ``key``, with its ``values`` in ascending order."""
    bounds = F.filter(
        sequence(lit(0), size("entries")),
        lambda position: ~_matches_previous_key(position, value_bits),
    )
    values = transform(
        "entries", lambda entry: entry.bitwiseAND(lit((1 << value_bits) - 1))
    )
    bounds_df = cells.select("*", bounds.alias("bounds"), values.alias("values"))
    groups_df = bounds_df.select(
        "*", posexplode_outer("bounds").alias("group", "end")
    ).where("group > 0")
    start = get("bounds", col("group") - 1)
    key = shiftrightunsigned(get("entries", start), value_bits)
    return groups_df.select(
        "cell",
        key.alias("key"),
        F.slice("values", start + 1, col("end") - start).alias("values"),
    )


def _collect_sorted_entries(rows: DataFrame, entry: Column) -> DataFrame:
    by_cell = rows.select("cell", entry.alias("entry")).groupBy("cell")
    return by_cell.agg(sort_array(collect_list("entry")).alias("entries"))


def _matches_previous_key(position: Column, value_bits: int) -> Column:
    """Return whether the entry at ``position`` has the same key as the previous entry."""
    prev_key, current_key = (
        shiftrightunsigned(get("entries", index), value_bits)
        for index in (position - 1, position)
    )
    return prev_key.eqNullSafe(current_key)
