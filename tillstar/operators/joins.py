"""Null-safe and skew-aware joins."""

import functools
import itertools
import math
import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillstar.functions.text import sql_name
from tillstar.session import get_shuffle_partitions

KEY_SAMPLE_FRACTION = 0.01
SALTS_PER_PARTITION = 4
# Spark's estimate uses the compressed size. Narrow rows expand by roughly this factor in a broadcast hash table.
BROADCAST_EXPANSION = 32
# Hash tables cannot spill, so cap the on-disk size of each task's build side.
MAX_HASHED_BYTES_PER_TASK = 2**23
_SALT_COLUMN = "_salt"


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is close for stored tables and tends to be high for derived ones."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame, expansion_factor: int = 1) -> bool:
    """Return whether ``df`` is within the session's broadcast threshold, so Spark can join it without a shuffle."""
    return (
        estimate_size_bytes(df) * expansion_factor
        <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def hint_shuffle_if_large(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a narrow, growing table unless its in-memory size fits the broadcast threshold."""
    return df if fits_broadcast(df, BROADCAST_EXPANSION) else df.hint("shuffle_hash")


def hint_shuffle_hash_if_smaller(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Hint ``table`` as the build side of a shuffle hash join to avoid sorting the larger ``rows``.

    No hint is added if the table can be broadcast, is the larger side, or exceeds the per-task hash table limit.
    """
    max_bytes = min(
        estimate_size_bytes(rows),
        MAX_HASHED_BYTES_PER_TASK * get_shuffle_partitions(table.sparkSession),
    )
    return (
        table
        if fits_broadcast(table) or estimate_size_bytes(table) > max_bytes
        else table.hint("shuffle_hash")
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on the ``on`` columns using null-safe equality, keeping the join keys from the left side.

    If ``on`` is empty, ``right`` must have a single row, whose values are appended to every left row.
    """
    if not on:
        scalar_row = right.select(struct("*")).scalar()
        return left.withColumn("_only_row", scalar_row).select(
            *left.columns, "_only_row.*"
        )
    aliases = {key: f"_right_{key}" for key in on}
    condition = functools.reduce(
        operator.and_,
        (col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()),
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def skew_aware_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    *,
    spread_by: str,
    how: str = "left",
    match_nulls: bool = False,
    keys_from: DataFrame | None = None,
    growing: bool = False,
    salting: Callable[[], Column] | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key, handling skewed join keys.

    A table within the broadcast threshold is joined directly. Otherwise, rows with hot keys (such as the
    walk-in account or null) are salted across partitions and the matching lookup rows are replicated per salt.

    Args:
        spread_by: a column of ``rows`` that varies within a key. The salt is derived from its hash, so
            partitioning is deterministic across task retries.
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        match_nulls: whether to compare join keys using null-safe equality.
        keys_from: a DataFrame with the same keys as ``rows`` that is cheaper to sample.
        growing: whether to use the table's estimated in-memory size, as :func:`hint_shuffle_if_large` does.
        salting: the result of :func:`make_shared_salting` for the ``on`` columns, to avoid sampling for each join.
    """
    keys = list(on)
    if keys and not fits_broadcast(table, BROADCAST_EXPANSION if growing else 1):
        num_salts = (
            salting()
            if salting
            else _estimate_salts_per_key(rows if keys_from is None else keys_from, keys)
        )
        rows = rows.withColumn(_SALT_COLUMN, pmod(F.hash(spread_by), num_salts))
        table = table.withColumn(_SALT_COLUMN, explode(sequence(lit(0), num_salts - 1)))
        table = table.hint("shuffle_hash") if growing else table
        keys.append(_SALT_COLUMN)
    joined = (
        null_safe_join(rows, table, keys, how)
        if match_nulls or not keys
        else rows.join(table, keys, how)
    )
    return joined.drop(_SALT_COLUMN)


def make_shared_salting(rows: DataFrame, keys: Sequence[str]) -> Callable[[], Column]:
    """Return a salt-count provider to share across joins of ``rows`` or its subsets. It samples once, on first use."""
    return functools.cache(lambda: _estimate_salts_per_key(rows, keys))


def drop_singleton_keys(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    size: str,
    frequent_size: int | None = None,
) -> DataFrame:
    """Drop rows whose key occurs only once, in one shuffle. A few singletons may remain; all other rows are kept.

    The ``size`` column holds the key's row count. Hot keys are salted as in :func:`skew_aware_join`, so their count
    is an estimate of at least ``SALTS_PER_PARTITION`` that varies by row, unless ``frequent_size`` overrides it.
    """
    salted = rows.withColumn(_SALT_COLUMN, _estimate_salts_per_key(rows, keys))
    # A single long key lets Spark use radix sort.
    salted_key = xxhash64(*keys, pmod(F.hash(spread_by), _SALT_COLUMN))
    counted = salted.withColumn(
        size, count("*").over(Window.partitionBy(salted_key)) * col(_SALT_COLUMN)
    )
    if frequent_size:
        counted = counted.withColumn(
            size, when(col(_SALT_COLUMN) > 1, frequent_size).otherwise(col(size))
        )
    return counted.where(col(size) > 1).drop(_SALT_COLUMN)


def _estimate_salts_per_key(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Estimate how many salts each key needs so that no salted key exceeds one partition's share of the rows.

    The nth most frequent key has at most 1/n of the rows, so only as many keys as there are partitions need salting,
    and each tenfold increase in rank needs a tenth as many salts. Key frequencies are ranked from a sample.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    keys_df = rows.select(*keys)
    # Hashes are type-dependent, so cast to make equal keys hash identically on both sides of the join.
    cast_keys = (
        f"try_cast({sql_name(name)} AS {data_type})"
        for name, data_type in keys_df.dtypes
    )
    hash_sql = f"xxhash64({', '.join(cast_keys)})"
    key_counts = (
        keys_df.sample(KEY_SAMPLE_FRACTION, seed=0).groupBy(expr(hash_sql)).count()
    )
    ranked_keys = enumerate(
        key_counts.orderBy(desc("count")).take(num_partitions), start=1
    )
    num_salts = lit(1)
    for tier, hot_keys in itertools.groupby(
        ranked_keys, key=lambda entry: int(math.log10(entry[0]))
    ):
        in_tier = expr(
            f"{hash_sql} IN ({', '.join(f'{row[0]}L' for _, row in hot_keys)})"
        )
        num_salts = when(
            in_tier, math.ceil(SALTS_PER_PARTITION * num_partitions / 10**tier)
        ).otherwise(num_salts)
    return num_salts
