"""Rolling and running sums over a unique integer id that may have gaps.

Ids are bucketed into fixed-width blocks, so window partitions are bounded by the block size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
)

from tillstar.functions.arithmetic import as_column
from tillstar.operators.ordering import prepare_ordered
from tillstar.storage import materialize

BLOCK_BITS = 12


def compute_rolling_sums(
    df: DataFrame,
    id_column: str,
    value: Column | str,
    span: int,
    at: DataFrame | None = None,
) -> DataFrame:
    """Compute the row count (``span_rows``) and sum of ``value`` (``span_sum``) over ``[id - span, id]`` for each id.

    The last ``span`` ids of each block are replicated into the next, so blocks can be processed independently.
    If ``at``, a DataFrame of ids, is given, only those ids are returned and only their blocks are shuffled.
    """
    if span < 0:
        raise ValueError("span must not be negative")
    bits = max(BLOCK_BITS, span.bit_length())
    block_size = 2**bits
    offset = pmod(id_column, lit(block_size))
    copies = when(offset >= block_size - span, lit([0, 1])).otherwise(lit([0]))
    bucketed = df.select(
        id_column, as_column(value).alias("_value"), explode(copies).alias("_copy")
    ).withColumns(
        {
            "_block": _block(id_column, bits) + col("_copy"),
            "_offset": offset - col("_copy") * block_size,
        }
    )
    if at is not None:
        bucketed = bucketed.join(
            at.select(_block(id_column, bits).alias("_block")), "_block", "left_semi"
        )

    # Two expanding frames cost one addition per row, whereas a sliding frame would re-sum the whole span each time.
    block_window = Window.partitionBy("_block").orderBy("_offset")
    cumulative = block_window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before_span = block_window.rangeBetween(Window.unboundedPreceding, -span - 1)
    summed = bucketed.select(
        id_column,
        "_copy",
        (count("*").over(cumulative) - count("*").over(before_span)).alias("span_rows"),
        (
            F.sum("_value").over(cumulative)
            - coalesce(F.sum("_value").over(before_span), lit(0))
        ).alias("span_sum"),
    )
    originals = summed.where("_copy = 0").drop("_copy")
    return originals if at is None else originals.join(at, id_column, "left_semi")


def filter_to_nearby_blocks(
    df: DataFrame, id_column: str, at: DataFrame, span: int
) -> DataFrame:
    """Filter ``df`` to the blocks that overlap ``[id - span, id]`` for any id in ``at``."""
    last_block = _block(id_column, BLOCK_BITS)
    first_block = last_block + shiftright(
        pmod(id_column, lit(2**BLOCK_BITS)) - span, BLOCK_BITS
    )
    blocks = at.select(explode(sequence(first_block, last_block)).alias("_block"))
    return df.join(blocks, last_block == col("_block"), "left_semi")


def compute_running_sums_at(
    df: DataFrame,
    id_column: str,
    value: Column | str,
    at: DataFrame,
    nearby_df: DataFrame | None = None,
) -> DataFrame:
    """Compute the ``running_sum`` of ``value`` over all of ``df`` in id order, returning only the ids in ``at``.

    Blocks without a requested id only contribute their total, so their rows are never sorted. If the result of
    :func:`filter_to_nearby_blocks` for those ids is already available, pass it as ``nearby_df`` to save a scan.
    """
    columns = (
        id_column,
        as_column(value).alias("_value"),
        _block(id_column, BLOCK_BITS).alias("_block"),
    )
    nearby_df = (
        filter_to_nearby_blocks(df, id_column, at, 0)
        if nearby_df is None
        else nearby_df
    )
    block_totals = materialize(
        df.select(*columns).groupBy("_block").agg(F.sum("_value").alias("_block_sum"))
    )
    running_totals = (
        prepare_ordered(block_totals, ["_block"])
        .running_sums({"_through_block": "_block_sum"})
        .rows
    )
    local_sum = F.sum("_value").over(Window.partitionBy("_block").orderBy(id_column))
    return (
        nearby_df.select(*columns)
        .withColumn("_inside", local_sum)
        .join(at, id_column, "left_semi")
        .join(running_totals, "_block")
        .select(
            id_column,
            expr("_through_block - _block_sum + _inside").alias("running_sum"),
        )
    )


def _block(id_column: str, bits: int) -> Column:
    return shiftright(col(id_column).cast("bigint"), bits)
