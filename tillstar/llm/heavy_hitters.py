"""Misra-Gries summaries as DataFrame operations.

A summary with k counters keeps the k most frequent keys and decrements each count by that of the next key. Summaries
merge by adding their counts and pruning again, with no loss of accuracy (Agarwal et al., "Mergeable Summaries").
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    lit,
    monotonically_increasing_id,
    nth_value,
    pmod,
    row_number,
    zeroifnull,
)

BLOCK_ROWS = 1 << 20
# Number of summaries at each level of the tree aggregation, so that no task receives all block summaries.
MERGE_LEVELS = (1024, 32, 1)


def misra_gries(df: DataFrame, key: Column | str, counters: int) -> DataFrame:
    """Return at most ``counters`` heavy-hitter candidates as ``key`` and ``count`` rows.

    Every key that occurs in more than 1 / (counters + 1) of the rows is included. Counts are never overestimated, and
    are underestimated by at most that fraction of the rows. Null is treated as a regular key.
    """
    # A block is a contiguous range of one partition's rows. The error bound holds however rows are assigned to blocks.
    block_id = floor(monotonically_increasing_id() / BLOCK_ROWS)
    counts = df.select(block_id, key, lit(1)).toDF("summary", "key", "count")
    summaries = _prune_counters(counts, counters)
    for n_summaries in MERGE_LEVELS:
        summaries = _prune_counters(
            summaries.withColumn("summary", pmod(F.hash("summary"), lit(n_summaries))),
            counters,
        )
    return summaries.select("key", "count")


def _prune_counters(counts: DataFrame, counters: int) -> DataFrame:
    totals = counts.groupBy("summary", "key").agg(F.sum("count").alias("count"))
    rank_window = Window.partitionBy("summary").orderBy(desc("count"))
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    top_keys = totals.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= counters + 1
    )
    decrement = zeroifnull(nth_value("count", counters + 1).over(unbounded_window))
    return top_keys.select(
        "summary", "key", (col("count") - decrement).alias("count")
    ).where("count > 0")
