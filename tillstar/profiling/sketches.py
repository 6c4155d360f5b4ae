"""Single-pass approximate profiles with bounded error, for when exact value counts are too expensive."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, posexplode
from pyspark.sql.types import NumericType

from tillstar.functions.text import sql_name, sql_text
from tillstar.operators.groups import aggregate_to_rows, coalesce_for_sketching
from tillstar.profiling.columns import columns_of_type

QUARTILE_PERCENTS = (25, 50, 75)


def approximate_quartiles(
    df: DataFrame, by: Sequence[str], rank_error: float = 0.002
) -> DataFrame:
    """Estimate each numeric column's quartiles per group, with a relative rank error of at most ``rank_error``."""
    probabilities_sql = ", ".join(f"{percent / 100}D" for percent in QUARTILE_PERCENTS)
    accuracy = math.ceil(1 / rank_error)
    sketch_exprs = (
        {
            "column_name": sql_text(name),
            "value_count": f"count({sql_name(name)})",
            "estimates": f"percentile_approx(double({sql_name(name)}), array({probabilities_sql}), {accuracy})",
        }
        for name in columns_of_type(df.drop(*by), NumericType)
    )
    aggregated = aggregate_to_rows(coalesce_for_sketching(df), sketch_exprs, by)
    estimates = aggregated.select(
        "*", posexplode("estimates").alias("index", "estimate")
    )
    percent = get(lit(list(QUARTILE_PERCENTS)), "index")
    return estimates.select(
        *by, "column_name", percent.alias("quantile_pct"), "value_count", "estimate"
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find each column's values with a relative frequency of at least ``min_support``, and estimate their counts.

    The frequency error is below ``min_support / 4`` and the reporting threshold is ``0.75 * min_support``, so every
    value at or above ``min_support`` is returned, and none below ``min_support / 2``.
    """
    threshold = 0.75 * min_support
    # The sketch counts null as an item, so reserve an extra slot for it.
    top_k = math.ceil(1 / threshold) + 1
    max_items_tracked = math.ceil(15 / min_support)
    sketch_exprs = (
        {
            "column_name": sql_text(name),
            "value_count": f"count({sql_name(name)})",
            "leaders": f"approx_top_k(string({sql_name(name)}), {top_k}, {max_items_tracked})",
        }
        for name in columns
    )
    return (
        aggregate_to_rows(coalesce_for_sketching(df), sketch_exprs)
        .selectExpr(
            "column_name",
            "value_count",
            "inline(leaders) AS (frequent_value, count_estimate)",
        )
        .where(
            col("frequent_value").isNotNull()
            & (col("count_estimate") >= threshold * col("value_count"))
        )
        .select("column_name", "frequent_value", "value_count", "count_estimate")
    )
