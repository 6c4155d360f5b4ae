"""Detect distribution drift between incoming and stored purchases, even when every row is valid."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, try_divide, when

from tillstar.functions.arithmetic import safe_divide
from tillstar.storage import materialize

# Warehouse columns whose distributions should be stable across large samples of purchases.
DRIFT_COLUMNS = (
    "category",
    "location_name",
    "shipping_type",
    "payment_method",
    "size",
    "color",
    "discount_applied",
    "purchase_frequency_days",
    "loyalty_segment",
)


def compute_value_drift(
    baseline: DataFrame, incoming: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Compare each column's distribution in ``baseline`` and ``incoming``. Null counts as a value.

    Returns:
        Per column, ``new_values`` (the number of values seen only in ``incoming``), ``new_value_share`` (the
        fraction of incoming rows with such a value) and ``distance`` (the total variation distance between the
        two distributions). The distance is null if either table is empty.
    """
    string_columns = [col(name).cast("string") for name in columns]
    combined = baseline.select(*string_columns, lit(False).alias("is_new")).union(
        incoming.select(*string_columns, lit(True))
    )
    grouped = combined.unpivot("is_new", list(columns), "column_name", "value").groupBy(
        "column_name", "value"
    )
    counts = materialize(
        grouped.agg(
            count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new")
        )
    )
    baseline_count, incoming_count = (
        counts.where(col("column_name") == columns[0])
        .agg(F.sum("old"), F.sum("new"))
        .first()
    )

    is_unseen = col("old") == 0
    frequency_diff = try_divide("new", lit(incoming_count or 0)) - try_divide(
        "old", lit(baseline_count or 0)
    )
    return counts.groupBy("column_name").agg(
        count_if(is_unseen).alias("new_values"),
        safe_divide(F.sum(when(is_unseen, col("new"))), F.sum("new")).alias(
            "new_value_share"
        ),
        (F.sum(F.abs(frequency_diff)) / 2).alias("distance"),
    )
