"""Build a wide table for exploration from an export, without deduplication or validation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tillstar.functions.features import AGE_GROUPS, frequency_to_days
from tillstar.operators.quantiles import ValueCounts
from tillstar.preparation.cleaning import REDUNDANT_COLUMN, normalize_column_names
from tillstar.preparation.enrichment import quantile_bin
from tillstar.preparation.imputation import MedianImputer
from tillstar.profiling.columns import count_nulls, profile_columns
from tillstar.session import run_concurrently, create_small_dataframe
from tillstar.storage import write_parquet

_COMPUTED_COLUMNS = ("review_rating", "age_group", "purchase_frequency_days")
_MATCH_COLUMN = "_agrees"


def flatten(raw: DataFrame, row_id: str = "source_row") -> DataFrame:
    """Impute ratings by category, add age quartile groups and frequency in days, and drop the promo column.

    Unlike in the warehouse, missing ratings without a category median and unknown frequencies remain null.
    """
    raw = normalize_column_names(raw)
    imputer, age_group = run_concurrently(
        raw.sparkSession,
        [
            lambda: MedianImputer.fit(raw),
            lambda: quantile_bin("age", ValueCounts.of(raw, "age"), AGE_GROUPS),
        ],
    )
    frequency_days = frequency_to_days("frequency_of_purchases", default=None)
    imputed = imputer.apply(raw.drop(REDUNDANT_COLUMN), row_id)
    return imputed.withColumns(
        {"age_group": age_group, "purchase_frequency_days": frequency_days}
    )


def replace_flat_table(
    raw: DataFrame, path: str, row_id: str = "source_row"
) -> DataFrame:
    """Overwrite the flat table at ``path`` and return it.

    Also writes a report to ``<path>_report`` with the columns ``finding``, ``column_name`` and ``row_count``.
    It lists each column's null counts (``missing_before``, ``missing_after``) and the number of mismatches between
    the dropped promo column and the discount column (``differs_from_discount``).
    """
    raw, spark = normalize_column_names(raw), raw.sparkSession
    # Null unless the two columns match, so one null-count pass covers both missing values and mismatches.
    match_flag = {
        _MATCH_COLUMN: when(col("discount_applied") == col(REDUNDANT_COLUMN), True)
    }
    flagged = raw.withColumns(match_flag) if REDUNDANT_COLUMN in raw.columns else raw
    tasks = [
        lambda: write_parquet(flatten(raw, row_id), path),
        lambda: count_nulls(flagged),
    ]
    flat, nulls_before = run_concurrently(spark, tasks)
    findings = (
        [("differs_from_discount", REDUNDANT_COLUMN, nulls_before.pop(_MATCH_COLUMN))]
        if _MATCH_COLUMN in nulls_before
        else []
    )
    passthrough_nulls = {
        name: nulls_before[name]
        for name in flat.columns
        if name in nulls_before and name not in _COMPUTED_COLUMNS
    }
    for finding, counts in (
        ("missing_before", nulls_before),
        ("missing_after", passthrough_nulls),
    ):
        findings += [(finding, *entry) for entry in counts.items()]
    computed_nulls = profile_columns(flat.select(*_COMPUTED_COLUMNS)).select(
        lit("missing_after"), "column_name", "null_count"
    )
    report = create_small_dataframe(
        spark, findings, "finding string, column_name string, row_count bigint"
    ).coalesce(1)
    write_parquet(report.union(computed_nulls), f"{path}_report")
    return flat
