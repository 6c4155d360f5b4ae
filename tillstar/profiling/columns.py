"""Exact column profiles for any table. Each profile processes all of its columns in the same pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, nullifzero
from pyspark.sql.types import DataType, NumericType, StringType

from tillstar.functions.text import sql_name, sql_text
from tillstar.operators.groups import aggregate_to_rows, most_frequent
from tillstar.operators.quantiles import ValueCounts

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def columns_of_type(df: DataFrame, data_type: type[DataType]) -> list[str]:
    """Return the names of the columns whose type is ``data_type`` or a subclass of it."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    value_type: str,
    id_columns: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``id_columns``, ``column_name`` and ``value``, dropping null values."""
    values = [col(sql_name(name)).cast(value_type).alias(name) for name in columns]
    return df.unpivot(list(id_columns), values, "column_name", "value").where(
        "value IS NOT NULL"
    )


def preview(df: DataFrame, order_by: str, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows ordered by ``order_by``.

    The cutoff is computed from the sort column alone, so other columns are read only from the matching row groups.
    """
    sort_key = col(order_by)
    first_keys = df.select(sort_key).orderBy(sort_key).take(num_rows)
    cutoff = first_keys[-1][0] if first_keys else None
    return (
        df.where(sort_key.isNull() | (sort_key <= cutoff))
        .orderBy(sort_key)
        .limit(num_rows)
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, non-null count and null count."""
    return aggregate_to_rows(
        df,
        (
            {
                "column_name": sql_text(name),
                "column_position": str(position),
                "data_type": sql_text(data_type),
                "non_null_count": f"count({sql_name(name)})",
                "null_count": f"count(*) - count({sql_name(name)})",
            }
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        ),
    )


def count_nulls(df: DataFrame) -> dict[str, int]:
    """Return the null count of each column."""
    return {row.column_name: row.null_count for row in profile_columns(df).collect()}


def describe_numbers(df: DataFrame) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and exact interpolated quartiles of each numeric column."""
    columns = columns_of_type(df, NumericType)
    stats = aggregate_to_rows(df, (_summary_stats_sql(name) for name in columns))
    quartiles = ValueCounts.of(
        unpivot_columns(df, columns, "double"), "value", ["column_name"]
    ).quantiles(QUARTILES)
    summary = stats.join(quartiles, "column_name", "left")
    return summary.select(
        "column_name",
        "value_count",
        "mean_value",
        "std_dev",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def describe_texts(df: DataFrame) -> DataFrame:
    """Return the count, distinct count and mode (the lowest value on ties) of each string column."""
    columns = columns_of_type(df, StringType)
    counts = (
        unpivot_columns(df, columns, "string").groupBy("column_name", "value").count()
    )
    placeholder_rows = df.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(columns)), lit(None), lit(0)
    )
    return (
        counts.union(placeholder_rows)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("value_count"),
            count("value").alias("distinct_count"),
            most_frequent("value", "count").alias("top_value"),
            nullifzero(F.max("count")).alias("top_count"),
        )
    )


def compare_columns(df: DataFrame, left_column: str, right_column: str) -> DataFrame:
    """Return a one-row summary of mismatches between two columns. A null in either or both counts as a mismatch."""
    is_equal = col(left_column) == col(right_column)
    mismatch_count = count("*") - count_if(is_equal)
    return df.agg(
        count("*").alias("row_count"),
        mismatch_count.alias("mismatch_count"),
        count_if(is_equal.isNull()).alias("null_mismatch_count"),
        (mismatch_count == 0).alias("all_equal"),
    )


def _summary_stats_sql(name: str) -> dict[str, str]:
    value = f"double({sql_name(name)})"
    return {
        "column_name": sql_text(name),
        "value_count": f"count({value})",
        "mean_value": f"avg({value})",
        "std_dev": f"stddev_samp({value})",
        "min_value": f"min({value})",
        "max_value": f"max({value})",
    }
