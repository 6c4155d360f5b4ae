"""Exploratory profiling of raw CSV exports, before any validation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstar.preparation.flat_table import replace_flat_table
from tillstar.profiling.columns import describe_numbers, describe_texts, profile_columns
from tillstar.session import run_concurrently
from tillstar.sources.database import Database, replace_table
from tillstar.sources.purchase_csv import find_extra_columns, read_purchase_files
from tillstar.storage import write_parquet

PROFILERS = {
    "columns": profile_columns,
    "numbers": describe_numbers,
    "texts": describe_texts,
}
FLAT_TABLE = "customer"


def explore_exports(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    database: Database | None = None,
    table: str = FLAT_TABLE,
) -> DataFrame:
    """Profile a directory of purchase CSV files and build a single flat table for analysts.

    Shop-specific columns are kept as strings. Under ``output_dir``, the job overwrites ``profile/columns``,
    ``profile/numbers``, ``profile/texts``, ``rejected_lines``, ``flat_customers`` and ``flat_customers_report``.
    If ``database`` is given, its ``table`` is also overwritten with the flat table.

    Returns:
        Per-column null counts in the exports and in the flat table. A count is null if that side lacks the column.
    """
    parsed = read_purchase_files(
        spark, input_path, find_extra_columns(spark, input_path)
    )
    raw = parsed.rows.drop("file_name")

    def write_profile(name: str) -> DataFrame:
        return write_parquet(
            PROFILERS[name](raw.drop("source_row")), f"{output_dir}/profile/{name}"
        )

    jobs = [partial(write_profile, name) for name in PROFILERS]
    jobs.append(partial(write_parquet, parsed.rejected, f"{output_dir}/rejected_lines"))
    profile, *_, flat = run_concurrently(
        spark, [*jobs, partial(replace_flat_table, raw, f"{output_dir}/flat_customers")]
    )
    if database is not None:
        replace_table(flat, database, table)
    nulls_before = profile.selectExpr("column_name", "null_count AS missing_before")
    nulls_after = profile_columns(flat.drop("source_row")).selectExpr(
        "column_name", "null_count AS missing_after"
    )
    return nulls_before.join(nulls_after, "column_name", "full")
