"""Named queries that run end-to-end jobs on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans.etl import run_etl, clean_and_store_export
from tillstar.plans.exploration import explore_exports
from tillstar.plans.maintenance import apply_pending
from tillstar.plans.publishing import (
    load_and_publish,
    publish_dashboard,
    publish_reports,
)
from tillstar.plans.refresh import refresh_warehouse, summarize_tables
from tillstar.profiling.columns import preview
from tillstar.sources.csv_archive import restore_csv_files
from tillstar.sources.tables import read_star, read_table
from tillstar.storage import resolve_output_folder, write_parquet
from tillstar.warehouse.schema import DIMENSIONS
from tillstar.warehouse.versioned import open_warehouse


def etl_csv_to_star(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the archived CSVs, build and export the star schema, load the warehouse, and return the fact table."""
    return run_etl(
        spark,
        restore_csv_files(spark, data_dir),
        resolve_output_folder(spark, output_dir),
    ).exported.fact


def etl_star_all_purchases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw export as a star schema without deduplicating, and return the denormalized purchases."""
    raw = read_table(spark, data_dir, "raw_purchases")
    star, _ = clean_and_store_export(
        raw, f"{resolve_output_folder(spark, output_dir)}/star", one_per_customer=False
    )
    dimension_columns = [
        column
        for table in DIMENSIONS
        for column in table.columns
        if column != "age_group"
    ]
    return star.purchases(*dimension_columns, match_nulls=True).selectExpr(
        "purchase_id",
        *dimension_columns,
        "season",
        "purchase_amount",
        "review_rating",
        "review_rating_imputed",
    )


def apply_pending_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all staged rows and delete requests as one version, and return the change counts per table."""
    return apply_pending(
        open_warehouse(spark, data_dir, resolve_output_folder(spark, output_dir)),
        data_dir,
    )


def warehouse_full_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the six tables, reload them as catalog tables, and return their row counts and key ranges."""
    folder = resolve_output_folder(spark, output_dir)
    warehouse = refresh_warehouse(read_star(spark, data_dir), f"{folder}/warehouse")
    write_parquet(
        preview(warehouse["dim_locations"], "location_id"), f"{folder}/first_locations"
    )
    return summarize_tables(warehouse)


def business_report_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the six business reports, and return their row counts and control totals."""
    return publish_reports(
        read_star(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all thirteen measures by gender, season and category."""
    return publish_dashboard(
        read_star(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def csv_to_reports_and_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the warehouse, reports and dashboard from the archived CSV exports, and return the control totals."""
    return load_and_publish(
        spark,
        restore_csv_files(spark, data_dir),
        resolve_output_folder(spark, output_dir),
    )
