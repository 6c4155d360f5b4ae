"""ETL job that loads a purchase export into a star schema."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillstar.errors import DataError
from tillstar.plans.refresh import default_catalog_name
from tillstar.preparation.cleaning import CleaningReport, clean
from tillstar.quality.audit import broken_rules
from tillstar.quality.rules import get_schema_rules
from tillstar.session import run_concurrently
from tillstar.sources.catalog import recreate_tables
from tillstar.sources.database import Database, publish_star
from tillstar.sources.purchase_csv import read_purchase_files
from tillstar.sources.star_csv import write_star_csv
from tillstar.sources.tables import write_star
from tillstar.storage import new_scratch_path, write_parquet
from tillstar.warehouse.build import build_star
from tillstar.warehouse.schema import LOAD_SCHEMA, Schema
from tillstar.warehouse.star import Star

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EtlResult:
    """The result of loading a set of CSV files.

    Attributes:
        exported: the six tables, read back from their CSV export.
        warehouse: the reloaded warehouse, or None if the tables failed validation.
        broken_rules: one message per violated rule.
    """

    cleaning: CleaningReport
    exported: Star
    warehouse: Star | None
    broken_rules: list[str]

    def require_warehouse(self) -> Star:
        """Return the reloaded warehouse, or raise a :class:`DataError` listing the rule violations."""
        if self.warehouse is None:
            raise DataError(
                f"the warehouse refused the load: {'; '.join(self.broken_rules)}"
            )
        return self.warehouse


def clean_and_store_export(
    raw_df: DataFrame,
    output_dir: str,
    order_by: str = "source_row",
    one_per_customer: bool = True,
) -> tuple[Star, CleaningReport]:
    """Clean an export, build its star schema and write it as Parquet. A fatal data error aborts before any write."""
    cleaned = clean(raw_df, order_by, one_per_customer)
    return write_star(build_star(cleaned), output_dir), cleaned.report


def run_etl(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    one_per_customer: bool = True,
    schema: Schema = LOAD_SCHEMA,
    catalog_name: str | None = None,
    database: Database | None = None,
) -> EtlResult:
    """Load a directory of purchase CSV files. All outputs are overwritten, so the job is idempotent.

    Writes ``export`` (the six tables as CSV), ``rejected_lines`` and ``warehouse`` under ``output_dir``. If the
    tables fail validation against ``schema``, the export is kept and the warehouse is left unchanged.

    Args:
        catalog_name: the catalog database in which the warehouse tables are registered.
        database: an optional relational database to also publish the warehouse to.

    Raises:
        FileNotFoundError: no input was found.
        DataError: the input has an ambiguous header or a fatal data error. No output has been modified.
    """
    parsed = read_purchase_files(spark, input_path)
    purchases = parsed.rows.drop("file_name")
    star, report = clean_and_store_export(
        purchases, new_scratch_path(spark, "star"), one_per_customer=one_per_customer
    )
    # A newly built star schema has unique keys and names and no orphan rows, so only row-level rules need checking.
    row_rules = [rule for rule in get_schema_rules(schema) if rule.broken]
    exported, _, violations = run_concurrently(
        spark,
        [
            lambda: write_star_csv(star, f"{output_dir}/export"),
            lambda: write_parquet(parsed.rejected, f"{output_dir}/rejected_lines"),
            lambda: broken_rules(star, row_rules),
        ],
    )
    if violations:
        log.error(
            "the export was written, but the warehouse was not reloaded: %s",
            "; ".join(violations),
        )
        return EtlResult(report, exported, None, violations)

    warehouse_dir = f"{output_dir}/warehouse"
    warehouse = recreate_tables(
        star, catalog_name or default_catalog_name(warehouse_dir), warehouse_dir
    )
    if database is not None:
        publish_star(warehouse, database, schema)
    return EtlResult(report, exported, warehouse, [])
