"""Publish the business reports and the dashboard table."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tillstar.measures.evaluation import evaluate
from tillstar.plans.etl import run_etl
from tillstar.reports import merchandising, operations, pareto, rfm
from tillstar.session import run_concurrently
from tillstar.storage import write_parquet
from tillstar.warehouse.star import Star

# Maps each report's folder name to its builder and the column summed to reconcile it with the warehouse.
REPORTS = {
    "pareto_tiers": (pareto.revenue_tiers, "total_revenue_generated"),
    "rfm_segments": (rfm.segment_sizes, "customer_count"),
    "seasonal_rank_shift": (merchandising.rank_shifts, "current_season_revenue"),
    "size_color_demand": (merchandising.size_demand, "total_sales"),
    "promo_nps_matrix": (operations.promotion_matrix, "total_revenue"),
    "shipping_economics": (operations.shipping_comparison, "shipment_volume"),
}
DASHBOARD_GROUP_COLUMNS = ("gender", "season", "category")


def publish_reports(star: Star, output_dir: str) -> DataFrame:
    """Write each sorted report to ``<output_dir>/reports/<name>`` and return its row count and control total."""

    def publish_report(name: str) -> DataFrame:
        build_report, control_column = REPORTS[name]
        return write_parquet(
            build_report(star), f"{output_dir}/reports/{name}"
        ).selectExpr(
            f"'{name}' AS report",
            "count(*) AS row_count",
            f"CAST(coalesce(sum({control_column}), 0) AS decimal(22,2)) AS control_total",
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            star.spark, (partial(publish_report, name) for name in REPORTS)
        ),
    )


def publish_dashboard(star: Star, output_dir: str) -> DataFrame:
    """Overwrite ``<output_dir>/dashboard`` with all measures by gender, season and category, and return it."""
    return write_parquet(
        evaluate(star, by=DASHBOARD_GROUP_COLUMNS), f"{output_dir}/dashboard"
    )


def load_and_publish(
    spark: SparkSession, input_path: str, output_dir: str, **etl_options
) -> DataFrame:
    """Load CSV files into the warehouse, publish the reports and dashboard, and return the control totals.

    Every stage overwrites its outputs, so a run interrupted between stages can safely be rerun.

    Raises:
        DataError: the input is invalid or the warehouse load was rejected. No reports are published.
    """
    warehouse = run_etl(
        spark, input_path, output_dir, **etl_options
    ).require_warehouse()
    tasks = (
        partial(publish, warehouse, output_dir)
        for publish in (publish_reports, publish_dashboard)
    )
    control_totals, _ = run_concurrently(spark, tasks)
    return control_totals
