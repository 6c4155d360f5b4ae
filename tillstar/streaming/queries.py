"""Named queries that replay a data directory's feed or CSV exports through a streaming job and return its result.

Repeated calls with the same ``output_dir`` resume from the existing checkpoint.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.csv_archive import is_restored, write_csv_files
from tillstar.sources.tables import read_star, read_table, table_path
from tillstar.storage import resolve_output_folder
from tillstar.streaming.customers import first_purchases, lifetime_spend
from tillstar.streaming.feed import replay_feed, get_replay_batch_bytes
from tillstar.streaming.ingest import cleaned_events, csv_arrivals
from tillstar.streaming.job import StreamJob
from tillstar.streaming.monitor import quality_monitor
from tillstar.streaming.sales import category_leaderboard, daily_sales, shipping_report

_SALE_COLUMNS = ("event_id", "purchase_amount")


def stream_csv_folder_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the archived CSV exports to a watched directory, ingest each once, and return a per-file summary."""
    folder = f"{resolve_output_folder(spark, output_dir)}/csv_arrivals"
    input_dir = f"{folder}/inbox"
    if not is_restored(spark, input_dir):
        write_csv_files(read_table(spark, data_dir, "csv_lines"), input_dir)
    return csv_arrivals(
        spark,
        input_dir,
        folder,
        get_replay_batch_bytes(spark.read.text(input_dir, recursiveFileLookup=True)),
    ).catch_up()


def stream_clean_to_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and enrich incoming purchases, and return both accepted and quarantined records."""
    job_factory = partial(cleaned_events, star=read_star(spark, data_dir))
    return _run_replay(
        spark, data_dir, output_dir, "cleaned_events", job_factory, ["*"]
    ).select(
        "event_id",
        "outcome",
        "customer_id",
        "purchase_amount",
        "review_rating",
        "review_rating_imputed",
        "discount_applied",
        "purchase_frequency_days",
        "estimated_clv",
        "loyalty_segment",
    )


def stream_first_purchase(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each customer's earliest purchase, even when events arrive out of order."""
    columns = [*_SALE_COLUMNS, "customer_id", "item_purchased", "category"]
    return _run_replay(
        spark, data_dir, output_dir, "first_purchases", first_purchases, columns
    )


def stream_daily_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily sales per category, reporting late purchases separately."""
    columns = [*_SALE_COLUMNS, "purchased_at", "sent_at", "category"]
    return _run_replay(spark, data_dir, output_dir, "daily_sales", daily_sales, columns)


def stream_shipping_economics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the shipping report, joining each purchase to the customer dimension."""
    job_factory = partial(shipping_report, star=read_star(spark, data_dir))
    columns = [*_SALE_COLUMNS, "customer_id", "shipping_type", "review_rating"]
    return _run_replay(
        spark, data_dir, output_dir, "shipping_report", job_factory, columns
    )


def stream_customer_spend_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each customer's lifetime order count and spend, seeded from the warehouse."""
    job_factory = partial(lifetime_spend, star=read_star(spark, data_dir))
    return _run_replay(
        spark,
        data_dir,
        output_dir,
        "lifetime_spend",
        job_factory,
        [*_SALE_COLUMNS, "customer_id", "purchased_at"],
    )


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the feed's data quality over seven-day sliding windows."""
    columns = [*_SALE_COLUMNS, "purchased_at", "sent_at", "age", "review_rating"]
    return _run_replay(
        spark, data_dir, output_dir, "quality_monitor", quality_monitor, columns
    )


def stream_category_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain category rankings per season, with the discounted sales ratio and sales target status."""
    columns = [*_SALE_COLUMNS, "season", "category", "discount_applied"]
    return _run_replay(
        spark,
        data_dir,
        output_dir,
        "category_leaderboard",
        category_leaderboard,
        columns,
    )


def _run_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    job_name: str,
    job_factory: Callable[[DataFrame, str], StreamJob],
    columns: Sequence[str],
) -> DataFrame:
    folder = f"{resolve_output_folder(spark, output_dir)}/{job_name}"
    return replay_feed(
        spark, table_path(data_dir, "purchase_feed"), job_factory, folder, columns
    )
