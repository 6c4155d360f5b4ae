"""Streaming ingestion jobs that append purchases to tables and quarantine invalid records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from tillstar.functions.arithmetic import money_or_zero
from tillstar.preparation.cleaning import normalize_flags
from tillstar.preparation.enrichment import add_features
from tillstar.preparation.imputation import MedianImputer
from tillstar.quality.purchases import CHECKS
from tillstar.session import run_concurrently
from tillstar.sources.csv_text import scan_lines
from tillstar.sources.purchase_csv import parse_lines
from tillstar.sources.tables import PURCHASE_DDL
from tillstar.storage import cached, new_scratch_path
from tillstar.streaming.feed import create_stream_reader, deduplicate_events
from tillstar.streaming.job import StreamJob
from tillstar.streaming.sinks import AppendOnlyTable
from tillstar.warehouse.star import Star

OUTCOME = f"""CASE WHEN {CHECKS["bad_amounts"]} THEN 'bad_amount'
                   WHEN {CHECKS["bad_ratings"]} THEN 'bad_rating'
                   ELSE 'accepted' END"""


def cleaned_events(feed: DataFrame, folder: str, star: Star) -> StreamJob:
    """Deduplicate, clean and enrich events, and append each to the ``accepted`` or ``quarantine`` table.

    Missing ratings are imputed from the warehouse's observed ratings, so imputed values do not depend
    on micro-batch boundaries. The job's result is the union of both tables, distinguished by ``outcome``.
    """
    spark = feed.sparkSession
    imputer = MedianImputer.fit(
        star.purchases("category").where("NOT review_rating_imputed")
    )
    fallback_median = imputer.known_median
    events_df = normalize_flags(
        deduplicate_events(feed).withColumn("outcome", expr(OUTCOME))
    )
    schema = add_features(events_df).schema
    accepted_table, quarantine_table = (
        AppendOnlyTable(spark, f"{folder}/{name}", schema)
        for name in ("accepted", "quarantine")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            enriched_df = add_features(
                imputer.apply(batch_df, "event_id", fallback_median)
            )
            accepted_table.write(enriched_df.where("outcome = 'accepted'"), batch_id)
            quarantine_table.write(enriched_df.where("outcome != 'accepted'"), batch_id)

    return StreamJob(
        folder,
        events_df,
        write_batch,
        lambda: accepted_table.read().union(quarantine_table.read()),
    )


def csv_arrivals(
    spark: SparkSession,
    input_dir: str,
    folder: str,
    bytes_per_arrival: int | None = None,
) -> StreamJob:
    """Ingest each CSV file that lands under ``input_dir`` into the ``purchases`` table exactly once.

    Lines with extra fields are written to ``rejected_lines``. The job's result is a per-file load summary.
    """
    purchases_table = AppendOnlyTable(
        spark, f"{folder}/purchases", f"file_name string, {PURCHASE_DDL}"
    )
    rejected_table = AppendOnlyTable(
        spark, f"{folder}/rejected_lines", "file_name string, line_text string"
    )
    # Reuse one directory for all batches so that a long-running job does not exhaust scratch space.
    scratch_dir = new_scratch_path(spark, "arrival")

    def write_batch(lines_df: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(lines_df, input_dir, scratch_dir)
        outputs = {
            purchases_table: parsed.rows.drop("source_row"),
            rejected_table: parsed.rejected,
        }
        run_concurrently(
            spark, (partial(table.write, df, batch_id) for table, df in outputs.items())
        )

    reader = create_stream_reader(spark, bytes_per_arrival)
    return StreamJob(
        folder,
        scan_lines(reader, input_dir),
        write_batch,
        lambda: _summarize_files(purchases_table.read(), rejected_table.read()),
    )


def _summarize_files(purchases_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    lines_df = purchases_df.unionByName(
        rejected_df.selectExpr("file_name", "true AS rejected"),
        allowMissingColumns=True,
    )
    return lines_df.groupBy("file_name").agg(
        expr("count_if(rejected IS NULL) AS loaded_rows"),
        count("rejected").alias("rejected_lines"),
        expr("count_if(rejected IS NULL AND review_rating IS NULL) AS missing_ratings"),
        count_distinct("customer_id").alias("customers"),
        money_or_zero(F.sum("purchase_amount")).alias("amount_total"),
    )
