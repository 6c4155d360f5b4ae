"""Data quality monitoring for the purchase feed over sliding windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, date_sub, explode, sequence

from tillstar.quality.purchases import CHECKS
from tillstar.streaming.feed import IS_LATE, deduplicate_events
from tillstar.streaming.job import StreamJob
from tillstar.streaming.sinks import VersionedTable

# Metric names and their SQL predicates, counted over deduplicated events.
EVENT_COUNTS = {"event_count": "true", **CHECKS, "late_events": IS_LATE}


def quality_monitor(feed: DataFrame, folder: str, period_days: int = 7) -> StreamJob:
    """Count deliveries, distinct events and failed checks over sliding ``sent_at`` windows that start each midnight.

    The stream aggregates by day. Daily counts are rolled up into windows at write time, so each row is
    processed once rather than once per window.
    """
    day_expr = "to_date(sent_at) AS day"
    flag_exprs = (f"{predicate} AS {name}" for name, predicate in EVENT_COUNTS.items())
    events_df = deduplicate_events(feed.selectExpr("event_id", day_expr, *flag_exprs))
    combined_df = feed.selectExpr(day_expr, "true AS deliveries").unionByName(
        events_df, allowMissingColumns=True
    )
    count_columns = ["deliveries", *EVENT_COUNTS]
    daily_counts_df = combined_df.groupBy("day").agg(
        *(count_if(name).alias(name) for name in count_columns)
    )
    table = VersionedTable(feed.sparkSession, f"{folder}/quality")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        period_starts = explode(sequence(date_sub("day", period_days - 1), "day"))
        grouped_by_period = batch_df.withColumn("period_start", period_starts).groupBy(
            "period_start"
        )
        table.write(
            grouped_by_period.agg(*(F.sum(name).alias(name) for name in count_columns)),
            batch_id,
        )

    return StreamJob(folder, daily_counts_df, write_batch, table.read, "complete")
