"""Streaming sources for the purchase feed, read from the shops' upload directory or replayed from a stored table."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillstar.operators.joins import estimate_size_bytes
from tillstar.session import get_shuffle_partitions
from tillstar.sources.tables import SCHEMAS
from tillstar.storage import exists
from tillstar.streaming.job import StreamJob

IS_LATE = "sent_at > purchased_at + INTERVAL 24 HOURS"
# Maximum micro-batch input per shuffle partition, regardless of the backlog size.
BATCH_BYTES_PER_PARTITION = 32 * 2**20
REPLAY_BATCHES = 3
# Bounds on the input per task during a replay, in compressed bytes on disk.
MIN_TASK_BYTES = 2**19
MAX_TASK_BYTES = 2**30


def create_stream_reader(
    spark: SparkSession, max_batch_bytes: int | None = None
) -> DataStreamReader:
    """Create a reader that limits each micro-batch to ``max_batch_bytes`` of whole files, or one oversized file."""
    return spark.readStream.option(
        "maxBytesPerTrigger", max_batch_bytes or _get_max_batch_bytes(spark)
    )


def get_replay_batch_bytes(
    source_df: DataFrame, num_batches: int = REPLAY_BATCHES
) -> int:
    """Return the batch size that splits ``source_df`` into ``num_batches`` micro-batches, or more for large inputs."""
    # Add 20% headroom so that slightly uneven file sizes do not produce an extra, tiny batch.
    return min(
        math.ceil(1.2 * estimate_size_bytes(source_df) / num_batches),
        _get_max_batch_bytes(source_df.sparkSession),
    )


def read_feed_stream(
    spark: SparkSession, input_dir: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Read the purchase feed as a stream from the Parquet files that land in ``input_dir``."""
    return (
        create_stream_reader(spark, max_batch_bytes)
        .schema(SCHEMAS["purchase_feed"])
        .parquet(input_dir)
    )


def deduplicate_events(feed: DataFrame) -> DataFrame:
    """Deduplicate a stream by event ID. State never expires, because duplicates can arrive arbitrarily late."""
    return feed.dropDuplicates(["event_id"])


def replay_feed(
    spark: SparkSession,
    path: str,
    job_factory: Callable[[DataFrame, str], StreamJob],
    folder: str,
    columns: Sequence[str] = ("*",),
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the feed stored at ``path`` through a streaming job in ``folder`` and return the job's result.

    Each micro-batch reads a subset of the feed's files. If there are fewer files than ``num_batches``, the required
    ``columns`` are first rewritten into smaller files. Subsequent calls resume from the checkpoint.
    """
    feed = spark.read.schema(SCHEMAS["purchase_feed"]).parquet(path)
    size_bytes = estimate_size_bytes(feed)
    target_parallelism = min(
        math.ceil(size_bytes / MIN_TASK_BYTES), spark.sparkContext.defaultParallelism
    )
    num_tasks = max(target_parallelism, math.ceil(size_bytes / MAX_TASK_BYTES), 1)
    if len(feed.inputFiles()) < num_batches:
        path = f"{folder}/inbox"
        if not exists(spark, f"{path}/_SUCCESS"):
            rows_per_file = math.ceil(feed.count() / (num_batches * num_tasks))
            feed.select(*columns).write.option(
                "maxRecordsPerFile", rows_per_file
            ).parquet(path, mode="overwrite")
        feed = spark.read.schema(feed.schema).parquet(path)
    stream_df = read_feed_stream(
        spark, path, get_replay_batch_bytes(feed, num_batches)
    ).select(*columns)
    return job_factory(stream_df, folder).catch_up(state_partitions=num_tasks)


def _get_max_batch_bytes(spark: SparkSession) -> int:
    return BATCH_BYTES_PER_PARTITION * get_shuffle_partitions(spark)
