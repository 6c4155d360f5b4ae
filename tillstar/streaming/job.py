"""Runner for streaming queries that maintain output tables."""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstar.session import overridden

# Duplicates can arrive arbitrarily late, so state grows without bound. RocksDB keeps it off-heap, and changelog
# checkpointing makes checkpoint cost proportional to each batch's changes rather than the total state size.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A streaming query copies the session config on startup, so queries must not start concurrently.
_START_LOCK = threading.Lock()


@dataclass(frozen=True, eq=False)
class StreamJob:
    """A streaming DataFrame with its ``foreachBatch`` writer and result reader.

    Attributes:
        folder: directory for the job's checkpoint and tables. The job resumes from any existing checkpoint there.
        write: writes one micro-batch. It is called again after a restart if the batch was interrupted.
        read: returns the job's current result.
    """

    folder: str
    updates: DataFrame
    write: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]
    output_mode: str = "append"

    def start(
        self, trigger_interval: str | None = None, state_partitions: int | None = None
    ) -> StreamingQuery:
        """Start the query with a ``trigger_interval`` such as ``"1 minute"``, or an ``availableNow`` trigger if unset.

        ``state_partitions`` overrides the session's shuffle partition count. It cannot change after the first run.
        """
        settings = dict(STATE_SETTINGS)
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        writer = self.updates.writeStream.outputMode(self.output_mode).foreachBatch(
            self.write
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        with _START_LOCK, overridden(self.updates.sparkSession, settings):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self, state_partitions: int | None = None) -> DataFrame:
        """Process all available input and return the result."""
        self.start(state_partitions=state_partitions).awaitTermination()
        return self.read()
