"""Idempotent Parquet sinks that apply each micro-batch exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstar.operators.joins import estimate_size_bytes
from tillstar.sources.versions import VersionedStore
from tillstar.storage import exists

_ROWS = "rows"


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table with one ``batch=<id>`` partition per micro-batch. A retried batch overwrites its own partition."""

    spark: SparkSession
    path: str
    schema: StructType | str

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its partition."""
        batch_df.write.parquet(f"{self.path}/batch={batch_id}", mode="overwrite")

    def read(self) -> DataFrame:
        """Read all batches written so far."""
        paths = [self.path] if exists(self.spark, self.path) else []
        return self.spark.read.schema(self.schema).parquet(*paths).drop("batch")


@dataclass(frozen=True)
class VersionedTable:
    """A table that commits a new version for each micro-batch.

    Without ``merge``, each batch overwrites the table. With it, each batch is merged into the existing rows. Small
    tables are rewritten immediately (copy-on-write). Large tables append the batch as a new part (merge-on-read)
    and are compacted once they reach ``max_parts`` parts, which avoids a full rewrite on every batch.

    Attributes:
        merge: reduces rows to one per key, preserving the columns. Merging incrementally must give the same
            result as merging all rows at once.
    """

    spark: SparkSession
    path: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    small_bytes: int = 256 * 2**20
    max_parts: int = 16

    def initialize(self, df: DataFrame) -> None:
        """Seed the table with ``df`` if it does not exist yet."""
        store = VersionedStore(self.spark, self.path)
        if _ROWS not in store:
            store.commit(replace={_ROWS: df})

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch unless it was already committed before a restart. Expects one row per key."""
        store = VersionedStore(batch_df.sparkSession, self.path)
        if batch_id <= store.last_batch:
            # Force evaluation with a no-op write, as the state store only advances when the batch is computed.
            batch_df.write.format("noop").mode("overwrite").save()
        elif self.merge is None or _ROWS not in store:
            store.commit(replace={_ROWS: batch_df}, batch_id=batch_id)
        elif (
            estimate_size_bytes(existing_df := store.read(_ROWS)) <= self.small_bytes
            or store.parts(_ROWS) >= self.max_parts
        ):
            store.commit(
                replace={_ROWS: self.merge(existing_df.unionByName(batch_df))},
                batch_id=batch_id,
            )
        else:
            store.commit(append={_ROWS: batch_df}, batch_id=batch_id)

    def read(self) -> DataFrame:
        """Read the latest version of the table, with one row per key."""
        store = VersionedStore(self.spark, self.path)
        if _ROWS not in store:
            raise FileNotFoundError(f"nothing has been published at {self.path} yet")
        return (
            self.merge(store.read(_ROWS))
            if store.parts(_ROWS) > 1
            else store.read(_ROWS)
        )
