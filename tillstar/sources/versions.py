"""Atomic commits across multiple Parquet tables.

Data is always written to new directories. Each version has a small JSON manifest that lists the directories of
each table. The manifest is written last, so readers never see the partial output of a failed job.
"""

import json
import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstar.session import run_concurrently
from tillstar.storage import exists, publish_text, read_text


class VersionedStore:
    """A snapshot of the tables under ``path`` at ``version``, or the latest version by default. Versions start at 1."""

    def __init__(self, spark: SparkSession, path: str, version: int | None = None):
        self.spark = spark
        self.path = path
        self.version = self._newest_version() if version is None else version
        manifest = (
            json.loads(read_text(spark, self._listing_path(self.version)))
            if self.version
            else {}
        )
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self.last_batch: int = manifest.get("last_batch", -1)

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str) -> DataFrame:
        """Read a snapshot of a table. Later commits do not affect the returned DataFrame."""
        entry = self._tables[name]
        data_paths = (f"{self.path}/{part_dir}" for part_dir in entry["folders"])
        return self.spark.read.schema(StructType.fromJson(entry["schema"])).parquet(
            *data_paths
        )

    def parts(self, name: str) -> int:
        """Return the number of data directories (one per write) in a table, or 0 if it does not exist."""
        return len(self._tables[name]["folders"]) if name in self else 0

    def commit(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Commit the next version, overwriting the tables in ``replace`` and appending to those in ``append``.

        Other tables are unchanged. Streaming jobs pass ``batch_id`` and recover it from ``last_batch`` after a restart.

        Raises:
            FileExistsError: a concurrent job has already committed this version.
        """
        replace, append = replace or {}, append or {}
        version = self.version + 1
        tables = dict(self._tables)
        writes = []
        for is_append, updates in ((False, replace), (True, append)):
            for name, df in updates.items():
                part_dir = f"{name}/{version:08d}-{uuid.uuid4().hex[:8]}"
                empty_entry = {"schema": df.schema.jsonValue(), "folders": []}
                base_entry = tables.get(name, empty_entry) if is_append else empty_entry
                tables[name] = {
                    **base_entry,
                    "folders": [*base_entry["folders"], part_dir],
                }
                writes.append(partial(df.write.parquet, f"{self.path}/{part_dir}"))
        run_concurrently(self.spark, writes)

        last_batch = self.last_batch if batch_id is None else batch_id
        publish_text(
            self.spark,
            self._listing_path(version),
            json.dumps({"tables": tables, "last_batch": last_batch}),
        )
        self.version, self._tables, self.last_batch = version, tables, last_batch

    def _listing_path(self, version: int) -> str:
        return f"{self.path}/_versions/{version:08d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no directory listing is needed."""
        version, stride = 0, 1
        while stride:
            if exists(self.spark, self._listing_path(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version
