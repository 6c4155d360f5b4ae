"""Partitioned, sorted storage layouts that replace database indexes.

Partition pruning lets a query skip most files. Rows are sorted within each partition so that Parquet statistics can
skip most of the remaining data. Rows are range-partitioned on a key that ends in the purchase id, which spreads a
skewed season or customer across many tasks and files.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from tillstar.session import run_concurrently
from tillstar.warehouse.schema import CUSTOMERS, FACT, LOAD_SCHEMA, SEASONS
from tillstar.warehouse.star import Star

_OTHER_SEASONS_PARTITION = "other"


@dataclass(frozen=True)
class SeasonLayout:
    """The fact table, partitioned by season and sorted by amount and loyalty segment.

    Unknown season values share one partition. The season is also stored as a data column, so its value never has
    to round-trip through a directory name.
    """

    spark: SparkSession
    path: str

    def write(self, fact: DataFrame) -> None:
        """Write the fact table, overwriting any existing data."""
        partition = when(col("season").isin(*SEASONS), col("season")).otherwise(
            _OTHER_SEASONS_PARTITION
        )
        sort_key = [
            "season_folder",
            "purchase_amount",
            "loyalty_segment",
            "purchase_id",
        ]
        _write_sorted(fact.withColumn("season_folder", partition), self.path, sort_key)

    def read(self, seasons: Sequence[str] | None = None) -> DataFrame:
        """Read the purchases, optionally filtered to exact matches of ``seasons``."""
        df = self.spark.read.schema(
            f"{LOAD_SCHEMA[FACT].ddl}, season_folder string"
        ).parquet(self.path)
        if seasons is not None:
            partitions = [
                season if season in SEASONS else _OTHER_SEASONS_PARTITION
                for season in seasons
            ]
            df = df.where(
                col("season_folder").isin(partitions)
                & col("season").isin(list(seasons))
            )
        return df.drop("season_folder")


@dataclass(frozen=True)
class CustomerLayout:
    """The fact and customer tables, hash-partitioned by customer into ``buckets`` partitions and sorted by customer."""

    spark: SparkSession
    path: str
    buckets: int = 16

    def write(self, star: Star) -> None:
        """Write both tables, overwriting any existing data."""
        run_concurrently(
            self.spark,
            (partial(self._write, name, star[name]) for name in (CUSTOMERS, FACT)),
        )

    def read(self, name: str, customer_id: int | None = None) -> DataFrame:
        """Read the fact or customer table, optionally filtered to one customer."""
        df = self.spark.read.schema(
            f"{LOAD_SCHEMA[name].ddl}, customer_bucket int"
        ).parquet(f"{self.path}/{name}")
        if customer_id is not None:
            lookup_key = lit(customer_id).cast("bigint")
            df = df.where(
                (col("customer_bucket") == self._bucket(lookup_key))
                & (col("customer_id") == lookup_key)
            )
        return df.drop("customer_bucket")

    def _write(self, name: str, df: DataFrame) -> None:
        sort_key = list(
            dict.fromkeys(["customer_bucket", "customer_id", LOAD_SCHEMA[name].key])
        )
        bucketed = df.withColumn("customer_bucket", self._bucket(col("customer_id")))
        _write_sorted(bucketed, f"{self.path}/{name}", sort_key)

    def _bucket(self, customer_id: Column) -> Column:
        return pmod(xxhash64(customer_id), lit(self.buckets)).cast("int")


def _write_sorted(df: DataFrame, path: str, sort_key: Sequence[str]) -> None:
    """Write ``df`` as Parquet, sorted by ``sort_key`` and partitioned by the first sort column."""
    sorted_df = df.repartitionByRange(*sort_key).sortWithinPartitions(*sort_key)
    # Force static overwrite regardless of the session setting, so that stale partitions are removed.
    sorted_df.write.partitionBy(sort_key[0]).option(
        "partitionOverwriteMode", "static"
    ).parquet(path, mode="overwrite")
