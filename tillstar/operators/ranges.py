"""Range partitioning of a sort key into contiguous ranges of similar size.

The bounds are sampled and embedded in the query plan as literals, so range assignment is deterministic when a
partition is recomputed. They only affect load balancing, never results.
"""

import itertools
import json
import math
import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    get,
    inline,
    lit,
    spark_partition_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from tillstar.session import get_shuffle_partitions

RANGE = "_range"
MIN_RANGE_ROWS_SETTING = "spark.tillstar.minRowsPerRange"
MIN_RANGE_ROWS = 10_000
MAX_RANGE_ROWS = 4_000_000
MAX_RANGES = 50_000
RANGES_PER_PARTITION = 16
SAMPLES_PER_RANGE = 20
_RANGE_KEY_COLUMN = "_range_key"


@dataclass(frozen=True)
class KeyRanges:
    """Key ranges defined by ascending, JSON-encoded ``bounds``. Range n covers ``(bounds[n - 1], bounds[n]]``."""

    key_type: StructType
    bounds: tuple[str, ...]

    @classmethod
    def sample(
        cls,
        keys_df: DataFrame,
        row_count: int,
        ranges_per_partition: int = RANGES_PER_PARTITION,
    ) -> Self:
        """Sample ranges from a DataFrame of key columns only: several per shuffle partition, given enough rows."""
        spark = keys_df.sparkSession
        target_ranges = max(
            ranges_per_partition * get_shuffle_partitions(spark),
            row_count // MAX_RANGE_ROWS,
        )
        max_useful_ranges = math.ceil(
            row_count / int(spark.conf.get(MIN_RANGE_ROWS_SETTING, str(MIN_RANGE_ROWS)))
        )
        num_ranges = min(target_ranges, max_useful_ranges, MAX_RANGES)
        if num_ranges <= 1:
            return cls(keys_df.schema, ())
        sample_size = num_ranges * SAMPLES_PER_RANGE
        sample = keys_df.sample(min(1.0, sample_size / row_count), seed=0).dropna(
            how="all"
        )
        sorted_sample = sample.orderBy(*keys_df.columns).limit(2 * sample_size)
        json_keys = [
            row[0] for row in sorted_sample.select(to_json(struct("*"))).collect()
        ]
        bounds = (
            json_keys[index * len(json_keys) // num_ranges]
            for index in range(1, num_ranges)
            if json_keys
        )
        return cls(keys_df.schema, tuple(dict.fromkeys(bounds)))

    def __len__(self) -> int:
        return len(self.bounds) + 1

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's 0-based range id as the ``RANGE`` column.

        To filter by range, use :meth:`holds`. Spark would push a predicate on the id down through every step of
        the binary search, doubling the size of the expression each time.
        """
        assigned = df.withColumns(
            {_RANGE_KEY_COLUMN: self._unwrapped(self.key), RANGE: lit(0)}
        )
        for step in self._search_steps:
            assigned = assigned.withColumn(RANGE, step)
        return assigned.drop(_RANGE_KEY_COLUMN)

    def distribute(self, df: DataFrame) -> DataFrame:
        """:meth:`assign` ranges and distribute them round-robin over partitions, which balances better than hashing."""
        if not self.bounds:
            # The row count is known to fit in one task. Repartitioning explicitly avoids Spark's warning about
            # an unpartitioned window moving all data to a single partition.
            return df.repartition(1).withColumn(RANGE, spark_partition_id())
        return self.assign(df).repartitionById(
            min(len(self), get_shuffle_partitions(df.sparkSession)), RANGE
        )

    def holds(self, range_id: int) -> Column:
        """Return a predicate matching the rows in the given range."""
        lower = self.bounds[max(range_id - 1, 0) : range_id]
        upper = self.bounds[range_id : range_id + 1]
        filters = [
            *(self.key > self.literal(key) for key in lower),
            *(self.key <= self.literal(key) for key in upper),
        ]
        if lower and upper:
            # Check the bounds' common prefix columns first to eliminate most rows before any struct is built.
            low, high = (json.loads(key, parse_float=str) for key in lower + upper)
            common_prefix = itertools.takewhile(
                lambda name: low.get(name) == high.get(name), self.key_type.names
            )
            filters = [
                *(
                    col(name).eqNullSafe(self.literal(upper[0])[name])
                    for name in common_prefix
                ),
                *filters,
            ]
        return reduce(operator.and_, filters, lit(True))

    def literal(self, json_key: str) -> Column:
        """Convert a JSON-encoded key to a literal column."""
        return from_json(lit(json_key), self.key_type)

    def bound_rows(self, spark: SparkSession, columns: Sequence[str]) -> DataFrame:
        """Return the given key columns of each bound. The result has fewer than ``MAX_RANGES`` rows."""
        return (
            spark.range(0, 1, 1, 1)
            .select(inline(array_literal(self.bounds, self.key_type)))
            .select(*columns)
        )

    @cached_property
    def key(self) -> Column:
        """The sort key as a struct column."""
        return struct(*self.key_type.names)

    @cached_property
    def _search_steps(self) -> list[Column]:
        """A binary search unrolled into one projection per level. Unlike a loop in a lambda, this supports codegen."""
        depth = max(len(self.bounds).bit_length(), 1)
        padded = [*self.bounds, *["null"] * (2**depth - len(self.bounds))]
        strides = (2**level for level in range(depth, 0, -1))
        levels = (
            array_literal(padded[stride // 2 - 1 :: stride], self.key_type)
            for stride in strides
        )
        key = col(_RANGE_KEY_COLUMN)
        lower_half = expr(f"2 * {RANGE}")
        upper_half = expr(f"2 * {RANGE} + 1")
        pivots = (get(self._unwrapped(level), RANGE) for level in levels)
        return [when(pivot < key, upper_half).otherwise(lower_half) for pivot in pivots]

    def _unwrapped(self, keys: Column) -> Column:
        """Unwrap single-column keys for faster comparison. Nulls still sort first, as such bounds are never null."""
        return keys[self.key_type.names[0]] if len(self.key_type) == 1 else keys


def array_literal(json_items: Iterable[str], item_type: DataType) -> Column:
    """Build an array as a single literal, avoiding the per-element expressions that ``F.lit(list)`` creates."""
    return from_json(lit(f"[{','.join(json_items)}]"), ArrayType(item_type))
