"""Exact, linearly interpolated quantiles from counts of distinct values."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, floor, percentile, when

from tillstar.operators.joins import skew_aware_join
from tillstar.operators.ordering import prepare_ordered
from tillstar.storage import materialize

MAX_VALUES_IN_MEMORY_SETTING = "spark.tillstar.maxQuantileValuesInMemory"
MAX_VALUES_IN_MEMORY = 200_000


@dataclass(frozen=True, eq=False)
class ValueCounts:
    """The frequency of each distinct value per group.

    Attributes:
        counts: the ``by`` columns, ``value`` (a nullable double) and ``weight`` (its row count).
        size: the number of rows in ``counts``, or an upper bound on it.
    """

    counts: DataFrame
    by: tuple[str, ...]
    size: int

    @classmethod
    def of(cls, df: DataFrame, column: str, by: Sequence[str] = ()) -> Self:
        """Count the values of a numeric column. Only the counts are shuffled, regardless of group size."""
        counts = materialize(count_values(df, column, by))
        return cls(counts, tuple(by), counts.count())

    def quantiles(
        self, probabilities: Mapping[str, float], *extra_aggs: Column
    ) -> DataFrame:
        """Return one row per group, with a column for each named quantile and ``extra_aggs`` computed over the counts.

        Null values are ignored. Spark's ``percentile`` buffers a group's distinct values in one task, so it is
        only used within the in-memory limit. Above that, quantiles come from a distributed cumulative count.
        """
        limit = self.counts.sparkSession.conf.get(
            MAX_VALUES_IN_MEMORY_SETTING, str(MAX_VALUES_IN_MEMORY)
        )
        if self.size <= int(limit):
            df = self.counts
            percentiles = percentile(
                "value", list(probabilities.values()), col("weight")
            )
            quantile_aggs = [
                percentiles[index].alias(name)
                for index, name in enumerate(probabilities)
            ]
        else:
            df = self._with_ranks()
            quantile_aggs = [
                _interpolate_quantile(p).alias(name)
                for name, p in probabilities.items()
            ]
        return df.groupBy(*self.by).agg(*quantile_aggs, *extra_aggs)

    def _with_ranks(self) -> DataFrame:
        count = expr("if(value IS NULL, 0, weight)")
        ranked = prepare_ordered(
            self.counts, [*self.by, "value"], self.size
        ).running_sums({"_through": count}, self.by)
        totals = materialize(
            self.counts.groupBy(*self.by).agg(F.sum(count).alias("_total"))
        )
        return skew_aware_join(
            ranked.rows,
            totals,
            self.by,
            spread_by="value",
            match_nulls=True,
            keys_from=self.counts,
        )


def count_values(
    df: DataFrame, column: str, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Build the counts for a :class:`ValueCounts`, computing ``extra_aggs`` in the same pass."""
    value = col(column).cast("double").alias("value")
    return df.groupBy(*by, value).agg(F.count("*").alias("weight"), *extra_aggs)


def _interpolate_quantile(probability: float) -> Column:
    position = (col("_total") - 1) * probability
    lower = F.min(when(col("_through") > floor(position), col("value")))
    upper = F.min(when(col("_through") > ceil(position), col("value")))
    return lower + (upper - lower) * F.max(position - floor(position))
