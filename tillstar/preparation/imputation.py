"""Impute missing numeric values with the exact group median, falling back to the overall median."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, when

from tillstar.functions.text import sql_name
from tillstar.operators.joins import skew_aware_join
from tillstar.operators.quantiles import ValueCounts
from tillstar.storage import materialize

# Averaging two doubles can introduce floating-point error, e.g. 3.7749999999999995 instead of 3.775. Medians are
# rounded to this scale so that downstream binning and rounding match the exact decimal value.
MEDIAN_SCALE = 14


@dataclass(frozen=True, eq=False)
class MedianImputer:
    """Imputes nulls in a column with fitted per-group medians.

    Attributes:
        groups: ``known_rows``, ``missing_rows``, ``known_mean`` and ``group_median`` for each group. The median is
            null if the group has only null values or its key contains a null.
    """

    column: str
    values: ValueCounts
    groups: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        column: str = "review_rating",
        by: Sequence[str] = ("category",),
    ) -> Self:
        """Compute the group medians of ``column`` in one pass over ``df``."""
        return cls.from_counts(column, ValueCounts.of(df, column, by))

    @classmethod
    def from_counts(cls, column: str, value_counts: ValueCounts) -> Self:
        """Compute the group medians from precomputed value counts."""
        group_stats = value_counts.quantiles(
            {"group_median": 0.5},
            expr("sum(if(value IS NULL, 0, weight)) AS known_rows"),
            expr("sum(if(value IS NULL, weight, 0)) AS missing_rows"),
            expr(
                "try_divide(sum(value * weight), sum(if(value IS NULL, 0, weight))) AS known_mean"
            ),
        )
        has_key = expr(
            " AND ".join(f"`{name}` IS NOT NULL" for name in value_counts.by) or "true"
        )
        group_stats = group_stats.withColumn(
            "group_median", when(has_key, _round_median("group_median"))
        )
        return cls(column, value_counts, materialize(group_stats))

    @cached_property
    def overall_median(self) -> float | None:
        """The median of the whole column after group-level imputation."""
        return self._median(
            self.groups.selectExpr("group_median AS value", "missing_rows AS weight")
        )

    @cached_property
    def known_median(self) -> float | None:
        """The median of the non-null values before imputation."""
        return self._median(None)

    def apply(
        self, df: DataFrame, spread_by: str, fallback: float | None = None
    ) -> DataFrame:
        """Fill nulls with their group's median, or with ``fallback`` if the group has no median."""
        medians = self.groups.select(*self.values.by, "group_median")
        imputed_value = coalesce(self.column, "group_median", lit(fallback))
        with_medians = skew_aware_join(df, medians, self.values.by, spread_by=spread_by)
        return with_medians.withColumn(self.column, imputed_value).select(
            *map(sql_name, df.columns)
        )

    def _median(self, imputed_counts: DataFrame | None) -> float | None:
        counts = self.values.counts.select("value", "weight")
        pooled = ValueCounts(
            counts if imputed_counts is None else counts.union(imputed_counts),
            (),
            2 * self.values.size,
        )
        return (
            pooled.quantiles({"median": 0.5}).select(_round_median("median")).first()[0]
        )


def build_imputation_report(imputer: MedianImputer) -> DataFrame:
    """Return each group's fill value and its mean rating before and after imputation."""
    group_stats = imputer.groups.withColumn(
        "fill_value", coalesce("group_median", lit(imputer.overall_median))
    )
    imputed_sum_sql = "coalesce(known_mean, 0) * known_rows + fill_value * missing_rows"
    return group_stats.selectExpr(
        *imputer.values.by,
        "known_rows AS rated_rows",
        "missing_rows",
        "if(group_median IS NULL, 'overall', 'category') AS fill_source",
        "fill_value",
        "known_mean AS mean_before",
        f"({imputed_sum_sql}) / (known_rows + missing_rows) AS mean_after",
    )


def _round_median(column: str) -> Column:
    return F.round(column, MEDIAN_SCALE)
