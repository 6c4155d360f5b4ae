"""Scalable row numbers, running sums, lag and ntile over a global sort order.

Rows are range-partitioned by the sort key. Window functions run within each range, and the contribution of
preceding ranges is carried in from a small table of per-range aggregates.
"""

import bisect
import itertools
import json
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    get,
    lag,
    last,
    lit,
    max_by,
    posexplode,
    struct,
    to_json,
    zeroifnull,
)

from tillstar.operators.joins import null_safe_join
from tillstar.operators.ranges import RANGE, KeyRanges, array_literal
from tillstar.storage import materialize

Transform = Callable[[DataFrame], DataFrame]
_CARRY_PREFIX = "_carried_"


def prepare_ordered(
    df: DataFrame, order_by: Sequence[str], row_count: int | None = None
) -> "Ordered":
    """Prepare ``df`` for window calculations ordered by ``order_by`` ascending, nulls first.

    The sort columns must be numbers, strings or structs of those. Together they should be unique, because equal keys
    cannot be split across ranges. ``df`` is scanned several times, so materialize it first if it is expensive.
    Passing ``row_count`` saves one scan.
    """
    row_count = df.count() if row_count is None else row_count
    return Ordered(KeyRanges.sample(df.select(*order_by), row_count), row_count, df)


def ntiles(
    df: DataFrame,
    columns: Sequence[str],
    tiebreakers: Sequence[str],
    n: int,
    row_count: int,
) -> list[Column]:
    """Return an equivalent of SQL's ``ntile(n)`` for each of ``columns``, ordered by that column and ``tiebreakers``.

    Only the tile boundary keys are looked up, so the rows themselves are never shuffled. The columns are stacked
    into a single sort order so that their lookups share the same scans.
    """
    tile_size, remainder = divmod(row_count, n)
    starts = [
        start
        for index in range(1, n)
        if (start := index * tile_size + min(index, remainder)) < row_count
    ]
    stacked = df.select(
        posexplode(array(*columns)).alias("_order", "_value"), *tiebreakers
    )
    ordered = prepare_ordered(stacked, stacked.columns, row_count * len(columns))
    bounds = ordered.keys_at(
        [
            ordinal * row_count + start
            for ordinal in range(len(columns))
            for start in starts
        ]
    )

    def build_ntile(ordinal: int, column: str) -> Column:
        key = struct(
            lit(ordinal).alias("_order"), col(column).alias("_value"), *tiebreakers
        )
        column_bounds = (
            ordered.ranges.literal(bound)
            for bound in bounds
            if json.loads(bound)["_order"] == ordinal
        )
        return sum(((key >= bound).cast("int") for bound in column_bounds), lit(1))

    return list(itertools.starmap(build_ntile, enumerate(columns)))


@dataclass(frozen=True, eq=False)
class Ordered:
    """Rows range-partitioned by a sort key. Chained calculations share one shuffle; ``rows`` returns the result."""

    ranges: KeyRanges
    row_count: int
    _input: DataFrame
    _steps: tuple[Transform, ...] = ()

    @property
    def rows(self) -> DataFrame:
        """The input DataFrame with the columns calculated so far."""
        return self.apply(self._input)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the calculated columns to ``df``, which must have the input's rows but may have additional columns."""
        return reduce(
            lambda rows, step: step(rows), self._steps, self.ranges.distribute(df)
        ).drop(RANGE)

    def row_number(self, name: str, within: Sequence[str] = ()) -> Self:
        """Add consecutive row numbers, starting from 1 in each ``within`` group."""
        return self.running_sums({name: lit(1)}, within)

    def running_sums(
        self, sums: Mapping[str, Column | str], within: Sequence[str] = ()
    ) -> Self:
        """Add a running sum of each named input value per ``within`` group. Nulls are treated as 0."""
        totals = {name: F.sum(coalesce(value, lit(0))) for name, value in sums.items()}
        window = self._inside_range(within).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        local_sums = {name: total.over(window) for name, total in totals.items()}
        with_sums = self._then(lambda rows: rows.withColumns(local_sums))
        if len(self.ranges) == 1:
            return with_sums
        if within:
            return with_sums._then(
                partial(
                    _merge_carry_in,
                    self._carried(within, totals, F.sum),
                    within,
                    _add_carry,
                )
            )
        return with_sums._then(partial(_add_offsets, self._offsets(totals)))

    def previous(self, name: str, column: str, within: Sequence[str]) -> Self:
        """Add the previous row's value of ``column`` per ``within`` group, or null for the group's first row."""
        # Wrap the value in a struct to distinguish a null in the previous row from the start of a range.
        wrapped = struct(col(column).alias("value"))
        lagged = self._then(
            lambda rows: rows.withColumn(
                name, lag(wrapped).over(self._inside_range(within))
            )
        )
        if len(self.ranges) > 1:
            carried = self._carried(
                within, {name: max_by(wrapped, self.ranges.key)}, last
            )
            lagged = lagged._then(partial(_merge_carry_in, carried, within, coalesce))
        return lagged._then(lambda rows: rows.withColumn(name, col(name)["value"]))

    def keys_at(self, positions: Sequence[int]) -> list[str]:
        """Return the JSON-encoded keys at the given 0-based positions, sorting only the ranges that contain them."""
        if not positions:
            return []
        starts = (
            self._offsets({"rows": count("*")})["rows"] if len(self.ranges) > 1 else [0]
        )
        range_ids = {
            bisect.bisect_right(starts, position) - 1 for position in positions
        }
        range_filter = reduce(operator.or_, map(self.ranges.holds, range_ids))
        candidates = self.ranges.distribute(self._input.where(range_filter))
        range_start = expr(
            f"map({', '.join(f'{range_id}, {starts[range_id]}L' for range_id in range_ids)})[{RANGE}]"
        )
        position = range_start + F.row_number().over(self._inside_range(())) - 1
        matches = candidates.withColumn("_position", position).where(
            col("_position").isin(positions)
        )
        return [row[0] for row in matches.select(to_json(self.ranges.key)).collect()]

    def _then(self, step: Transform) -> Self:
        return replace(self, _steps=(*self._steps, step))

    @cached_property
    def _placed(self) -> DataFrame:
        return self.ranges.assign(self._input)

    def _inside_range(self, within: Sequence[str]) -> WindowSpec:
        return Window.partitionBy(RANGE, *within).orderBy(*self.ranges.key_type.names)

    def _offsets(self, totals: Mapping[str, Column]) -> dict[str, list]:
        """Return the exclusive prefix sums of each total across ranges. Collects one row per range to the driver."""
        per_range = self._placed.groupBy(RANGE).agg(
            *(total.alias(name) for name, total in totals.items())
        )
        collected = {row[RANGE]: row for row in per_range.collect()}
        preceding = [
            collected.get(range_id, dict.fromkeys(totals, 0))
            for range_id in range(len(self.ranges) - 1)
        ]
        return {
            name: list(
                itertools.accumulate((row[name] for row in preceding), initial=0)
            )
            for name in totals
        }

    def _carried(
        self,
        within: Sequence[str],
        aggregates: Mapping[str, Column],
        combine: Callable[[str], Column],
    ) -> DataFrame:
        """Compute the carry-in per group and range: the ``aggregates`` of preceding ranges, merged with ``combine``."""
        rows = self._placed
        is_key_prefix = list(within) == self.ranges.key_type.names[: len(within)]
        if is_key_prefix:
            # Only groups containing a bound can span ranges, so both broadcasts have fewer rows than there are ranges.
            boundary_groups = broadcast(
                self.ranges.bound_rows(rows.sparkSession, within)
            )
            rows = self.ranges.assign(
                null_safe_join(self._input, boundary_groups, within, "left_semi")
            )
        per_range = rows.groupBy(RANGE, *within).agg(
            *(agg.alias(name) for name, agg in aggregates.items())
        )
        preceding_window = (
            Window.partitionBy(*within)
            .orderBy(RANGE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_columns = {
            _CARRY_PREFIX + name: combine(name).over(preceding_window)
            for name in aggregates
        }
        carried = (
            per_range.withColumns(carry_columns)
            .drop(*aggregates)
            .dropna(how="all", subset=list(carry_columns))
        )
        return broadcast(carried) if is_key_prefix else materialize(carried)


def _add_offsets(offsets: Mapping[str, list], rows: DataFrame) -> DataFrame:
    for name, range_offsets in offsets.items():
        data_type = rows.schema[name].dataType
        offset = get(array_literal(map(str, range_offsets), data_type), RANGE)
        rows = rows.withColumn(name, (col(name) + offset).cast(data_type))
    return rows


def _merge_carry_in(
    carried: DataFrame,
    within: Sequence[str],
    merge: Callable[[Column, Column], Column],
    rows: DataFrame,
) -> DataFrame:
    """Merge each range-local result column with its group's carry-in from preceding ranges."""
    names = [
        name.removeprefix(_CARRY_PREFIX)
        for name in carried.columns
        if name.startswith(_CARRY_PREFIX)
    ]
    merged = {
        name: merge(col(name), col(_CARRY_PREFIX + name)).cast(
            rows.schema[name].dataType
        )
        for name in names
    }
    return (
        null_safe_join(rows, carried, [RANGE, *within])
        .withColumns(merged)
        .select(*rows.columns)
    )


def _add_carry(own: Column, carried: Column) -> Column:
    return own + zeroifnull(carried)
