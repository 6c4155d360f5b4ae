"""Grouping columns and filters used to evaluate measures."""

import functools
import operator
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

# Maps a fact or dimension column to its allowed values (None matches nulls) or a predicate on that column only.
Filters = Mapping[str, Collection | Column]


@dataclass(frozen=True, eq=False)
class Selection:
    """Grouping columns and filters."""

    by: tuple[str, ...]
    filters: Filters

    @property
    def columns(self) -> list[str]:
        """Every column that is grouped by or filtered on."""
        return list(dict.fromkeys([*self.by, *self.filters]))

    @property
    def condition(self) -> Column:
        """A predicate that is true for rows matching all filters."""
        predicates = (
            _build_filter_condition(column, filter_spec)
            for column, filter_spec in self.filters.items()
        )
        return functools.reduce(operator.and_, predicates, lit(True))

    def only(self, columns: Collection[str]) -> Self:
        """Return a copy with the grouping and filters restricted to ``columns``."""
        filters = {
            name: filter_spec
            for name, filter_spec in self.filters.items()
            if name in columns
        }
        return type(self)(tuple(name for name in self.by if name in columns), filters)

    def without(self, column: str) -> Self:
        """Return a copy with ``column`` removed from the grouping and filters."""
        return self.only([name for name in self.columns if name != column])


def _build_filter_condition(column: str, filter_spec: Collection | Column) -> Column:
    if isinstance(filter_spec, Column):
        return filter_spec
    if isinstance(filter_spec, str):
        raise TypeError(
            f"the filter on {column} must be a list of values, not one text"
        )
    is_allowed = col(column).isin([value for value in filter_spec if value is not None])
    return is_allowed | col(column).isNull() if None in filter_spec else is_allowed
