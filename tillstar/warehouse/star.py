"""Storage-independent access to the six star schema tables."""

import functools
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tillstar.errors import RequestError
from tillstar.operators.joins import hint_shuffle_hash_if_smaller, skew_aware_join
from tillstar.warehouse.schema import CUSTOMERS, DIMENSIONS, FACT, TABLE_NAMES


class Star:
    """The purchase fact table and its five dimensions. Tables are opened lazily on first access."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = functools.cache(open_table)

    @staticmethod
    def of(tables: Mapping[str, DataFrame]) -> "Star":
        """Create a ``Star`` from DataFrames keyed by table name."""
        return Star(dict(tables).__getitem__)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    @property
    def fact(self) -> DataFrame:
        """The fact table, with one row per purchase."""
        return self[FACT]

    @property
    def customers(self) -> DataFrame:
        """The customer dimension, with one row per customer."""
        return self[CUSTOMERS]

    @property
    def spark(self) -> SparkSession:
        """The Spark session that the tables belong to."""
        return self.fact.sparkSession

    def tables(self) -> dict[str, DataFrame]:
        """Return all six tables keyed by name, dimensions first."""
        return {name: self[name] for name in TABLE_NAMES}

    def purchases(
        self,
        *attributes: str,
        how: str = "left",
        match_nulls: bool = False,
        wide: bool = False,
        keys_from: DataFrame | None = None,
    ) -> DataFrame:
        """Return the fact table with the requested dimension ``attributes``, joining only the dimensions needed.

        With ``how="inner"``, purchases without a matching dimension row are dropped; otherwise they get
        nulls. With ``match_nulls``, joins are null-safe, so a null foreign key matches a null dimension key.

        Args:
            wide: whether most fact columns are kept. Large dimensions then use a shuffle hash join to avoid sorting the fact.
            keys_from: a copy of the fact table that is cheaper to scan for skewed keys.
        """
        rows = self.fact
        required_columns = set(attributes) - set(rows.columns)
        if unknown_columns := required_columns - {
            name for table in DIMENSIONS for name in table.attributes
        }:
            raise RequestError(
                f"the warehouse has no column named {', '.join(sorted(unknown_columns))}"
            )
        # Join customers first: that join shuffles, so it should run while the rows are narrowest.
        for table in DIMENSIONS:
            if dimension_columns := [
                name for name in table.attributes if name in required_columns
            ]:
                dimension = self[table.name].select(table.key, *dimension_columns)
                rows = skew_aware_join(
                    rows,
                    (
                        hint_shuffle_hash_if_smaller(dimension, self.fact)
                        if wide
                        else dimension
                    ),
                    [table.key],
                    spread_by="purchase_id",
                    how=how,
                    match_nulls=match_nulls,
                    keys_from=self.fact if keys_from is None else keys_from,
                )
        return rows
