"""A versioned, copy-on-write warehouse that leaves its source files unmodified."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from copy import copy
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.tables import read_star
from tillstar.sources.versions import VersionedStore
from tillstar.warehouse.schema import LOAD_SCHEMA
from tillstar.warehouse.star import Star

Tables = Mapping[str, DataFrame]


class Warehouse(Protocol):
    """Read/write interface to the six star schema tables and their log and quarantine tables."""

    @property
    def star(self) -> Star:
        """The current state of the six star schema tables, excluding merge audit columns."""

    def __contains__(self, name: str) -> bool:
        """Return whether a commit has written the named star schema, log or quarantine table."""

    def read(self, name: str) -> DataFrame:
        """Read a committed star schema, log or quarantine table with all its columns."""

    def commit(
        self, replace: Tables | None = None, append: Tables | None = None
    ) -> None:
        """Atomically overwrite the tables in ``replace`` and append to those in ``append``."""


class VersionedWarehouse(Warehouse):
    """A warehouse over ``base`` that publishes each commit as a new version under ``path``.

    Each table is read from ``base`` until its first write copies it to ``path``. Log and quarantine tables are
    committed together with the change they describe.
    """

    def __init__(self, spark: SparkSession, base: Star, path: str):
        self._base = base
        self.store = VersionedStore(spark, path)

    @property
    def star(self) -> Star:
        store = copy(self.store)
        return _overlay(
            self._base, lambda name: store.read(name) if name in store else None
        )

    def __contains__(self, name: str) -> bool:
        return name in self.store

    def read(self, name: str) -> DataFrame:
        return self.store.read(name)

    def commit(
        self, replace: Tables | None = None, append: Tables | None = None
    ) -> None:
        copies = {
            name: self._base[name]
            for name in append or {}
            if name in LOAD_SCHEMA and name not in self.store
        }
        self.store.commit({**copies, **(replace or {})}, append)

    @contextmanager
    def one_version(self) -> Iterator[Warehouse]:
        """Buffer multiple commits and publish them as a single version when the block exits.

        Each commit sees earlier buffered writes. Writes remain lazy query plans until the block exits, so each
        table is written once regardless of how many commits modify it.
        """
        draft = _Draft(self)
        yield draft
        self.commit(draft.replaced, draft.appended)


class _Draft(Warehouse):
    """A write buffer. Star schema tables are always overwritten; log and quarantine tables also support appends."""

    def __init__(self, published: Warehouse):
        self._published = published
        self._base = published.star
        self.replaced: dict[str, DataFrame] = {}
        self.appended: dict[str, DataFrame] = {}

    @property
    def star(self) -> Star:
        return _overlay(self._base, dict(self.replaced).get)

    def __contains__(self, name: str) -> bool:
        return name in self.replaced or name in self.appended or name in self._published

    def read(self, name: str) -> DataFrame:
        if name in self.replaced:
            return self.replaced[name]
        return _union_parts(
            self._published.read(name) if name in self._published else None,
            self.appended.get(name),
        )

    def commit(
        self, replace: Tables | None = None, append: Tables | None = None
    ) -> None:
        for name, df in (replace or {}).items():
            self.replaced[name] = df
            self.appended.pop(name, None)
        for name, df in (append or {}).items():
            if name in LOAD_SCHEMA:
                self.replaced[name] = self.star[name].unionByName(df)
            else:
                changes = self.replaced if name in self.replaced else self.appended
                changes[name] = _union_parts(changes.get(name), df)


def open_warehouse(
    spark: SparkSession, data_dir: str, changes_dir: str
) -> VersionedWarehouse:
    """Open a warehouse with base tables in ``data_dir`` and versioned changes under ``changes_dir``."""
    return VersionedWarehouse(
        spark, read_star(spark, data_dir), f"{changes_dir}/warehouse_versions"
    )


def _overlay(base: Star, get_override: Callable[[str], DataFrame | None]) -> Star:
    def read_table(name: str) -> DataFrame:
        df = get_override(name)
        return base[name] if df is None else df.selectExpr(*LOAD_SCHEMA[name].columns)

    return Star(read_table)


def _union_parts(*parts: DataFrame | None) -> DataFrame:
    return reduce(DataFrame.unionByName, (part for part in parts if part is not None))
