"""Discovery of named queries and the reference SQL that defines their expected results.

A named query is a public function in a package's ``queries`` module that takes a SparkSession and a data directory.
If its result can be expressed in SQL, the package's ``sql/<name>.sql`` holds the equivalent DuckDB query, over views
named after the tables. In these files, ``${package/name}`` includes the contents of another SQL file.
"""

import importlib
import inspect
import itertools
import re
from collections.abc import Callable
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

PACKAGES = (
    "plans",
    "sources",
    "profiling",
    "preparation",
    "quality",
    "warehouse",
    "reports",
    "measures",
    "streaming",
    "models",
)


def get_named_queries() -> dict[str, Query]:
    """Return all named queries, keyed by name and in package order."""
    modules = (
        importlib.import_module(f"tillstar.{package}.queries") for package in PACKAGES
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def render_catalogue() -> str:
    """Render all named queries and their descriptions as Markdown, grouped by package."""
    lines = [
        "# Named queries",
        "",
        "Run one with `tillstar query <name> --data <data folder>`.",
    ]
    for package, queries in itertools.groupby(
        get_named_queries().values(), _package_of
    ):
        package_doc = inspect.getdoc(importlib.import_module(f"tillstar.{package}"))
        lines += [
            "",
            f"## {package}",
            "",
            package_doc,
            "",
            "| Query | Purpose |",
            "| --- | --- |",
        ]
        lines += [
            f"| `{query.__name__}` | {inspect.getdoc(query)} |" for query in queries
        ]
    return "\n".join(lines)


def load_expected_sql(query: Query) -> str | None:
    """Load the DuckDB SQL equivalent of ``query``, or return None if there is none."""
    sql_file = _get_sql_file(_package_of(query), query.__name__)
    return _expand_sql_includes(sql_file) if sql_file.is_file() else None


def _package_of(query: Query) -> str:
    return query.__module__.split(".")[1]


def _get_sql_file(package: str, name: str) -> Traversable:
    return resources.files("tillstar").joinpath(package, "sql", f"{name}.sql")


def _expand_sql_includes(sql_file: Traversable) -> str:
    return re.sub(
        r"\$\{(\w+)/(\w+)\}",
        lambda match: _expand_sql_includes(_get_sql_file(*match.groups())),
        sql_file.read_text("utf-8"),
    )
