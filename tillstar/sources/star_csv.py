"""Lossless CSV export and import of the six warehouse tables, with one directory per table."""

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstar.session import run_concurrently
from tillstar.warehouse.schema import LOAD_SCHEMA
from tillstar.warehouse.star import Star

# Fields may contain line breaks, so files are not splittable. Cap their size to keep each read task small.
MAX_ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_star_csv(star: Star, export_dir: str) -> Star:
    """Export each table to ``<export_dir>/<table>``, overwriting any previous export, and read it back as a ``Star``.

    Quotes inside a field are doubled. Nulls are written as empty fields, and empty strings as a pair of quotes.
    """
    tables = star.tables()
    run_concurrently(
        star.spark,
        (
            partial(_write_csv, df, f"{export_dir}/{name}")
            for name, df in tables.items()
        ),
    )
    return read_star_csv(
        star.spark, export_dir, {name: df.schema for name, df in tables.items()}
    )


def read_star_csv(
    spark: SparkSession,
    export_dir: str,
    schemas: Mapping[str, StructType] | None = None,
) -> Star:
    """Read a CSV export using ``schemas``, or the warehouse schemas by default."""
    return Star(
        lambda name: _read_csv(
            spark,
            f"{export_dir}/{name}",
            schemas[name] if schemas else LOAD_SCHEMA[name].ddl,
        )
    )


def _write_csv(rows: DataFrame, path: str) -> None:
    rows.write.options(**_CSV_OPTIONS, maxRecordsPerFile=MAX_ROWS_PER_FILE).csv(
        path, mode="overwrite"
    )


def _read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    # Unquoted empty fields are always read as null. Override nullValue so that quoted empty strings are preserved.
    null_sentinel = uuid.uuid4().hex
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, schema, multiLine=True, nullValue=null_sentinel, mode="FAILFAST"
    )
