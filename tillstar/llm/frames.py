"""Shared helpers for the corpus operators: passing input columns through and materialising intermediate results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, sha2, struct

from tillstar.session import overridden
from tillstar.storage import materialize, write_parquet

ROW_STRUCT_COLUMN = "row"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def wrap_in_struct(df: DataFrame) -> DataFrame:
    """Nest all columns in the ``ROW_STRUCT_COLUMN`` struct to avoid name collisions with intermediate columns."""
    return df.select(struct("*").alias(ROW_STRUCT_COLUMN))


def unwrap_struct(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Flatten ``ROW_STRUCT_COLUMN`` and append ``extra_columns``, which replace columns of the same name."""
    row = col(ROW_STRUCT_COLUMN)
    for name, value in extra_columns.items():
        row = row.withField(f"`{name}`", value)
    return df.select(row.alias(ROW_STRUCT_COLUMN)).select(f"{ROW_STRUCT_COLUMN}.*")


def field(name: str) -> Column:
    """Reference an input column of a DataFrame wrapped by :func:`wrap_in_struct`."""
    return col(ROW_STRUCT_COLUMN)[name]


def null_to_empty(text: Column | str) -> Column:
    """Replace nulls in ``text`` with an empty string."""
    return coalesce(text, lit(""))


def text_digest(text: Column | str) -> Column:
    """Return the SHA-256 of a text's UTF-8 bytes in lower-case hex, treating null as an empty string."""
    return sha2(null_to_empty(text), 256)


def materialise(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage, at ``path`` if given, and let Spark clean up its shuffle files immediately.

    Downstream steps read the stored table, so the shuffle files are no longer needed, and each shuffle can be as large
    as the corpus.
    """
    with overridden(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return write_parquet(df, path) if path else materialize(df)
