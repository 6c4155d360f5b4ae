"""Column name normalisation, boolean flag parsing and SQL quoting."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    translate,
    try_element_at,
    when,
)

from tillstar.functions.arithmetic import as_column

# Renames applied to export headers after normalisation.
RENAMED_COLUMNS = {"purchase_amount_usd": "purchase_amount"}


def normalize_name(header: str) -> str:
    """The column name for an export header: ``' Purchase Amount (USD)'`` becomes ``purchase_amount``."""
    name = re.sub(r"[()]", "", header.strip().lower().replace(" ", "_"))
    return RENAMED_COLUMNS.get(name, name)


def normalized_name(header: Column) -> Column:
    """Apply the rules of :func:`normalize_name` to a column of headers."""
    name = translate(
        lower_case(regexp_replace(header, r"(?U)^\s+|\s+\z", "")), " ()", "_"
    )
    renames = create_map(
        *(lit(text) for pair in RENAMED_COLUMNS.items() for text in pair)
    )
    return coalesce(try_element_at(renames, name), name)


def lower_case(text: Column) -> Column:
    """Lowercase ``text``. ASCII bypasses ``lower``, whose first call in a JVM takes seconds to load Unicode tables."""
    is_ascii = octet_length(text) == length(text)
    return when(
        is_ascii, translate(text, string.ascii_uppercase, string.ascii_lowercase)
    ).otherwise(lower(text))


def parse_yes_no(value: Column | str) -> Column:
    """Parse exactly ``Yes`` or ``No`` as a boolean, otherwise null. A cast would also accept ``y`` or ``0``."""
    value = as_column(value)
    return when(value == "Yes", True).when(value == "No", False)


def sql_name(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """Quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
