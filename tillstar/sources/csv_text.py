"""Read CSV files as text lines and parse them with column expressions.

Spark's CSV source maps columns by position across all files in a directory and does not preserve line order, so
exports are read as text instead. This also keeps even the largest files splittable across tasks.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tillstar.functions.text import normalized_name, sql_text

# Missing-value tokens written by spreadsheets and DataFrame libraries.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
# DataFrame libraries write integers as floats (e.g. 25.0) when the column contains nulls.
WHOLE_NUMBER_PATTERN = r"^ *[+-]?[0-9]+(?:\.0*)? *\z"
DECIMAL_PATTERN = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+) *\z"
# Matches a quoted or unquoted field and its trailing comma. Possessive quantifiers avoid stack overflow on long fields.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
# Matches complete fields followed by an unclosed quoted field. A quote in the middle of an unquoted field is literal.
_UNCLOSED_QUOTE_PATTERN = (
    r'^(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,\r]*+[,\r])*+"(?:[^"]++|"")*+\z'
)
_RECORD_PATTERN = r'(?:(?<![^,\r])"(?:[^"]++|"")*+"?|[^"\r]++|")++'


def scan_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read every ``line`` under ``path``, with its file's ``path`` and the byte offset of its ``split``."""
    try:
        text_df = reader.option("recursiveFileLookup", "true").text(path, lineSep="\n")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"no CSV input at {path}") from error
        raise
    return text_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split",
        "value AS line",
    )


def with_sequence(lines: DataFrame) -> DataFrame:
    """Add a unique ``sequence`` that increases monotonically within each split. Values may differ between scans."""
    return lines.withColumn("sequence", monotonically_increasing_id())


def ends_in_quotes(line: Column) -> Column:
    """Return whether a line ends inside a quoted field, assuming it starts a record."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def split_on_carriage_returns(lines: DataFrame) -> DataFrame:
    """Split each ``line`` on unquoted carriage returns and drop empty lines."""
    line = col("line")
    extracted_records = regexp_extract_all(line, lit(_RECORD_PATTERN), 0)
    records = when(line.contains("\r"), extracted_records).otherwise(array(line))
    return lines.withColumn("line", explode(records)).where("line != ''")


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields. Quoted fields may contain commas and doubled quotes; backslashes are literal."""

    def unquote(field: Column) -> Column:
        unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.like('"%"'), unquoted).otherwise(field)

    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ",")
    )


def parse_header_names(line: Column) -> Column:
    """Parse a header line into normalised column names."""
    return transform(split_fields(line), normalized_name)


def is_missing_sql(field: str) -> str:
    """Return a SQL predicate that tests whether ``field`` is a missing-value token."""
    return f"{field} IN ({', '.join(map(sql_text, MISSING_TOKENS))})"
