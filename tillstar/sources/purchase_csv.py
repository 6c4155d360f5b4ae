"""Read a directory of purchase CSV files whose columns differ in spelling, order and number.

An initial scan finds the headers and detects files with line breaks inside quotes. Each file is then parsed once:
multiline files by record, the others by line. Row numbers are derived from per-split counts to avoid a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, explode, expr, size, when

from tillstar.errors import DataError
from tillstar.functions.text import sql_name, sql_text
from tillstar.operators.groups import first_per_key
from tillstar.operators.joins import fits_broadcast, skew_aware_join
from tillstar.operators.ordering import prepare_ordered
from tillstar.sources.csv_archive import with_export_names
from tillstar.sources.csv_records import assemble_multiline_records
from tillstar.sources.csv_text import (
    DECIMAL_PATTERN,
    WHOLE_NUMBER_PATTERN,
    ends_in_quotes,
    parse_header_names,
    is_missing_sql,
    scan_lines,
    split_fields,
    with_sequence,
    split_on_carriage_returns,
)
from tillstar.sources.tables import PURCHASE_COLUMNS
from tillstar.storage import new_scratch_path, write_parquet

MAX_EXTRA_COLUMNS = 1000
_SPLIT_KEYS = ["file_id", "split"]
_PROVENANCE_COLUMNS = ("source_row", "file_name")


@dataclass(frozen=True, eq=False)
class ParsedCsv:
    """Parsed rows and rejected lines from a set of CSV files.

    Attributes:
        rows: ``source_row`` (consecutive from 1, ordered by file name and line), ``file_name`` and the typed columns.
        rejected: ``file_name`` and ``line_text`` of the lines that have more fields than their header.
    """

    rows: DataFrame
    rejected: DataFrame


def read_purchase_files(
    spark: SparkSession, path: str, extra_columns: Sequence[str] = ()
) -> ParsedCsv:
    """Read a CSV file, or all files under a directory, mapping each file's columns by its own header.

    Non-purchase columns are ignored, except for ``extra_columns``, which are kept as strings. Missing columns,
    missing-value tokens and unparseable numbers become null. Line breaks inside quoted fields are preserved.

    Raises:
        FileNotFoundError: ``path`` does not exist.
        DataError: a file has duplicate column names after normalisation, or an unclosed quote.
    """
    return parse_lines(
        scan_lines(spark.read, path),
        path,
        new_scratch_path(spark, "parsed"),
        extra_columns,
    )


def load_purchase_table(
    spark: SparkSession, path: str, output_path: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Write :func:`read_purchase_files` results as Parquet, overwriting ``output_path`` and ``<output_path>_rejected``."""
    parsed = read_purchase_files(spark, path, extra_columns)
    write_parquet(parsed.rejected, f"{output_path}_rejected")
    return write_parquet(parsed.rows, output_path)


def find_extra_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted header names that are not purchase or provenance columns."""
    headers = _extract_headers(
        _get_first_split_lines(split_on_carriage_returns(scan_lines(spark.read, path)))
    )
    names = headers.select(explode("names").alias("name")).distinct()
    extra_columns = names.where(
        ~col("name").isin("", *_PROVENANCE_COLUMNS, *PURCHASE_COLUMNS)
    ).take(MAX_EXTRA_COLUMNS + 1)
    if len(extra_columns) > MAX_EXTRA_COLUMNS:
        raise DataError(
            f"the files at {path} have more than {MAX_EXTRA_COLUMNS} unknown columns"
        )
    return sorted(row.name for row in extra_columns)


def parse_lines(
    lines: DataFrame, csv_dir: str, scratch_dir: str, extra_columns: Sequence[str] = ()
) -> ParsedCsv:
    """Parse the ``scan_lines`` output for ``csv_dir``. The result is valid until ``scratch_dir`` is reused."""
    layouts = _build_file_layouts(
        _get_header_candidates(lines), csv_dir, extra_columns, f"{scratch_dir}/headers"
    )
    single_line_layouts = layouts.where("NOT torn_file")
    multiline_layouts = layouts.where("torn_file")
    parsed_dfs = (
        []
        if multiline_layouts.isEmpty()
        else [
            _parse_multiline_records(
                lines, multiline_layouts, csv_dir, scratch_dir, extra_columns
            )
        ]
    )
    if not parsed_dfs or not single_line_layouts.isEmpty():
        lines_with_layout = _with_layouts(
            split_on_carriage_returns(lines), single_line_layouts
        )
        parsed_dfs.append(
            write_parquet(
                _parse_typed_fields(lines_with_layout, extra_columns),
                f"{scratch_dir}/lines",
            )
        )
    parsed = reduce(DataFrame.unionByName, parsed_dfs)
    return ParsedCsv(
        rows=_assign_row_numbers(
            parsed.where("place IS NOT NULL"), scratch_dir, extra_columns
        ),
        rejected=parsed.where("place IS NULL").selectExpr(
            "file_name", "rejected_line AS line_text"
        ),
    )


def _parse_multiline_records(
    lines: DataFrame,
    layouts: DataFrame,
    csv_dir: str,
    scratch_dir: str,
    extra_columns: Sequence[str],
) -> DataFrame:
    """Parse the multiline files in ``layouts``. Headers are re-read only if a header itself spans multiple lines."""
    layouts = write_parquet(layouts, f"{scratch_dir}/torn")
    files = layouts.select("file_id", "path", "file_name")
    paths = files.drop("file_name")
    records = split_on_carriage_returns(
        assemble_multiline_records(_with_layouts(lines, paths), files, scratch_dir)
    )
    if not layouts.where("torn_line").isEmpty():
        first_split_records = _get_first_split_lines(
            _with_layouts(records, paths, "file_id")
        )
        record_layouts = _build_file_layouts(
            first_split_records, csv_dir, extra_columns, f"{scratch_dir}/record_headers"
        )
        layouts = write_parquet(
            record_layouts.drop("file_id", "file_name").join(files, "path"),
            f"{scratch_dir}/record_layouts",
        )
    records_with_layout = _with_layouts(records, layouts, "file_id")
    return write_parquet(
        _parse_typed_fields(records_with_layout, extra_columns),
        f"{scratch_dir}/records",
    )


def _get_first_split_lines(lines: DataFrame) -> DataFrame:
    """Return ``path``, ``line`` and ``sequence`` for the lines in each file's first split."""
    return with_sequence(lines.where("split = 0").select("path", "line"))


def _get_header_candidates(lines: DataFrame) -> DataFrame:
    """From each file's first split, return the first line with an unclosed quote (``torn_line``) and the first without.

    ``torn_file`` flags multiline files, where a line in any split ends inside quotes.
    """
    in_first_split = col("split") == 0
    has_unclosed_quote = ends_in_quotes(col("line"))
    flagged = lines.where(in_first_split | has_unclosed_quote).withColumn(
        "torn_line", ~in_first_split | has_unclosed_quote
    )
    # Lines from later splits are only needed to flag the file as multiline, so null out their text and sequence.
    first_split_columns = (
        when(in_first_split, col(name)).alias(name) for name in ("line", "sequence")
    )
    flagged = with_sequence(split_on_carriage_returns(flagged)).select(
        "path", "torn_line", *first_split_columns
    )
    candidates = first_per_key(flagged, ["torn_line", "path"], "sequence")
    is_multiline_file = bool_or("torn_line").over(Window.partitionBy("path"))
    return candidates.withColumn("torn_file", is_multiline_file).where(
        "sequence IS NOT NULL"
    )


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Parse column ``names`` from each file's line with the lowest ``sequence``, and use that value as ``file_id``."""
    first_lines = first_per_key(lines, ["path"], "sequence").withColumnRenamed(
        "sequence", "file_id"
    )
    return first_lines.withColumn("names", parse_header_names(col("line"))).drop("line")


def _build_file_layouts(
    lines: DataFrame, csv_dir: str, extra_columns: Sequence[str], headers_path: str
) -> DataFrame:
    """Return one row per file with its column count (``width``) and each requested column's index (-1 if missing)."""
    headers = write_parquet(
        with_export_names(_extract_headers(lines), csv_dir), headers_path
    )
    if ambiguous_header := headers.where("names != array_distinct(names)").first():
        raise DataError(
            f"two headers of {ambiguous_header.file_name} normalise to the same column name"
        )
    indices_sql = ", ".join(
        f"int(array_position(names, {sql_text(name)})) - 1"
        for name in (*PURCHASE_COLUMNS, *extra_columns)
    )
    return headers.selectExpr(
        "*", "size(names) AS width", f"array({indices_sql}) AS slots"
    ).drop("names")


def _with_layouts(
    lines: DataFrame, layouts: DataFrame, join_key: str = "path"
) -> DataFrame:
    """Join each file's layout to its lines, keeping each split's lines contiguous and ordered."""
    if fits_broadcast(layouts):
        return lines.join(broadcast(layouts), join_key)
    # All lines in a split get the same salt, so they are shuffled to the same partition.
    joined = skew_aware_join(
        with_sequence(lines), layouts, [join_key], spread_by="split", how="inner"
    )
    return joined.sortWithinPartitions("sequence")


def _parse_typed_fields(lines: DataFrame, extra_columns: Sequence[str]) -> DataFrame:
    """Parse lines into typed columns. ``place`` is consecutive within a split, or null if a line has too many fields."""
    column_types = PURCHASE_COLUMNS | {
        f"extra_{index}": "string" for index in range(len(extra_columns))
    }
    line = col("line")
    tokenized = lines.withColumn("fields", split_fields(line))
    raw_fields = tokenized.withColumn(
        "unusable", size("fields") > col("width")
    ).selectExpr(
        *_SPLIT_KEYS,
        "file_name",
        "path",
        "if(unusable, NULL, monotonically_increasing_id()) AS place",
        "if(unusable, line, NULL) AS rejected_line",
        *(
            f"get(fields, slots[{index}]) AS {name}"
            for index, name in enumerate(column_types)
        ),
    )
    cast_exprs = (
        f"{_cast_field_sql(name, data_type)} AS {name}"
        for name, data_type in column_types.items()
    )
    return raw_fields.selectExpr(
        *_SPLIT_KEYS, "file_name", "path", "place", "rejected_line", *cast_exprs
    )


def _assign_row_numbers(
    lines: DataFrame, scratch_dir: str, extra_columns: Sequence[str]
) -> DataFrame:
    """Drop each file's header and convert per-split positions to global row numbers using cumulative row counts."""
    split_sizes = lines.groupBy(*_SPLIT_KEYS, "file_name", "path").agg(
        expr("count(*) - int(split = 0) AS split_rows"),
        F.max("place").alias("last_place"),
    )
    ordered = prepare_ordered(
        write_parquet(split_sizes, f"{scratch_dir}/splits"),
        ["file_name", "path", "split"],
    )
    end_offsets = ordered.running_sums({"last_row": "split_rows"}).rows.drop(
        "file_name", "path"
    )
    extra_exprs = (
        f"extra_{index} AS {sql_name(name)}" for index, name in enumerate(extra_columns)
    )
    return (
        skew_aware_join(lines, end_offsets, _SPLIT_KEYS, spread_by="place", how="inner")
        .where("last_place - place < split_rows")
        .selectExpr(
            "last_row - (last_place - place) AS source_row",
            "file_name",
            *PURCHASE_COLUMNS,
            *extra_exprs,
        )
    )


def _cast_field_sql(field: str, data_type: str) -> str:
    if data_type == "string":
        return f"if({is_missing_sql(field)}, NULL, {field})"
    if data_type in ("int", "bigint"):
        integer_sql = f"if({field} RLIKE {sql_text(WHOLE_NUMBER_PATTERN)}, substring_index({field}, '.', 1), NULL)"
        return f"try_cast({integer_sql} AS {data_type})"
    number_sql = f"try_cast(if({field} RLIKE {sql_text(DECIMAL_PATTERN)}, {field}, NULL) AS {data_type})"
    return (
        f"nullif(nullif({number_sql}, double('inf')), double('-inf'))"
        if data_type == "double"
        else number_sql
    )
