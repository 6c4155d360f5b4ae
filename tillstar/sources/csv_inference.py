"""Infer CSV schemas from a full scan to detect schema drift before a load."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, lit, posexplode, when

from tillstar.operators.groups import first_per_key
from tillstar.operators.joins import skew_aware_join
from tillstar.sources.csv_text import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    parse_header_names,
    is_missing_sql,
    scan_lines,
    split_fields,
    with_sequence,
)
from tillstar.storage import materialize

# Ordered from narrowest to widest. A column's inferred type is the widest among its values.
INFERRED_TYPES = ("empty", "integer", "decimal", "text")


def infer_file_schemas(spark: SparkSession, path: str) -> DataFrame:
    """Run :func:`infer_schemas` on the files under ``path``, using each file's full path as its ``file_name``."""
    lines = with_sequence(scan_lines(spark.read, path))
    archive_lines = lines.selectExpr(
        "path AS file_name", "struct(split, sequence) AS line_id", "line AS line_text"
    )
    return infer_schemas(materialize(archive_lines))


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Return one row per file and column, with its inferred type and counts of present and missing values.

    ``lines`` has ``file_name``, ``line_id`` and ``line_text``. Empty lines and lines with too many fields are ignored.
    """
    headers = materialize(
        first_per_key(lines, ["file_name"], "line_id").select(
            "file_name",
            col("line_id").alias("header_id"),
            parse_header_names(col("line_text")).alias("names"),
        )
    )
    columns = headers.select(
        "file_name", posexplode("names").alias("slot", "column_name")
    )
    column_stats = columns.join(
        _compute_field_statistics(lines, headers), ["file_name", "slot"], "left"
    ).fillna(0)
    # Every line has a first field, so the maximum count across a file's columns is its line count.
    line_count = F.max("lines").over(Window.partitionBy("file_name"))
    return column_stats.select(
        "file_name",
        (col("slot") + 1).alias("column_position"),
        "column_name",
        get(lit(list(INFERRED_TYPES)), "widest").alias("inferred_type"),
        "value_count",
        (line_count - col("value_count")).alias("missing_count"),
    )


def _compute_field_statistics(lines: DataFrame, headers: DataFrame) -> DataFrame:
    column_counts = headers.selectExpr("file_name", "header_id", "size(names) AS width")
    fields = (
        skew_aware_join(
            lines, column_counts, ["file_name"], spread_by="line_id", how="inner"
        )
        .where("line_id != header_id AND line_text != ''")
        .withColumn("fields", split_fields(col("line_text")))
        .selectExpr(
            "file_name",
            "posexplode(if(size(fields) <= width, fields, NULL)) AS (slot, field)",
        )
    )
    field = col("field")
    type_index = (
        when(expr(is_missing_sql("field")), INFERRED_TYPES.index("empty"))
        .when(~field.rlike(DECIMAL_PATTERN), INFERRED_TYPES.index("text"))
        .when(field.rlike(INTEGER_PATTERN), INFERRED_TYPES.index("integer"))
        .otherwise(INFERRED_TYPES.index("decimal"))
    )
    return (
        fields.withColumn("kind", type_index)
        .groupBy("file_name", "slot")
        .agg(
            count("*").alias("lines"),
            expr("count_if(kind > 0) AS value_count"),
            F.max("kind").alias("widest"),
        )
    )
