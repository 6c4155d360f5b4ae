"""Restore CSV exports that were archived as a table of lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    replace,
    struct,
    substring_index,
    url_decode,
)

from tillstar.operators.ranges import RANGE, KeyRanges
from tillstar.sources.tables import read_table
from tillstar.storage import exists, new_scratch_path, write_parquet

PARTS_PER_PARTITION = 2
# Spark readers skip directories that start with an underscore, so this table is not read as an export.
_EXPORT_NAMES_PATH = "_exports/names"


def write_csv_files(lines: DataFrame, csv_dir: str) -> None:
    """Write archived lines (``file_name``, ``line_id``, ``line_text``) as CSV files under ``csv_dir``.

    A file can only be written by one task, so a large export is range-partitioned into parts that each start with its
    header: ``export=<file name hash>/part=<number>/``. File names may be too long for a directory name, so they are
    written last, to a separate lookup table. The CSV reader recombines the parts into one export.
    """
    ranges = KeyRanges.sample(
        lines.select("file_name", "line_id"), lines.count(), PARTS_PER_PARTITION
    )
    parts = ranges.assign(lines).withColumnRenamed(RANGE, "part")
    first_lines = parts.groupBy("file_name", "part").agg(
        F.min(struct("line_id", "line_text")).alias("opening")
    )
    repeated_headers = (
        first_lines.withColumn(
            "header", F.min("opening").over(Window.partitionBy("file_name"))
        )
        .where("opening != header")
        .select("file_name", "part", "header.*")
    )
    (
        parts.unionByName(repeated_headers)
        .repartitionById(len(ranges), "part")
        .selectExpr(
            "sha2(file_name, 256) AS export",
            "lpad(string(part), 5, '0') AS part",
            "line_id",
            "line_text",
        )
        .sortWithinPartitions("export", "part", "line_id")
        .drop("line_id")
        .write.partitionBy("export", "part")
        .mode("overwrite")
        .text(csv_dir)
    )
    export_names = (
        lines.select("file_name")
        .distinct()
        .selectExpr("sha2(file_name, 256) AS export", "file_name")
    )
    write_parquet(export_names, f"{csv_dir}/{_EXPORT_NAMES_PATH}")


def is_restored(spark: SparkSession, csv_dir: str) -> bool:
    """Return whether :func:`write_csv_files` has finished writing ``csv_dir``."""
    return exists(spark, f"{csv_dir}/{_EXPORT_NAMES_PATH}/_SUCCESS")


def with_export_names(files: DataFrame, csv_dir: str) -> DataFrame:
    """Add ``file_name`` for each ``path`` under ``csv_dir``: the export name for a restored part, else the basename."""
    spark = files.sparkSession
    basename = url_decode(
        replace(substring_index("path", "/", -1), lit("+"), lit("%2B"))
    )
    if not is_restored(spark, csv_dir):
        return files.withColumn("file_name", basename)
    export_names = spark.read.schema("export string, file_name string").parquet(
        f"{csv_dir}/{_EXPORT_NAMES_PATH}"
    )
    parts = files.withColumn(
        "export", regexp_extract("path", r"/export=([0-9a-f]+)/part=[0-9]+/[^/]*$", 1)
    )
    return (
        parts.join(export_names, "export", "left")
        .withColumn("file_name", coalesce("file_name", basename))
        .drop("export")
    )


def restore_csv_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the ``csv_lines`` table in ``data_dir`` as CSV files in a scratch directory, and return its path."""
    csv_dir = new_scratch_path(spark, "csv")
    write_csv_files(read_table(spark, data_dir, "csv_lines"), csv_dir)
    return csv_dir
