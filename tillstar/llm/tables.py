"""Read corpus tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.tables import table_path

# Columns required by the queries. A table may have additional columns.
TABLE_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source"),
    "labels": ("doc_id", "toxic"),
    "embeddings": ("vec_id", "embedding"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet and select its required columns."""
    return spark.read.parquet(table_path(data_dir, name)).select(*TABLE_COLUMNS[name])
