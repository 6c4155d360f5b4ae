"""Expose the warehouse to Spark SQL as catalog tables and temporary views."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.text import sql_name, sql_text
from tillstar.session import run_concurrently
from tillstar.sources.tables import table_path
from tillstar.storage import exists, make_folder
from tillstar.warehouse.schema import DIMENSIONS, FACT, LOAD_SCHEMA, TABLE_NAMES
from tillstar.warehouse.star import Star


def recreate_tables(star: Star, database: str, data_dir: str) -> Star:
    """Drop, recreate and load the six typed tables in a catalog database, and return them. Constraints are not checked.

    The tables are external and stored under ``data_dir``. Dropping them leaves their files, so any existing fact table
    is truncated first, then the dimensions. An interrupted run therefore never mixes stale rows with new rows whose
    ids have been reassigned. Rerunning after a partial load produces complete tables.
    """
    spark = star.spark
    location = make_folder(spark, data_dir)
    existing_tables = [
        name
        for name in reversed(TABLE_NAMES)
        if exists(spark, table_path(location, name))
    ]
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {sql_name(database)} LOCATION {sql_text(location)}"
    )
    for name in reversed(TABLE_NAMES):
        spark.sql(f"DROP TABLE IF EXISTS {_qualified_table_name(database, name)}")
    for name, table in LOAD_SCHEMA.items():
        location_sql = sql_text(make_folder(spark, table_path(location, name)))
        spark.sql(
            f"CREATE TABLE {_qualified_table_name(database, name)} ({table.ddl}) USING parquet LOCATION {location_sql}"
        )

    def overwrite_table(name: str, df: DataFrame) -> None:
        df.selectExpr(*LOAD_SCHEMA[name].columns).write.insertInto(
            _qualified_table_name(database, name), overwrite=True
        )

    for name in existing_tables:
        overwrite_table(name, star[name].limit(0))
    run_concurrently(
        spark,
        (
            partial(overwrite_table, table.name, star[table.name])
            for table in DIMENSIONS
        ),
    )
    overwrite_table(FACT, star.fact)
    return open_tables(spark, database)


def open_tables(spark: SparkSession, database: str) -> Star:
    """Return a ``Star`` backed by the tables in a catalog database."""
    return Star(lambda name: spark.table(_qualified_table_name(database, name)))


def register_views(star: Star) -> None:
    """Register the six tables as temporary views under their unqualified names."""
    for name, df in star.tables().items():
        df.createOrReplaceTempView(name)


def run_sql(star: Star, query: str) -> DataFrame:
    """Run a Spark SQL query against the warehouse tables."""
    register_views(star)
    return star.spark.sql(query)


def _qualified_table_name(database: str, name: str) -> str:
    return f"{sql_name(database)}.{name}"
