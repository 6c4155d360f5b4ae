"""Helpers for comparing DataFrames with expected rows or DuckDB results, and for inspecting plans and metrics."""

import io
import math
import uuid
from contextlib import redirect_stdout
from pathlib import Path

import duckdb

from tillstar.sources.tables import SCHEMAS, table_path

_SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def create_duckdb_connection(data_dir):
    """Return a DuckDB connection with a view for each table present in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def collect_stage_metrics(spark, build_df):
    """Return metrics for the stages run to build and execute a DataFrame, including materialised intermediates."""
    job_group = uuid.uuid4().hex
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup(job_group, job_group)
    try:
        build_df().write.format("noop").mode("overwrite").save()
    finally:
        spark._jsc.clearJobGroup()
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        spark._jsc.sc().statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def collect_executed_plans(spark, build_df):
    """Return the physical plans run to build and execute a DataFrame, including materialised intermediates."""
    job_description = uuid.uuid4().hex
    spark.sparkContext.setJobDescription(job_description)
    try:
        build_df().write.format("noop").mode("overwrite").save()
    finally:
        spark.sparkContext.setJobDescription(None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    history = spark._jsparkSession.sharedState().statusStore().executionsList()
    executions = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(history)
    return [
        execution.physicalPlanDescription()
        for execution in executions
        if execution.description() == job_description
    ]


def collect_sorted_rows(df, *columns):
    """Collect the rows as tuples in a deterministic order."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows):
    """Sort rows with nulls last, comparing non-float columns first so floating-point error does not reorder them."""
    rows = [tuple(row) for row in rows]
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }
    sort_indices = (
        sorted(range(len(rows[0])), key=lambda i: i in float_indices) if rows else []
    )
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in sort_indices]
    )


def assert_same_rows(actual, expected, ordered=False, tolerance=1e-9):
    """Assert that the rows are equal, comparing floats within ``tolerance``."""
    if not ordered:
        actual = sort_rows(actual)
        expected = sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _values_equal(left, right, tolerance)
            for left, right in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{tuple(actual_row)} instead of {expected_row}"


def assert_matches_sql(df, data_dir, sql, ordered=False):
    """Assert that ``df`` has the same column names, types and rows as DuckDB's result for ``sql``."""
    expected = create_duckdb_connection(data_dir).sql(sql)
    spark_types = (
        _SPARK_TYPE_NAMES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    )
    expected_dtypes = list(zip(expected.columns, spark_types))
    assert df.dtypes == expected_dtypes, f"{df.dtypes} instead of {expected_dtypes}"
    assert_same_rows(df.collect(), expected.fetchall(), ordered)


def _values_equal(left, right, tolerance):
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def count_shuffled_rows(spark, action):
    """Return the total number of shuffle records written by the jobs that ``action`` triggers."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    action()
    jvm_context.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in set(tracker.getJobIdsForGroup()) - previous_job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    attempts = map(
        jvm_context.statusStore().lastStageAttempt,
        filter(tracker.getStageInfo, stage_ids),
    )
    return sum(attempt.shuffleWriteRecords() for attempt in attempts)
