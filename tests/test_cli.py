"""End-to-end tests of CLI job outputs and exit codes."""

from pathlib import Path

import pytest

from tests.compare import collect_sorted_rows
from tests.samples import (
    EXAMPLE_LINES,
    HEADER,
    write_csv_dir,
    write_data_dir,
    write_feed_file,
)
from tillstar.cli import main
from tillstar.plans.publishing import REPORTS
from tillstar.registry import get_named_queries
from tillstar.sources.tables import read_star
from tillstar.warehouse.schema import TABLE_NAMES

pytestmark = pytest.mark.usefixtures("spark")

QUERY_CATALOGUE_PATH = Path(__file__).parents[1] / "QUERIES.md"


def run(*args):
    return main([str(arg) for arg in args])


def load(command, base_dir, lines, *options):
    input_dir = write_csv_dir(base_dir / "csv", purchases=[HEADER, *lines])
    return run(command, "--input", input_dir, "--output", base_dir / "out", *options)


def list_file_names(directory):
    return {path.name for path in directory.iterdir()}


def test_publishes_all_outputs_and_overwrites_on_rerun(spark, tmp_path):
    assert load("all", tmp_path, EXAMPLE_LINES, "--all-purchases") == 0
    assert read_star(spark, str(tmp_path / "out" / "warehouse")).fact.count() == 9
    assert load("all", tmp_path, EXAMPLE_LINES, "--save", tmp_path / "controls") == 0
    assert list_file_names(tmp_path / "out") == {
        "export",
        "rejected_lines",
        "warehouse",
        "reports",
        "dashboard",
    }
    assert list_file_names(tmp_path / "out" / "export") == set(TABLE_NAMES)
    assert list_file_names(tmp_path / "out" / "reports") == set(REPORTS)
    assert set(
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "controls")), "control_total"
        )
    ) == {(8,), (520,)}
    assert (
        spark.read.parquet(str(tmp_path / "out" / "dashboard"))
        .groupBy()
        .sum("order_count")
        .first()[0]
        == 8
    )


def test_fatal_validation_error_writes_no_output(tmp_path):
    assert (
        load(
            "all", tmp_path, [*EXAMPLE_LINES, EXAMPLE_LINES[0].replace(",100,", ",0,")]
        )
        == 1
    )
    assert not (tmp_path / "out").exists()


def test_rejected_load_keeps_export_and_skips_reports(tmp_path, caplog):
    assert load("all", tmp_path, [EXAMPLE_LINES[0].replace(",18,", ",17,")]) == 1
    assert list_file_names(tmp_path / "out") == {"export", "rejected_lines"}
    assert "dim_customers.age (range): 1 rows" in caplog.text


def test_missing_input_fails(tmp_path):
    assert run("etl", "--input", tmp_path / "absent", "--output", tmp_path / "out") == 1


def test_user_errors_are_logged_without_traceback(small_data, tmp_path, caplog):
    assert run("measures", "--warehouse", small_data, "--by", "region") == 1
    assert run("sql", "--warehouse", small_data, "SELECT * FROM returns") == 1
    assert (
        run("reports", "--warehouse", tmp_path / "absent", "--output", tmp_path / "out")
        == 1
    )
    for expected in (
        "no column named region",
        "`returns` cannot be found",
        "Path does not exist",
    ):
        assert expected in caplog.text


def test_applied_changes_are_visible_only_with_changes_option(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path / "data", fact_purchases=[{}], staged_purchases=[{"purchase_id": 2}]
    )
    changes_args = ("--changes", tmp_path / "changes")
    query_args = (
        "sql",
        "--warehouse",
        data_dir,
        "SELECT purchase_id FROM fact_purchases",
        "--save",
    )
    assert run(*query_args, tmp_path / "too_early", *changes_args) == 1
    assert (
        run("apply", "--warehouse", data_dir, "--input", data_dir, *changes_args) == 0
    )
    assert (
        run(*query_args, tmp_path / "without")
        == run(*query_args, tmp_path / "with", *changes_args)
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "without"))) == [(1,)]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "with"))) == [
        (1,),
        (2,),
    ]


def test_audit_fails_only_on_rule_violations(small_data):
    assert run("audit", "--warehouse", small_data, "--rules", "load") == 0
    assert run("audit", "--warehouse", small_data, "--rules", "strict") == 1


def test_measures_output_matches_sql(small_data, capsys):
    filter_args = "--where season Fall Winter --where discount_applied true --where age 30 31".split()
    assert (
        run(
            "measures",
            "--warehouse",
            small_data,
            "--measure",
            "order_count",
            *filter_args
        )
        == 0
    )
    measures_output = capsys.readouterr().out
    query = """
        SELECT count(*) AS order_count FROM fact_purchases JOIN dim_customers USING (customer_id)
        WHERE season IN ('Fall', 'Winter') AND discount_applied AND age IN (30, 31)
    """
    assert run("sql", "--warehouse", small_data, query) == 0
    assert capsys.readouterr().out == measures_output


def test_named_query_writes_tables_to_output_dir(small_data, tmp_path):
    assert (
        run("query", "customer_upsert", "--data", small_data, "--output", tmp_path) == 0
    )
    assert "dim_customers" in list_file_names(tmp_path / "warehouse_versions")
    assert run("query", "raw_preview", "--data", small_data, "--output", tmp_path) == 1


def test_stream_processes_input_dir(small_data, tmp_path):
    write_feed_file(tmp_path / "inbox", "first", {}, {"purchase_amount": 0})
    args = (
        "stream",
        "clean",
        "--input",
        tmp_path / "inbox",
        "--output",
        tmp_path / "job",
    )
    assert run(*args) == 1
    assert run(*args, "--warehouse", small_data) == 0
    assert list_file_names(tmp_path / "job") == {"checkpoint", "accepted", "quarantine"}


def test_list_prints_one_line_per_query(capsys):
    assert run("list") == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_named_queries()
    )
