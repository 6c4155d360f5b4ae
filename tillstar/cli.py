"""Retail purchase analytics on Spark. A job that fails or rejects its input exits with a non-zero status."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillstar.errors import DataError, SetupError, TillstarError
from tillstar.measures.definitions import DASHBOARD_MEASURES, MEASURES
from tillstar.measures.evaluation import evaluate
from tillstar.plans.etl import run_etl
from tillstar.plans.exploration import FLAT_TABLE, explore_exports
from tillstar.plans.maintenance import apply_pending
from tillstar.plans.publishing import (
    load_and_publish,
    publish_dashboard,
    publish_reports,
)
from tillstar.quality.audit import audit
from tillstar.quality.rules import get_schema_rules
from tillstar.registry import render_catalogue, get_named_queries
from tillstar.session import build_session
from tillstar.sources.catalog import run_sql
from tillstar.sources.csv_inference import infer_file_schemas
from tillstar.sources.database import URL_VARIABLE, Database
from tillstar.sources.tables import read_star
from tillstar.storage import materialize
from tillstar.streaming import customers, ingest, monitor, sales
from tillstar.streaming.feed import read_feed_stream
from tillstar.warehouse.schema import LOAD_SCHEMA, STRICT_SCHEMA
from tillstar.warehouse.star import Star
from tillstar.warehouse.versioned import open_warehouse

log = logging.getLogger(__name__)

CHANGES_HELP = "read the warehouse with the changes that are kept in this folder"
RULE_SETS = {"load": LOAD_SCHEMA, "strict": STRICT_SCHEMA}
# Streaming jobs that consume the purchase feed. WAREHOUSE_FEED_JOBS also read the warehouse.
FEED_JOBS = {
    "daily-sales": sales.daily_sales,
    "leaderboard": sales.category_leaderboard,
    "first-purchases": customers.first_purchases,
    "quality": monitor.quality_monitor,
}
WAREHOUSE_FEED_JOBS = {
    "clean": ingest.cleaned_events,
    "shipping": sales.shipping_report,
    "lifetime-spend": customers.lifetime_spend,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillstar").setLevel(logging.INFO)
    try:
        options.handler(options)
    except (TillstarError, FileNotFoundError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillstar", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_options: str, has_result: bool = True
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        if "warehouse" in path_options and "changes" not in path_options:
            subparser.add_argument("--changes", metavar="PATH", help=CHANGES_HELP)
        if has_result:
            subparser.add_argument(
                "--show",
                type=int,
                default=50,
                metavar="ROWS",
                help="how many rows to print",
            )
            subparser.add_argument(
                "--save",
                metavar="PATH",
                help="write the whole result to a new Parquet folder",
            )
        return subparser

    for etl_parser in (
        add_command("etl", _run_etl, "input", "output", has_result=False),
        add_command("all", _run_all, "input", "output"),
    ):
        etl_parser.add_argument(
            "--all-purchases",
            action="store_true",
            help="keep a customer's later purchases too",
        )
        etl_parser.add_argument(
            "--rules",
            choices=RULE_SETS,
            default="load",
            help="what the warehouse demands",
        )
        etl_parser.add_argument(
            "--catalog",
            metavar="NAME",
            help="the catalog database to register the tables in",
        )
        etl_parser.add_argument(
            "--publish",
            action="store_true",
            help=f"also load the database in {URL_VARIABLE}",
        )
    explore_parser = add_command("explore", _explore_exports, "input", "output")
    explore_parser.add_argument(
        "--publish",
        action="store_true",
        help=f"also load the database in {URL_VARIABLE}",
    )
    explore_parser.add_argument(
        "--table",
        default=FLAT_TABLE,
        metavar="NAME",
        help="the database table to replace",
    )
    add_command("apply", _apply_changes, "warehouse", "input", "changes")
    add_command("reports", _publish_reports, "warehouse", "output")
    add_command("dashboard", _publish_dashboard, "warehouse", "output")
    add_command("audit", _run_audit, "warehouse").add_argument(
        "--rules", choices=RULE_SETS, default="strict"
    )
    add_command("infer", _infer_schemas, "input")
    add_command("sql", _run_sql, "warehouse").add_argument("question")

    measures_parser = add_command("measures", _evaluate_measures, "warehouse")
    measures_parser.add_argument(
        "--measure",
        action="append",
        choices=MEASURES,
        metavar="NAME",
        help="default: all thirteen",
    )
    measures_parser.add_argument("--by", action="append", default=[], metavar="COLUMN")
    measures_parser.add_argument(
        "--where", action="append", default=[], nargs="+", metavar=("COLUMN", "VALUE")
    )

    stream_parser = add_command(
        "stream", _run_stream, "input", "output", has_result=False
    )
    stream_parser.add_argument("job", choices=["csv", *FEED_JOBS, *WAREHOUSE_FEED_JOBS])
    stream_parser.add_argument(
        "--warehouse",
        metavar="PATH",
        help=f"needed by {', '.join(WAREHOUSE_FEED_JOBS)}",
    )
    stream_parser.add_argument("--changes", metavar="PATH", help=CHANGES_HELP)
    stream_parser.add_argument(
        "--bytes",
        type=int,
        metavar="COUNT",
        help="the most bytes of files to take up in one batch",
    )
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, and look for arrivals this often",
    )

    query_parser = add_command("query", _run_query, "data")
    query_parser.add_argument("name", choices=get_named_queries(), metavar="name")
    query_parser.add_argument(
        "--output", metavar="PATH", help="where a query that writes tables keeps them"
    )
    add_command("list", _list_queries, has_result=False).add_argument(
        "--markdown", action="store_true", help="as a document"
    )
    return parser


def _run_etl(options: argparse.Namespace) -> None:
    """Clean a folder of CSV exports, export the star schema and reload the warehouse."""
    run_etl(
        _get_session(options),
        options.input,
        options.output,
        **_build_etl_options(options),
    ).require_warehouse()


def _run_all(options: argparse.Namespace) -> None:
    """Run etl, then publish the reports and the dashboard table."""
    _save_or_show(
        load_and_publish(
            _get_session(options),
            options.input,
            options.output,
            **_build_etl_options(options),
        ),
        options,
    )


def _explore_exports(options: argparse.Namespace) -> None:
    """Profile a folder of CSV exports and turn it into one flat table."""
    database = _get_database(options)
    _save_or_show(
        explore_exports(
            _get_session(options),
            options.input,
            options.output,
            database,
            options.table,
        ),
        options,
    )


def _apply_changes(options: argparse.Namespace) -> None:
    """Apply the staged rows and delete requests in a data folder to a warehouse as one new version."""
    _save_or_show(
        apply_pending(
            open_warehouse(_get_session(options), options.warehouse, options.changes),
            options.input,
        ),
        options,
    )


def _publish_reports(options: argparse.Namespace) -> None:
    """Publish the six business reports."""
    _save_or_show(publish_reports(_load_star(options), options.output), options)


def _publish_dashboard(options: argparse.Namespace) -> None:
    """Publish the dashboard table."""
    _save_or_show(publish_dashboard(_load_star(options), options.output), options)


def _run_audit(options: argparse.Namespace) -> None:
    """Show a warehouse's data quality violations, and fail if there are any."""
    star = _load_star(options)
    violations = materialize(
        audit(star, get_schema_rules(RULE_SETS[options.rules])).where("NOT passed")
    )
    _save_or_show(violations, options)
    if not violations.isEmpty():
        raise DataError(f"the warehouse breaks the {options.rules} rules")


def _infer_schemas(options: argparse.Namespace) -> None:
    """Infer the schema of each CSV file in a folder."""
    _save_or_show(
        infer_file_schemas(_get_session(options), options.input).orderBy(
            "file_name", "column_position"
        ),
        options,
    )


def _run_sql(options: argparse.Namespace) -> None:
    """Run a SQL query against the warehouse tables."""
    _save_or_show(run_sql(_load_star(options), options.question), options)


def _evaluate_measures(options: argparse.Namespace) -> None:
    """Evaluate measures with optional grouping and filters."""
    star = _load_star(options)
    filters = {column: values for column, *values in options.where}
    _save_or_show(
        evaluate(star, options.measure or DASHBOARD_MEASURES, options.by, filters),
        options,
    )


def _run_stream(options: argparse.Namespace) -> None:
    """Run a streaming job on the files that arrive in a folder."""
    if options.job in WAREHOUSE_FEED_JOBS and not options.warehouse:
        raise SetupError(f"the {options.job} job needs --warehouse")
    spark = _get_session(options)
    if options.job == "csv":
        job = ingest.csv_arrivals(spark, options.input, options.output, options.bytes)
    elif options.job in FEED_JOBS:
        job = FEED_JOBS[options.job](
            read_feed_stream(spark, options.input, options.bytes), options.output
        )
    else:
        feed = read_feed_stream(spark, options.input, options.bytes)
        job = WAREHOUSE_FEED_JOBS[options.job](
            feed, options.output, _load_star(options)
        )
    job.start(options.every).awaitTermination()


def _run_query(options: argparse.Namespace) -> None:
    """Run a named query on a data folder."""
    query = get_named_queries()[options.name]
    writes_tables = "output_dir" in inspect.signature(query).parameters
    if options.output and not writes_tables:
        raise SetupError(
            f"{options.name} writes no tables; use --save to keep its result"
        )
    _save_or_show(
        query(
            _get_session(options),
            options.data,
            **({"output_dir": options.output} if writes_tables else {}),
        ),
        options,
    )


def _list_queries(options: argparse.Namespace) -> None:
    """List the named queries."""
    lines = (
        f"{name:32}{inspect.getdoc(query)}"
        for name, query in get_named_queries().items()
    )
    print(render_catalogue() if options.markdown else "\n".join(lines))


def _get_session(options: argparse.Namespace) -> SparkSession:
    return build_session(options.master)


def _load_star(options: argparse.Namespace) -> Star:
    spark = _get_session(options)
    if not options.changes:
        return read_star(spark, options.warehouse)
    warehouse = open_warehouse(spark, options.warehouse, options.changes)
    if not warehouse.store.version:
        raise FileNotFoundError(f"no changes are kept in {options.changes}")
    return warehouse.star


def _get_database(options: argparse.Namespace) -> Database | None:
    database = Database.from_environment() if options.publish else None
    if options.publish and database is None:
        raise SetupError(f"--publish needs a JDBC URL in {URL_VARIABLE}")
    return database


def _build_etl_options(options: argparse.Namespace) -> dict:
    return {
        "one_per_customer": not options.all_purchases,
        "schema": RULE_SETS[options.rules],
        "catalog_name": options.catalog,
        "database": _get_database(options),
    }


def _save_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.show, truncate=False)
