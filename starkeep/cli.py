"""Command-line interface: one subcommand per job, plus `query` and `sql` for reading data.

Job options are generated from the job function's signature, so the two stay in sync.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date, datetime
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession

from starkeep.errors import JobError
from starkeep.operators.calendar import Calendar
from starkeep.plans import tables
from starkeep.plans.dimensions import jobs as dimensions
from starkeep.plans.intake import landing, products, staged
from starkeep.plans.loads import (
    assurance,
    corrections,
    incremental,
    nightly,
    rebuild,
    staging,
)
from starkeep.plans.loads.comparison import run_star_comparison
from starkeep.plans.maintenance import jobs as maintenance
from starkeep.plans.maintenance import restatement
from starkeep.plans.reports import jobs as reports
from starkeep.plans.warehouse import STAR_TABLES, run_clearing, run_provisioning
from starkeep.queries import describe_queries, find_queries
from starkeep.schema import Dimension, Table, TableSource
from starkeep.session import build_session
from starkeep.sources.catalog import CatalogTables, register_views
from starkeep.sources.jdbc import JdbcTables
from starkeep.sources.store import Release, Store, open_tables
from starkeep.streaming import customers as customer_streams
from starkeep.streaming import products as product_streams
from starkeep.streaming import sales as sales_streams
from starkeep.streaming.feed import FileSource

JOBS = {
    "provision": run_provisioning,
    "clear": run_clearing,
    "initial-load": rebuild.run_initial_load,
    "gated-initial-load": assurance.run_gated_initial_load,
    "full-load": rebuild.run_full_load,
    "line-fact-load": rebuild.run_line_fact_load,
    "history-reload": rebuild.run_history_reload,
    "nightly": nightly.run_nightly,
    "incremental-load": incremental.run_incremental_load,
    "limited-increment": incremental.run_limited_increment,
    "database-load": incremental.run_database_load,
    "fact-append": incremental.run_fact_append,
    "catch-up": incremental.run_catch_up,
    "extend-calendar": incremental.run_calendar_extension,
    "late-sales": corrections.run_late_sales_upsert,
    "replay-rejects": corrections.run_reject_replay,
    "reconcile": assurance.reconcile,
    "compare": run_star_comparison,
    "extract-sales": staging.run_sales_extract,
    "preview-rejects": staging.run_reject_preview,
    "merge-dimensions": dimensions.run_dimension_merge,
    "customer-history": dimensions.run_customer_history,
    "product-history": dimensions.run_product_history,
    "repair-history": maintenance.run_history_repair,
    "compact-history": maintenance.run_history_compaction,
    "rekey": maintenance.run_rekey,
    "rollback": maintenance.run_rollback,
    "backfill-prices": maintenance.run_price_backfill,
    "enforce-constraints": maintenance.run_constraint_enforcement,
    "restate": restatement.run_restatement,
    "land-orders": landing.run_order_landing,
    "ingest-files": landing.run_file_ingest,
    "convert-staged": staged.run_staged_conversion,
    "apply-product-changes": products.run_product_changes,
    "insert-products": products.run_product_inserts,
    "purge-products": products.run_ended_product_purge,
    "rollup": reports.run_sales_rollup,
    "export": reports.run_flat_export,
    "publish-views": reports.run_view_publication,
    "stream-facts": sales_streams.run_fact_stream,
    "stream-daily-sales": sales_streams.run_daily_sales_stream,
    "stream-products": product_streams.run_product_upsert_stream,
    "stream-product-history": product_streams.run_product_history_stream,
    "stream-customers": customer_streams.run_customer_extract_stream,
}


def open_source(spark: SparkSession, location: str) -> TableSource:
    """Open a table source from a `jdbc:` URL, `catalog:<database>` or a directory path."""
    if location.startswith("jdbc:"):
        return JdbcTables(spark, location)
    if location.startswith("catalog:"):
        return CatalogTables(spark, location.removeprefix("catalog:"))
    return open_tables(spark, location)


def calendar(text: str) -> Calendar:
    """Parse a `FIRST:LAST` range of ISO dates into a `Calendar`."""
    start_date, end_date = map(date.fromisoformat, text.split(":"))
    return Calendar(start_date, end_date)


def assignments(text: str) -> dict[str, str]:
    """Parse `NAME=VALUE,NAME=VALUE` into a dict."""
    return dict(pair.split("=", 1) for pair in text.split(","))


def _choice_option(choices: Sequence[Table | Dimension]) -> dict[str, Any]:
    by_name = {choice.name: choice for choice in choices}

    def parse_choice(text: str) -> Table | Dimension:
        if text not in by_name:
            raise argparse.ArgumentTypeError(f"choose from {', '.join(by_name)}")
        return by_name[text]

    return {"type": parse_choice, "metavar": "NAME"}


# argparse settings by parameter type. Types in `LOCATION_OPENERS` are opened after Spark starts.
LOCATION_OPENERS = {TableSource: open_source, Store: Store, Release: open_tables}
OPTIONS_BY_TYPE = {
    **dict.fromkeys(LOCATION_OPENERS, {"metavar": "LOCATION"}),
    FileSource: {"type": FileSource, "metavar": "FOLDER"},
    Calendar: {"type": calendar, "metavar": "FIRST:LAST"},
    Dimension: _choice_option(tables.DIMENSIONS),
    Sequence[Dimension]: {**_choice_option(tables.DIMENSIONS), "nargs": "+"},
    Table: _choice_option(tables.SOURCE_TABLES),
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": datetime.fromisoformat, "metavar": "TIME"},
    bool: {"action": "store_true"},
    int: {"type": int},
    Collection[int]: {"type": int, "nargs": "+"},
    Mapping[str, str]: {"type": assignments, "metavar": "NAME=VALUE,..."},
    str: {},
}
OUTPUT_OPTION = {
    "metavar": "FOLDER",
    "help": "a new folder for the whole result, not just its first rows",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        "starkeep", description="Keep a sales warehouse current."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.split("\n")[0], description=docstring
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_option(subparser, parameter)
        if inspect.signature(job).return_annotation is DataFrame:
            subparser.add_argument("--output", **OUTPUT_OPTION)
    query_parser = subparsers.add_parser(
        "query",
        help="Run a query on a data folder, which stays as it is.",
        epilog=describe_queries(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument("name", choices=sorted(find_queries()), metavar="NAME")
    sql_parser = subparsers.add_parser(
        "sql", help="Run Spark SQL on the tables of a data folder, by name."
    )
    sql_parser.add_argument("statement")
    for subparser in (query_parser, sql_parser):
        subparser.add_argument("--data", required=True, metavar="LOCATION")
        subparser.add_argument("--output", **OUTPUT_OPTION)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on `JobError`."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    master = options.pop("master")
    output_path = options.pop("output", None)
    spark = SparkSession.getActiveSession() or build_session(master)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starkeep").setLevel(logging.INFO)
    try:
        if command == "query":
            result = find_queries()[options["name"]](spark, options["data"])
        elif command == "sql":
            result = _run_sql(open_tables(spark, options["data"]), options["statement"])
        else:
            result = _run_job(spark, JOBS[command], options)
        _output_result(result, output_path)
    except JobError as error:
        print(f"starkeep {command}: {error}", file=sys.stderr)
        return 1
    return 0


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = parameter.annotation
    if parameter.default is None:
        param_type = get_args(param_type)[0]
    if param_type in OPTIONS_BY_TYPE:
        flag = "--" + parameter.name.replace("_", "-")
        required = parameter.default is parameter.empty
        parser.add_argument(
            flag,
            required=required,
            default=argparse.SUPPRESS,
            **OPTIONS_BY_TYPE[param_type],
        )


def _run_job(spark: SparkSession, job: Callable, options: dict[str, Any]) -> Any:
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.annotation in LOCATION_OPENERS:
            options[name] = LOCATION_OPENERS[parameter.annotation](spark, options[name])
    return job(**options)


def _run_sql(release: Release, statement: str) -> DataFrame:
    register_views(release, *filter(release.has, (*tables.SOURCE_TABLES, *STAR_TABLES)))
    return release.spark.sql(statement)


def _output_result(result: Any, output_path: str | None) -> None:
    if output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        result.show()
