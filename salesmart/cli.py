"""Command-line interface for running the daily job, incremental refreshes and reports."""

import argparse
import inspect
import logging
import os
import tomllib
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from salesmart import jobs, models, streaming
from salesmart.jobs import incremental
from salesmart.jobs.categorization import Service, categorize_products
from salesmart.jobs.daily_run import GateFailure, RunTargets, run_at, run_for_date
from salesmart.plans import (
    baskets,
    catalogue,
    customers,
    distributions,
    estimates,
    kpi,
    marts,
    quality,
    revenue,
)
from salesmart.session import build_session
from salesmart.sources import parquet_files
from salesmart.sources.categorizer import HttpClient
from salesmart.sources.csv_files import write_csv
from salesmart.sources.database import Database
from salesmart.sources.files import replace_table
from salesmart.sources.tables import Source, load_tables

# Lets a scheduler distinguish a non-retryable quality gate failure from a crash.
EXIT_QUALITY_GATE_FAILED = 3

REPORTS = {
    name: getattr(module, name)
    for module in (
        marts,
        quality,
        kpi,
        revenue,
        customers,
        distributions,
        baskets,
        estimates,
        catalogue,
        models,
        jobs,
    )
    for name in module.__all__
}

REFRESHES = {
    "cleaning_checks": streaming.refresh_cleaning_checks,
    "corrected_revenue": streaming.refresh_corrected_revenue,
    "daily_sales": streaming.refresh_daily_sales,
    "fact_sales": streaming.refresh_fact_sales,
    "regional_trends": streaming.refresh_regional_trends,
    "repeat_buyers": streaming.refresh_repeat_buyers,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the process exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("salesmart").setLevel(logging.INFO)
    if arguments.command == "list":
        for name, report in REPORTS.items():
            print(f"{name:30} {inspect.getdoc(report).splitlines()[0]}")
        return 0
    try:
        arguments.run(build_session(), arguments)
    except GateFailure:
        return EXIT_QUALITY_GATE_FAILED
    return 0


def _run_daily(spark: SparkSession, arguments: argparse.Namespace) -> None:
    targets = RunTargets.under(
        arguments.target, arguments.catalog_database, arguments.history_database
    )
    if arguments.date:
        run_for_date(spark, arguments.source, targets, arguments.date)
    else:
        run_at(spark, arguments.source, targets, arguments.at or datetime.now())


def _run_report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    report = REPORTS[arguments.name]
    options = tomllib.loads("\n".join(arguments.set))
    _, _, *parameters = inspect.signature(report).parameters
    if not options.keys() <= set(parameters):
        raise SystemExit(
            f"The parameters of {arguments.name} are: {', '.join(parameters) or 'none'}"
        )
    result = report(spark, arguments.source, **options)
    if arguments.output is None:
        result.show(arguments.show, truncate=False)
    elif arguments.format == "csv":
        write_csv(result, arguments.output, arguments.name)
    else:
        replace_table(result, arguments.output, arguments.name)


def _run_refresh(spark: SparkSession, arguments: argparse.Namespace) -> None:
    lines = streaming.arriving_rows(spark, arguments.lines)
    REFRESHES[arguments.name](
        lines, load_tables(spark, arguments.source), arguments.target
    ).awaitTermination()


def _refresh_order_lines(spark: SparkSession, arguments: argparse.Namespace) -> None:
    lines = streaming.arriving_rows(spark, arguments.lines)
    headers = streaming.arriving_rows(spark, arguments.headers, "order_header")
    streaming.refresh_order_lines(lines, headers, arguments.target).awaitTermination()


def _merge_summary(spark: SparkSession, arguments: argparse.Namespace) -> None:
    lines = parquet_files.scan(spark, arguments.lines, "order_detail")
    incremental.merge_into_summary(
        lines,
        arguments.delivery,
        load_tables(spark, arguments.source),
        arguments.target,
    )


def _merge_lines(spark: SparkSession, arguments: argparse.Namespace) -> None:
    lines = parquet_files.scan(spark, arguments.lines, "order_detail")
    incremental.merge_line_versions(lines, arguments.delivery, arguments.target)


def _categorize(spark: SparkSession, arguments: argparse.Namespace) -> None:
    service = Service(
        partial(HttpClient, **arguments.service),
        max_concurrent_requests=arguments.concurrency,
    )
    tables = load_tables(spark, arguments.source)
    outcomes = categorize_products(
        tables, service, arguments.target, arguments.max_instalments
    )
    outcomes.groupBy("error_kind").count().show()


def _load_settings(path: str) -> dict:
    """Load a TOML file, resolving ``{ env = "NAME" }`` values, such as secrets, from environment variables."""

    def resolve_env(value):
        if not isinstance(value, dict):
            return value
        return (
            os.environ[value["env"]]
            if value.keys() == {"env"}
            else {k: resolve_env(v) for k, v in value.items()}
        )

    return resolve_env(tomllib.loads(Path(path).read_text(encoding="utf-8")))


def _load_database_config(path: str) -> Database:
    return Database(**_load_settings(path))


def _parse_source(location: str) -> Source:
    return _load_database_config(location) if location.endswith(".toml") else location


# Required options shared by several commands.
_OPTIONS = {
    "source": {
        "type": _parse_source,
        "help": "a folder of Parquet tables, or a .toml file with database settings",
    },
    "target": {"help": "the folder in which the job keeps its outputs"},
    "lines": {"help": "a folder of order line files"},
    "headers": {"help": "a folder of order header files"},
    "delivery": {
        "type": int,
        "help": "the delivery's number; a number is merged only once",
    },
    "service": {
        "type": _load_settings,
        "help": "a .toml file with the service's url and headers",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="salesmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler, summary: str, *required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for option in required_options:
            subparser.add_argument(f"--{option}", required=True, **_OPTIONS[option])
        return subparser

    add_command("list", None, "list the reports")

    daily = add_command(
        "daily-run",
        _run_daily,
        "check, gate, store the KPIs and export the marts",
        "source",
        "target",
    )
    cutoff = daily.add_mutually_exclusive_group()
    cutoff.add_argument(
        "--at",
        type=datetime.fromisoformat,
        help="run on the lines written by this time (default: now)",
    )
    cutoff.add_argument(
        "--date",
        type=date.fromisoformat,
        help="run on the lines written by the end of this day",
    )
    daily.add_argument(
        "--history-database",
        type=_load_database_config,
        help="a .toml file: the database for KPIs and run log",
    )
    daily.add_argument(
        "--catalog-database",
        help="also store the released marts as tables of this Spark database",
    )

    report = add_command("report", _run_report, "show or save one report", "source")
    report.add_argument(
        "name", choices=REPORTS, metavar="NAME", help="a name that 'list' shows"
    )
    report.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a parameter, in TOML syntax",
    )
    report.add_argument(
        "--output",
        help="save the report in a subfolder of this folder instead of showing it",
    )
    report.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    report.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="how many rows to show (default: 50)",
    )

    refresh = add_command(
        "refresh",
        _run_refresh,
        "work off the line files that have arrived",
        "lines",
        "source",
        "target",
    )
    refresh.add_argument("name", choices=REFRESHES)
    add_command(
        "pair-lines",
        _refresh_order_lines,
        "pair arriving lines with arriving headers",
        "lines",
        "headers",
        "target",
    )
    add_command(
        "merge-summary",
        _merge_summary,
        "add a delivery to the summary",
        "lines",
        "delivery",
        "source",
        "target",
    )
    add_command(
        "merge-lines",
        _merge_lines,
        "apply a delivery's line corrections",
        "lines",
        "delivery",
        "target",
    )

    categorize = add_command(
        "categorize",
        _categorize,
        "submit product names to a service",
        "source",
        "service",
        "target",
    )
    categorize.add_argument(
        "--concurrency",
        type=int,
        default=4,
        help="the most requests at once (default: 4)",
    )
    categorize.add_argument(
        "--max-instalments", type=int, help="stop after this many; the next run resumes"
    )
    return parser
