"""Command-line interface. Each job is exposed as a subcommand, with its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from martsmith import warehouse
from martsmith.catalog import QUERIES, collect_public_functions, summary
from martsmith.operators.quality import DataCheckError
from martsmith.plans.countries import jobs as countries
from martsmith.plans.market import jobs as market
from martsmith.plans.orders import jobs as orders
from martsmith.plans.restaurant import jobs as restaurant
from martsmith.plans.users import jobs as users
from martsmith.session import build_session
from martsmith.sources.schemas import RESTAURANT_TABLES
from martsmith.streaming import jobs as streams

JOBS = collect_public_functions(
    orders, market, countries, restaurant, users, streams, warehouse
)

_MAX_DISPLAY_ROWS = 50

log = logging.getLogger("martsmith")


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def setting(text: str) -> tuple[str, str]:
    """Parse a Spark config setting in KEY=VALUE format."""
    key, value = text.split("=", 1)
    return key, value


_OPTIONS = {
    "data": {"help": "folder of input tables, or a warehouse that holds them"},
    "landing": {"help": "file or folder of what has landed"},
    "warehouse": {"help": "folder of stored tables"},
    "json_files": {
        "action": "store_true",
        "help": "each file is one JSON body, not Parquet rows of responses",
    },
    "crlf": {"action": "store_true", "help": "CSV lines end in CR LF"},
    "unique_sku": {
        "action": "store_true",
        "help": "refuse a menu item whose sku another item has",
    },
    "database": {
        "help": "database of Spark's catalog in which the views are published"
    },
    "run_date": {
        "type": date.fromisoformat,
        "help": "the latest valid order date; by default today",
    },
    "run_time": {
        "type": instant,
        "help": "the insert time of new rates; by default now",
    },
    "snapshot": {"type": instant, "help": "the minute of the snapshot"},
    "batch": {
        "type": int,
        "help": "number of the batch, greater than that of any before",
    },
    "period": {
        "choices": ("week", "month", "year"),
        "help": "what the fact is divided by; keep it the same",
    },
    "table": {"choices": [table.name for table in RESTAURANT_TABLES]},
    "count": {"type": int, "help": "number of users"},
    "seed": {"type": int, "help": "the same seed gives the same users"},
    "interval": {
        "help": "keep running and look for input this often, such as '1 minute'"
    },
    "max_files": {"type": int, "help": "most files in one batch"},
    "name": {
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "one of those that list-queries shows",
    },
    "statement": {"help": "a Spark SQL query"},
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and print its result. Return exit code 1 if a data quality check fails."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    master = options.pop("master")
    spark_conf = dict(options.pop("conf"))
    if job is None:
        _print_result([f"{name}: {summary(query)}" for name, query in QUERIES.items()])
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        _print_result(job(spark or build_session(master, spark_conf), **options))
    except DataCheckError as error:
        log.error("Data checks failed: %s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="martsmith", description="Load, check and report on data with Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or else local"
    )
    parser.add_argument(
        "--conf",
        type=setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        _add_options(
            subparsers.add_parser(
                name.replace("_", "-"), help=summary(job), description=summary(job)
            ),
            job,
        )
    subparsers.add_parser(
        "list-queries", help="Name the queries and say what each returns."
    ).set_defaults(job=None)
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    subparser.set_defaults(job=job)
    for name, parameter in inspect.signature(job).parameters.items():
        if name != "spark":
            default_kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{name.replace('_', '-')}", **_OPTIONS[name], **default_kwargs
            )


def _print_result(result: DataFrame | list[str] | int | None) -> None:
    if isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    elif isinstance(result, list):
        for line in result:
            print(line)
    elif result is not None:
        print(result)
