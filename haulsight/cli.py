"""Run a batch job, a streaming job or a query.

Each command wraps a library function. Its parameters become CLI options and its docstring
becomes the help text.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from haulsight.catalog import all_queries
from haulsight.jobs import (
    cleaning,
    holding,
    incremental,
    publishing,
    registration,
    reporting,
)
from haulsight.models import costs, lateness, transit_time
from haulsight.plans.feed.kpis import UnusableInput
from haulsight.session import get_session
from haulsight.sources.formats import FORMATS
from haulsight.sources.outputs import publish
from haulsight.sources.scratch import scratch_scope
from haulsight.streaming import (
    fallback,
    feed,
    intake,
    scans,
    tracking,
    vendors,
    weather,
)
from haulsight.streaming.batches import ForeignCheckpoint

JOBS = (
    cleaning.clean_shipments,
    cleaning.clean_uploads,
    holding.release_held_rows,
    reporting.operations_report,
    incremental.daily_close,
    incremental.upsert_shipments,
    incremental.merge_pages,
    publishing.flatten_pages,
    publishing.ingest_page_files,
    publishing.settle_bills,
    publishing.weather_panel,
    publishing.vendor_status,
    publishing.tracking_results,
    publishing.status_history,
    publishing.polling_summaries,
    registration.register_shipments,
    registration.registry_extract,
    lateness.predict_late_delivery,
    transit_time.predict_transit_hours,
    costs.estimate_missing_costs,
)

STREAMS = (
    intake.intake,
    feed.clean_shipments,
    feed.carrier_kpis,
    feed.delay_alerts,
    scans.tracking_events,
    weather.weather_panel,
    vendors.vendor_polls,
    vendors.polling_sessions,
    tracking.retry_outcomes,
    tracking.error_windows,
    fallback.tracking_fallback,
)

_PARSERS = {int: int, float: float, date: date.fromisoformat}


def query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None = None,
    file_format: str = "parquet",
) -> dict[str, int] | None:
    """Run a built-in query against a data directory.

    Writes the result to the ``name`` subdirectory of ``output``, or shows the first rows if
    ``output`` is not set.
    """
    result = all_queries()[name](spark, data_dir)
    if output:
        return {"rows": publish(spark, output, **{file_format: {name: result}})[name]}
    result.show(truncate=40)
    return None


def _summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def _add_command(subparsers: argparse._SubParsersAction, function: Callable) -> None:
    parser = subparsers.add_parser(
        function.__name__.replace("_", "-"),
        help=_summary(function),
        description=inspect.getdoc(function),
    )
    parser.set_defaults(function=function)
    for name, parameter in list(inspect.signature(function).parameters.items())[1:]:
        _add_option(parser, name, parameter)


def _add_option(
    parser: argparse.ArgumentParser, name: str, parameter: inspect.Parameter
) -> None:
    flag = "--" + name.replace("_", "-")
    default = datetime.now(UTC).date() if name == "as_of" else parameter.default
    if name == "name":
        parser.add_argument(
            name, choices=all_queries(), metavar="NAME", help="see 'list'"
        )
    elif parameter.annotation is bool:
        parser.add_argument(flag, action="store_true")
    elif parameter.annotation == Sequence[str]:
        parser.add_argument(flag, nargs="+", default=default)
    else:
        parser.add_argument(
            flag,
            type=_PARSERS.get(parameter.annotation, str),
            choices=FORMATS if name == "file_format" else None,
            required=default is parameter.empty,
            default=default,
            help=None if default is parameter.empty else f"default: {default}",
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="haulsight", description=__doc__.partition("\n")[0]
    )
    subparsers = parser.add_subparsers(required=True)
    for kind, functions in (("job", JOBS), ("stream", STREAMS)):
        group = subparsers.add_parser(kind, help=f"Run a {kind}.").add_subparsers(
            required=True
        )
        for function in functions:
            _add_command(group, function)
    _add_command(subparsers, query)
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        function=None
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a command and print its counts as a JSON line."""
    parser = build_parser()
    options = vars(parser.parse_args(arguments))
    function = options.pop("function")
    if function is None:
        for name, query_fn in sorted(all_queries().items()):
            print(f"{name:26} {_summary(query_fn)}")
        return

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("haulsight").setLevel(logging.INFO)
    spark = get_session(f"haulsight {function.__name__}")
    try:
        with scratch_scope(spark):
            result = function(spark, **options)
    except (UnusableInput, ForeignCheckpoint) as error:
        parser.exit(1, f"haulsight: {error}\n")
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None:
        print(json.dumps(result))
