"""Command-line interface: one subcommand per job, with options derived from the job's signature."""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import pkgutil
import re
import types
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from typing import Any, Literal, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from shoppulse import plans
from shoppulse.functions.time import DAY, HOUR, MINUTE, SECOND
from shoppulse.jobs import (
    ads,
    console,
    forecast,
    from_text,
    ingest,
    items,
    lateness,
    logins,
    marketing,
    merges,
    orders,
    pages,
    payments,
    traffic,
)
from shoppulse.session import build_session
from shoppulse.sinks.tables import write_table
from shoppulse.sources.logs import LOGS, Log
from shoppulse.streaming.options import StreamOptions

Job = Callable[..., DataFrame]

_UNITS = {"d": DAY, "h": HOUR, "m": MINUTE, "s": SECOND, "ms": SECOND / 1000}

# Help text is keyed by parameter name, since a name has the same meaning in every job.
OPTION_HELP = {
    "source": "the log: a file, a folder or a glob pattern",
    "orders": "the order log",
    "receipts": "the receipt log",
    "output": "the folder for what the job writes",
    "log": f"which log it is: {', '.join(LOGS)}",
    "log_name": "which log the text files belong to",
    "log_zone": "the time zone of the clock times in text files",
    "input_format": "a Parquet table or headerless text files",
    "bad_lines": "what a malformed line does",
    "size": "the length of a window",
    "slide": "the time from one window's start to the next",
    "n": "how many ranks to keep",
    "delay": "how far the watermark trails the newest event time",
    "lateness": "how long a closed window still accepts requests",
    "view": "the name under which SQL sees the rows",
    "statement": "SQL to use instead, with {view}, {size}, {slide}, {pane} and {n} filled in",
    "until": "the end of the last window to publish, in ISO form",
    "days": "the days to process; all of them if left out",
    "buckets": "into how many hash partitions the table is cut",
    "loads": "in how many parts to merge the input",
    "slot_count": "the number of bits per window",
    "multiplier": "the base of the hash that gives a user's slot",
    "cap": "the clicks that pass per user, ad and day",
    "zone": "the time zone in which days begin",
    "every": "how much event time one step covers",
    "gap": "the longest time from one failure to the next",
    "count": "the number of failures in a row",
    "within": "the failures must take less than this",
    "span": "how long the timer runs",
    "min_failures": "the fewest failures that are reported",
    "min_users": "the fewest accounts that are reported",
    "limit": "an order must be paid in less than this",
    "lower": "the least receipt time minus payment time; write a negative one as --lower=-3s",
    "upper": "the greatest receipt time minus payment time",
    "wait": "how long a payment or receipt waits for the other",
    "model": "the folder of the stored line",
    "fit": "fit a new line, or use the stored one",
    "label": "a text to print in front of every row",
    "name": "the query, as docs/queries.md lists it",
    "folder": "the folder that holds one <table>.parquet per log",
    "show": "print this many rows of the result",
}


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover the predefined queries in :mod:`shoppulse.plans`, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            has_query_signature = list(inspect.signature(function).parameters) == [
                "spark",
                "folder",
            ]
            if has_query_signature and not name.startswith("_"):
                queries[name] = function
    return queries


def query(spark: SparkSession, name: str, folder: str, output: str) -> DataFrame:
    """Run a ready-made query over a folder of tables and write its result to ``output``."""
    queries = named_queries()
    if name not in queries:
        raise ValueError(
            f"unknown query {name}; choose from {', '.join(sorted(queries))}"
        )
    return write_table(queries[name](spark, folder), output)


JOBS: tuple[Job, ...] = (
    ingest.land_log_lines,
    ingest.ingest_log,
    lateness.late_events,
    items.hot_items,
    items.hot_items_sql,
    items.hot_items_table,
    items.ranking_report,
    items.leaderboard_changelog,
    pages.hot_pages,
    pages.late_page_requests,
    pages.late_count_updates,
    pages.backfill_hot_pages,
    traffic.page_view_counts,
    traffic.unique_visitors,
    traffic.estimated_unique_visitors,
    traffic.unique_visitors_bitmap,
    traffic.running_unique_visitors,
    traffic.sliding_traffic,
    traffic.category_behavior_counts,
    traffic.category_visitors,
    merges.hourly_traffic,
    marketing.channel_marketing,
    marketing.marketing_total,
    ads.ad_clicks_by_province,
    ads.blacklist_warnings,
    merges.merge_blacklist,
    logins.login_fail_pairs,
    logins.login_fail_sequences,
    logins.login_fail_bursts,
    logins.login_alerts,
    logins.login_fails_by_address,
    logins.late_logins,
    orders.order_timeout,
    orders.order_settlement,
    payments.pay_receipt_join,
    payments.reconcile_payments,
    payments.reconcile_all_pairs,
    forecast.linear_forecast,
    forecast.linear_fit_stream,
    from_text.hot_items_from_text,
    from_text.hot_pages_from_text,
    from_text.payment_matches_from_text,
    console.tail,
    query,
)


def duration(text: str) -> timedelta:
    """Parse a duration such as ``500ms``, ``-3s``, ``5m``, ``1h`` or ``2d``."""
    match = re.fullmatch(rf"(-?\d+)({'|'.join(_UNITS)})", text)
    if not match:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a duration such as 5s, 15m or 1h"
        )
    return int(match[1]) * _UNITS[match[2]]


def _moment(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _log(name: str) -> Log:
    if name not in LOGS:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(LOGS)}")
    return LOGS[name]


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is types.UnionType:
        return _get_argparse_kwargs(type_args[0])
    if origin is Literal:
        return {"choices": type_args}
    if origin is Sequence:
        return {**_get_argparse_kwargs(type_args[0]), "nargs": "+"}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    converters = {
        timedelta: duration,
        date: date.fromisoformat,
        datetime: _moment,
        Log: _log,
    }
    return {"type": converters.get(annotation, annotation)}


def _format_default(value: Any) -> str:
    """Format a default value in command-line syntax."""
    if not isinstance(value, timedelta):
        return str(value)
    return next(
        f"{value // length}{unit}"
        for unit, length in _UNITS.items()
        if not value % length
    )


def _add_option(
    parser: argparse.ArgumentParser,
    name: str,
    annotation: Any,
    default: Any,
    description: str = "",
) -> None:
    help_text = description or OPTION_HELP[name]
    if default and "\n" not in _format_default(default):
        help_text += f" (default: {_format_default(default)})"
    flag = f"--{name.replace('_', '-')}"
    parser.add_argument(
        flag, default=default, help=help_text, **_get_argparse_kwargs(annotation)
    )


def _add_stream_options(
    parser: argparse.ArgumentParser, defaults: StreamOptions
) -> None:
    type_hints = get_type_hints(StreamOptions)
    for option in dataclasses.fields(StreamOptions):
        default = getattr(defaults, option.name)
        _add_option(
            parser,
            option.name,
            type_hints[option.name],
            default,
            option.metadata["help"],
        )


def _job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job, eval_str=True).parameters.values())[1:]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="shoppulse", description="Analytics on shop event logs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in _job_parameters(job):
            if parameter.annotation is StreamOptions:
                _add_stream_options(subparser, parameter.default)
            elif parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
            else:
                kwargs = _get_argparse_kwargs(parameter.annotation)
                subparser.add_argument(
                    parameter.name, help=OPTION_HELP[parameter.name], **kwargs
                )
        _add_option(subparser, "show", int, 0)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = vars(build_parser().parse_args(argv))
    job = args.pop("job")
    rows_to_show = args.pop("show")
    if "options" in inspect.signature(job).parameters:
        option_names = [option.name for option in dataclasses.fields(StreamOptions)]
        args["options"] = StreamOptions(
            **{name: args.pop(name) for name in option_names}
        )
    result = job(spark or build_session(job.__name__), **args)
    if rows_to_show:
        result.show(rows_to_show, truncate=False)
