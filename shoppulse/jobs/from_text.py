"""Batch jobs that compute results directly from raw log lines, parsing each line once."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from shoppulse.analytics import items, pages
from shoppulse.analytics.items import HOT_ITEM_WINDOWS, TOP_ITEMS
from shoppulse.analytics.pages import HOT_PAGE_WINDOWS, TOP_PAGES
from shoppulse.analytics.payments import RECEIPT_BOUNDS, pay_receipt_pairs
from shoppulse.operators.sliding import Sliding
from shoppulse.sinks.tables import write_table
from shoppulse.sources.logs import (
    BEHAVIOR,
    LINES,
    ORDERS,
    RECEIPTS,
    Log,
    define_access_log,
)
from shoppulse.sources.tables import read_table
from shoppulse.sources.text import (
    BadLinePolicy,
    InputFormat,
    ParsedLines,
    number_lines,
    parse_lines,
    read_text,
)
from shoppulse.storage import truncate_lineage


def load_valid_rows(
    spark: SparkSession,
    log: Log,
    source: str,
    output: str,
    input_format: InputFormat,
    bad_lines: BadLinePolicy,
) -> DataFrame:
    """Parse raw lines or text files into typed rows; malformed ones fail or go to ``quarantine``."""
    if input_format == "text":
        lines = number_lines(read_text(spark, source), log.name)
    else:
        lines = read_table(spark, source, LINES.schema)
    parsed = ParsedLines(log, truncate_lineage(parse_lines(lines, log).rows))
    if bad_lines == "quarantine":
        write_table(
            parsed.rejected.drop("log_name"), f"{output}/quarantine/log_name={log.name}"
        )
    else:
        parsed.require_clean()
    return parsed.accepted


def hot_items_from_text(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    size: timedelta = HOT_ITEM_WINDOWS.size,
    slide: timedelta = HOT_ITEM_WINDOWS.slide,
    n: int = TOP_ITEMS,
    input_format: InputFormat = "table",
    bad_lines: BadLinePolicy = "quarantine",
) -> DataFrame:
    """Rank the top items per window from raw behaviour lines and write them to ``rankings``."""
    behavior = load_valid_rows(spark, BEHAVIOR, source, output, input_format, bad_lines)
    return write_table(
        items.hot_items(behavior, Sliding(size, slide), n), f"{output}/rankings"
    )


def hot_pages_from_text(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    size: timedelta = HOT_PAGE_WINDOWS.size,
    slide: timedelta = HOT_PAGE_WINDOWS.slide,
    n: int = TOP_PAGES,
    log_zone: str = "UTC",
    input_format: InputFormat = "table",
    bad_lines: BadLinePolicy = "quarantine",
) -> DataFrame:
    """Rank the top pages per window from raw access-log lines and write them to ``rankings``."""
    access_events = load_valid_rows(
        spark, define_access_log(log_zone), source, output, input_format, bad_lines
    )
    return write_table(
        pages.hot_pages(access_events, Sliding(size, slide), n), f"{output}/rankings"
    )


def payment_matches_from_text(
    spark: SparkSession,
    orders: str,
    receipts: str,
    output: str,
    *,
    lower: timedelta = RECEIPT_BOUNDS[0],
    upper: timedelta = RECEIPT_BOUNDS[1],
    input_format: InputFormat = "table",
    bad_lines: BadLinePolicy = "quarantine",
) -> DataFrame:
    """Join payments to receipts from raw log lines and write the matches to ``pairs``."""
    order_events = load_valid_rows(
        spark, ORDERS, orders, output, input_format, bad_lines
    )
    receipt_events = load_valid_rows(
        spark, RECEIPTS, receipts, output, input_format, bad_lines
    )
    pairs = pay_receipt_pairs(order_events, receipt_events, (lower, upper))
    return write_table(pairs, f"{output}/pairs")
