"""Jobs for the web server access log. Each request's watermark derives from earlier arrivals."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse import storage
from shoppulse.analytics import pages
from shoppulse.analytics.lateness import with_watermark
from shoppulse.analytics.pages import (
    ALLOWED_LATENESS,
    HOT_PAGE_WINDOWS,
    REQUEST_WATERMARK_DELAY,
    TOP_PAGES,
    LateWindows,
)
from shoppulse.analytics.selection import page_requests
from shoppulse.functions.time import DAY, to_local_date, day_start, shift
from shoppulse.operators import sliding
from shoppulse.operators.sliding import Sliding
from shoppulse.sinks.reports import replace_reports
from shoppulse.sinks.tables import overwrite_day_partitions, upsert
from shoppulse.sources.logs import ACCESS, define_access_log
from shoppulse.sources.tables import read_table_or_empty, read_table
from shoppulse.streaming.job import StreamJob
from shoppulse.streaming.options import FINISHED_LOG_OPTIONS, StreamOptions
from shoppulse.streaming.steps import ArrivalOrderBatch, process_rows_in_arrival_order

RANKINGS_SCHEMA = "window_end timestamp, rank int, url string, cnt bigint"
LATE_REQUESTS_SCHEMA = f"{ACCESS.schema}, watermark timestamp"


def _get_watermarked_requests(
    batch: ArrivalOrderBatch, policy: LateWindows, delay: timedelta
) -> DataFrame:
    """Add watermarks to the micro-batch's requests, then compact and cache the result."""
    return batch.cache(
        policy.condensed(with_watermark(batch.rows, delay, batch.newest_before))
    )


def _save_unexpired_spans(
    batch: ArrivalOrderBatch, spans: DataFrame, policy: LateWindows, delay: timedelta
) -> None:
    unexpired = sliding.clip(
        spans, first=policy.first_unexpired(shift(batch.newest, -delay))
    )
    batch.carry("unexpired", sliding.merge_spans(unexpired, ["url"]))


def hot_pages(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    size: timedelta = HOT_PAGE_WINDOWS.size,
    slide: timedelta = HOT_PAGE_WINDOWS.slide,
    delay: timedelta = REQUEST_WATERMARK_DELAY,
    lateness: timedelta = ALLOWED_LATENESS,
    n: int = TOP_PAGES,
    log_zone: str = "UTC",
    options: StreamOptions = FINISHED_LOG_OPTIONS,
) -> DataFrame:
    """Rank the most requested pages per window, updating the rankings as late requests arrive.

    A window is emitted ``delay`` after its end and accepts updates for a further ``lateness``.
    Maintains ``rankings`` and the text ``reports``. Requests that arrive after all of their windows
    have expired are written to ``late_requests``.
    """
    windows = Sliding(size, slide)
    policy = LateWindows(windows, lateness)
    job = StreamJob(
        spark, output, options, policy=policy, delay=delay, n=n, log_zone=log_zone
    )

    def update_rankings(batch: ArrivalOrderBatch) -> None:
        requests = _get_watermarked_requests(batch, policy, delay)
        batch.publish("late_requests", policy.too_late(requests))
        spans = batch.resume("unexpired", policy.counted_spans(requests))
        _save_unexpired_spans(batch, spans, policy, delay)
        if not batch.is_last:
            spans = sliding.clip(
                spans, last=windows.first(shift(batch.newest, -delay)) - 1
            )
        ranked = sliding.top_n_by_count(spans, windows, "url", n)
        ranked_with_day = batch.cache(
            ranked.withColumn("day", to_local_date("window_end"))
        )
        updated_partitions = upsert(
            ranked_with_day, job.path("rankings"), ["window_end"], "day", batch.batch_id
        )
        replace_reports(
            pages.format_page_reports(updated_partitions), job.path("reports")
        )
        job.echo("rankings", ranked_with_day.drop("day"))

    requests = job.feed(
        define_access_log(log_zone), source, page_requests, in_seq_order=True
    )
    process_rows_in_arrival_order(job, requests, update_rankings, announce_end=True)
    job.run()
    return job.table("rankings", RANKINGS_SCHEMA)


def late_page_requests(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    size: timedelta = HOT_PAGE_WINDOWS.size,
    slide: timedelta = HOT_PAGE_WINDOWS.slide,
    delay: timedelta = REQUEST_WATERMARK_DELAY,
    lateness: timedelta = ALLOWED_LATENESS,
    options: StreamOptions = FINISHED_LOG_OPTIONS,
) -> DataFrame:
    """Write page requests that arrive after all their windows have expired to ``late_requests``."""
    policy = LateWindows(Sliding(size, slide), lateness)
    job = StreamJob(spark, output, options, policy=policy, delay=delay)

    def write_late_requests(batch: ArrivalOrderBatch) -> None:
        requests = with_watermark(batch.rows, delay, batch.newest_before)
        batch.publish("late_requests", policy.too_late(requests))

    process_rows_in_arrival_order(
        job,
        job.feed(ACCESS, source, page_requests, in_seq_order=True),
        write_late_requests,
    )
    job.run()
    return job.table("late_requests", LATE_REQUESTS_SCHEMA)


def late_count_updates(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    size: timedelta = HOT_PAGE_WINDOWS.size,
    slide: timedelta = HOT_PAGE_WINDOWS.slide,
    delay: timedelta = REQUEST_WATERMARK_DELAY,
    lateness: timedelta = ALLOWED_LATENESS,
    options: StreamOptions = FINISHED_LOG_OPTIONS,
) -> DataFrame:
    """Write a page's new count to ``updates`` whenever a late request changes a closed window."""
    policy = LateWindows(Sliding(size, slide), lateness)
    job = StreamJob(spark, output, options, policy=policy, delay=delay)

    def write_count_updates(batch: ArrivalOrderBatch) -> None:
        requests = _get_watermarked_requests(batch, policy, delay)
        batch.publish(
            "updates", policy.count_updates(requests, batch.carried("unexpired"))
        )
        spans = batch.resume("unexpired", policy.counted_spans(requests))
        _save_unexpired_spans(batch, spans, policy, delay)

    def select_urls(access_log: DataFrame) -> DataFrame:
        return page_requests(access_log).select("seq", "ts", "url")

    process_rows_in_arrival_order(
        job,
        job.feed(ACCESS, source, select_urls, in_seq_order=True),
        write_count_updates,
    )
    job.run()
    return job.table(
        "updates", "seq bigint, url string, window_end timestamp, cnt bigint"
    )


def backfill_hot_pages(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    days: Sequence[date] = (),
    size: timedelta = HOT_PAGE_WINDOWS.size,
    slide: timedelta = HOT_PAGE_WINDOWS.slide,
    n: int = TOP_PAGES,
) -> DataFrame:
    """Backfill the hot-pages ``rankings`` from the complete log, including all late requests.

    Overwrites only the partitions for the given UTC ``days`` (default: all days in the log). If
    ``output`` contains text ``reports``, the reports for those days are regenerated too.
    """

    def build_input_filter(day: date) -> Column:
        start = day_start(day)
        return (F.col("ts") >= shift(start, -size)) & (F.col("ts") < shift(start, DAY))

    access_log = read_table(spark, source, ACCESS.schema)
    if days:
        access_log = access_log.filter(
            reduce(operator.or_, map(build_input_filter, days))
        )
    ranked = pages.hot_pages(access_log, Sliding(size, slide), n)
    overwrite_day_partitions(
        ranked.withColumn("day", to_local_date("window_end")),
        f"{output}/rankings",
        days,
    )
    stored_rankings = read_table_or_empty(
        spark, f"{output}/rankings", f"day date, {RANKINGS_SCHEMA}"
    )
    if storage.exists(spark, f"{output}/reports"):
        replace_reports(
            pages.format_page_reports(stored_rankings), f"{output}/reports", days
        )
    return stored_rankings
