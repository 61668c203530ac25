"""Jobs that apply the daily click cap to the stream of ad clicks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.analytics.ads import CLICK_CAP_KEY, DEFAULT_CLICK_CAP, ClickCap
from shoppulse.analytics.items import HOT_ITEM_WINDOWS
from shoppulse.analytics.selection import clicks
from shoppulse.functions.time import to_local_date
from shoppulse.operators.sliding import Sliding, sum_per_window
from shoppulse.operators.tumbling import pane_counts
from shoppulse.sinks.tables import append_batch
from shoppulse.sources.logs import AD_CLICKS
from shoppulse.streaming.job import StreamJob
from shoppulse.streaming.options import FINISHED_LOG_OPTIONS, StreamOptions
from shoppulse.streaming.steps import EventTimeBatch, process_rows_in_event_order

WARNINGS_SCHEMA = "user_id bigint, ad_id bigint, day date, seq bigint, ts timestamp, warning_msg string"

_BATCHES_PER_COMPACTION = 24


def _sum_clicks(counters: DataFrame) -> DataFrame:
    return counters.groupBy(*CLICK_CAP_KEY).agg(F.sum("clicks").alias("clicks"))


def _assign_click_numbers(
    job: StreamJob, batch: EventTimeBatch, cap: ClickCap
) -> DataFrame:
    """Number the batch's clicks, continuing from the same day's counts in earlier batches.

    Each batch appends its counts to ``daily_clicks`` and sums the stored counts only for its own
    users and ads. Periodically a batch compacts the counters by appending the current day's totals
    instead, and later batches read from that point on.
    """
    if batch.corrects:
        return cap.number(batch.rows)
    new_counts = cap.daily_clicks(batch.rows)
    first_batch_id = batch.position.get("counters_from", 0)
    stored_counts = job.table(
        "daily_clicks", f"{new_counts.schema.toDDL()}, batch bigint"
    )
    recent_counts = stored_counts.filter(
        F.col("batch").between(first_batch_id, batch.batch_id - 1)
    ).drop("batch")
    active_counts = recent_counts.filter(
        F.col("day") >= to_local_date(batch.start, cap.zone)
    )
    prior_totals = _sum_clicks(
        active_counts.join(new_counts, CLICK_CAP_KEY, "left_semi")
    )
    if not batch.is_last:
        if batch.batch_id - first_batch_id >= _BATCHES_PER_COMPACTION:
            new_counts = _sum_clicks(new_counts.unionByName(active_counts))
            batch.position["counters_from"] = batch.batch_id
        append_batch(new_counts, job.path("daily_clicks"), batch.batch_id, "day")
    return cap.number(batch.rows, prior_totals)


def ad_clicks_by_province(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    cap: int = DEFAULT_CLICK_CAP.limit,
    zone: str = DEFAULT_CLICK_CAP.zone,
    size: timedelta = HOT_ITEM_WINDOWS.size,
    slide: timedelta = HOT_ITEM_WINDOWS.slide,
    options: StreamOptions = FINISHED_LOG_OPTIONS,
) -> DataFrame:
    """Count clicks per province and window, excluding those over the daily cap per user and ad.

    Writes ``counts``, plus one row to ``warnings`` for each user, ad and day that exceeds the cap.
    """
    click_cap = ClickCap(cap, zone)
    windows = Sliding(size, slide)
    job = StreamJob(spark, output, options, cap=click_cap, size=size, slide=slide)

    def count_clicks(batch: EventTimeBatch) -> None:
        numbered_clicks = batch.cache(_assign_click_numbers(job, batch, click_cap))
        batch.publish("warnings", click_cap.warnings(numbered_clicks))
        panes = pane_counts(
            click_cap.passed(numbered_clicks), windows.pane, ["province"]
        )
        counts = sum_per_window(batch.spans(windows, panes), windows, ["province"])
        batch.publish("counts", batch.closed_windows(counts))

    events = job.feed(AD_CLICKS, source, lambda df: clicks(df).drop("city"))
    process_rows_in_event_order(job, [events], windows.pane, count_clicks)
    job.run()
    return job.table("counts", "province string, window_end timestamp, cnt bigint")


def blacklist_warnings(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    cap: int = DEFAULT_CLICK_CAP.limit,
    zone: str = DEFAULT_CLICK_CAP.zone,
    every: timedelta = HOT_ITEM_WINDOWS.slide,
    options: StreamOptions = FINISHED_LOG_OPTIONS,
) -> DataFrame:
    """Write one row to ``warnings`` when a user exceeds the daily click cap on an ad.

    ``every`` is the event-time interval at which the counters are updated.
    """
    click_cap = ClickCap(cap, zone)
    job = StreamJob(spark, output, options, cap=click_cap, every=every)

    def publish_warnings(batch: EventTimeBatch) -> None:
        batch.publish(
            "warnings", click_cap.warnings(_assign_click_numbers(job, batch, click_cap))
        )

    events = job.feed(AD_CLICKS, source, lambda df: clicks(df).drop("province", "city"))
    process_rows_in_event_order(job, [events], every, publish_warnings)
    job.run()
    return job.table("warnings", WARNINGS_SCHEMA)
