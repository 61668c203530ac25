"""Jobs that count app-marketing events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from shoppulse.analytics.marketing import (
    DIMENSION_COLUMNS,
    MARKETING_WINDOWS,
    to_total_counts,
)
from shoppulse.analytics.selection import promotions
from shoppulse.operators.sliding import Sliding, sum_per_window
from shoppulse.sources.logs import MARKETING
from shoppulse.streaming.job import StreamJob
from shoppulse.streaming.options import FINISHED_LOG_OPTIONS, StreamOptions
from shoppulse.streaming.steps import EventTimeBatch, process_panes_in_event_order


def _count_marketing_events(
    job: StreamJob, source: str, windows: Sliding, keys: Sequence[str]
) -> DataFrame:
    def count_events(batch: EventTimeBatch) -> None:
        counts = batch.closed_windows(
            sum_per_window(batch.spans(windows), windows, keys)
        )
        batch.publish("counts", counts if keys else to_total_counts(counts))

    process_panes_in_event_order(
        job, job.feed(MARKETING, source, promotions), windows.pane, keys, count_events
    )
    job.run()
    return job.table(
        "counts", "channel string, behavior string, window_end timestamp, cnt bigint"
    )


def channel_marketing(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    size: timedelta = MARKETING_WINDOWS.size,
    slide: timedelta = MARKETING_WINDOWS.slide,
    options: StreamOptions = FINISHED_LOG_OPTIONS,
) -> DataFrame:
    """Write event counts per channel, behaviour and window to ``counts``, excluding uninstalls."""
    job = StreamJob(
        spark, output, options, size=size, slide=slide, keys=DIMENSION_COLUMNS
    )
    return _count_marketing_events(job, source, Sliding(size, slide), DIMENSION_COLUMNS)


def marketing_total(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    size: timedelta = MARKETING_WINDOWS.size,
    slide: timedelta = MARKETING_WINDOWS.slide,
    options: StreamOptions = FINISHED_LOG_OPTIONS,
) -> DataFrame:
    """Write the total event count per window to ``counts``, excluding uninstalls."""
    job = StreamJob(spark, output, options, size=size, slide=slide)
    return _count_marketing_events(job, source, Sliding(size, slide), keys=[])
