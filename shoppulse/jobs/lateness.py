"""Job that captures late events, which arrive behind the watermark."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from shoppulse.analytics.lateness import filter_late_events, with_watermark
from shoppulse.analytics.selection import complete
from shoppulse.sources.logs import Log
from shoppulse.streaming.job import StreamJob
from shoppulse.streaming.options import FINISHED_LOG_OPTIONS, StreamOptions
from shoppulse.streaming.steps import ArrivalOrderBatch, process_rows_in_arrival_order


def late_events(
    spark: SparkSession,
    log: Log,
    source: str,
    output: str,
    *,
    delay: timedelta = timedelta(0),
    options: StreamOptions = FINISHED_LOG_OPTIONS,
) -> DataFrame:
    """Write rows more than ``delay`` behind the maximum event time seen so far to ``late_events``.

    The output includes every row that could be late for a job with the same watermark delay.
    """
    job = StreamJob(spark, output, options, log=log.name, delay=delay)

    def publish_late_events(batch: ArrivalOrderBatch) -> None:
        events = with_watermark(batch.rows, delay, batch.newest_before)
        batch.publish("late_events", filter_late_events(events))

    events = job.feed(log, source, lambda df: complete(df, "ts"), in_seq_order=True)
    process_rows_in_arrival_order(job, events, publish_late_events)
    job.run()
    return job.table("late_events", f"{log.schema}, watermark timestamp")
