"""Jobs that count page views and unique visitors."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.analytics import traffic
from shoppulse.analytics.items import HOT_ITEM_WINDOWS
from shoppulse.analytics.selection import complete, page_views
from shoppulse.analytics.traffic import DEFAULT_SLOTS
from shoppulse.functions.time import HOUR, SHOP_TIMEZONE, to_local_date, window_end
from shoppulse.functions.visitors import SlotMapper, estimate_visitors
from shoppulse.operators.sliding import Sliding
from shoppulse.operators.tumbling import tumbling_counts, tumbling_distinct_counts
from shoppulse.sinks.tables import build_partition_filter, replace_partitions, upsert
from shoppulse.sources.logs import BEHAVIOR
from shoppulse.sources.tables import read_table_or_empty, read_table
from shoppulse.streaming.job import StreamJob
from shoppulse.streaming.options import FINISHED_LOG_OPTIONS, StreamOptions
from shoppulse.streaming.steps import (
    ArrivalOrderBatch,
    EventTimeBatch,
    process_panes_in_event_order,
    publish_windows,
    process_results_in_event_order,
    process_rows_in_arrival_order,
)

_METRIC_SCHEMA = "metric string, window_end timestamp, cnt bigint"


def _select_visits(behavior: DataFrame) -> DataFrame:
    return page_views(behavior, "user_id").select("seq", "user_id", "ts")


def page_view_counts(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    size: timedelta = HOUR,
    options: StreamOptions = FINISHED_LOG_OPTIONS,
) -> DataFrame:
    """Write the site-wide page view count per window to ``counts``."""
    job = StreamJob(spark, output, options, size=size)

    def count_views(views: DataFrame) -> DataFrame:
        return traffic.to_metric(tumbling_counts(views, size), "pv")

    feed = job.feed(BEHAVIOR, source, lambda log: page_views(log).select("seq", "ts"))
    publish_windows(job, "counts", feed, size, count_views)
    job.run()
    return job.table("counts", _METRIC_SCHEMA)


def unique_visitors(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    size: timedelta = HOUR,
    options: StreamOptions = FINISHED_LOG_OPTIONS,
) -> DataFrame:
    """Write the exact unique visitor count per window to ``counts``."""
    job = StreamJob(spark, output, options, size=size)

    def count_visitors(visits: DataFrame) -> DataFrame:
        return traffic.to_metric(
            tumbling_distinct_counts(visits, size, "user_id"), "uv"
        )

    publish_windows(
        job, "counts", job.feed(BEHAVIOR, source, _select_visits), size, count_visitors
    )
    job.run()
    return job.table("counts", _METRIC_SCHEMA)


def estimated_unique_visitors(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    size: timedelta = HOUR,
    options: StreamOptions = FINISHED_LOG_OPTIONS,
) -> DataFrame:
    """Write approximate unique visitor counts to ``estimates``, with 16 KiB of state per window."""
    job = StreamJob(spark, output, options, size=size)

    def estimate_counts(visits: DataFrame) -> DataFrame:
        uv_estimate = estimate_visitors(F.col("sketch")).alias("uv_estimate")
        return traffic.visitor_sketches(visits, size).select("window_end", uv_estimate)

    publish_windows(
        job,
        "estimates",
        job.feed(BEHAVIOR, source, _select_visits),
        size,
        estimate_counts,
    )
    job.run()
    return job.table("estimates", "window_end timestamp, uv_estimate bigint")


def unique_visitors_bitmap(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    size: timedelta = HOUR,
    slot_count: int = DEFAULT_SLOTS.count,
    multiplier: int = DEFAULT_SLOTS.multiplier,
    options: StreamOptions = FINISHED_LOG_OPTIONS,
) -> DataFrame:
    """Maintain the number of occupied bitmap slots per window in ``counts``, including open windows.

    The state is one bit per slot. Each micro-batch emits only the bitmap pages it updated, so the
    per-page counts are upserted into ``pages`` and summed from that table.
    """
    slot_mapper = SlotMapper(slot_count, multiplier)
    job = StreamJob(spark, output, options, size=size, slots=slot_mapper)

    def count_slots(visits: DataFrame) -> DataFrame:
        return traffic.slot_counts_by_page(visits, size, slot_mapper)

    def upsert_counts(batch: EventTimeBatch) -> None:
        if batch.rows.isEmpty():
            return
        day = to_local_date("window_end")
        updated_pages = batch.rows.withColumn("day", day)
        page_counts = upsert(
            updated_pages,
            job.path("pages"),
            ["window_end", "page"],
            "day",
            batch.batch_id,
        )
        totals = traffic.total_slot_counts(page_counts)
        replace_partitions(totals.withColumn("day", day), job.path("counts"), ["day"])
        job.echo("counts", totals.join(updated_pages, "window_end", "left_semi"))

    visits = job.feed(BEHAVIOR, source, _select_visits)
    process_results_in_event_order(
        job, [visits], count_slots, size, upsert_counts, "update"
    )
    job.run()
    return job.table("counts", _METRIC_SCHEMA)


def running_unique_visitors(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    size: timedelta = HOUR,
    slot_count: int = DEFAULT_SLOTS.count,
    multiplier: int = DEFAULT_SLOTS.multiplier,
    options: StreamOptions = FINISHED_LOG_OPTIONS,
) -> DataFrame:
    """Write a window's visitor count to ``running_counts`` each time a view occupies a new slot.

    The output table also stores the occupied slots as state, so views can arrive arbitrarily late.
    """
    slot_mapper = SlotMapper(slot_count, multiplier)
    job = StreamJob(spark, output, options, size=size, slots=slot_mapper)
    result_schema = "seq bigint, window_end timestamp, cnt bigint"

    def update_running_counts(batch: ArrivalOrderBatch) -> None:
        previous_counts = None
        if batch.batch_id > 0:
            partition_filter = build_partition_filter(
                batch.rows.select(to_local_date(window_end("ts", size))), "day"
            )
            stored_counts = job.table(
                "running_counts",
                f"{result_schema}, slot bigint, day date, batch bigint",
            )
            previous_counts = stored_counts.filter(
                partition_filter & (F.col("batch") < batch.batch_id)
            )
        counts = traffic.running_unique_visitors(
            batch.rows, size, slot_mapper, previous_counts
        )
        batch.publish(
            "running_counts",
            counts.withColumn("day", to_local_date("window_end")),
            "day",
        )

    def select_views(behavior: DataFrame) -> DataFrame:
        return page_views(behavior, "user_id").drop("item_id", "category_id")

    process_rows_in_arrival_order(
        job,
        job.feed(BEHAVIOR, source, select_views, in_seq_order=True),
        update_running_counts,
    )
    job.run()
    return job.table("running_counts", result_schema)


def sliding_traffic(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    size: timedelta = HOT_ITEM_WINDOWS.size,
    slide: timedelta = HOT_ITEM_WINDOWS.slide,
    options: StreamOptions = FINISHED_LOG_OPTIONS,
) -> DataFrame:
    """Write page view and exact unique visitor counts per sliding window to ``traffic``."""
    windows = Sliding(size, slide)
    job = StreamJob(spark, output, options, size=size, slide=slide)

    def write_traffic(batch: EventTimeBatch) -> None:
        metrics = traffic.sliding_traffic(batch.spans(windows), windows)
        batch.publish("traffic", batch.closed_windows(metrics))

    views = job.feed(
        BEHAVIOR, source, lambda log: page_views(log).select("seq", "user_id", "ts")
    )
    process_panes_in_event_order(job, views, windows.pane, ["user_id"], write_traffic)
    job.run()
    return job.table("traffic", "window_end timestamp, pv bigint, uv bigint")


def category_behavior_counts(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    size: timedelta = HOUR,
    options: StreamOptions = FINISHED_LOG_OPTIONS,
) -> DataFrame:
    """Write event counts per window, category and behaviour type to ``counts``."""
    job = StreamJob(spark, output, options, size=size)

    def count_events(events: DataFrame) -> DataFrame:
        return tumbling_counts(events, size, ["category_id", "behavior"])

    feed = job.feed(
        BEHAVIOR, source, lambda log: complete(log, "ts").drop("user_id", "item_id")
    )
    publish_windows(job, "counts", feed, size, count_events)
    job.run()
    schema = "window_end timestamp, category_id bigint, behavior string, cnt bigint"
    return job.table("counts", schema)


def category_visitors(
    spark: SparkSession, source: str, output: str, *, zone: str = SHOP_TIMEZONE
) -> DataFrame:
    """Store a visitor sketch per category and hour, and estimate daily and all-time visitors.

    Each run appends to ``sketches`` and estimates from all stored sketches, so ``source`` only
    needs to contain new data. Overlapping or repeated input is safe, as sketches deduplicate users.
    """
    views = page_views(
        read_table(spark, source, BEHAVIOR.schema), "user_id", "category_id"
    )
    hourly_sketches = traffic.visitor_sketches(views, HOUR, ["category_id"])
    hourly_sketches.write.mode("append").parquet(f"{output}/sketches")
    stored_sketches = read_table_or_empty(
        spark, f"{output}/sketches", hourly_sketches.schema
    )
    return traffic.roll_up_category_sketches(stored_sketches, zone)
