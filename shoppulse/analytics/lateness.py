"""Out-of-order event metrics: how far each row lags behind the maximum event time seen so far."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.analytics.selection import complete, page_requests
from shoppulse.functions.time import (
    HOUR,
    SECOND,
    to_local_date,
    seconds_between,
    shift,
    window_end,
)
from shoppulse.operators.quantiles import compute_percentiles
from shoppulse.operators.timeline import Timeline

CANDIDATE_DELAYS = tuple(seconds * SECOND for seconds in (0, 1, 3, 10, 60, 600, 3600))


def _with_max_event_time(
    events: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    return (
        Timeline.of(events, partition_cols, ["seq"])
        .running_max(newest=F.col("ts"))
        .rows
    )


def with_watermark(
    events: DataFrame, delay: timedelta, prior_max_ts: Column | None = None
) -> DataFrame:
    """Add a per-row ``watermark``: the maximum event time up to the row's ``seq``, minus ``delay``.

    Spark's watermark advances once per micro-batch, so which rows are late depends on batch
    boundaries. This watermark advances with every row. The maximum includes the row's own
    timestamp, which can never make it late. ``prior_max_ts`` is the maximum event time in the part
    of the log preceding ``events``.
    """
    max_ts = (
        F.col("newest") if prior_max_ts is None else F.greatest("newest", prior_max_ts)
    )
    return (
        _with_max_event_time(events)
        .withColumn("watermark", shift(max_ts, -delay))
        .drop("newest")
    )


def filter_late_events(events: DataFrame) -> DataFrame:
    """Return the rows of :func:`with_watermark` whose event time is behind the watermark."""
    return events.filter("ts < watermark")


def _compute_event_lags(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the logs and add ``lag_s``, each row's lag behind its log's running maximum ``ts``."""
    tagged_logs = (
        complete(events, "ts").select(F.lit(name).alias("table_name"), "seq", "ts")
        for name, events in logs.items()
    )
    all_events = _with_max_event_time(
        reduce(DataFrame.unionByName, tagged_logs), ["table_name"]
    )
    return all_events.withColumn("lag_s", seconds_between("ts", "newest"))


def out_of_order_audit(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, out-of-order count and maximum lag per log and hour."""
    by_log_and_hour = _compute_event_lags(logs).groupBy(
        "table_name", window_end("ts", HOUR)
    )
    return by_log_and_hour.agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("lag_s") > 0).alias("out_of_order"),
        F.max("lag_s").alias("max_lag_s"),
    )


def late_counts_by_watermark_delay(
    logs: Mapping[str, DataFrame], delays: Sequence[timedelta] = CANDIDATE_DELAYS
) -> DataFrame:
    """Count the rows that arrive behind the watermark, per log and watermark delay.

    This is an upper bound on the late rows in a streaming job configured with that delay.
    """
    lag = F.col("lag_s")
    delays_s = (delay.total_seconds() for delay in delays)
    late_counts = (
        F.struct(
            F.lit(delay_s).alias("delay_s"),
            F.count_if(lag > delay_s).alias("late_rows"),
        )
        for delay_s in delays_s
    )
    by_log = _compute_event_lags(logs).groupBy("table_name")
    totals = by_log.agg(
        F.count("*").alias("row_count"), F.array(*late_counts).alias("losses")
    )
    exploded = totals.select("table_name", "row_count", F.inline("losses"))
    return exploded.withColumn("late_share", F.expr("late_rows / row_count"))


def request_lateness_quantiles(
    access_log: DataFrame, percentiles: Sequence[int] = (90, 95, 99)
) -> DataFrame:
    """Compute approximate percentiles of page request lateness, in seconds, per UTC day."""
    requests = _with_max_event_time(page_requests(access_log).select("seq", "ts"))
    lags = requests.select(
        to_local_date("ts"), seconds_between("ts", "newest").alias("lag_s")
    )
    return compute_percentiles(
        lags, "day", "lag_s", percentiles, count_as="request_count"
    )
