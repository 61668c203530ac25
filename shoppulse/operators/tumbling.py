"""Tumbling-window aggregations over a batch DataFrame or a watermarked stream."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from shoppulse.functions.time import interval, shift, window_end

# The event-time column on which a stream's watermark is defined.
CLOCK_COL = "clock"


def group_by_tumbling_window(
    events: DataFrame, size: timedelta, keys: Sequence[Column | str] = ()
) -> GroupedData:
    """Group by ``window_end`` and ``keys``.

    A watermarked stream is also grouped by Spark's built-in ``window`` of the same size. This adds
    no groups, but lets Spark finalize completed groups and evict their state.
    """
    watermark_window = (
        [F.window(CLOCK_COL, interval(size))] if CLOCK_COL in events.columns else []
    )
    return events.groupBy(*watermark_window, window_end("ts", size), *keys)


def _regroup_by_window(partial_counts: DataFrame) -> GroupedData:
    return partial_counts.groupBy(
        *(name for name in ("window", "window_end") if name in partial_counts.columns)
    )


def tumbling_counts(
    events: DataFrame, size: timedelta, keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``window_end``, ``keys`` and ``cnt`` for each window and key that has events."""
    return (
        group_by_tumbling_window(events, size, keys)
        .agg(F.count("*").alias("cnt"))
        .drop("window")
    )


def pane_counts(events: DataFrame, pane: timedelta, keys: Sequence[str]) -> DataFrame:
    """Count events per pane and key as ``cnt``, with the pane's start time as ``ts``."""
    counts = tumbling_counts(events, pane, keys)
    return counts.withColumn("ts", shift("window_end", -pane)).drop("window_end")


def salted_counts(events: DataFrame, size: timedelta, num_salts: int) -> DataFrame:
    """Count events per window using a two-stage aggregation over ``num_salts`` salt values.

    The salt is a hash of ``seq`` rather than a random number, so task retries are deterministic.
    """
    salt = F.pmod(F.xxhash64("seq"), F.lit(num_salts)).alias("salt")
    partial_counts = group_by_tumbling_window(events, size, [salt]).count()
    return (
        _regroup_by_window(partial_counts)
        .agg(F.sum("count").alias("cnt"))
        .drop("window")
    )


def tumbling_distinct_counts(
    events: DataFrame, size: timedelta, distinct_col: str
) -> DataFrame:
    """Return the exact count of distinct non-null ``distinct_col`` values per window as ``cnt``.

    The two-stage aggregation distributes each window across all tasks and, unlike
    ``count_distinct``, also works on streams.
    """
    value_counts = group_by_tumbling_window(events, size, [distinct_col]).count()
    return (
        _regroup_by_window(value_counts)
        .agg(F.count(distinct_col).alias("cnt"))
        .drop("window")
    )
