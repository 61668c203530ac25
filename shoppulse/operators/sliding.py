"""Sliding-window aggregations whose shuffle size is independent of window overlap.

``F.window`` duplicates each event per window: 720 times for one hour with a five-second slide.
This module instead represents an event as a *span*: the indexes of the ``first`` and ``last``
window that contain it. Identical spans are pre-aggregated before the shuffle, and each is converted
to a positive and a negative delta. A cumulative sum of the deltas yields *levels*: runs of windows
over which a key's totals are constant. Per-window rows are only generated in the final step.

Input that is already partitioned by key needs no further shuffle. In that case, ``merge=False``
skips pre-aggregation, which produces the same levels without the aggregation's memory overhead.

Pre-aggregating events that share the same windows follows Li et al., "No Pane, No Gain" (2005).
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.functions.time import (
    MICROSECOND,
    floor_div,
    micros,
    period_number,
    period_start,
    shift,
)
from shoppulse.operators.ranking import top_n

# The cumulative sum resets at each block, which bounds partition size regardless of log length.
_WINDOWS_PER_BLOCK = 2048

# If runs can span at least this many windows, prune them block by block before ranking.
_LONG_RUN_THRESHOLD = 48
_PRUNING_BLOCK_SIZE = 16

# Caps the number of broadcast pruning thresholds. Windows this far apart share the lower threshold.
_FLOORS = 2**16


@dataclass(frozen=True)
class Sliding:
    """Epoch-aligned, end-exclusive windows of length ``size`` that start every ``slide``."""

    size: timedelta
    slide: timedelta

    def __post_init__(self) -> None:
        if not MICROSECOND <= self.slide <= self.size:
            raise ValueError(
                f"need 0 < slide <= size, got slide {self.slide} and size {self.size}"
            )

    @property
    def pane(self) -> timedelta:
        """The longest fixed interval whose events all belong to the same windows."""
        return math.gcd(micros(self.size), micros(self.slide)) * MICROSECOND

    def first(self, ts: Column | str) -> Column:
        """Return the index of the earliest window that ends after ``ts``."""
        return period_number(shift(ts, -self.size), self.slide) + 1

    def last(self, ts: Column | str) -> Column:
        """Return the index of the latest window that starts at or before ``ts``."""
        return period_number(ts, self.slide)

    def end(self, window_index: Column) -> Column:
        """Return the exclusive end timestamp of the window at ``window_index``."""
        return shift(period_start(window_index, self.slide), self.size).alias(
            "window_end"
        )


def span(first: Column, last: Column, **measures: Column | int) -> Column:
    """Build a span struct whose measures apply to windows ``first`` through ``last``."""
    measure_cols = (
        F.lit(value).cast("bigint").alias(name) for name, value in measures.items()
    )
    return F.struct(first.alias("first"), last.alias("last"), *measure_cols)


def explode_spans(
    rows: DataFrame, keys: Sequence[str], *spans: Column, merge: bool = True
) -> DataFrame:
    """Explode each input row into one row per span, merging identical spans by default."""
    exploded = rows.select(*keys, F.inline(F.array(*spans)))
    return merge_spans(exploded, keys) if merge else clip(exploded)


def panes_to_spans(panes: DataFrame, windows: Sliding) -> DataFrame:
    """Convert pane counts (``cnt`` events at ``ts``) to spans without a shuffle."""
    return panes.withColumns(
        {"first": windows.first("ts"), "last": windows.last("ts")}
    ).drop("ts")


def build_count_spans(
    events: DataFrame, windows: Sliding, keys: Sequence[str], *, merge: bool = True
) -> DataFrame:
    """Build spans that count ``events`` in ``cnt``, merging identical spans by default."""
    event_spans = panes_to_spans(
        events.select(*keys, "ts", F.lit(1).alias("cnt")), windows
    )
    return merge_spans(event_spans, keys) if merge else event_spans


def build_distinct_count_spans(
    spans: DataFrame, keys: Sequence[str], distinct_col: str, *, merge: bool = True
) -> DataFrame:
    """Roll up spans per key and ``distinct_col`` to spans per key with a distinct count.

    The ``members`` measure counts distinct non-null values. Each value is counted only in windows
    that its previous span did not cover, which turns an exact distinct count into a sum. A value
    has at most one merged span per pane, regardless of its event volume.
    """
    first, last = F.col("first"), F.col("last")
    prev_last = F.lag(last).over(
        Window.partitionBy(*keys, distinct_col).orderBy(last, first)
    )
    return explode_spans(
        spans.withColumn("new_from", F.greatest(first, prev_last + 1)),
        keys,
        span(first, F.col("new_from") - 1, cnt=F.col("cnt"), members=0),
        span(
            F.col("new_from"),
            last,
            cnt=F.col("cnt"),
            members=F.col(distinct_col).isNotNull(),
        ),
        merge=merge,
    )


def _get_measure_columns(spans: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name for name in spans.columns if name not in {*keys, "first", "last"}]


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the measures of spans with the same key and bounds, dropping empty spans."""
    sums = (F.sum(name).alias(name) for name in _get_measure_columns(spans, keys))
    return spans.filter("first <= last").groupBy(*keys, "first", "last").agg(*sums)


def clip(
    spans: DataFrame, first: Column | None = None, last: Column | None = None
) -> DataFrame:
    """Clip spans or levels to windows ``first`` through ``last``; null means unbounded."""
    if first is not None:
        spans = spans.withColumn("first", F.greatest("first", first))
    if last is not None:
        spans = spans.withColumn("last", F.least("last", last))
    return spans.filter("first <= last")


def _split_spans(spans: DataFrame, block_size: int) -> DataFrame:
    """Split spans at every multiple of ``block_size`` and add the ``block`` index."""
    blocks = F.sequence(
        floor_div(F.col("first"), block_size), floor_div(F.col("last"), block_size)
    )
    block_start = F.col("block") * block_size
    return spans.withColumn("block", F.explode(blocks)).withColumns(
        {
            "first": F.greatest("first", block_start),
            "last": F.least("last", block_start + (block_size - 1)),
        }
    )


def levels(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate spans into runs of windows with constant totals per key, omitting all-zero runs."""
    measures = _get_measure_columns(spans, keys)
    start_delta = F.struct(F.col("first"), *measures)
    end_delta = F.struct(
        (F.col("last") + 1).alias("first"), *((-F.col(m)).alias(m) for m in measures)
    )
    deltas = _split_spans(spans, _WINDOWS_PER_BLOCK).select(
        *keys, "block", F.inline(F.array(start_delta, end_delta))
    )
    block_window = Window.partitionBy(*keys, "block").orderBy("first")
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    runs = deltas.select(
        *keys,
        "first",
        (F.lead("first").over(block_window) - 1).alias("last"),
        *(F.sum(name).over(cumulative_window).alias(name) for name in measures),
    )
    has_nonzero_total = reduce(operator.or_, (F.col(name) != 0 for name in measures))
    return runs.filter((F.col("first") <= F.col("last")) & has_nonzero_total)


def explode_windows(runs: DataFrame, windows: Sliding) -> DataFrame:
    """Explode each run into one row per window, identified by ``window_end``."""
    exploded = runs.withColumn("number", F.explode(F.sequence("first", "last")))
    return exploded.withColumn("window_end", windows.end(F.col("number"))).drop(
        "first", "last", "number"
    )


def sum_per_window(
    spans: DataFrame, windows: Sliding, keys: Sequence[str]
) -> DataFrame:
    """Return ``keys``, ``window_end`` and the summed measures for each window a key covers."""
    totals = explode_windows(levels(spans, keys), windows)
    return totals.select(*keys, "window_end", *_get_measure_columns(spans, keys))


def sliding_counts(
    events: DataFrame, windows: Sliding, keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``keys``, ``window_end`` and ``cnt`` for each window and key that has events."""
    return sum_per_window(build_count_spans(events, windows, keys), windows, keys)


def prune_top_n_candidates(
    totals: DataFrame, windows: Sliding, key: str, n: int
) -> DataFrame:
    """Filter out most rows whose ``cnt`` cannot rank in the top ``n`` of their window.

    Ranking sorts a task's entire input. This reduces that input with a second scan and no sort.
    Each window's keys are hashed into ``n`` buckets, and the smallest per-bucket maximum is a
    threshold (``floor``) that at least ``n`` keys reach. Rows equal to the threshold are kept, as
    are all rows of a window with an empty bucket.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(max(n, 1)))
    bucket_maxima = totals.groupBy("window_end", bucket).agg(F.max("cnt").alias("cnt"))
    threshold = F.when(F.count("cnt") >= n, F.min("cnt")).otherwise(0)
    window_thresholds = bucket_maxima.groupBy("window_end").agg(
        threshold.alias("floor")
    )
    slot = F.pmod(period_number("window_end", windows.slide), F.lit(_FLOORS))
    slot_thresholds = window_thresholds.groupBy(slot.alias("slot")).agg(
        F.min("floor").alias("floor")
    )
    meets_threshold = (slot == F.col("slot")) & (F.col("cnt") >= F.col("floor"))
    return totals.join(F.broadcast(slot_thresholds), meets_threshold, "left_semi")


def top_n_per_window(
    runs: DataFrame,
    windows: Sliding,
    order: Sequence[Column],
    n: int,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` runs per window and group, with their ``rank``.

    Among runs that cover exactly the same windows, only the top ``n`` can appear in the result.
    Pruning the rest first bounds the number of runs by the windows rather than by event volume.

    Long runs are pruned again in small blocks of windows: a run is dropped from a block if ``n``
    higher-ranked runs cover the entire block.
    """
    candidates = top_n(runs, [*groups, "first", "last"], order, n).drop("rank")
    if windows.size < _LONG_RUN_THRESHOLD * windows.slide:
        return top_n(
            explode_windows(candidates, windows), [*groups, "window_end"], order, n
        )

    rank_window = Window.partitionBy(*groups, "block").orderBy(*order)
    covers_block = F.col("last") - F.col("first") == _PRUNING_BLOCK_SIZE - 1
    num_dominating = F.count_if(covers_block).over(
        rank_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    pruned = (
        _split_spans(candidates, _PRUNING_BLOCK_SIZE)
        .withColumn("is_in", num_dominating < n)
        .filter("is_in")
    )
    ranked = top_n(
        explode_windows(pruned, windows), [*groups, "block", "window_end"], order, n
    )
    return ranked.drop("block", "is_in")


def top_n_by_count(
    spans: DataFrame, windows: Sliding, key: str, n: int, groups: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` keys by ``cnt`` per window, breaking ties by ascending key."""
    runs = levels(spans, [*groups, key])
    ranked = top_n_per_window(runs, windows, [F.desc("cnt"), F.asc(key)], n, groups)
    return ranked.select("window_end", *groups, "rank", key, "cnt")
