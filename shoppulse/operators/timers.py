"""Fixed-duration timers: a row starts a new timer unless an active timer already covers it.

Each timer's start depends on all previous timers, which a window function cannot express. Instead,
each key's rows are split into time blocks that are scanned in parallel. A block depends on earlier
blocks only for which of its leading rows starts its first timer. Each block precomputes its final
state for every such candidate row, and only these small summaries are processed sequentially.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.functions.time import floor_div

_SPANS_PER_BLOCK = 256


def _find_timer_starts(times: Column, active_start: Column, duration: int) -> Column:
    """Return the nullable ``active_start`` followed by the sorted ``times`` that start a timer."""

    def append_if_uncovered(starts: Column, event_time: Column) -> Column:
        is_covered = event_time <= F.element_at(starts, -1) + duration
        return F.when(is_covered, starts).otherwise(F.array_append(starts, event_time))

    return F.aggregate(
        times, F.array(active_start).cast("array<bigint>"), append_if_uncovered
    )


def _compute_block_transitions(times: Column, duration: int) -> Column:
    """Pair each possible ``first`` timer start in a block with the resulting ``last`` start."""

    def can_be_first(_: Column, index: Column) -> Column:
        return (index == 0) | (F.get(times, index - 1) <= times[0] + duration)

    def build_transition(first_start: Column) -> Column:
        last_start = F.element_at(_find_timer_starts(times, first_start, duration), -1)
        return F.struct(first_start.alias("first"), last_start.alias("last"))

    return F.transform(F.filter(times, can_be_first), build_transition)


def _find_active_timers_at_boundaries(
    blocks: DataFrame, duration: int, block_size: int
) -> DataFrame:
    """Return the last prior timer start (``running``) for each block a timer may extend into."""

    def apply_transition(boundary_states: Column, summary: Column) -> Column:
        active_start = F.try_element_at(boundary_states, F.lit(-1))["running"]
        uncovered = F.filter(
            summary["outcomes"],
            lambda x: active_start.isNull() | (x["first"] > active_start + duration),
        )
        last_start = F.coalesce(F.get(uncovered, 0)["last"], active_start).alias(
            "running"
        )
        return F.array_append(
            boundary_states, F.struct((summary["block"] + 1).alias("next"), last_start)
        )

    times = F.col("rows")["at"]
    crossing_blocks = blocks.filter(
        F.element_at(times, -1) + duration >= (F.col("block") + 1) * block_size
    )
    summary = F.struct(
        "block", _compute_block_transitions(times, duration).alias("outcomes")
    )
    summaries_by_key = crossing_blocks.groupBy("key").agg(
        F.sort_array(F.collect_list(summary)).alias("summaries")
    )
    initial_states = F.array().cast("array<struct<next: bigint, running: bigint>>")
    states = F.aggregate("summaries", initial_states, apply_transition)
    return summaries_by_key.select(F.col("key").alias("of"), F.inline(states))


def with_timer_start(df: DataFrame, keys: Sequence[str], duration: int) -> DataFrame:
    """Add an ``opened`` column with the start (``at``) of the timer that covers each row.

    ``at`` must be an integer column with at most a few duplicates per key. A timer covers rows up
    to and including ``duration`` after its start.
    """
    block_size = _SPANS_PER_BLOCK * max(duration, 1)
    payload_cols = df.drop("at", *keys).columns
    block = floor_div(F.col("at"), block_size).alias("block")
    grouped = df.groupBy(F.struct(*keys).alias("key"), block)
    blocks = grouped.agg(
        F.sort_array(F.collect_list(F.struct("at", *payload_cols))).alias("rows")
    )
    # Null-safe join keys add no not-null filters, so both sides can reuse the same shuffle.
    join_condition = F.col("key").eqNullSafe(F.col("of")) & F.col("block").eqNullSafe(
        F.col("next")
    )
    joined = blocks.join(
        _find_active_timers_at_boundaries(blocks, duration, block_size),
        join_condition,
        "left",
    )
    with_starts = joined.withColumn(
        "starts", _find_timer_starts(F.col("rows")["at"], F.col("running"), duration)
    )
    timer_start = F.array_max(F.filter("starts", lambda start: start <= F.col("at")))
    exploded = with_starts.select("key.*", "starts", F.inline("rows"))
    return exploded.select(*df.columns, timer_start.alias("opened"))
