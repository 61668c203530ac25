"""Split streams into ordered micro-batches so that jobs can apply batch analytics to each one.

Ranking, sorting and lag/lead are not supported on streaming DataFrames, and keyed Python state
would route a hot key through a single task. These jobs instead process one batch at a time with
the same skew-resistant code as the batch queries, and carry pending state over to the next batch.

Two orderings are supported. In *event-time* order, Spark's state store buffers rows until the
watermark passes them. In *arrival* order, micro-batches are processed as they arrive and validated
against ``seq``.

Rows behind the watermark are written to ``late_rows``. To include them in the results, the final
run adds a correction batch, which reprocesses the full log and publishes only corrections.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import timedelta
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.functions.time import MICROSECOND, timestamp_literal, micros, shift
from shoppulse.operators.sliding import Sliding, panes_to_spans
from shoppulse.operators.tumbling import CLOCK_COL, pane_counts, tumbling_counts
from shoppulse.storage import cached
from shoppulse.streaming.handover import BatchState
from shoppulse.streaming.job import (
    END_OF_TIME,
    FIRST_CORRECTION_BATCH_ID,
    EventSource,
    StreamJob,
    to_watermark_time,
)

logger = logging.getLogger(__name__)

_QUERY_NAME = "steps"
_RELEASED = "_released"


class OutOfOrderError(ValueError):
    """Raised when a micro-batch contains rows that precede those of an earlier batch."""


@dataclass(frozen=True)
class MicroBatch:
    """The new ``rows`` of one micro-batch. ``is_last`` marks the final batch of the log."""

    rows: DataFrame
    batch_id: int
    is_last: bool
    _job: StreamJob
    _handover: BatchState | None
    _cleanup: ExitStack

    @property
    def corrects(self) -> bool:
        """Whether this is a correction batch, which replays the full log to include missed rows."""
        return self.batch_id >= FIRST_CORRECTION_BATCH_ID

    @property
    def position(self) -> dict[str, Any]:
        """Small key-value state from the previous batch; updates are passed to the next batch."""
        return self._handover.position if self._handover else {}

    def carried(self, name: str) -> DataFrame | None:
        """Return the rows the previous batch saved as ``name``, or ``None`` in the first batch."""
        return self._handover.carried(name) if self._handover else None

    def resume(self, name: str, new_df: DataFrame) -> DataFrame:
        """Union ``new_df`` with the rows the previous batch saved as ``name``."""
        previous_df = self.carried(name)
        return (
            new_df
            if previous_df is None
            else new_df.unionByName(previous_df, allowMissingColumns=True)
        )

    def carry(self, name: str, df: DataFrame) -> None:
        """Save ``df`` as state for the next batch, unless this is the last batch."""
        if not self.is_last:
            self._handover.carry(name, df)

    def cache(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` until the end of this batch."""
        return self._cleanup.enter_context(cached(df))

    def cache_to_carry(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` for reuse by :meth:`carry`, except in the last batch, which saves no state."""
        return df if self.is_last else self.cache(df)

    def publish(self, table: str, df: DataFrame, partition: str | None = None) -> None:
        """Append to one of the job's tables idempotently, so a retried batch adds no duplicates."""
        if self.corrects:
            self._job.correct(table, df, self.batch_id)
        else:
            self._job.publish(table, df, self.batch_id, partition)


@dataclass(frozen=True)
class EventTimeBatch(MicroBatch):
    """All events in ``[start, end)``. Earlier events were delivered in previous batches."""

    start: Column
    end: Column

    def decides(self, last_relevant_ts: Column | str) -> Column:
        """Whether a result becomes final in this batch, given the last time that can affect it."""
        ts = (
            F.col(last_relevant_ts)
            if isinstance(last_relevant_ts, str)
            else last_relevant_ts
        )
        return (self.start <= ts) & (ts < self.end)

    def closed_windows(self, results_df: DataFrame) -> DataFrame:
        """Filter ``results_df`` to the windows that close in this batch, based on ``window_end``."""
        return results_df.filter(self.decides(shift("window_end", -MICROSECOND)))

    def with_history(
        self, lookback: timedelta, new_df: DataFrame | None = None
    ) -> DataFrame:
        """Union this batch's rows, or ``new_df`` derived from them, with ``lookback`` of history."""
        df = self.resume("history", self.rows if new_df is None else new_df)
        self.carry("history", df.filter(F.col("ts") >= shift(self.end, -lookback)))
        return df

    def spans(self, window: Sliding, panes_df: DataFrame | None = None) -> DataFrame:
        """Convert this batch's pane counts to spans, including earlier panes still in a window."""
        return panes_to_spans(self.with_history(window.size, panes_df), window)


@dataclass(frozen=True)
class ArrivalOrderBatch(MicroBatch):
    """The next rows in ``seq`` order, with the log's maximum event time before and after them."""

    newest_before: Column
    newest: Column


EventTimeBatchHandler = Callable[[EventTimeBatch], None]


def process_rows_in_event_order(
    job: StreamJob,
    sources: Sequence[EventSource],
    interval: timedelta,
    handler: EventTimeBatchHandler,
) -> None:
    """Pass the rows of ``sources`` to ``handler`` in batches ending at multiples of ``interval``.

    State is keyed by the entire row, including ``seq``, so there are no hot keys. A log that is
    read all at once is processed as a single batch and bypasses the state store.
    """

    def buffer_until_watermark(*event_dfs: DataFrame) -> DataFrame:
        df = _union_by_name(event_dfs)
        if not df.isStreaming:
            return df
        return tumbling_counts(df, interval, df.drop(CLOCK_COL).columns).drop(
            "window_end", "cnt"
        )

    if job.reads_all_at_once:
        process_as_single_batch(job, sources, handler)
    else:
        process_results_in_event_order(
            job, sources, buffer_until_watermark, interval, handler
        )


def process_as_single_batch(
    job: StreamJob,
    sources: Sequence[EventSource],
    handler: EventTimeBatchHandler,
    pre_aggregate: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Pre-aggregate a ``reads_all_at_once`` job's first micro-batch and pass it to ``handler``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            df = batch_df.filter(F.col(CLOCK_COL).isNull()).drop(CLOCK_COL)
            _process_full_log(job, pre_aggregate(df), handler, batch_id)

    def process_correction(batch_id: int) -> None:
        df = _union_by_name([source.all_events() for source in sources])
        _process_full_log(job, pre_aggregate(df), handler, batch_id)

    events_df = _union_by_name([source.events() for source in sources])
    job.each_batch(_QUERY_NAME, job.with_end_marker(events_df), process_batch)
    job.on_correction(process_correction)


def _process_full_log(
    job: StreamJob, df: DataFrame, handler: EventTimeBatchHandler, batch_id: int
) -> None:
    with cached(df), ExitStack() as cleanup:
        time_bounds = timestamp_literal(-END_OF_TIME), timestamp_literal(END_OF_TIME)
        handler(EventTimeBatch(df, batch_id, True, job, None, cleanup, *time_bounds))


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def process_panes_in_event_order(
    job: StreamJob,
    source: EventSource,
    pane: timedelta,
    keys: Sequence[str],
    handler: EventTimeBatchHandler,
) -> None:
    """Pass pane counts (``keys``, pane start ``ts``, ``cnt``) to ``handler`` in event-time order.

    State holds one count per key and pane instead of one per key and overlapping window.
    """
    process_results_in_event_order(
        job, [source], partial(pane_counts, pane=pane, keys=keys), pane, handler
    )


def publish_windows(
    job: StreamJob,
    table: str,
    source: EventSource,
    window_size: timedelta,
    aggregate: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply ``aggregate`` to each tumbling window and append the result to ``table`` on close."""
    process_results_in_event_order(
        job,
        [source],
        aggregate,
        window_size,
        lambda batch: batch.publish(table, batch.rows),
    )


def process_results_in_event_order(
    job: StreamJob,
    sources: Sequence[EventSource],
    stateful_op: Callable[..., DataFrame],
    window_size: timedelta | None,
    handler: EventTimeBatchHandler,
    output_mode: str = "append",
) -> None:
    """Pass the output of a stateful operation to ``handler`` as the watermark advances.

    ``stateful_op`` takes one DataFrame per source and must support both streaming and batch input.
    It is a tumbling-window aggregation if ``window_size`` is set, and a join otherwise. Each batch
    ends at the watermark and runs even if no rows are emitted. With multiple sources the watermark
    follows the slowest, and after a restart it advances only once each has received a new row.
    """
    batch_states = job.handovers(_QUERY_NAME)
    # Joins treat a row exactly at the watermark as late, and watermarks have millisecond precision.
    watermark_delay = job.options.disorder + timedelta(
        milliseconds=0 if window_size else 1
    )
    results_df = stateful_op(
        *(job.watermarked(source, watermark_delay) for source in sources)
    )
    # Stateful operators drop late rows silently, so also pass all events through to detect them.
    passthrough_sources = [] if job.reads_all_at_once else sources
    source_names = [source.name for source in passthrough_sources]

    def get_batch_end(batch_id: int) -> int:
        watermark = job.watermark(_QUERY_NAME, batch_id)
        end = (
            watermark - watermark % micros(window_size)
            if window_size
            else watermark + 1
        )
        return min(end, END_OF_TIME) if end > 1 else -END_OF_TIME

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        start = get_batch_end(batch_id - 1)
        end = get_batch_end(batch_id)
        is_result_or_late = F.col(_RELEASED)
        for name in source_names:
            is_result_or_late |= F.col(name).isNotNull() & (
                to_watermark_time(f"{name}.ts") < timestamp_literal(start)
            )
        with cached(
            batch_df.filter(is_result_or_late)
        ) as filtered_df, ExitStack() as cleanup:
            result_count, *late_counts = filtered_df.agg(
                *map(F.count, [_RELEASED, *source_names])
            ).first()
            for name, late_count in zip(source_names, late_counts, strict=True):
                if late_count:
                    logger.warning(
                        "%s: %d rows later than the tolerated disorder",
                        name,
                        late_count,
                    )
                    df = filtered_df.filter(F.col(name).isNotNull()).select(f"{name}.*")
                    job.publish(f"late_rows/{name}", df, batch_id)
            if result_count or start < end:
                state = cleanup.enter_context(batch_states.of_batch(batch_id))
                df, is_last = (
                    filtered_df.filter(_RELEASED).select(*results_df.columns),
                    end == END_OF_TIME,
                )
                time_bounds = timestamp_literal(start), timestamp_literal(end)
                handler(
                    EventTimeBatch(
                        df, batch_id, is_last, job, state, cleanup, *time_bounds
                    )
                )

    def process_correction(batch_id: int) -> None:
        _process_full_log(
            job,
            stateful_op(*(source.all_events() for source in sources)),
            handler,
            batch_id,
        )

    passthrough_dfs = (
        source.events().select(F.struct("*").alias(source.name))
        for source in passthrough_sources
    )
    stream_df = _union_by_name(
        [results_df.withColumn(_RELEASED, F.lit(True)), *passthrough_dfs]
    )
    job.each_batch(_QUERY_NAME, stream_df, process_batch, output_mode)
    job.on_correction(process_correction)


def process_rows_in_arrival_order(
    job: StreamJob,
    source: EventSource,
    handler: Callable[[ArrivalOrderBatch], None],
    announce_end: bool = False,
) -> None:
    """Pass each micro-batch to ``handler``, failing if ``seq`` does not increase across batches.

    Rows may be in any order within files that arrive together. With ``announce_end``, a completed
    log ends with a batch that has ``is_last`` set.
    """
    batch_states = job.handovers(_QUERY_NAME)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ExitStack() as cleanup:
            batch_df = cleanup.enter_context(cached(batch_df))
            min_seq, max_seq, max_ts, is_last, has_null_seq = batch_df.selectExpr(
                "min(seq)",
                "max(seq)",
                "unix_micros(max(ts))",
                "count(ts) < count(*)",
                "count(seq) < count(ts)",
            ).first()
            if has_null_seq:
                raise OutOfOrderError(
                    "the order of arrival is unknown for rows without a seq"
                )
            if min_seq is None and not is_last:
                return
            state = cleanup.enter_context(batch_states.of_batch(batch_id))
            previous = dict(state.position)
            if previous.get("has_ended"):
                return
            state.position["has_ended"] = is_last
            if min_seq is not None:
                if min_seq <= previous.get("seq", min_seq - 1):
                    raise OutOfOrderError(
                        f"seq {min_seq} arrived after seq {previous['seq']}"
                    )
                state.position.update(
                    seq=max_seq, ts=max(max_ts, previous.get("ts", max_ts))
                )
            df = batch_df.filter("ts IS NOT NULL").drop(CLOCK_COL)
            time_bounds = timestamp_literal(previous.get("ts")), timestamp_literal(
                state.position.get("ts")
            )
            handler(
                ArrivalOrderBatch(
                    df, batch_id, is_last, job, state, cleanup, *time_bounds
                )
            )

    def process_correction(batch_id: int) -> None:
        with cached(source.all_events()) as df, ExitStack() as cleanup:
            time_bounds = timestamp_literal(None), timestamp_literal(END_OF_TIME)
            handler(
                ArrivalOrderBatch(df, batch_id, True, job, None, cleanup, *time_bounds)
            )

    stream_df = source.events()
    if announce_end:
        stream_df = job.with_end_marker(stream_df)
        job.on_correction(process_correction)
    job.each_batch(_QUERY_NAME, stream_df, process_batch)
