"""Streaming jobs that track order payment timeouts and settlement."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.analytics.orders import (
    PAYMENT_TIMEOUT,
    order_outcomes,
    receipt_steps,
    settlements,
)
from shoppulse.analytics.payments import RECEIPT_BOUNDS
from shoppulse.analytics.selection import creations_and_payments
from shoppulse.functions.time import SECOND, MICROSECOND, shift
from shoppulse.sources.logs import ORDERS, RECEIPTS
from shoppulse.streaming.job import StreamJob
from shoppulse.streaming.options import FINISHED_LOG_OPTIONS, StreamOptions
from shoppulse.streaming.steps import EventTimeBatch, process_rows_in_event_order

_OUTCOMES_SCHEMA = (
    "create_seq bigint, order_id bigint, result_state string, create_ts timestamp, "
    "pay_ts timestamp, deadline timestamp"
)
_SETTLEMENTS_SCHEMA = (
    "create_seq bigint, order_id bigint, create_ts timestamp, tx_id string, pay_ts timestamp, "
    "pay_channel string, receipt_ts timestamp, status string"
)


def _to_creation_events(pending_orders: DataFrame) -> DataFrame:
    """Convert pending orders back to creation events for the next micro-batch to reprocess."""
    return pending_orders.selectExpr(
        "create_seq AS seq", "order_id", "'create' AS event_type", "create_ts AS ts"
    )


def order_timeout(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    limit: timedelta = PAYMENT_TIMEOUT,
    options: StreamOptions = FINISHED_LOG_OPTIONS,
) -> DataFrame:
    """Classify each created order as paid in less than ``limit`` or timed out.

    Writes ``outcomes``, partitioned by ``result_state``. An order times out once the stream's event
    time passes its deadline, even if no further event arrives for that order.
    """
    job = StreamJob(spark, output, options, limit=limit)

    def classify_orders(batch: EventTimeBatch) -> None:
        outcomes = batch.cache_to_carry(
            order_outcomes(batch.resume("open", batch.rows), limit)
        )
        is_open = F.col("pay_ts").isNull() & (F.col("deadline") > batch.end)
        batch.publish("outcomes", outcomes.filter(~is_open), "result_state")
        batch.carry("open", _to_creation_events(outcomes.filter(is_open)))

    events = job.feed(
        ORDERS, source, lambda log: creations_and_payments(log).drop("tx_id")
    )
    process_rows_in_event_order(job, [events], SECOND, classify_orders)
    job.run()
    return job.table("outcomes", _OUTCOMES_SCHEMA)


def order_settlement(
    spark: SparkSession,
    orders: str,
    receipts: str,
    output: str,
    *,
    limit: timedelta = PAYMENT_TIMEOUT,
    lower: timedelta = RECEIPT_BOUNDS[0],
    upper: timedelta = RECEIPT_BOUNDS[1],
    options: StreamOptions = FINISHED_LOG_OPTIONS,
) -> DataFrame:
    """Match each order to its payment and to a receipt ``lower`` to ``upper`` after the payment.

    Writes ``settlements``, partitioned by ``status``.
    """
    job = StreamJob(spark, output, options, limit=limit, lower=lower, upper=upper)
    receipt_timeout = max(upper, timedelta(0))

    def settle_orders(batch: EventTimeBatch) -> None:
        is_creation = F.col("event_type") == "create"
        recent_events = batch.with_history(
            receipt_timeout + abs(lower), batch.rows.filter(~is_creation)
        )
        events = batch.resume("open", batch.rows.filter(is_creation)).unionByName(
            recent_events
        )
        results = batch.cache_to_carry(settlements(events, limit, (lower, upper)))
        cutoff_ts = F.coalesce(
            shift("pay_ts", receipt_timeout), shift("create_ts", limit - MICROSECOND)
        )
        batch.publish("settlements", results.filter(cutoff_ts < batch.end), "status")
        batch.carry("open", _to_creation_events(results.filter(cutoff_ts >= batch.end)))

    feeds = [
        job.feed(ORDERS, orders, creations_and_payments),
        job.feed(RECEIPTS, receipts, receipt_steps),
    ]
    process_rows_in_event_order(job, feeds, SECOND, settle_orders)
    job.run()
    return job.table("settlements", _SETTLEMENTS_SCHEMA)
