"""Jobs that match payments with receipts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.analytics import payments
from shoppulse.analytics.payments import (
    MATCH_TOLERANCE,
    PAIR_TIME_COLUMNS,
    RECEIPT_BOUNDS,
)
from shoppulse.functions.time import SECOND, shift
from shoppulse.operators.joins import interval_join
from shoppulse.sinks.tables import write_table
from shoppulse.sources.logs import ORDERS, RECEIPTS
from shoppulse.sources.tables import read_table
from shoppulse.streaming.job import StreamJob
from shoppulse.streaming.options import FINISHED_LOG_OPTIONS, StreamOptions
from shoppulse.streaming.steps import (
    EventTimeBatch,
    process_as_single_batch,
    process_results_in_event_order,
    process_rows_in_event_order,
)

_PAIRS_SCHEMA = (
    "tx_id string, pay_seq bigint, order_id bigint, pay_ts timestamp, receipt_seq bigint, "
    "pay_channel string, receipt_ts timestamp"
)


def _with_event_time(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumn("ts", F.col(time_col))


def pay_receipt_join(
    spark: SparkSession,
    orders: str,
    receipts: str,
    output: str,
    *,
    lower: timedelta = RECEIPT_BOUNDS[0],
    upper: timedelta = RECEIPT_BOUNDS[1],
    options: StreamOptions = FINISHED_LOG_OPTIONS,
) -> DataFrame:
    """Join each payment to its receipts dated ``lower`` to ``upper`` after it and write ``pairs``.

    Logs read incrementally use a stream-stream join, which emits a pair as soon as both rows have
    arrived. Logs read all at once use a stateless join within a single micro-batch.
    """
    job = StreamJob(spark, output, options, lower=lower, upper=upper)
    payment_feed = job.feed(
        ORDERS,
        orders,
        lambda log: _with_event_time(payments.select_payments(log), "pay_ts"),
    )
    receipt_feed = job.feed(
        RECEIPTS,
        receipts,
        lambda log: _with_event_time(payments.select_receipts(log), "receipt_ts"),
    )

    def join_receipts(payments_df: DataFrame, receipts_df: DataFrame) -> DataFrame:
        join_inputs = payments_df.drop("ts"), receipts_df.drop("ts")
        return interval_join(*join_inputs, "tx_id", PAIR_TIME_COLUMNS, (lower, upper))

    def join_and_write_pairs(batch: EventTimeBatch) -> None:
        payments_df = batch.rows.filter("pay_ts IS NOT NULL").select(
            *payment_feed.events().columns
        )
        receipts_df = batch.rows.filter("pay_ts IS NULL").select(
            *receipt_feed.events().columns
        )
        batch.publish("pairs", join_receipts(payments_df, receipts_df))

    def write_pairs(batch: EventTimeBatch) -> None:
        batch.publish("pairs", batch.rows)

    if job.reads_all_at_once:
        process_as_single_batch(job, [payment_feed, receipt_feed], join_and_write_pairs)
    else:
        process_results_in_event_order(
            job, [payment_feed, receipt_feed], join_receipts, None, write_pairs
        )
    job.run()
    return job.table("pairs", _PAIRS_SCHEMA)


def reconcile_payments(
    spark: SparkSession,
    orders: str,
    receipts: str,
    output: str,
    *,
    wait: timedelta = MATCH_TOLERANCE,
    options: StreamOptions = FINISHED_LOG_OPTIONS,
) -> DataFrame:
    """Match payments and receipts one-to-one when they are at most ``wait`` apart.

    Writes ``outcomes``, partitioned by ``status``: ``matched``, ``unmatched_payment`` and
    ``unmatched_receipt``.
    """
    job = StreamJob(spark, output, options, wait=wait)

    def reconcile_batch(batch: EventTimeBatch) -> None:
        match_results = batch.cache_to_carry(
            payments.match_ledger_entries(batch.resume("waiting", batch.rows), wait)
        )
        is_pending = (
            F.col("partner").isNull()
            & F.col("is_last")
            & (shift("ts", wait) >= batch.end)
        )
        batch.publish(
            "outcomes",
            payments.to_match_outcomes(match_results.filter(~is_pending)),
            "status",
        )
        batch.carry(
            "waiting", match_results.filter(is_pending).select(*batch.rows.columns)
        )

    feeds = [
        job.feed(ORDERS, orders, payments.payment_entries),
        job.feed(RECEIPTS, receipts, payments.receipt_entries),
    ]
    process_rows_in_event_order(job, feeds, SECOND, reconcile_batch)
    job.run()
    return job.table("outcomes", f"status string, {_PAIRS_SCHEMA}")


def reconcile_all_pairs(
    spark: SparkSession,
    orders: str,
    receipts: str,
    output: str,
    *,
    wait: timedelta = MATCH_TOLERANCE,
) -> DataFrame:
    """List all candidate payment-receipt pairs and all unmatched rows from two complete logs.

    Writes ``candidates``, partitioned by ``status``.
    """
    candidates = payments.reconcile_all_pairs(
        read_table(spark, orders, ORDERS.schema),
        read_table(spark, receipts, RECEIPTS.schema),
        wait,
    )
    return write_table(candidates, f"{output}/candidates", ["status"])
