"""Reconciliation of the shop's payments with the payment providers' receipts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.analytics.selection import payments, filter_matchable_transactions
from shoppulse.functions.time import SECOND, SHOP_TIMEZONE, to_local_date, micros
from shoppulse.operators.joins import interval_join
from shoppulse.operators.timeline import Timeline

MATCH_TOLERANCE = 5 * SECOND
# Clock skew between the providers and the shop can timestamp a receipt before its payment.
RECEIPT_BOUNDS = (-3 * SECOND, 5 * SECOND)

PAYMENT, RECEIPT = 0, 1
PAIR_TIME_COLUMNS = ("pay_ts", "receipt_ts")


def select_payments(orders: DataFrame) -> DataFrame:
    """Select matchable payments, with columns renamed for the payment-receipt join."""
    return payments(orders).selectExpr(
        "tx_id", "seq AS pay_seq", "order_id", "ts AS pay_ts"
    )


def select_receipts(receipts: DataFrame) -> DataFrame:
    """Select matchable receipts, with columns renamed for the payment-receipt join."""
    matchable = filter_matchable_transactions(receipts)
    return matchable.selectExpr(
        "tx_id", "seq AS receipt_seq", "pay_channel", "ts AS receipt_ts"
    )


def pay_receipt_pairs(
    orders: DataFrame,
    receipts: DataFrame,
    bounds: tuple[timedelta, timedelta] = RECEIPT_BOUNDS,
) -> DataFrame:
    """Join each payment to every receipt with the same ``tx_id`` within ``bounds`` of it."""
    return interval_join(
        select_payments(orders),
        select_receipts(receipts),
        "tx_id",
        PAIR_TIME_COLUMNS,
        bounds,
    )


def payment_entries(orders: DataFrame) -> DataFrame:
    """Return the payment entries for :func:`build_ledger`."""
    return payments(orders).select(
        "tx_id", "ts", F.lit(PAYMENT).alias("side"), "seq", "order_id"
    )


def receipt_entries(receipts: DataFrame) -> DataFrame:
    """Return the receipt entries for :func:`build_ledger`."""
    side = F.lit(RECEIPT).alias("side")
    return filter_matchable_transactions(receipts).select(
        "tx_id", "ts", side, "seq", "pay_channel"
    )


def build_ledger(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Union payments and receipts into one table, with ``side`` identifying the source."""
    return payment_entries(orders).unionByName(
        receipt_entries(receipts), allowMissingColumns=True
    )


def _build_transaction_timeline(entries: DataFrame) -> Timeline:
    return Timeline.of(entries, ["tx_id"], ["ts", "side", "seq"])


def _entry_struct() -> Column:
    return F.struct("side", "seq", "ts", "order_id", "pay_channel")


def _time_diff_micros(other_ts: Column | str) -> Column:
    return F.abs(F.unix_micros(other_ts) - F.unix_micros("ts"))


def _is_within_tolerance(other_ts: Column | str, tolerance: timedelta) -> Column:
    return (_time_diff_micros(other_ts) <= micros(tolerance)).eqNullSafe(True)


def _outcome_columns(partner: Column) -> list[Column]:
    """Build the status, payment and receipt columns from a ledger row and its nullable partner."""
    is_payment = F.col("side") == PAYMENT
    payment = F.when(is_payment, _entry_struct()).otherwise(partner)
    receipt = F.when(is_payment, partner).otherwise(_entry_struct())
    status = (
        F.when(partner.isNotNull(), "matched")
        .when(is_payment, "unmatched_payment")
        .otherwise("unmatched_receipt")
    )
    return [
        status.alias("status"),
        F.col("tx_id"),
        payment.seq.alias("pay_seq"),
        payment.order_id.alias("order_id"),
        payment.ts.alias("pay_ts"),
        receipt.seq.alias("receipt_seq"),
        receipt.pay_channel.alias("pay_channel"),
        receipt.ts.alias("receipt_ts"),
    ]


def match_ledger_entries(entries: DataFrame, tolerance: timedelta) -> DataFrame:
    """Match ledger rows one-to-one.

    Returns the later row of each pair with its ``partner``, plus all unmatched rows. ``is_last``
    marks the latest row seen so far for the transaction.

    At most one row per transaction is pending at a time, so a row can only match an adjacent row
    from the opposite side that is at most ``tolerance`` away. In a run of such rows the sides
    alternate and pairs form greedily from the start, so a row completes a pair exactly when its
    side differs from that of the run's first row.
    """

    def can_match(neighbor: str) -> Column:
        return _is_within_tolerance(f"{neighbor}.ts", tolerance) & (
            F.col(f"{neighbor}.side") != F.col("side")
        )

    timeline = (
        _build_transaction_timeline(entries)
        .reversed()
        .previous("after", F.struct("side", "ts"))
    )
    timeline = timeline.reversed().previous("before", _entry_struct())
    with_neighbors = timeline.last_known(
        opening_side=F.when(~can_match("before"), F.col("side"))
    ).rows
    completes_pair = F.col("side") != F.col("opening_side")
    return with_neighbors.filter(completes_pair | ~can_match("after")).select(
        *entries.columns,
        F.when(completes_pair, F.col("before")).alias("partner"),
        F.col("after").isNull().alias("is_last"),
    )


def to_match_outcomes(match_results: DataFrame) -> DataFrame:
    """Convert the output of :func:`match_ledger_entries` to reconciliation outcomes.

    ``status`` is ``matched``, ``unmatched_payment`` or ``unmatched_receipt``.
    """
    return match_results.select(*_outcome_columns(F.col("partner")))


def reconcile(
    orders: DataFrame, receipts: DataFrame, tolerance: timedelta = MATCH_TOLERANCE
) -> DataFrame:
    """Reconcile payments and receipts one-to-one, so that each appears exactly once."""
    return to_match_outcomes(
        match_ledger_entries(build_ledger(orders, receipts), tolerance)
    )


def _with_nearest_ts(entries: DataFrame) -> DataFrame:
    """Add ``nearest_ts``, the transaction's closest opposite-side timestamp (earlier on a tie)."""
    is_payment = F.col("side") == PAYMENT
    pay_ts = F.when(is_payment, F.col("ts"))
    receipt_ts = F.when(~is_payment, F.col("ts"))
    timeline = _build_transaction_timeline(entries).last_known(
        paid_before=pay_ts, confirmed_before=receipt_ts
    )
    timeline = timeline.reversed().last_known(
        paid_after=pay_ts, confirmed_after=receipt_ts
    )
    prev_ts = F.when(is_payment, F.col("confirmed_before")).otherwise(
        F.col("paid_before")
    )
    next_ts = F.when(is_payment, F.col("confirmed_after")).otherwise(
        F.col("paid_after")
    )
    next_ts_if_closer = F.when(
        _time_diff_micros(next_ts) < _time_diff_micros(prev_ts), next_ts
    )
    nearest_ts = F.coalesce(next_ts_if_closer, prev_ts, next_ts)
    return timeline.rows.select(*entries.columns, nearest_ts.alias("nearest_ts"))


def _find_unmatched(
    orders: DataFrame, receipts: DataFrame, tolerance: timedelta
) -> DataFrame:
    return _with_nearest_ts(build_ledger(orders, receipts)).filter(
        ~_is_within_tolerance("nearest_ts", tolerance)
    )


def reconcile_all_pairs(
    orders: DataFrame, receipts: DataFrame, tolerance: timedelta = MATCH_TOLERANCE
) -> DataFrame:
    """Return all candidate pairs within ``tolerance``, plus unmatched payments and receipts."""
    pairs = pay_receipt_pairs(orders, receipts, (-tolerance, tolerance))
    unmatched = _find_unmatched(orders, receipts, tolerance).select(
        *_outcome_columns(F.lit(None))
    )
    return unmatched.unionByName(pairs.withColumn("status", F.lit("matched")))


def unmatched_payments(
    orders: DataFrame, receipts: DataFrame, tolerance: timedelta = MATCH_TOLERANCE
) -> DataFrame:
    """Return payments with no receipt within ``tolerance``, with the nearest receipt's time."""
    unmatched = _find_unmatched(orders, receipts, tolerance).filter(
        F.col("side") == PAYMENT
    )
    return unmatched.selectExpr(
        "seq AS pay_seq",
        "order_id",
        "tx_id",
        "ts AS pay_ts",
        "nearest_ts AS nearest_receipt_ts",
    )


def unmatched_receipts(
    orders: DataFrame, receipts: DataFrame, tolerance: timedelta = MATCH_TOLERANCE
) -> DataFrame:
    """Return receipts with no payment within ``tolerance``, with the nearest payment's time."""
    unmatched = _find_unmatched(orders, receipts, tolerance).filter(
        F.col("side") == RECEIPT
    )
    return unmatched.selectExpr(
        "seq AS receipt_seq",
        "tx_id",
        "pay_channel",
        "ts AS receipt_ts",
        "nearest_ts AS nearest_pay_ts",
    )


def pay_channel_summary(
    orders: DataFrame,
    receipts: DataFrame,
    tolerance: timedelta = MATCH_TOLERANCE,
    zone: str = SHOP_TIMEZONE,
) -> DataFrame:
    """Count receipts per day and channel whose payment is matched, out of range or missing."""
    entries = _with_nearest_ts(build_ledger(orders, receipts)).filter(
        F.col("side") == RECEIPT
    )
    matched_count = F.count_if(_is_within_tolerance("nearest_ts", tolerance))
    return entries.groupBy(to_local_date("ts", zone), "pay_channel").agg(
        F.count("*").alias("receipts"),
        matched_count.alias("matched"),
        (F.count("nearest_ts") - matched_count).alias("out_of_range"),
        F.count_if(F.col("nearest_ts").isNull()).alias("no_payment"),
        (matched_count / F.count("*")).alias("match_rate"),
    )


def find_duplicate_transactions(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return the transaction IDs with more than one payment or more than one receipt."""
    by_transaction = build_ledger(orders, receipts).groupBy("tx_id")
    counts = by_transaction.agg(
        F.count_if(F.col("side") == PAYMENT).alias("payments"),
        F.count_if(F.col("side") == RECEIPT).alias("receipts"),
        F.count_distinct("order_id").alias("order_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return counts.filter("payments > 1 OR receipts > 1")
