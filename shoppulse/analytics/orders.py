"""Order analytics: on-time payments, payment timeouts and payments without a matching order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.analytics.payments import RECEIPT_BOUNDS
from shoppulse.analytics.selection import (
    creations_and_payments,
    filter_matchable_transactions,
)
from shoppulse.functions.time import (
    HOUR,
    MINUTE,
    SHOP_TIMEZONE,
    MICROSECOND,
    to_local_date,
    period_number,
    period_start,
    seconds_between,
    shift,
    window_end,
)
from shoppulse.operators.joins import asof_join
from shoppulse.operators.quantiles import compute_percentiles

PAYMENT_TIMEOUT = 15 * MINUTE


def _is_event_type(event_type: str) -> Column:
    return F.col("event_type") == event_type


def _with_next_payment(orders: DataFrame) -> DataFrame:
    """Return create events with ``next_pay_ts``, the order's first payment at or after creation."""
    creates = asof_join(
        creations_and_payments(orders), ["order_id"], _is_event_type("pay"), "payment"
    )
    return creates.selectExpr(
        "seq AS create_seq", "order_id", "ts AS create_ts", "payment.ts AS next_pay_ts"
    )


def _get_first_creations(orders: DataFrame) -> DataFrame:
    """Return each order's earliest create event, whose ``next_pay_ts`` is also the earliest."""
    by_order = _with_next_payment(orders).groupBy("order_id")
    return by_order.agg(
        *(F.min(name).alias(name) for name in ("create_ts", "next_pay_ts"))
    )


def order_outcomes(
    orders: DataFrame, timeout: timedelta = PAYMENT_TIMEOUT
) -> DataFrame:
    """Label each create event ``paid`` if paid strictly before its deadline, else ``timeout``."""
    deadline = shift("create_ts", timeout)
    is_paid_in_time = F.col("next_pay_ts") < deadline
    return _with_next_payment(orders).select(
        "create_seq",
        "order_id",
        F.when(is_paid_in_time, "paid").otherwise("timeout").alias("result_state"),
        "create_ts",
        F.when(is_paid_in_time, F.col("next_pay_ts")).alias("pay_ts"),
        deadline.alias("deadline"),
    )


def orders_paid_in_time(
    orders: DataFrame, timeout: timedelta = PAYMENT_TIMEOUT
) -> DataFrame:
    """Return the create events that were paid before their deadline."""
    return order_outcomes(orders, timeout).filter("result_state = 'paid'")


def orders_timed_out(
    orders: DataFrame, timeout: timedelta = PAYMENT_TIMEOUT
) -> DataFrame:
    """Return the create events that missed their deadline, labeled ``paid_late`` or ``unpaid``."""
    with_deadline = _with_next_payment(orders).withColumn(
        "deadline", shift("create_ts", timeout)
    )
    return with_deadline.filter(
        "next_pay_ts IS NULL OR next_pay_ts >= deadline"
    ).select(
        "create_seq",
        "order_id",
        "create_ts",
        "deadline",
        F.col("next_pay_ts").alias("late_pay_ts"),
        F.when(F.col("next_pay_ts").isNull(), "unpaid")
        .otherwise("paid_late")
        .alias("reason"),
    )


def timeout_rates(orders: DataFrame, timeout: timedelta = PAYMENT_TIMEOUT) -> DataFrame:
    """Compute the timeout rate and the mean delay of on-time payments per creation hour."""
    timeout_count = F.count_if(F.col("pay_ts").isNull())
    by_hour = order_outcomes(orders, timeout).groupBy(window_end("create_ts", HOUR))
    return by_hour.agg(
        F.count("*").alias("creates"),
        F.count("pay_ts").alias("paid"),
        timeout_count.alias("timeouts"),
        (timeout_count / F.count("*")).alias("timeout_rate"),
        F.avg(seconds_between("create_ts", "pay_ts")).alias("mean_wait_s"),
    )


def open_orders_backlog(
    orders: DataFrame,
    timeout: timedelta = PAYMENT_TIMEOUT,
    interval: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Count the orders awaiting payment at each multiple of ``interval``."""
    close_ts = F.least("next_pay_ts", shift("create_ts", timeout))
    first_period = period_number(shift("create_ts", -MICROSECOND), interval) + 1
    last_period = period_number(shift(close_ts, -MICROSECOND), interval)
    open_orders = _get_first_creations(orders).filter(first_period <= last_period)
    snapshots = open_orders.select(
        "create_ts", F.explode(F.sequence(first_period, last_period)).alias("mark")
    )
    return snapshots.groupBy(
        period_start(F.col("mark"), interval).alias("mark_ts")
    ).agg(F.count("*").alias("open_orders"), F.min("create_ts").alias("oldest_open_ts"))


def pay_delay_quantiles(
    orders: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    zone: str = SHOP_TIMEZONE,
) -> DataFrame:
    """Estimate percentiles of the payment delay in seconds, per creation day."""
    paid_orders = _get_first_creations(orders).filter("next_pay_ts IS NOT NULL")
    delay = seconds_between("create_ts", "next_pay_ts").alias("delay_s")
    delays = paid_orders.select(to_local_date("create_ts", zone), delay)
    return compute_percentiles(
        delays, "day", "delay_s", percentiles, count_as="order_count"
    )


def payments_without_order(
    orders: DataFrame, timeout: timedelta = PAYMENT_TIMEOUT
) -> DataFrame:
    """Return payments with no create event less than ``timeout`` earlier, with a ``reason``."""
    pay_events = asof_join(
        creations_and_payments(orders),
        ["order_id"],
        _is_event_type("create"),
        following="next_create",
        preceding="last_create",
    )
    has_matching_create = (F.col("next_create.ts") == F.col("ts")) | (
        F.col("ts") < shift("last_create.ts", timeout)
    )
    reason = (
        F.when(F.col("last_create").isNotNull(), "too_late")
        .when(F.col("next_create").isNotNull(), "before_create")
        .otherwise("no_create")
    )
    return pay_events.filter(~has_matching_create.eqNullSafe(True)).select(
        F.col("seq").alias("pay_seq"),
        "order_id",
        "tx_id",
        F.col("ts").alias("pay_ts"),
        reason.alias("reason"),
    )


def receipt_steps(receipts: DataFrame) -> DataFrame:
    """Convert matchable receipts to ``receipt`` events that can be unioned with order events."""
    return filter_matchable_transactions(receipts).withColumn(
        "event_type", F.lit("receipt")
    )


def settlements(
    events: DataFrame,
    timeout: timedelta = PAYMENT_TIMEOUT,
    bounds: tuple[timedelta, timedelta] = RECEIPT_BOUNDS,
) -> DataFrame:
    """Join each create event to its first on-time payment and that payment's first receipt.

    ``events`` is the union of create events, pay events and :func:`receipt_steps`. The receipt
    must fall within ``bounds`` of the payment. ``status`` is ``timeout`` if there is no payment,
    ``unconfirmed`` if there is no receipt, and ``settled`` otherwise.
    """
    lower, upper = bounds
    asof_ts = F.when(_is_event_type("pay"), shift("ts", lower)).otherwise(F.col("ts"))
    pay_events = asof_join(
        events.filter(~_is_event_type("create")).withColumns(
            {"pay_ts": F.col("ts"), "ts": asof_ts}
        ),
        ["tx_id"],
        _is_event_type("receipt"),
        following="receipt",
        target_columns=["pay_channel"],
    )
    receipt = F.when(F.col("receipt.ts") <= shift("pay_ts", upper), F.col("receipt"))
    payments_with_receipt = pay_events.withColumns(
        {"ts": F.col("pay_ts"), "receipt": receipt}
    )
    creates = asof_join(
        events.filter(_is_event_type("create")).unionByName(
            payments_with_receipt, allowMissingColumns=True
        ),
        ["order_id"],
        _is_event_type("pay"),
        following="payment",
        target_columns=["tx_id", "receipt"],
    )
    payment = F.when(F.col("payment.ts") < shift("ts", timeout), F.col("payment"))
    status = (
        F.when(payment.isNull(), "timeout")
        .when(payment.receipt.isNull(), "unconfirmed")
        .otherwise("settled")
    )
    return creates.select(
        F.col("seq").alias("create_seq"),
        "order_id",
        F.col("ts").alias("create_ts"),
        payment.tx_id.alias("tx_id"),
        payment.ts.alias("pay_ts"),
        payment.receipt.pay_channel.alias("pay_channel"),
        payment.receipt.ts.alias("receipt_ts"),
        status.alias("status"),
    )
