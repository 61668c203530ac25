"""Queries on payments and receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse.analytics import payments, selection
from shoppulse.jobs import payments as jobs
from shoppulse.plans.fragments import shop_day
from shoppulse.sources.logs import ORDERS, RECEIPTS
from shoppulse.sources.tables import load
from shoppulse.storage import new_scratch_path


def _load_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, folder, ORDERS), load(spark, folder, RECEIPTS)


def _get_table_paths(folder: str) -> tuple[str, str]:
    return ORDERS.path_in(folder), RECEIPTS.path_in(folder)


PAYMENTS_SQL = """
SELECT * FROM order_events WHERE event_type = 'pay' AND tx_id != '' AND ts IS NOT NULL
"""
_PAYMENT_SIDE_SQL = (
    f"SELECT tx_id, seq AS pay_seq, order_id, ts AS pay_ts FROM ({PAYMENTS_SQL})"
)
_RECEIPT_SIDE_SQL = """
SELECT tx_id, seq AS receipt_seq, pay_channel, ts AS receipt_ts
FROM pay_receipts WHERE tx_id != '' AND ts IS NOT NULL
"""
_GAP_SECONDS_SQL = "((epoch_us(receipt_ts) - epoch_us(pay_ts)) / 1e6)"


def filter_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return payments with the transaction ID and timestamp needed to join them to receipts."""
    return selection.payments(load(spark, folder, ORDERS))


PAY_RECEIPT_PAIRS_SQL = f"""
SELECT * FROM ({_PAYMENT_SIDE_SQL}) JOIN ({_RECEIPT_SIDE_SQL}) USING (tx_id) WHERE {_GAP_SECONDS_SQL} BETWEEN -3 AND 5
"""


def pay_receipt_interval_join(spark: SparkSession, folder: str) -> DataFrame:
    """Interval-join payments to receipts from three seconds before to five after (batch)."""
    return payments.pay_receipt_pairs(*_load_tables(spark, folder))


def pay_receipt_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Interval-join payments to receipts from three seconds before to five after (streaming)."""
    return jobs.pay_receipt_join(
        spark, *_get_table_paths(folder), new_scratch_path(spark)
    )


RECONCILED_PAYMENTS_SQL = f"""
WITH RECURSIVE entries AS (
    SELECT *, coalesce(pay_ts, receipt_ts) AS ts, pay_seq IS NULL AS side,
           row_number() OVER (PARTITION BY tx_id ORDER BY ts, side, pay_seq, receipt_seq) AS place
    FROM (FROM ({_PAYMENT_SIDE_SQL}) UNION ALL BY NAME FROM ({_RECEIPT_SIDE_SQL}))
), walk AS (
    SELECT *, place AS opener FROM entries WHERE place = 1
    UNION ALL
    SELECT e.*, if(w.opener = w.place AND w.side != e.side AND e.ts <= w.ts + INTERVAL 5 SECOND,
                   w.place, e.place)
    FROM walk w JOIN entries e ON e.tx_id = w.tx_id AND e.place = w.place + 1
)
SELECT CASE WHEN count(*) = 2 THEN 'matched'
            WHEN bool_or(side) THEN 'unmatched_receipt' ELSE 'unmatched_payment' END AS status,
       tx_id, max(pay_seq) AS pay_seq, max(order_id) AS order_id, max(pay_ts) AS pay_ts,
       max(receipt_seq) AS receipt_seq, max(pay_channel) AS pay_channel,
       max(receipt_ts) AS receipt_ts
FROM walk GROUP BY tx_id, opener
"""


def reconcile_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Match payments and receipts one-to-one within five seconds, keeping unmatched rows (batch)."""
    return payments.reconcile(*_load_tables(spark, folder))


def reconcile_payments_job(spark: SparkSession, folder: str) -> DataFrame:
    """Match payments and receipts one-to-one within five seconds, keeping unmatched rows (streaming)."""
    return jobs.reconcile_payments(
        spark, *_get_table_paths(folder), new_scratch_path(spark)
    )


CANDIDATE_PAIRS_SQL = f"""
SELECT CASE WHEN receipt_seq IS NULL THEN 'unmatched_payment'
            WHEN pay_seq IS NULL THEN 'unmatched_receipt' ELSE 'matched' END AS status,
       coalesce(p.tx_id, r.tx_id) AS tx_id, p.* EXCLUDE (tx_id), r.* EXCLUDE (tx_id)
FROM ({_PAYMENT_SIDE_SQL}) p FULL JOIN ({_RECEIPT_SIDE_SQL}) r
  ON r.tx_id = p.tx_id
 AND receipt_ts BETWEEN pay_ts - INTERVAL 5 SECOND AND pay_ts + INTERVAL 5 SECOND
"""


def reconcile_payments_all_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return all payment-receipt pairs within five seconds, plus unmatched rows (full outer join)."""
    return jobs.reconcile_all_pairs(
        spark, *_get_table_paths(folder), new_scratch_path(spark)
    )


UNMATCHED_PAYMENTS_SQL = f"""
SELECT pay_seq, order_id, tx_id, pay_ts,
       first(receipt_ts ORDER BY abs({_GAP_SECONDS_SQL}), receipt_ts) AS nearest_receipt_ts
FROM ({_PAYMENT_SIDE_SQL}) LEFT JOIN ({_RECEIPT_SIDE_SQL}) USING (tx_id)
GROUP BY pay_seq, order_id, tx_id, pay_ts HAVING (min(abs({_GAP_SECONDS_SQL})) <= 5) IS NOT TRUE
"""


def unmatched_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return payments with no receipt within five seconds, with the nearest receipt's timestamp."""
    return payments.unmatched_payments(*_load_tables(spark, folder))


UNMATCHED_RECEIPTS_SQL = f"""
SELECT receipt_seq, tx_id, pay_channel, receipt_ts,
       first(pay_ts ORDER BY abs({_GAP_SECONDS_SQL}), pay_ts) AS nearest_pay_ts
FROM ({_RECEIPT_SIDE_SQL}) LEFT JOIN ({_PAYMENT_SIDE_SQL}) USING (tx_id)
GROUP BY receipt_seq, tx_id, pay_channel, receipt_ts HAVING (min(abs({_GAP_SECONDS_SQL})) <= 5) IS NOT TRUE
"""


def unmatched_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Return receipts with no payment within five seconds, with the nearest payment's timestamp."""
    return payments.unmatched_receipts(*_load_tables(spark, folder))


PAY_CHANNEL_SUMMARY_SQL = f"""
SELECT day, pay_channel, count(*) AS receipts, count(*) FILTER (distance <= 5) AS matched,
       count(*) FILTER (distance > 5) AS out_of_range,
       count(*) FILTER (distance IS NULL) AS no_payment, matched / receipts AS match_rate
FROM (
    SELECT receipt_seq, {shop_day("receipt_ts")} AS day, pay_channel, min(abs({_GAP_SECONDS_SQL})) AS distance
    FROM ({_RECEIPT_SIDE_SQL}) LEFT JOIN ({_PAYMENT_SIDE_SQL}) USING (tx_id) GROUP BY ALL
) GROUP BY day, pay_channel
"""


def pay_channel_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute receipt match counts and match rate per day and payment channel."""
    return payments.pay_channel_summary(*_load_tables(spark, folder))


REPEATED_TRANSACTIONS_SQL = f"""
SELECT tx_id, count(pay_seq) AS payments, count(receipt_seq) AS receipts,
       count(DISTINCT order_id) AS order_count, min(coalesce(pay_ts, receipt_ts)) AS first_ts,
       max(coalesce(pay_ts, receipt_ts)) AS last_ts
FROM (FROM ({_PAYMENT_SIDE_SQL}) UNION ALL BY NAME FROM ({_RECEIPT_SIDE_SQL}))
GROUP BY tx_id HAVING payments > 1 OR receipts > 1
"""


def repeated_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Find transaction IDs with duplicate payments or receipts."""
    return payments.find_duplicate_transactions(*_load_tables(spark, folder))
