"""Queries on orders and payment timeouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse.analytics import orders
from shoppulse.jobs import orders as jobs
from shoppulse.plans.fragments import hour_end, shop_day
from shoppulse.sources.logs import ORDERS, RECEIPTS
from shoppulse.sources.tables import load
from shoppulse.storage import new_scratch_path

_VALID_ORDER_EVENTS_SQL = (
    "FROM order_events WHERE order_id IS NOT NULL AND ts IS NOT NULL"
)
_CREATES_SQL = f"{_VALID_ORDER_EVENTS_SQL} AND event_type = 'create'"
_PAYMENTS_SQL = f"{_VALID_ORDER_EVENTS_SQL} AND event_type = 'pay'"
_CREATES_WITH_NEXT_PAY_SQL = f"""
SELECT seq AS create_seq, order_id, ts AS create_ts, ts + INTERVAL 15 MINUTE AS deadline,
       (SELECT min(p.ts) FROM ({_PAYMENTS_SQL}) p
        WHERE p.order_id = c.order_id AND p.ts >= c.ts) AS next_pay
FROM ({_CREATES_SQL}) c
"""
_FIRST_CREATES_SQL = f"SELECT DISTINCT ON (order_id) * FROM ({_CREATES_WITH_NEXT_PAY_SQL}) ORDER BY create_ts"

ORDER_OUTCOMES_SQL = f"""
SELECT create_seq, order_id, if(next_pay < deadline, 'paid', 'timeout') AS result_state, create_ts,
       if(next_pay < deadline, next_pay, NULL) AS pay_ts, deadline
FROM ({_CREATES_WITH_NEXT_PAY_SQL})
"""


def order_timeout_job(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each created order as paid within fifteen minutes or timed out (streaming)."""
    return jobs.order_timeout(spark, ORDERS.path_in(folder), new_scratch_path(spark))


ORDERS_PAID_IN_TIME_SQL = (
    f"SELECT * FROM ({ORDER_OUTCOMES_SQL}) WHERE result_state = 'paid'"
)


def orders_paid_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders paid within fifteen minutes (batch)."""
    return orders.orders_paid_in_time(load(spark, folder, ORDERS))


ORDERS_TIMED_OUT_SQL = f"""
SELECT create_seq, order_id, create_ts, deadline, next_pay AS late_pay_ts,
       if(next_pay IS NULL, 'unpaid', 'paid_late') AS reason
FROM ({_CREATES_WITH_NEXT_PAY_SQL}) WHERE (next_pay < deadline) IS NOT TRUE
"""


def orders_timed_out(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders not paid within fifteen minutes, labeled as paid late or unpaid."""
    return orders.orders_timed_out(load(spark, folder, ORDERS))


ORDER_TIMEOUT_RATES_SQL = f"""
SELECT {hour_end("create_ts")} AS window_end, count(*) AS creates, count(pay_ts) AS paid,
       creates - paid AS timeouts, timeouts / creates AS timeout_rate,
       avg(epoch_us(pay_ts) - epoch_us(create_ts)) / 1e6 AS mean_wait_s
FROM ({ORDER_OUTCOMES_SQL}) GROUP BY window_end
"""


def order_timeout_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hourly timeout rate and the mean payment delay of orders paid in time."""
    return orders.timeout_rates(load(spark, folder, ORDERS))


OPEN_ORDERS_BACKLOG_SQL = f"""
SELECT mark_ts, count(*) AS open_orders, min(create_ts) AS oldest_open_ts
FROM (
    SELECT *, to_timestamp((floor(epoch(create_ts) / 300) + unnest(range(4))) * 300) AS mark_ts
    FROM ({_FIRST_CREATES_SQL})
) WHERE mark_ts >= create_ts AND mark_ts < least(next_pay, deadline) GROUP BY mark_ts
"""


def open_orders_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders awaiting payment at five-minute intervals."""
    return orders.open_orders_backlog(load(spark, folder, ORDERS))


PAYMENTS_WITHOUT_ORDER_SQL = f"""
SELECT p.seq AS pay_seq, p.order_id, p.tx_id, p.ts AS pay_ts,
       CASE WHEN min(c.ts) IS NULL THEN 'no_create'
            WHEN min(c.ts) < p.ts THEN 'too_late' ELSE 'before_create' END AS reason
FROM ({_PAYMENTS_SQL}) p LEFT JOIN ({_CREATES_SQL}) c USING (order_id)
GROUP BY p.seq, p.order_id, p.tx_id, p.ts
HAVING bool_or(c.ts <= p.ts AND p.ts < c.ts + INTERVAL 15 MINUTE) IS NOT TRUE
"""


def payments_without_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return payments with no matching order created in the preceding fifteen minutes."""
    return orders.payments_without_order(load(spark, folder, ORDERS))


ORDER_SETTLEMENTS_SQL = f"""
SELECT DISTINCT ON (c.seq)
       c.seq AS create_seq, c.order_id, c.ts AS create_ts, p.tx_id, p.ts AS pay_ts, r.pay_channel,
       r.ts AS receipt_ts,
       CASE WHEN p.seq IS NULL THEN 'timeout'
            WHEN r.seq IS NULL THEN 'unconfirmed' ELSE 'settled' END AS status
FROM ({_CREATES_SQL}) c
LEFT JOIN ({_PAYMENTS_SQL}) p
  ON p.order_id = c.order_id AND p.ts >= c.ts AND p.ts < c.ts + INTERVAL 15 MINUTE
LEFT JOIN pay_receipts r
  ON r.tx_id = nullif(p.tx_id, '')
 AND r.ts BETWEEN p.ts - INTERVAL 3 SECOND AND p.ts + INTERVAL 5 SECOND
ORDER BY p.ts, p.seq, r.ts, r.seq
"""


def order_settlement_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Join each order to its payment and the payment provider's receipt (streaming)."""
    source_paths = ORDERS.path_in(folder), RECEIPTS.path_in(folder)
    return jobs.order_settlement(spark, *source_paths, new_scratch_path(spark))


EXACT_PAY_DELAYS_SQL = f"""
SELECT {shop_day("create_ts")} AS day, (epoch_us(next_pay) - epoch_us(create_ts)) / 1e6 AS delay_s
FROM ({_FIRST_CREATES_SQL}) WHERE next_pay IS NOT NULL
"""


def pay_delay_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily percentiles of the delay between order creation and payment."""
    return orders.pay_delay_quantiles(load(spark, folder, ORDERS))
