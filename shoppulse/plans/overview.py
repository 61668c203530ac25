"""Queries across several logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shoppulse.analytics import lateness, overview
from shoppulse.plans.ads import BLACKLIST_WARNINGS_SQL, CAPPED_CLICKS_SQL
from shoppulse.plans.fragments import VIEWS_SQL, hour_end
from shoppulse.plans.logins import LOGIN_FAIL_PAIRS_SQL
from shoppulse.plans.marketing import PROMOTIONS_SQL
from shoppulse.plans.orders import ORDER_OUTCOMES_SQL
from shoppulse.sources.logs import (
    ACCESS,
    AD_CLICKS,
    BEHAVIOR,
    LOGINS,
    MARKETING,
    ORDERS,
    RECEIPTS,
    Log,
)
from shoppulse.sources.tables import load

_ASSUMED_ORDERED_LOGS = (BEHAVIOR, AD_CLICKS, ORDERS, RECEIPTS)
_AUDITED_LOGS = (*_ASSUMED_ORDERED_LOGS, ACCESS, LOGINS)

OPERATIONS_BOARD_SQL = f"""
WITH happenings AS (
    SELECT ts, 'pv' AS kind, user_id FROM ({VIEWS_SQL})
    UNION ALL SELECT ts, 'marketing', NULL FROM ({PROMOTIONS_SQL})
    UNION ALL SELECT ts, 'click', NULL FROM ({CAPPED_CLICKS_SQL})
    UNION ALL SELECT ts, 'fail', NULL FROM login_events WHERE login_state = 'fail'
    UNION ALL SELECT create_ts, result_state, NULL FROM ({ORDER_OUTCOMES_SQL})
)
SELECT {hour_end()} AS window_end, count(*) FILTER (kind = 'pv') AS pv,
       count(DISTINCT user_id) AS uv, count(*) FILTER (kind = 'marketing') AS marketing,
       count(*) FILTER (kind = 'click') AS capped_clicks,
       count(*) FILTER (kind = 'fail') AS login_fails,
       count(*) FILTER (kind IN ('paid', 'timeout')) AS creates,
       count(*) FILTER (kind = 'timeout') AS timeouts
FROM happenings WHERE ts IS NOT NULL GROUP BY ALL
"""


def hourly_operations_board(spark: SparkSession, folder: str) -> DataFrame:
    """Combine traffic, marketing, advertising, login and order metrics into one row per hour."""
    logs = (BEHAVIOR, MARKETING, AD_CLICKS, LOGINS, ORDERS)
    return overview.operations_dashboard(*(load(spark, folder, log) for log in logs))


USER_RISK_PROFILE_SQL = f"""
SELECT user_id, count(*) FILTER (is_login) AS login_warnings,
       count(*) FILTER (NOT is_login) AS ad_warnings,
       (SELECT count(*) FROM ({VIEWS_SQL}) v WHERE v.user_id = w.user_id) AS view_count
FROM (SELECT user_id, true AS is_login FROM ({LOGIN_FAIL_PAIRS_SQL})
      UNION ALL SELECT user_id, false FROM ({BLACKLIST_WARNINGS_SQL})) w
GROUP BY user_id
"""


def user_risk_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count warnings and views for each user with a login or click-fraud warning."""
    logs = (LOGINS, AD_CLICKS, BEHAVIOR)
    return overview.user_risk_profile(*(load(spark, folder, log) for log in logs))


def _arrival_lags_sql(logs: Sequence[Log]) -> str:
    return " UNION ALL ".join(f"""SELECT '{log.table}' AS table_name, ts,
                   (epoch_us(max(ts) OVER (ORDER BY seq)) - epoch_us(ts)) / 1e6 AS lag_s
            FROM {log.table} WHERE ts IS NOT NULL""" for log in logs)


OUT_OF_ORDER_AUDIT_SQL = f"""
SELECT table_name, {hour_end()} AS window_end, count(*) AS row_count,
       count(*) FILTER (lag_s > 0) AS out_of_order, max(lag_s) AS max_lag_s
FROM ({_arrival_lags_sql(_ASSUMED_ORDERED_LOGS)}) GROUP BY ALL
"""


def out_of_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report hourly out-of-order counts and maximum lag for logs expected in event-time order."""
    dfs_by_table = {
        log.table: load(spark, folder, log) for log in _ASSUMED_ORDERED_LOGS
    }
    return lateness.out_of_order_audit(dfs_by_table)


WATERMARK_LOSSES_SQL = f"""
SELECT table_name, count(*) AS row_count, delay_s, count(*) FILTER (lag_s > delay_s) AS late_rows,
       late_rows / row_count AS late_share
FROM (SELECT *, unnest([0, 1, 3, 10, 60, 600, 3600])::DOUBLE AS delay_s FROM ({_arrival_lags_sql(_AUDITED_LOGS)}))
GROUP BY table_name, delay_s
"""


def watermark_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each log that would be late under watermark delays of up to an hour."""
    return lateness.late_counts_by_watermark_delay(
        {log.table: load(spark, folder, log) for log in _AUDITED_LOGS}
    )
