"""Queries on login attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse.analytics import logins
from shoppulse.jobs import logins as jobs
from shoppulse.plans.fragments import sliding_windows_sql
from shoppulse.sources.logs import LOGINS
from shoppulse.sources.tables import load
from shoppulse.storage import new_scratch_path

_ATTEMPTS_SQL = """
SELECT *, login_state IS NOT DISTINCT FROM 'fail' AS failed,
       row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) AS place
FROM login_events WHERE user_id IS NOT NULL AND ts IS NOT NULL
"""
_FAILURES_SQL = (
    "FROM login_events WHERE login_state = 'fail' AND user_id IS NOT NULL AND ip != ''"
)

LOGIN_FAIL_PAIRS_SQL = f"""
WITH failures AS (FROM ({_ATTEMPTS_SQL}) WHERE failed)
SELECT a.user_id, a.ts AS first_fail_ts, b.ts AS last_fail_ts, b.seq AS last_seq,
       2::BIGINT AS fail_count, '2 failed logins in quick succession' AS warning_msg
FROM failures a JOIN failures b ON b.user_id = a.user_id AND b.place = a.place + 1
WHERE b.ts <= a.ts + INTERVAL 2 SECOND
"""


def login_fail_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Detect pairs of consecutive failed logins at most two seconds apart (batch)."""
    return logins.detect_failure_pairs(load(spark, folder, LOGINS))


def login_fail_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Detect pairs of consecutive failed logins at most two seconds apart (streaming)."""
    return jobs.login_fail_pairs(spark, LOGINS.path_in(folder), new_scratch_path(spark))


LOGIN_FAIL_SEQUENCES_SQL = f"""
WITH failures AS (FROM ({_ATTEMPTS_SQL}) WHERE failed)
SELECT a.user_id, a.ts AS first_fail_ts, c.ts AS last_fail_ts, c.seq AS last_seq,
       3::BIGINT AS fail_count, '3 failed logins in quick succession' AS warning_msg
FROM failures a
JOIN failures b ON b.user_id = a.user_id AND b.place = a.place + 1
JOIN failures c ON c.user_id = a.user_id AND c.place = a.place + 2
WHERE c.ts < a.ts + INTERVAL 5 SECOND
"""


def login_fail_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Detect three consecutive failed logins in less than five seconds (batch)."""
    return logins.detect_failure_sequences(load(spark, folder, LOGINS))


def login_fail_sequences_job(spark: SparkSession, folder: str) -> DataFrame:
    """Detect three consecutive failed logins in less than five seconds (streaming)."""
    return jobs.login_fail_sequences(
        spark, LOGINS.path_in(folder), new_scratch_path(spark)
    )


LOGIN_FAIL_THEN_FAIL_SQL = f"""
WITH failures AS (FROM ({_ATTEMPTS_SQL}) WHERE failed)
SELECT a.user_id, a.seq AS first_seq, b.seq AS last_seq, a.ts AS first_fail_ts, b.ts AS last_fail_ts
FROM failures a JOIN failures b ON b.user_id = a.user_id AND b.place = a.place + 1
WHERE b.ts < a.ts + INTERVAL 2 SECOND
"""


def login_fail_then_fail(spark: SparkSession, folder: str) -> DataFrame:
    """Detect pairs of consecutive failed logins strictly less than two seconds apart."""
    return logins.consecutive_failures(
        load(spark, folder, LOGINS), 2, logins.MAX_FAILURE_GAP
    )


LOGIN_FAIL_BURSTS_SQL = f"""
WITH RECURSIVE attempts AS ({_ATTEMPTS_SQL}),
if_opened AS (
    SELECT a.user_id, a.place, a.seq, a.ts, max(b.ts) AS last_ts, count(*) AS fail_count,
           bool_and(b.failed) AS survives,
           coalesce(min(b.place) FILTER (NOT b.failed), max(b.place)) AS last_place
    FROM attempts a JOIN attempts b
      ON b.user_id = a.user_id AND b.place >= a.place AND b.ts <= a.ts + INTERVAL 2 SECOND
    WHERE a.failed GROUP BY ALL
), bursts AS (
    SELECT o.* FROM if_opened o ANTI JOIN attempts p
      ON p.user_id = o.user_id AND p.place = o.place - 1 AND p.failed
    UNION
    SELECT o.* FROM bursts b JOIN if_opened o
      ON o.user_id = b.user_id AND o.place = b.last_place + 1
)
SELECT user_id, seq AS first_seq, ts AS first_fail_ts, last_ts AS last_fail_ts, fail_count
FROM bursts WHERE survives AND fail_count >= 2
"""


def login_fail_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect two or more failed logins before a fixed two-second timer expires (streaming)."""
    return jobs.login_fail_bursts(
        spark, LOGINS.path_in(folder), new_scratch_path(spark)
    )


LOGIN_ATTACKS_SQL = f"""
WITH marked AS (
    SELECT *,
           (lag(failed) OVER w AND ts <= lag(ts) OVER w + INTERVAL 2 SECOND) IS NOT TRUE AS starts
    FROM ({_ATTEMPTS_SQL}) WINDOW w AS (PARTITION BY user_id ORDER BY place)
), numbered AS (
    SELECT *, count_if(starts) OVER (PARTITION BY user_id ORDER BY place) AS attack
    FROM marked WHERE failed
)
SELECT user_id, arg_min(seq, place) AS first_seq, min(ts) AS first_fail_ts, max(ts) AS last_fail_ts,
       count(*) AS fail_count, count(DISTINCT nullif(ip, '')) AS ip_count
FROM numbered GROUP BY user_id, attack HAVING fail_count >= 2
"""


def login_alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one alert per run of rapid consecutive failed logins on an account (streaming)."""
    return jobs.login_alerts(spark, LOGINS.path_in(folder), new_scratch_path(spark))


LOGIN_FAILS_BY_ADDRESS_SQL = f"""
SELECT window_end, ip, count(DISTINCT user_id) AS user_count, count(*) AS fail_count
FROM ({sliding_windows_sql(f"{_FAILURES_SQL} AND ts IS NOT NULL", 600, 300)})
GROUP BY window_end, ip HAVING user_count >= 3
"""


def login_fails_by_address_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Find IP addresses with failed logins on three or more accounts in a ten-minute window."""
    return jobs.login_fails_by_address(
        spark, LOGINS.path_in(folder), new_scratch_path(spark)
    )


LOGIN_TAKEOVERS_SQL = f"""
SELECT seq, user_id, ip, ts, lag(ts) OVER w AS last_fail_ts,
       place - 1 - coalesce(
           max(place) FILTER (NOT failed) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           0
       ) AS fail_count
FROM ({_ATTEMPTS_SQL}) WINDOW w AS (PARTITION BY user_id ORDER BY place)
QUALIFY login_state = 'success' AND fail_count >= 3
    AND last_fail_ts < lag(ts, 3) OVER w + INTERVAL 5 SECOND
"""


def login_success_after_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Detect likely account takeovers: successful logins directly after three rapid failures."""
    return logins.detect_account_takeovers(load(spark, folder, LOGINS))


LATE_LOGINS_SQL = """
SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
          - INTERVAL 3 SECOND AS watermark
FROM login_events WHERE ts IS NOT NULL QUALIFY ts < watermark
"""


def late_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Return login attempts that arrive behind the three-second watermark."""
    return jobs.late_logins(spark, LOGINS.path_in(folder), new_scratch_path(spark))


def login_attack_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster accounts into attack campaigns by the IP addresses their failed logins share."""
    return logins.find_attack_clusters(load(spark, folder, LOGINS))
