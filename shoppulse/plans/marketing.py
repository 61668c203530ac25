"""Queries on app-marketing events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse.analytics import marketing, selection
from shoppulse.jobs import marketing as jobs
from shoppulse.plans.fragments import window_counts_sql, hour_end, sliding_windows_sql
from shoppulse.sources.logs import MARKETING
from shoppulse.sources.tables import load
from shoppulse.storage import new_scratch_path

NON_UNINSTALLS_SQL = (
    "SELECT * FROM marketing_events WHERE behavior IS DISTINCT FROM 'UNINSTALL'"
)
PROMOTIONS_SQL = f"{NON_UNINSTALLS_SQL} AND ts IS NOT NULL"
_WINDOWED_PROMOTIONS_SQL = sliding_windows_sql(PROMOTIONS_SQL, 3600, 5)


def drop_uninstalls(spark: SparkSession, folder: str) -> DataFrame:
    """Filter out uninstalls from the marketing events."""
    return selection.drop_uninstalls(load(spark, folder, MARKETING))


CHANNEL_BEHAVIOR_COUNTS_SQL = window_counts_sql(
    _WINDOWED_PROMOTIONS_SQL, "channel, behavior"
)


def channel_behavior_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count events by channel and behavior in one-hour windows sliding every five seconds (batch)."""
    return marketing.channel_behavior_counts(load(spark, folder, MARKETING))


def channel_marketing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count events by channel and behavior in one-hour windows sliding every five seconds (streaming)."""
    return jobs.channel_marketing(
        spark, MARKETING.path_in(folder), new_scratch_path(spark)
    )


MARKETING_TOTAL_COUNTS_SQL = window_counts_sql(
    _WINDOWED_PROMOTIONS_SQL, "'total' AS channel, 'total' AS behavior"
)


def marketing_total_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count events across all channels in one-hour windows sliding every five seconds (batch)."""
    return marketing.marketing_total_counts(load(spark, folder, MARKETING))


def marketing_total_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count events across all channels in one-hour windows sliding every five seconds (streaming)."""
    return jobs.marketing_total(
        spark, MARKETING.path_in(folder), new_scratch_path(spark)
    )


MARKETING_ROLLUP_SQL = f"""
WITH hourly AS (SELECT {hour_end()} AS window_end, channel, behavior FROM ({PROMOTIONS_SQL}))
SELECT window_end, 'detail' AS level, channel, behavior, count(*) AS cnt FROM hourly GROUP BY ALL
UNION ALL SELECT window_end, 'channel', channel, 'total', count(*) FROM hourly GROUP BY ALL
UNION ALL SELECT window_end, 'total', 'total', 'total', count(*) FROM hourly GROUP BY ALL
"""


def marketing_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up hourly marketing counts with subtotals per channel and a grand total."""
    return marketing.marketing_rollup(load(spark, folder, MARKETING))


INSTALL_FUNNEL_SQL = """
WITH known AS (FROM marketing_events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
one AS (
    SELECT *, min(ts) FILTER (behavior = 'CLICK') OVER (PARTITION BY user_id, channel) AS t1
    FROM known
), two AS (
    SELECT *, min(ts) FILTER (behavior = 'DOWNLOAD' AND ts >= t1)
              OVER (PARTITION BY user_id, channel) AS t2
    FROM one
), three AS (
    SELECT *, min(ts) FILTER (behavior = 'INSTALL' AND ts >= t2)
              OVER (PARTITION BY user_id, channel) AS t3
    FROM two
)
SELECT channel, count(DISTINCT user_id) AS clicked,
       count(DISTINCT user_id) FILTER (t2 IS NOT NULL) AS downloaded,
       count(DISTINCT user_id) FILTER (t3 IS NOT NULL) AS installed,
       count(DISTINCT user_id) FILTER (behavior = 'UNINSTALL' AND ts >= t3) AS uninstalled
FROM three WHERE t1 IS NOT NULL GROUP BY channel
"""


def channel_install_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count users per channel at each funnel stage: click, download, install and uninstall."""
    return marketing.install_funnel(load(spark, folder, MARKETING))
