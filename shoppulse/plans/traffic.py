"""Queries on page views and visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse.analytics import selection, traffic
from shoppulse.jobs import merges
from shoppulse.jobs import traffic as jobs
from shoppulse.plans.fragments import (
    USER_VIEWS_SQL,
    VIEWS_SQL,
    hour_end,
    sliding_windows_sql,
    shop_day,
)
from shoppulse.sources.logs import BEHAVIOR
from shoppulse.sources.tables import load
from shoppulse.storage import new_scratch_path

_CHAR_CODES_SQL = (
    "list_transform(string_split(user_id::VARCHAR, ''), lambda c: ascii(c)::HUGEINT)"
)
_USER_HASH_SQL = (
    f"list_reduce({_CHAR_CODES_SQL}, lambda total, code: total * 61 + code)"
)
_BITMAP_SLOT_SQL = f"{_USER_HASH_SQL} % 262144"

PAGE_VIEWS_SQL = VIEWS_SQL


def filter_page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Return page views with a non-null timestamp."""
    return selection.page_views(load(spark, folder, BEHAVIOR))


HOURLY_PAGE_VIEWS_SQL = f"""
SELECT 'pv' AS metric, {hour_end()} AS window_end, count(*) AS cnt FROM ({VIEWS_SQL}) GROUP BY ALL
"""


def hourly_page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Count page views per hour (batch)."""
    return traffic.hourly_page_views(load(spark, folder, BEHAVIOR))


def hourly_page_views_salted(spark: SparkSession, folder: str) -> DataFrame:
    """Count page views per hour using a two-stage aggregation with ten salt buckets."""
    return traffic.hourly_page_views_salted(load(spark, folder, BEHAVIOR))


def page_views_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count page views per hour (streaming)."""
    return jobs.page_view_counts(
        spark, BEHAVIOR.path_in(folder), new_scratch_path(spark)
    )


HOURLY_UNIQUE_VISITORS_SQL = f"""
SELECT 'uv' AS metric, {hour_end()} AS window_end, count(DISTINCT user_id) AS cnt
FROM ({USER_VIEWS_SQL}) GROUP BY ALL
"""


def hourly_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact unique visitor count per hour (batch)."""
    return traffic.hourly_unique_visitors(load(spark, folder, BEHAVIOR))


def unique_visitors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact unique visitor count per hour (streaming)."""
    return jobs.unique_visitors(
        spark, BEHAVIOR.path_in(folder), new_scratch_path(spark)
    )


def hourly_unique_visitors_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate hourly unique visitors using one sketch per hour (streaming)."""
    return jobs.estimated_unique_visitors(
        spark, BEHAVIOR.path_in(folder), new_scratch_path(spark)
    )


HOURLY_OCCUPIED_SLOTS_SQL = f"""
SELECT 'uv' AS metric, {hour_end()} AS window_end, count(DISTINCT {_BITMAP_SLOT_SQL}) AS cnt
FROM ({USER_VIEWS_SQL}) GROUP BY ALL
"""


def hourly_unique_visitors_bitmap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate hourly unique visitors by counting occupied bitmap slots (batch)."""
    return traffic.hourly_unique_visitors_bitmap(load(spark, folder, BEHAVIOR))


def unique_visitors_bitmap_job(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert hourly counts of occupied bitmap slots into a keyed table and return it (streaming)."""
    return jobs.unique_visitors_bitmap(
        spark, BEHAVIOR.path_in(folder), new_scratch_path(spark)
    )


RUNNING_UNIQUE_VISITORS_SQL = f"""
SELECT seq, window_end, row_number() OVER (PARTITION BY window_end ORDER BY seq) AS cnt
FROM (SELECT {hour_end()} AS window_end, {_BITMAP_SLOT_SQL}, min(seq) AS seq FROM ({USER_VIEWS_SQL}) GROUP BY ALL)
"""


def running_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Emit the hour's running visitor count whenever a view sets a new bitmap slot."""
    return jobs.running_unique_visitors(
        spark, BEHAVIOR.path_in(folder), new_scratch_path(spark)
    )


BITMAP_SIZE_ACCURACY_SQL = f"""
SELECT {hour_end()} AS window_end, slot_count, count(DISTINCT user_id) AS exact_uv,
       count(DISTINCT {_USER_HASH_SQL} % slot_count) AS slot_uv, exact_uv - slot_uv AS missed
FROM (SELECT *, unnest([1024, 16384, 262144, 536870912])::BIGINT AS slot_count FROM ({USER_VIEWS_SQL}))
GROUP BY window_end, slot_count
"""


def bitmap_size_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the hourly visitor undercount caused by hash collisions for four bitmap sizes."""
    return traffic.bitmap_size_accuracy(load(spark, folder, BEHAVIOR))


SLIDING_TRAFFIC_SQL = f"""
SELECT window_end, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM ({sliding_windows_sql(VIEWS_SQL, 3600, 300)}) GROUP BY ALL
"""


def sliding_unique_visitors_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Count page views and exact unique visitors in one-hour windows sliding every five minutes."""
    return jobs.sliding_traffic(
        spark, BEHAVIOR.path_in(folder), new_scratch_path(spark)
    )


HOURLY_TRAFFIC_SQL = f"""
SELECT {hour_end()} AS window_end, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM ({VIEWS_SQL}) GROUP BY ALL
"""


def hourly_traffic_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly page views and unique visitors after upserting the log in three incremental loads."""
    return merges.hourly_traffic(
        spark, BEHAVIOR.path_in(folder), new_scratch_path(spark)
    )


CATEGORY_BEHAVIOR_COUNTS_SQL = f"""
SELECT {hour_end()} AS window_end, category_id, behavior, count(*) AS cnt
FROM user_behavior WHERE ts IS NOT NULL GROUP BY ALL
"""


def category_behavior_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count events per hour, category and behavior type (streaming)."""
    return jobs.category_behavior_counts(
        spark, BEHAVIOR.path_in(folder), new_scratch_path(spark)
    )


NEW_AND_RETURNING_VISITORS_SQL = f"""
WITH visits AS (SELECT DISTINCT user_id, {shop_day()} AS day FROM ({USER_VIEWS_SQL}))
SELECT day, count(*) AS uv, count(*) FILTER (NOT seen) AS new_visitors,
       count(*) FILTER (seen) AS returning_visitors,
       count(*) FILTER (just_seen) AS from_previous_day
FROM (
    SELECT day,
           EXISTS (FROM visits e WHERE e.user_id = v.user_id AND e.day < v.day) AS seen,
           EXISTS (FROM visits e WHERE e.user_id = v.user_id AND e.day = v.day - 1) AS just_seen
    FROM visits v
) GROUP BY day
"""


def daily_new_and_returning_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Count new and returning visitors per day."""
    return traffic.new_and_returning_visitors(load(spark, folder, BEHAVIOR))


EXACT_CATEGORY_VISITORS_SQL = f"""
SELECT category_id, day, count(DISTINCT user_id) AS uv
FROM (SELECT *, {shop_day()} AS day FROM ({USER_VIEWS_SQL}) WHERE category_id IS NOT NULL)
GROUP BY category_id, ROLLUP (day)
"""


def category_visitors_rollup_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and all-time unique visitors per category from stored hourly sketches."""
    return jobs.category_visitors(
        spark, BEHAVIOR.path_in(folder), new_scratch_path(spark)
    )
