"""Queries on ad clicks and click fraud."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse.analytics import ads
from shoppulse.jobs import ads as jobs
from shoppulse.jobs import merges
from shoppulse.plans.fragments import (
    window_counts_sql,
    hour_end,
    sliding_windows_sql,
    ranked,
    shop_day,
)
from shoppulse.sources.logs import AD_CLICKS
from shoppulse.sources.tables import load
from shoppulse.storage import new_scratch_path

_NUMBERED_CLICKS_SQL = f"""
SELECT *, {shop_day()} AS day,
       row_number() OVER (PARTITION BY user_id, ad_id, day ORDER BY ts, seq) AS click_no
FROM ad_clicks WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts IS NOT NULL
"""

CAPPED_CLICKS_SQL = (
    f"SELECT * EXCLUDE (click_no) FROM ({_NUMBERED_CLICKS_SQL}) WHERE click_no <= 100"
)


def cap_ad_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 100 clicks per user, ad and day."""
    return ads.cap_ad_clicks(load(spark, folder, AD_CLICKS))


BLACKLIST_WARNINGS_SQL = f"""
SELECT user_id, ad_id, day, seq, ts, 'more than 100 clicks on one ad in a day' AS warning_msg
FROM ({_NUMBERED_CLICKS_SQL}) WHERE click_no = 101
"""


def blacklist_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one warning per user, ad and day with more than 100 clicks, using a streaming job."""
    return jobs.blacklist_warnings(
        spark, AD_CLICKS.path_in(folder), new_scratch_path(spark)
    )


AD_CLICKS_BY_PROVINCE_SQL = window_counts_sql(
    sliding_windows_sql(CAPPED_CLICKS_SQL, 3600, 300), "province"
)


def ad_clicks_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Count capped clicks per province in one-hour windows sliding by five minutes (batch)."""
    return ads.ad_clicks_by_province(load(spark, folder, AD_CLICKS))


def ad_clicks_by_province_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count capped clicks per province in one-hour windows sliding by five minutes (streaming)."""
    return jobs.ad_clicks_by_province(
        spark, AD_CLICKS.path_in(folder), new_scratch_path(spark)
    )


TOP_ADS_BY_PROVINCE_SQL = ranked(
    window_counts_sql(
        f"SELECT *, {hour_end()} AS window_end FROM ({CAPPED_CLICKS_SQL})",
        "province, ad_id",
    ),
    "ad_id, cnt",
    "cnt DESC, ad_id",
    5,
    groups="window_end, province",
)


def top_ads_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five ads by capped clicks per province and hour."""
    return ads.top_ads_by_province(load(spark, folder, AD_CLICKS))


AD_FRAUD_IMPACT_SQL = f"""
SELECT ad_id, day, count(*) AS raw_clicks, count(*) FILTER (click_no <= 100) AS passed_clicks,
       count(*) FILTER (click_no > 100) AS dropped_clicks, count(DISTINCT user_id) AS user_count,
       count(*) FILTER (click_no = 101) AS blocked_users
FROM ({_NUMBERED_CLICKS_SQL}) GROUP BY ALL
"""


def ad_fraud_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count the clicks dropped and users blocked by the click cap, per ad and day."""
    return ads.click_cap_impact(load(spark, folder, AD_CLICKS))


BLACKLIST_SQL = f"""
SELECT user_id, ad_id, min(day) AS first_day, max(day) AS last_day,
       count(DISTINCT day) AS offence_days, count(*) AS dropped_clicks
FROM ({_NUMBERED_CLICKS_SQL}) WHERE click_no > 100 GROUP BY ALL
"""


def blacklist_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cumulative blacklist after merging the log's days in two incremental loads."""
    return merges.merge_blacklist(
        spark, AD_CLICKS.path_in(folder), new_scratch_path(spark)
    )
