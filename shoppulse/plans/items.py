"""Queries on trending items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse.analytics import items
from shoppulse.jobs import items as jobs
from shoppulse.plans.fragments import (
    ITEM_VIEWS_SQL,
    window_counts_sql,
    sliding_windows_sql,
    ranked,
)
from shoppulse.sources.logs import BEHAVIOR
from shoppulse.sources.tables import load
from shoppulse.storage import new_scratch_path

ITEM_VIEW_COUNTS_SQL = window_counts_sql(
    sliding_windows_sql(ITEM_VIEWS_SQL, 3600, 300), "item_id"
)


def item_view_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count views per item in one-hour windows sliding every five minutes."""
    return items.item_view_counts(load(spark, folder, BEHAVIOR))


HOT_ITEMS_SQL = ranked(ITEM_VIEW_COUNTS_SQL, "item_id, cnt", "cnt DESC, item_id", 5)


def hot_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five items by views per one-hour window, sliding every five minutes (batch)."""
    return items.hot_items(load(spark, folder, BEHAVIOR))


def hot_items_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five items by views per one-hour window (streaming)."""
    return jobs.hot_items(spark, BEHAVIOR.path_in(folder), new_scratch_path(spark))


NUMBERED_HOT_ITEMS_SQL = (
    f"SELECT item_id, cnt, window_end, rank AS row_num FROM ({HOT_ITEMS_SQL})"
)


def hot_items_sql_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top five items with a single SQL statement and materialize its changelog."""
    return jobs.hot_items_sql(spark, BEHAVIOR.path_in(folder), new_scratch_path(spark))


RANKED_ITEM_COUNTS_SQL = (
    f"SELECT item_id, window_end, cnt, rank AS row_num FROM ({HOT_ITEMS_SQL})"
)


def hot_items_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top five items from a persisted counts table and materialize the changelog."""
    return jobs.hot_items_table(
        spark, BEHAVIOR.path_in(folder), new_scratch_path(spark)
    )


RANKING_REPORT_SQL = f"""
SELECT window_end,
       'Window end: ' || strftime(make_timestamp(epoch_us(window_end)), '%Y-%m-%d %H:%M:%S')
       || string_agg(printf(chr(10) || 'No. %d: item = %d, views = %d', rank, item_id, cnt),
                     '' ORDER BY rank) AS report
FROM ({HOT_ITEMS_SQL}) GROUP BY window_end
"""


def ranking_report(spark: SparkSession, folder: str) -> DataFrame:
    """Format each window's top five items as a text report."""
    return jobs.ranking_report(spark, BEHAVIOR.path_in(folder), new_scratch_path(spark))


TOP_N_CHANGELOG_SQL = f"""
WITH incoming AS ({HOT_ITEMS_SQL}),
outgoing AS (SELECT * REPLACE (window_end + INTERVAL 5 MINUTE AS window_end) FROM incoming)
SELECT window_end, true AS is_add, rank, item_id, cnt FROM (FROM incoming EXCEPT FROM outgoing)
UNION ALL
SELECT window_end, false, rank, item_id, cnt FROM (FROM outgoing EXCEPT FROM incoming)
"""


def top_n_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the leaderboard's add/retract changelog between consecutive windows."""
    return jobs.leaderboard_changelog(
        spark, BEHAVIOR.path_in(folder), new_scratch_path(spark)
    )


def hot_items_live_retractions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the add/retract changelog of each window's top five as item counts arrive one by one."""
    return items.incremental_ranking_changelog(load(spark, folder, BEHAVIOR))


HOT_ITEMS_BY_CATEGORY_SQL = ranked(
    window_counts_sql(
        sliding_windows_sql(ITEM_VIEWS_SQL, 3600, 300), "category_id, item_id"
    ),
    "item_id, cnt",
    "cnt DESC, item_id",
    5,
    groups="window_end, category_id",
)


def hot_items_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five items by views per window and category."""
    return items.hot_items_by_category(load(spark, folder, BEHAVIOR))


HOT_ITEMS_BY_VIEWERS_SQL = ranked(
    f"""SELECT window_end, item_id, count(DISTINCT user_id) AS viewers, count(*) AS cnt
        FROM ({sliding_windows_sql(ITEM_VIEWS_SQL, 3600, 300)}) WHERE user_id IS NOT NULL GROUP BY ALL""",
    "item_id, viewers, cnt",
    "viewers DESC, item_id",
    5,
)


def hot_items_by_viewers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five items by distinct viewers per window."""
    return items.hot_items_by_viewers(load(spark, folder, BEHAVIOR))


RISING_ITEMS_SQL = ranked(
    f"""WITH counts AS ({ITEM_VIEW_COUNTS_SQL})
        SELECT present.*, coalesce(past.cnt, 0) AS previous_cnt, present.cnt - previous_cnt AS gain
        FROM counts present LEFT JOIN counts past
          ON past.item_id = present.item_id
         AND past.window_end + INTERVAL 1 HOUR = present.window_end
        WHERE gain > 0""",
    "item_id, cnt, previous_cnt, gain",
    "gain DESC, item_id",
    5,
)


def rising_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five items with the largest hour-over-hour increase in views per window."""
    return items.rising_items(load(spark, folder, BEHAVIOR))


HOT_ITEM_STREAKS_SQL = f"""
WITH marked AS (
    SELECT *, lag(window_end) OVER (PARTITION BY item_id ORDER BY window_end)
              IS DISTINCT FROM window_end - INTERVAL 5 MINUTE AS starts
    FROM ({HOT_ITEMS_SQL})
), numbered AS (
    SELECT *, count_if(starts) OVER (PARTITION BY item_id ORDER BY window_end) AS streak FROM marked
)
SELECT item_id, min(window_end) AS first_window_end, max(window_end) AS last_window_end,
       count(*) AS window_count, min(rank) AS best_rank, max(cnt) AS peak_cnt
FROM numbered GROUP BY item_id, streak
"""


def hot_item_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each item's streaks of consecutive windows in the top five."""
    return items.ranking_streaks(hot_items(spark, folder))


VIEW_TO_BUY_CONVERSION_SQL = f"""
SELECT item_id, count(*) AS view_count, count(*) FILTER (bought) AS converted,
       converted / view_count AS conversion_rate
FROM (
    SELECT item_id, EXISTS (
        FROM user_behavior b
        WHERE b.behavior = 'buy' AND b.user_id = v.user_id AND b.item_id = v.item_id
          AND b.ts >= v.ts AND b.ts < v.ts + INTERVAL 15 MINUTE
    ) AS bought
    FROM ({ITEM_VIEWS_SQL}) v WHERE user_id IS NOT NULL
) GROUP BY item_id
"""


def view_to_buy_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each item's view-to-purchase conversion rate within fifteen minutes of the view."""
    return items.view_to_buy_conversion(load(spark, folder, BEHAVIOR))
