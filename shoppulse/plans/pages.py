"""Queries on the web server access log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse.analytics import lateness, pages, selection
from shoppulse.jobs import pages as jobs
from shoppulse.plans.fragments import (
    window_counts_sql,
    day,
    sliding_windows_sql,
    ranked,
)
from shoppulse.sources.logs import ACCESS
from shoppulse.sources.tables import load
from shoppulse.storage import new_scratch_path

_IS_PAGE_SQL = r"NOT regexp_matches(url, '\.(css|js|png|ico)\z')"
_PAGE_REQUESTS_SQL = (
    f"FROM access_requests WHERE method = 'GET' AND ts IS NOT NULL AND {_IS_PAGE_SQL}"
)
_WATERMARKED_REQUESTS_SQL = f"""
SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
          - INTERVAL 1 SECOND AS watermark
{_PAGE_REQUESTS_SQL}
"""
_WINDOWED_REQUESTS_SQL = (
    f"FROM ({sliding_windows_sql(_WATERMARKED_REQUESTS_SQL, 600, 5)})"
)
_ON_TIME_REQUESTS_SQL = (
    f"{_WINDOWED_REQUESTS_SQL} WHERE watermark IS NULL OR watermark < window_end"
)
_ACCEPTED_REQUESTS_SQL = f"{_WINDOWED_REQUESTS_SQL} WHERE watermark IS NULL OR watermark < window_end + INTERVAL 60 SECOND"


def _top_three_urls_sql(windowed_sql: str) -> str:
    """Build SQL for the top three URLs by row count in each window."""
    return ranked(
        window_counts_sql(windowed_sql, "url"), "url, cnt", "cnt DESC, url", 3
    )


GET_REQUESTS_SQL = "SELECT * FROM access_requests WHERE method = 'GET'"


def filter_get_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return only GET requests."""
    return selection.get_requests(load(spark, folder, ACCESS))


NON_STATIC_REQUESTS_SQL = (
    f"SELECT * FROM access_requests WHERE url IS NULL OR {_IS_PAGE_SQL}"
)


def drop_static_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Filter out requests for static assets (stylesheets, scripts, images and icons)."""
    return selection.drop_static_assets(load(spark, folder, ACCESS))


URL_VIEW_COUNTS_SQL = window_counts_sql(
    sliding_windows_sql(_PAGE_REQUESTS_SQL, 600, 5), "url"
)


def url_view_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count requests per page in ten-minute windows sliding every five seconds."""
    return pages.url_view_counts(load(spark, folder, ACCESS))


HOT_PAGES_SQL = _top_three_urls_sql(sliding_windows_sql(_PAGE_REQUESTS_SQL, 600, 5))


def hot_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three pages by requests per window (batch)."""
    return pages.hot_pages(load(spark, folder, ACCESS))


LIVE_HOT_PAGES_SQL = _top_three_urls_sql(_ACCEPTED_REQUESTS_SQL)


def hot_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the final page rankings with one minute of allowed lateness (streaming)."""
    return jobs.hot_pages(spark, ACCESS.path_in(folder), new_scratch_path(spark))


HOT_PAGES_BY_DAY_SQL = f"SELECT {day('window_end')} AS day, * FROM ({HOT_PAGES_SQL})"


def hot_pages_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill every day from the complete log and return the stored rankings."""
    return jobs.backfill_hot_pages(
        spark, ACCESS.path_in(folder), new_scratch_path(spark)
    )


HOT_PAGES_REVISIONS_SQL = f"""
WITH early AS ({_top_three_urls_sql(_ON_TIME_REQUESTS_SQL)}), settled AS ({LIVE_HOT_PAGES_SQL})
SELECT window_end, rank, early.url AS first_url, early.cnt AS first_cnt,
       settled.url AS final_url, settled.cnt AS final_cnt
FROM early FULL JOIN settled USING (window_end, rank)
WHERE early.url IS DISTINCT FROM settled.url OR early.cnt IS DISTINCT FROM settled.cnt
"""


def hot_pages_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return ranking entries revised by late requests after their window was first emitted."""
    requests = selection.page_requests(load(spark, folder, ACCESS))
    return pages.LateWindows().revisions(
        lateness.with_watermark(requests, pages.REQUEST_WATERMARK_DELAY)
    )


LATE_COUNT_UPDATES_SQL = f"""
SELECT seq, url, window_end, count(*) OVER (PARTITION BY url, window_end ORDER BY seq) AS cnt
{_WINDOWED_REQUESTS_SQL}
QUALIFY watermark >= window_end AND watermark < window_end + INTERVAL 60 SECOND
"""


def late_count_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an updated page count per late request and closed window within the allowed lateness."""
    return jobs.late_count_updates(
        spark, ACCESS.path_in(folder), new_scratch_path(spark)
    )


LATE_PAGE_REQUESTS_SQL = f"""
SELECT * FROM ({_WATERMARKED_REQUESTS_SQL}) WHERE floor(epoch(ts) / 5) * 5 + 600 + 60 <= epoch(watermark)
"""


def late_page_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return page requests that exceed the allowed lateness of all their windows."""
    return jobs.late_page_requests(
        spark, ACCESS.path_in(folder), new_scratch_path(spark)
    )


EXACT_DAILY_PAGE_COUNTS_SQL = f"""
SELECT day, url, count(*) AS cnt, (sum(count(*)) OVER (PARTITION BY day))::BIGINT AS day_total
FROM (SELECT {day()} AS day, url {_PAGE_REQUESTS_SQL}) GROUP BY day, url
"""


def frequent_pages_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return pages with at least one percent of a day's requests, with approximate counts."""
    return pages.frequent_pages(load(spark, folder, ACCESS))


EXACT_REQUEST_LAGS_SQL = f"""
SELECT {day()} AS day, (epoch_us(max(ts) OVER (ORDER BY seq)) - epoch_us(ts)) / 1e6 AS lag_s
{_PAGE_REQUESTS_SQL}
"""


def request_lateness_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily percentiles of page request lateness."""
    return lateness.request_lateness_quantiles(load(spark, folder, ACCESS))
