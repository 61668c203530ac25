"""Summary tables that combine metrics from several logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.analytics.ads import cap_ad_clicks, click_cap_violations
from shoppulse.analytics.logins import detect_failure_pairs
from shoppulse.analytics.orders import timeout_rates
from shoppulse.analytics.selection import complete, page_views, promotions
from shoppulse.functions.time import HOUR
from shoppulse.operators.tumbling import group_by_tumbling_window


def _outer_join_metrics(join_key: str, *metric_dfs: DataFrame) -> DataFrame:
    """Full outer join tables with one row per key in a single shuffle, filling nulls with 0."""
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
    )
    metric_columns = [name for name in unioned.columns if name != join_key]
    return unioned.groupBy(join_key).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in metric_columns)
    )


def operations_dashboard(
    behavior: DataFrame,
    marketing: DataFrame,
    ad_clicks: DataFrame,
    logins: DataFrame,
    orders: DataFrame,
) -> DataFrame:
    """Compute traffic, marketing, ad, login and order metrics for every hour with activity."""

    def count_per_hour(events: DataFrame, metric: str) -> DataFrame:
        return group_by_tumbling_window(events, HOUR).agg(F.count("*").alias(metric))

    traffic = group_by_tumbling_window(page_views(behavior), HOUR).agg(
        F.count("*").alias("pv"), F.count_distinct("user_id").alias("uv")
    )
    return _outer_join_metrics(
        "window_end",
        traffic,
        count_per_hour(promotions(marketing), "marketing"),
        count_per_hour(cap_ad_clicks(ad_clicks), "capped_clicks"),
        count_per_hour(
            complete(logins, "ts").filter("login_state = 'fail'"), "login_fails"
        ),
        timeout_rates(orders).select("window_end", "creates", "timeouts"),
    )


def user_risk_profile(
    logins: DataFrame, ad_clicks: DataFrame, behavior: DataFrame
) -> DataFrame:
    """Count login warnings, click-fraud warnings and page views for each user with a warning."""

    def count_per_user(df: DataFrame, metric: str) -> DataFrame:
        return df.groupBy("user_id").agg(F.count("*").alias(metric))

    flagged_users = _outer_join_metrics(
        "user_id",
        count_per_user(detect_failure_pairs(logins), "login_warnings"),
        count_per_user(click_cap_violations(ad_clicks), "ad_warnings"),
    )
    view_counts = count_per_user(page_views(behavior, "user_id"), "view_count")
    return flagged_users.join(view_counts, "user_id", "left").fillna({"view_count": 0})
