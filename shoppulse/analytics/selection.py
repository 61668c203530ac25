"""Row filters for each log. All string comparisons are case- and whitespace-sensitive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# URL suffixes that identify static assets rather than pages.
STATIC_ASSET_SUFFIXES = (".css", ".js", ".png", ".ico")


def complete(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def page_views(behavior: DataFrame, *required_columns: str) -> DataFrame:
    """Return page view events with a non-null timestamp and non-null ``required_columns``."""
    return complete(behavior.filter("behavior = 'pv'"), "ts", *required_columns)


def get_requests(access: DataFrame) -> DataFrame:
    """Filter the access log to HTTP GET requests."""
    return access.filter("method = 'GET'")


def drop_static_assets(access: DataFrame) -> DataFrame:
    """Drop requests whose URL ends in a static asset suffix; ``/a.js?v=1`` and nulls are kept."""
    for suffix in STATIC_ASSET_SUFFIXES:
        access = access.filter(F.col("url").isNull() | ~F.col("url").endswith(suffix))
    return access


def page_requests(access: DataFrame) -> DataFrame:
    """Return GET requests with a non-null URL and timestamp, excluding static assets."""
    return complete(drop_static_assets(get_requests(access)), "ts", "url")


def drop_uninstalls(marketing: DataFrame) -> DataFrame:
    """Drop uninstall events; rows with a null ``behavior`` are kept."""
    return marketing.filter("behavior IS DISTINCT FROM 'UNINSTALL'")


def promotions(marketing: DataFrame) -> DataFrame:
    """Return marketing events with a non-null timestamp, excluding uninstalls."""
    return complete(drop_uninstalls(marketing), "ts")


def clicks(ad_clicks: DataFrame) -> DataFrame:
    """Return ad clicks with a non-null user ID, ad ID and timestamp."""
    return complete(ad_clicks, "user_id", "ad_id", "ts")


def login_attempts(logins: DataFrame) -> DataFrame:
    """Return login attempts with a non-null user ID and timestamp."""
    return complete(logins, "user_id", "ts")


def filter_failures_with_ip(logins: DataFrame) -> DataFrame:
    """Return failed logins with a non-null user ID and a non-empty IP address."""
    return complete(logins.filter("login_state = 'fail' AND ip != ''"), "user_id")


def creations_and_payments(orders: DataFrame) -> DataFrame:
    """Return create and pay events with a non-null order ID and timestamp."""
    return complete(orders.filter("event_type IN ('create', 'pay')"), "order_id", "ts")


def filter_matchable_transactions(df: DataFrame) -> DataFrame:
    """Return payments or receipts with the non-empty ``tx_id`` and timestamp needed to match."""
    return complete(df.filter("tx_id != ''"), "ts")


def payments(orders: DataFrame) -> DataFrame:
    """Return the pay events in the order log that can be matched with a receipt."""
    return filter_matchable_transactions(orders.filter("event_type = 'pay'"))
