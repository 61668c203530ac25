"""Hand-computed cases for inclusive and exclusive boundaries. Timestamps are in seconds."""

import pytest

from shoppulse.analytics import (
    ads,
    items,
    lateness,
    logins,
    orders,
    payments,
    selection,
)
from shoppulse.analytics.ads import ClickCap
from shoppulse.analytics.pages import LateWindows
from shoppulse.functions.time import SECOND
from shoppulse.sources.logs import ACCESS, AD_CLICKS, BEHAVIOR, LOGINS, ORDERS, RECEIPTS
from tests.support import make_log_df, to_sorted_rows


def attempts(spark, **specs_by_user):
    """Build a login DataFrame from specs such as ``"f0 s1"`` (failure at 0, success at 1)."""
    states = {"f": "fail", "s": "success", "n": None}
    rows = [
        (int(user[1:]), "192.0.2.1", states[attempt[0]], float(attempt[1:]))
        for user, spec in specs_by_user.items()
        for attempt in spec.split()
    ]
    return make_log_df(spark, LOGINS, rows)


def make_access_log_df(spark, *times_and_urls):
    return make_log_df(
        spark,
        ACCESS,
        [("192.0.2.1", "-", ts, "GET", url) for ts, url in times_and_urls],
    )


def test_window_end_is_exclusive(spark):
    counts_df = items.item_view_counts(
        make_log_df(spark, BEHAVIOR, [(1, 9, 1, "pv", 3600)])
    )
    assert to_sorted_rows(counts_df, "window_end") == [
        (end,) for end in range(3900, 7201, 300)
    ]


def test_report_breaks_ties_by_item_id(spark):
    views_df = make_log_df(
        spark, BEHAVIOR, [(1, item, 1, "pv", 0) for item in (10, 9, 42, 42, 11)]
    )
    assert to_sorted_rows(items.format_item_reports(items.hot_items(views_df, n=3)))[0][
        1
    ] == (
        "Window end: 1970-01-01 00:05:00\n"
        "No. 1: item = 42, views = 2\n"
        "No. 2: item = 9, views = 1\n"
        "No. 3: item = 10, views = 1"
    )


def test_static_asset_filter_requires_exact_suffix_match(spark):
    page_urls = ["", "/a.CSS", "/a.css\n", "/a.js?v=1", "/a.json"]
    access_df = make_access_log_df(
        spark,
        *((0, url) for url in [*page_urls, "/a.js", "/a.css", "/a.png", ".ico", None]),
    )
    assert to_sorted_rows(selection.page_requests(access_df), "url") == [
        (url,) for url in page_urls
    ]


def test_request_is_too_late_once_its_last_window_expires(spark):
    access_df = make_access_log_df(
        spark, (660, "/"), (4, "/kept"), (661, "/"), (4, "/diverted"), (5, "/kept")
    )
    watermarked_df = lateness.with_watermark(access_df, SECOND)
    assert to_sorted_rows(
        LateWindows().too_late(watermarked_df), "url", "watermark"
    ) == [("/diverted", 660)]
    updates = to_sorted_rows(LateWindows().count_updates(watermarked_df))
    assert updates == [(2, "/kept", 600, 1), (5, "/kept", 605, 1)]


@pytest.mark.parametrize("limit", [100, 1200])
def test_click_cap_warns_on_first_excess_click_and_resets_at_local_midnight(
    spark, limit
):
    midnight = 16 * 3600
    times_by_user = {
        1: [midnight - 1] * limit + [midnight],
        2: [midnight - 1] * (limit + 5),
    }
    clicks_df = make_log_df(
        spark,
        AD_CLICKS,
        [
            (u, 5, "north", "alpha", ts)
            for u in times_by_user
            for ts in times_by_user[u]
        ],
    )
    cap = ClickCap(limit)
    assert to_sorted_rows(cap.warnings(cap.number(clicks_df)), "user_id", "seq") == [
        (2, 2 * limit + 2)
    ]
    capped_counts_df = ads.cap_ad_clicks(clicks_df, cap).groupBy("user_id").count()
    assert to_sorted_rows(capped_counts_df) == [(1, limit + 1), (2, limit)]


def test_two_second_gap_is_inclusive_for_pairs_and_exclusive_for_consecutive_failures(
    spark,
):
    logins_df = attempts(
        spark, u1="f0 f2", u2="f0 f0 f1", u3="f0 n0 f1", u4="f0 f2.001"
    )
    assert to_sorted_rows(logins.detect_failure_pairs(logins_df), "user_id") == [
        (1,),
        (2,),
        (2,),
    ]
    assert to_sorted_rows(
        logins.consecutive_failures(logins_df, 2, 2 * SECOND), "user_id"
    ) == [(2,), (2,)]


def test_failure_sequences_overlap_and_five_second_bound_is_exclusive(spark):
    logins_df = attempts(
        spark, u1="f0 f1 f5 s6", u2="f-90 f0 f1 f2 f3 s900", u3="f0 f1 s1 f2"
    )
    assert to_sorted_rows(
        logins.detect_failure_sequences(logins_df), "user_id", "first_fail_ts"
    ) == [(2, 0), (2, 1)]
    assert to_sorted_rows(
        logins.detect_account_takeovers(logins_df),
        "user_id",
        "last_fail_ts",
        "fail_count",
    ) == [(2, 3, 5)]


def test_burst_window_is_not_extended_and_is_cancelled_by_non_failure(spark):
    logins_df = attempts(
        spark, u1="f0 f1 f2 f3 f4 f6", u2="f0 f1 s2", u3="f0 f1 s3", u4="f0 n1 f1 f3"
    )
    columns = ("user_id", "first_fail_ts", "last_fail_ts", "fail_count")
    expected_bursts = [(1, 0, 2, 3), (1, 3, 4, 2), (3, 0, 1, 2), (4, 1, 3, 2)]
    assert (
        to_sorted_rows(logins.detect_failure_bursts(logins_df), *columns)
        == expected_bursts
    )
    expected_attacks = [(1, 0, 6, 6), (2, 0, 1, 2), (3, 0, 1, 2), (4, 1, 3, 2)]
    assert (
        to_sorted_rows(logins.detect_attacks(logins_df), *columns) == expected_attacks
    )


def test_payment_deadline_is_exclusive(spark):
    paid_at = {1: 0, 2: 899, 3: 900, 4: -1}
    pay_events = [(order, "pay", "t", ts) for order, ts in paid_at.items()] + [
        (5, "pay", "t", 0)
    ]
    orders_df = make_log_df(
        spark, ORDERS, pay_events + [(order, "create", "", 0) for order in paid_at]
    )
    assert to_sorted_rows(orders.orders_paid_in_time(orders_df), "order_id") == [
        (1,),
        (2,),
    ]
    timed_out = to_sorted_rows(orders.orders_timed_out(orders_df), "order_id", "reason")
    assert timed_out == [(3, "paid_late"), (4, "unpaid")]
    unmatched_payments = to_sorted_rows(
        orders.payments_without_order(orders_df), "order_id", "reason"
    )
    assert unmatched_payments == [
        (3, "too_late"),
        (4, "before_create"),
        (5, "no_create"),
    ]


def test_interval_join_and_reconciliation_use_different_bounds(spark):
    gaps = (-6, -5, -4, -3, 5, 6)
    payments_df = make_log_df(
        spark, ORDERS, [(gap, "pay", f"t{gap}", 100) for gap in gaps]
    )
    receipts_df = make_log_df(
        spark, RECEIPTS, [(f"t{gap}", "card", 100 + gap) for gap in gaps]
    )
    assert to_sorted_rows(
        payments.pay_receipt_pairs(payments_df, receipts_df), "order_id"
    ) == [(-3,), (5,)]
    matched_df = payments.reconcile(payments_df, receipts_df).filter(
        "status = 'matched'"
    )
    assert to_sorted_rows(matched_df, "order_id") == [(-5,), (-4,), (-3,), (5,)]


def test_duplicate_payment_replaces_pending_payment(spark):
    payments_df = make_log_df(
        spark, ORDERS, [(1, "pay", "t", 0), (1, "pay", "t", 1), (1, "pay", "t", 4)]
    )
    receipts_df = make_log_df(
        spark, RECEIPTS, [("t", "card", 1), ("t", "card", 2), ("t", "card", 5)]
    )
    assert to_sorted_rows(
        payments.reconcile(payments_df, receipts_df), "status", "pay_seq", "receipt_seq"
    ) == [
        ("matched", 2, 1),
        ("matched", 3, 2),
        ("unmatched_payment", 1, None),
        ("unmatched_receipt", None, 3),
    ]
