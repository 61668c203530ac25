"""Test queries with no SQL equivalent against reference implementations or error bounds."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from shoppulse.plans import forecast, items, logins, orders, pages, traffic
from shoppulse.plans.fragments import ITEM_VIEWS_SQL, VIEWS_SQL
from tests.support import assert_same_rows, in_order, to_sorted_rows, run_duckdb_query

HOUR = 3600


def exact(folder, sql, *columns):
    return to_sorted_rows(run_duckdb_query(folder, sql), *columns)


def assert_close_counts(estimates, exact_counts):
    assert [row[:-1] for row in estimates] == [row[:-1] for row in exact_counts]
    for (*_, estimate), (*_, count) in zip(estimates, exact_counts, strict=True):
        assert abs(estimate - count) <= max(0.05 * count, 2)


def assert_percentiles(result, day_value_pairs, percentiles):
    day_values = defaultdict(list)
    for day, value in day_value_pairs:
        day_values[day].append(value)
    assert [row[:2] for row in result] == [
        (day, pct) for day in day_values for pct in percentiles
    ]
    for day, pct, count, value in result:
        assert count == len(day_values[day]) and value in day_values[day]
        assert 100 * np.mean(np.less(day_values[day], value)) <= pct + 0.5
        assert 100 * np.mean(np.less_equal(day_values[day], value)) >= pct - 0.5


def hourly_visitor_estimates(spark, folder):
    estimates = to_sorted_rows(traffic.hourly_unique_visitors_approx(spark, folder))
    exact_counts = exact(
        folder, traffic.HOURLY_UNIQUE_VISITORS_SQL, "window_end", "cnt"
    )
    assert_close_counts(estimates, exact_counts)


def category_visitor_estimates(spark, folder):
    estimates = to_sorted_rows(traffic.category_visitors_rollup_approx(spark, folder))
    assert_close_counts(estimates, exact(folder, traffic.EXACT_CATEGORY_VISITORS_SQL))


def frequent_pages(spark, folder):
    estimates = {
        row[:2]: row[2:]
        for row in to_sorted_rows(pages.frequent_pages_approx(spark, folder))
    }
    for day, url, count, total in exact(folder, pages.EXACT_DAILY_PAGE_COUNTS_SQL):
        if (day, url) in estimates:
            estimate, day_total = estimates.pop((day, url))
            assert day_total == total and count >= 0.005 * total >= abs(
                estimate - count
            )
        else:
            assert count < 0.01 * total
    assert not estimates


def pay_delay_percentiles(spark, folder):
    result = to_sorted_rows(orders.pay_delay_quantiles_approx(spark, folder))
    assert_percentiles(result, exact(folder, orders.EXACT_PAY_DELAYS_SQL), (50, 90, 99))


def request_lag_percentiles(spark, folder):
    result = to_sorted_rows(pages.request_lateness_quantiles_approx(spark, folder))
    assert_percentiles(
        result, exact(folder, pages.EXACT_REQUEST_LAGS_SQL), (90, 95, 99)
    )


def live_retractions(spark, folder):
    rankings = defaultdict(list)
    changelog = defaultdict(list)
    for item, window_end, count in exact(folder, items.ITEM_VIEW_COUNTS_SQL):
        before = set(enumerate(rankings[window_end], 1))
        rankings[window_end] = sorted([*rankings[window_end], (-count, item)])[:5]
        after = set(enumerate(rankings[window_end], 1))
        diffs = sorted((entry[0], entry in after, entry[1]) for entry in before ^ after)
        changelog[window_end] += [
            (item, is_insert, rank, key, -neg_count)
            for rank, is_insert, (neg_count, key) in diffs
        ]
    expected = [
        (window_end, seq, *row)
        for window_end in changelog
        for seq, row in enumerate(changelog[window_end], 1)
    ]
    assert to_sorted_rows(items.hot_items_live_retractions(spark, folder)) == in_order(
        expected
    )


def attack_clusters(spark, folder):
    failed_logins_sql = (
        "SELECT DISTINCT user_id, ip FROM login_events WHERE login_state = 'fail'"
    )
    clusters = []
    for user, ip in exact(folder, failed_logins_sql):
        if user is not None and ip:
            connected = [
                cluster for cluster in clusters if user in cluster or ip in cluster
            ]
            clusters = [cluster for cluster in clusters if cluster not in connected]
            clusters.append({user, ip}.union(*connected))
    expected = []
    for cluster in clusters:
        users = [member for member in cluster if isinstance(member, int)]
        if len(users) > 1:
            ip_count = len(cluster) - len(users)
            expected += [(user, min(users), len(users), ip_count) for user in users]
    assert expected and to_sorted_rows(
        logins.login_attack_clusters(spark, folder)
    ) == sorted(expected)


def gradient_descent(spark, folder):
    finite_points_sql = (
        "SELECT x, label FROM labeled_points WHERE isfinite(x) AND isfinite(label)"
    )
    x, label = np.transpose(exact(folder, finite_points_sql))
    z = (x - x.mean()) / x.std()
    weight = 0.0
    bias = 0.0
    expected = []
    for iteration in range(1, 11):
        error = weight * z + bias - label
        weight = weight - 0.5 * np.mean(error * z)
        bias = bias - 0.5 * np.mean(error)
        prev_loss = np.mean(error**2) / 2
        loss = np.mean((weight * z + bias - label) ** 2) / 2
        expected.append(
            (iteration, weight / x.std(), bias - weight * x.mean() / x.std(), loss)
        )
        if abs(prev_loss - loss) < 0.001 * prev_loss:
            break
    assert_same_rows(
        to_sorted_rows(forecast.linear_fit_descent(spark, folder)), expected
    )


def next_day_of_page_views(spark, folder):
    views = Counter(int(ts // HOUR) for (ts,) in exact(folder, VIEWS_SQL, "ts"))
    hour_offsets = np.arange(max(views) - min(views) + 25)
    fourier_terms = [
        fn(2 * np.pi * hour_offsets / period)
        for period in (24, 12)
        for fn in (np.sin, np.cos)
    ]
    design_matrix = np.column_stack(
        [np.ones_like(hour_offsets), hour_offsets, *fourier_terms]
    )
    weights = np.linalg.lstsq(
        design_matrix[:-24],
        [views[min(views) + offset] for offset in hour_offsets[:-24]],
    )[0]
    expected = zip(
        (min(views) + hour_offsets[-24:] + 1) * HOUR,
        design_matrix[-24:] @ weights,
        strict=True,
    )
    assert_same_rows(
        to_sorted_rows(forecast.page_view_forecast(spark, folder)), list(expected)
    )


def next_hour_of_item_views(spark, folder):
    views = Counter(
        (item, ts // HOUR)
        for item, ts in exact(folder, ITEM_VIEWS_SQL, "item_id", "ts")
    )
    last_hour = max(hour for _, hour in views)

    def build_features(item, hour):
        return [1, *(views[item, hour - lag] for lag in range(3))]

    train_keys = [(item, hour) for item, hour in views if hour < last_hour]
    targets = [views[item, hour + 1] for item, hour in train_keys]
    weights = np.linalg.lstsq([build_features(*key) for key in train_keys], targets)[0]
    expected = [
        (
            item,
            (last_hour + 2) * HOUR,
            views[item, hour],
            build_features(item, hour) @ weights,
        )
        for item, hour in sorted(views)
        if hour == last_hour
    ]
    assert_same_rows(
        to_sorted_rows(forecast.item_views_next_hour(spark, folder)), expected
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize(
    "check",
    [
        hourly_visitor_estimates,
        category_visitor_estimates,
        frequent_pages,
        pay_delay_percentiles,
        request_lag_percentiles,
        live_retractions,
        attack_clusters,
        gradient_descent,
        next_day_of_page_views,
        next_hour_of_item_views,
    ],
)
def test_query_matches_reference(check, tables, spark, sample, awkward, side_by_side):
    data_dirs = {"sample": sample, "awkward": awkward}
    side_by_side(lambda check, tables: check(spark, data_dirs[tables]))
