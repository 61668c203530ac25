"""Test the set-based detectors against row-by-row references, using non-default parameters."""

import itertools
from collections import Counter

import pytest

from shoppulse.analytics import lateness, logins, payments, selection
from shoppulse.analytics.pages import LateWindows
from shoppulse.functions.time import SECOND
from shoppulse.operators.sliding import Sliding
from shoppulse.sources.logs import ACCESS, LOGINS, ORDERS, RECEIPTS
from shoppulse.sources.tables import load
from tests.support import in_order, to_sorted_rows


def group_by_first_column(rows):
    return (list(group) for _, group in itertools.groupby(rows, key=lambda row: row[0]))


def group_attempts_by_user(log_df):
    attempts = to_sorted_rows(
        selection.login_attempts(log_df), "user_id", "ts", "seq", "login_state"
    )
    return group_by_first_column(attempts)


def bursts(spark, folder, seconds):
    log_df = load(spark, folder, LOGINS)
    candidate_bursts = []
    for attempts in group_attempts_by_user(log_df):
        current_burst = []
        for user, ts, seq, state in attempts:
            if current_burst and ts > current_burst[0][2] + seconds:
                candidate_bursts.append(current_burst)
                current_burst = []
            current_burst = [*current_burst, (user, seq, ts)] if state == "fail" else []
        candidate_bursts.append(current_burst)
    expected = [
        (*burst[0], burst[-1][2], len(burst))
        for burst in candidate_bursts
        if len(burst) >= 3
    ]
    return (
        logins.detect_failure_bursts(log_df, seconds * SECOND, min_failures=3),
        expected,
    )


def sequences(spark, folder, seconds):
    log_df, expected = load(spark, folder, LOGINS), []
    for attempts in group_attempts_by_user(log_df):
        for start in range(len(attempts) - 4):
            window = attempts[start : start + 5]
            if (
                all(row[3] == "fail" for row in window)
                and window[-1][1] - window[0][1] < seconds + 1
            ):
                expected.append(
                    (
                        window[0][0],
                        window[0][2],
                        window[-1][2],
                        window[0][1],
                        window[-1][1],
                    )
                )
    return logins.consecutive_failures(log_df, 5, (seconds + 1) * SECOND), expected


def reconciliation(spark, folder, seconds):
    log_dfs = (load(spark, folder, ORDERS), load(spark, folder, RECEIPTS))
    expected = []

    def add_expected_row(*entries):
        seq_by_side = {side: seq for _, _, side, seq in entries}
        expected.append(
            (seq_by_side.get(payments.PAYMENT), seq_by_side.get(payments.RECEIPT))
        )

    for entries in group_by_first_column(
        to_sorted_rows(payments.build_ledger(*log_dfs), "tx_id", "ts", "side", "seq")
    ):
        pending = None
        for entry in entries:
            if pending and pending[2] != entry[2] and entry[1] <= pending[1] + seconds:
                add_expected_row(pending, entry)
                pending = None
                continue
            if pending:
                add_expected_row(pending)
            pending = entry
        if pending:
            add_expected_row(pending)
    return (
        payments.reconcile(*log_dfs, seconds * SECOND).select("pay_seq", "receipt_seq"),
        expected,
    )


def late_count_updates(spark, folder, seconds):
    size, slide, allowed_lateness = 100, 7, 45
    requests_df = selection.page_requests(load(spark, folder, ACCESS))
    counts = Counter()
    watermark = float("-inf")
    expected = []
    for seq, ts, url in to_sorted_rows(requests_df, "seq", "ts", "url"):
        for window_end in range(int(ts) + 1, int(ts) + size + 1):
            if (
                window_end - size
            ) % slide == 0 and watermark < window_end + allowed_lateness:
                counts[url, window_end] += 1
                if watermark >= window_end:
                    expected.append((seq, url, window_end, counts[url, window_end]))
        watermark = max(watermark, ts - seconds)
    policy = LateWindows(
        Sliding(size * SECOND, slide * SECOND), allowed_lateness * SECOND
    )
    return (
        policy.count_updates(lateness.with_watermark(requests_df, seconds * SECOND)),
        expected,
    )


@pytest.mark.parametrize("seconds", [0, 7])
@pytest.mark.parametrize(
    "rule", [bursts, sequences, reconciliation, late_count_updates]
)
def test_detector_matches_row_by_row_reference(
    rule, seconds, spark, awkward, side_by_side
):
    def check(rule, seconds):
        result_df, expected = rule(spark, awkward, seconds)
        assert expected and to_sorted_rows(result_df) == in_order(expected)

    side_by_side(check)
