"""What the streaming jobs publish while their log is still growing."""

import logging
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from shoppulse.functions.time import MINUTE, SECOND
from shoppulse.jobs import ads, ingest, items, logins, orders, pages, payments, traffic
from shoppulse.sources.logs import (
    ACCESS,
    AD_CLICKS,
    BEHAVIOR,
    LINES,
    LOGINS,
    ORDERS,
    RECEIPTS,
)
from shoppulse.streaming.job import CannotResumeError
from shoppulse.streaming.options import StreamOptions
from tests.support import append_log_file, to_sorted_rows

LIVE_OPTIONS = StreamOptions(mode="catch-up", disorder=timedelta(0))
ONE_MINUTE_WINDOW = {"size": MINUTE, "slide": MINUTE}


def views(folder, *items_and_times):
    rows = [(ts, item, 1, "pv", ts) for item, ts in items_and_times]
    return append_log_file(folder / "in", BEHAVIOR, rows)


def failures(folder, *users_and_times):
    return append_log_file(
        folder / "in", LOGINS, [(user, "", "fail", ts) for user, ts in users_and_times]
    )


def append_orders_and_receipts(folder, order_events, receipts):
    return (
        append_log_file(folder / "orders", ORDERS, order_events),
        append_log_file(
            folder / "receipts", RECEIPTS, [(tx, "card", ts) for tx, ts in receipts]
        ),
    )


def read_report_text(output):
    return "".join(path.read_text() for path in sorted(output.glob("reports/**/*.txt")))


def hot_items_are_reported_when_their_window_closes(spark, folder):
    source = views(folder, (42, 10), (42, 20), (7, 60))
    ranked = items.hot_items(
        spark, source, str(folder), **ONE_MINUTE_WINDOW, options=LIVE_OPTIONS
    )
    assert to_sorted_rows(ranked) == [(60, 1, 42, 2)]
    assert (
        read_report_text(folder)
        == "Window end: 1970-01-01 00:01:00\nNo. 1: item = 42, views = 2\n\n"
    )


def the_statement_retracts_a_leader_that_is_overtaken(spark, folder):
    def run(source):
        given = {"size": 2 * MINUTE, "slide": MINUTE, "n": 1, "view": "clickstream"}
        return items.hot_items_sql(
            spark, source, str(folder), **given, options=LIVE_OPTIONS
        )

    assert to_sorted_rows(run(views(folder, (1, 10), (2, 60)))) == [
        (1, 1, 60, 1),
        (1, 1, 120, 1),
    ]
    assert (2, 2, 120, 1) in to_sorted_rows(run(views(folder, (2, 70), (3, 120))))
    retracted = spark.read.parquet(f"{folder}/changelog").filter("NOT is_add")
    assert to_sorted_rows(retracted, "item_id", "window_end") == [(1, 120)]
    exposed = spark.sql("SELECT * FROM clickstream")
    assert exposed.isStreaming and exposed.columns == ["item_id", "behavior", "ts"]


def the_table_of_counts_holds_every_item_and_can_be_queried(spark, folder):
    source = views(folder, (1, 10), (2, 20), (2, 30), (3, 60))
    given = {**ONE_MINUTE_WINDOW, "n": 1, "view": "tallies"}
    ranked = items.hot_items_table(
        spark, source, str(folder), **given, options=LIVE_OPTIONS
    )
    assert to_sorted_rows(ranked) == [(2, 60, 2, 1)]
    assert to_sorted_rows(spark.sql("SELECT * FROM tallies")) == [
        (1, 60, 1),
        (2, 60, 2),
    ]


def late_requests_replace_a_ranking_or_are_diverted(spark, folder):
    def run(*urls_and_times):
        rows = [("192.0.2.1", "-", ts, "GET", url) for url, ts in urls_and_times]
        source = append_log_file(folder / "in", ACCESS, rows)
        return to_sorted_rows(
            pages.hot_pages(
                spark,
                source,
                str(folder),
                **ONE_MINUTE_WINDOW,
                n=1,
                options=LIVE_OPTIONS,
            )
        )

    assert run(("/a", 10), ("/c", 61)) == [(60, 1, "/a", 1)]
    revised = run(("/b", 20), ("/b", 30), ("/d", 121), ("/a", 40))
    assert revised == [(60, 1, "/b", 2), (120, 1, "/c", 1)]
    assert to_sorted_rows(
        spark.read.parquet(f"{folder}/late_requests"), "url", "ts"
    ) == [("/a", 40)]
    assert "page = /b, views = 2" in read_report_text(
        folder
    ) and "/a" not in read_report_text(folder)


def an_open_hour_has_a_current_slot_count(spark, folder):
    def run(*users):
        source = append_log_file(
            folder / "in", BEHAVIOR, [(user, 1, 1, "pv", 5) for user in users]
        )
        return to_sorted_rows(
            traffic.unique_visitors_bitmap(
                spark, source, str(folder), options=LIVE_OPTIONS
            )
        )

    assert run(1000, 0) == [("uv", 3600, 2)]
    assert run(9596, 0, 123456) == [("uv", 3600, 3)]


def a_click_over_the_cap_warns_once_and_is_not_counted(spark, folder):
    def run(*times):
        source = append_log_file(
            folder / "in", AD_CLICKS, [(7, 5, "north", "", ts) for ts in times]
        )
        return ads.ad_clicks_by_province(
            spark, source, str(folder), **ONE_MINUTE_WINDOW, cap=2, options=LIVE_OPTIONS
        )

    run(10, 60)
    assert to_sorted_rows(run(70, 80, 120)) == [("north", 60, 1), ("north", 120, 1)]
    assert to_sorted_rows(
        spark.read.parquet(f"{folder}/warnings"), "user_id", "ts"
    ) == [(7, 70)]


def a_burst_is_reported_without_another_attempt_by_its_user(spark, folder):
    def run(source):
        bursts = logins.login_fail_bursts(
            spark, source, str(folder), options=LIVE_OPTIONS
        )
        return to_sorted_rows(bursts, "user_id", "fail_count")

    assert run(failures(folder, (7, 10), (7, 11), (1, 12))) == []
    assert run(failures(folder, (7, 12), (2, 13))) == [(7, 3)]
    assert run(failures(folder, (8, 20), (8, 21), (None, 50_000))) == [(7, 3), (8, 2)]


def one_far_later_row_of_no_interest_closes_windows_and_deadlines(spark, folder):
    by_default = StreamOptions(mode="catch-up")
    behavior = append_log_file(
        folder / "in", BEHAVIOR, [(1, 42, 1, "pv", 10), (1, 7, 1, "buy", 50_000)]
    )
    assert (
        items.hot_items(spark, behavior, f"{folder}/items", options=by_default).count()
        == 12
    )

    order_events = [(1, "create", "", 10), (2, "modify", "", 50_000)]
    sources = append_orders_and_receipts(
        folder, order_events, [("stray", 20), ("", 50_000)]
    )
    outcomes = orders.order_timeout(
        spark, sources[0], f"{folder}/timeouts", options=by_default
    )
    assert to_sorted_rows(outcomes, "order_id", "result_state") == [(1, "timeout")]
    matches = payments.reconcile_payments(
        spark, *sources, f"{folder}/matches", options=by_default
    )
    assert to_sorted_rows(matches, "tx_id", "status") == [
        ("stray", "unmatched_receipt")
    ]


def a_statement_of_ones_own_sees_every_event(spark, folder):
    statement = (
        "SELECT behavior, window.end AS window_end, count(*) AS events FROM {view} "
        "GROUP BY behavior, window(ts, '{size}')"
    )
    source = append_log_file(
        folder / "in", BEHAVIOR, [(1, 1, 1, "buy", 5)] * 2 + [(1, 1, 1, "pv", 60)]
    )
    given = {**ONE_MINUTE_WINDOW, "statement": statement, "view": "all_actions"}
    answer = items.hot_items_sql(
        spark, source, str(folder), **given, options=LIVE_OPTIONS
    )
    assert to_sorted_rows(answer) == [("buy", 60, 2)]


def a_failure_on_the_edge_of_a_step_still_continues_a_run(spark, folder):
    def run(source):
        jobs = (logins.login_fail_pairs, logins.login_alerts)
        results = (
            job(spark, source, f"{folder}/{job.__name__}", options=LIVE_OPTIONS)
            for job in jobs
        )
        return [
            to_sorted_rows(result, "user_id", "first_fail_ts", "last_fail_ts")
            for result in results
        ]

    assert run(failures(folder, (7, 10), (1, 11), (2, 12))) == [[], []]
    assert run(failures(folder, (7, 12), (3, 15), (4, 16))) == [[(7, 10, 12)]] * 2


def a_receipt_on_the_edge_of_a_step_still_finds_its_payment(spark, folder):
    def run(pays, receipts):
        sources = append_orders_and_receipts(
            folder, [(1, "pay", *pay) for pay in pays], receipts
        )
        outcomes = payments.reconcile_payments(
            spark, *sources, str(folder), options=LIVE_OPTIONS
        )
        return to_sorted_rows(outcomes, "tx_id", "status")

    assert run([("a", 10), ("b", 14), ("c", 15)], [("d", 15)]) == []
    assert run([("e", 16)], [("a", 15), ("f", 16)]) == [("a", "matched")]


def an_early_receipt_is_kept_until_its_order_is_settled(spark, folder):
    def run(order_events, receipts):
        sources = append_orders_and_receipts(folder, order_events, receipts)
        settled = orders.order_settlement(
            spark, *sources, str(folder), options=LIVE_OPTIONS
        )
        return to_sorted_rows(settled, "status", "receipt_ts")

    paid = [
        (1, "create", "", 2),
        (1, "pay", "a", 10),
        (2, "pay", "b", 14),
        (3, "pay", "c", 15),
    ]
    assert run(paid, [("a", 7), ("d", 15)]) == []
    assert run([(4, "pay", "e", 16)], [("f", 16)]) == [("settled", 7)]


def an_order_times_out_without_another_event_of_its_own(spark, folder):
    def run(*rows):
        source = append_log_file(folder / "in", ORDERS, rows)
        outcomes = orders.order_timeout(
            spark, source, str(folder), options=LIVE_OPTIONS
        )
        return to_sorted_rows(outcomes, "order_id", "result_state")

    created = [(1, "create", "", 1), (2, "create", "", 5)]
    assert run(*created, (2, "pay", "t", 9), (3, "pay", "u", 900)) == [(2, "paid")]
    assert run((4, "create", "", 901)) == [(1, "timeout"), (2, "paid")]
    assert len(list(folder.glob("outcomes/result_state=*"))) == 2


def payments_wait_for_a_receipt_log_that_lags(spark, folder):
    def run(pays, receipts):
        sources = append_orders_and_receipts(
            folder, [(1, "pay", *pay) for pay in pays], receipts
        )
        outcomes = payments.reconcile_payments(
            spark, *sources, str(folder), options=LIVE_OPTIONS
        )
        return to_sorted_rows(outcomes, "tx_id", "status")

    assert run([("a", 10), ("b", 50), ("y", 90), ("z", 500)], [("c", 11)]) == []
    expected = [
        ("a", "matched"),
        ("b", "unmatched_payment"),
        ("c", "unmatched_receipt"),
    ]
    assert run([("w", 501)], [("a", 12), ("x", 91)]) == expected
    assert len(list(folder.glob("outcomes/status=*"))) == 3


def the_join_forgets_rows_that_can_find_no_more_partners(spark, folder):
    pays = [(1, "pay", "old", 10), (2, "pay", "new", 500)]
    sources = append_orders_and_receipts(folder, pays, [("old", 11), ("new", 499)])
    pairs = payments.pay_receipt_join(
        spark, *sources, str(folder), options=LIVE_OPTIONS
    )
    assert to_sorted_rows(pairs, "tx_id") == [("new",), ("old",)]
    checkpoint = folder / "_checkpoint/queries/steps"
    assert "RocksDBStateStoreProvider" in (checkpoint / "offsets/0").read_text()
    for side in ("left", "right"):
        state = spark.read.load(str(checkpoint), "statestore", joinSide=side)
        assert set(to_sorted_rows(state.select("key.field0"))) == {("new",)}


def files_that_go_back_in_the_log_are_refused(spark, folder):
    logins.late_logins(spark, failures(folder, (1, 10), (2, 11)), str(folder))
    elsewhere = append_log_file(folder / "elsewhere", LOGINS, [(3, "", "fail", 12)])
    with pytest.raises(StreamingQueryException, match="seq 1 arrived after seq 2"):
        logins.late_logins(spark, elsewhere, str(folder))


def a_file_that_was_still_being_written_at_the_end_is_counted_later(spark, folder):
    failures(folder, (7, 10))
    source = failures(folder, (7, 11))
    (folder / "in/1.parquet").rename(folder / "in/_unfinished")
    assert logins.login_fail_pairs(spark, source, str(folder)).count() == 0
    (folder / "in/_unfinished").rename(folder / "in/1.parquet")
    assert logins.login_fail_pairs(spark, source, str(folder)).count() == 1


def a_job_refuses_to_resume_when_that_would_be_wrong(spark, folder):
    source = views(folder, (1, 10))
    traffic.page_view_counts(spark, source, str(folder))
    with pytest.raises(CannotResumeError, match="size"):
        traffic.page_view_counts(spark, source, str(folder), size=MINUTE)
    with pytest.raises(CannotResumeError, match="finished"):
        traffic.page_view_counts(
            spark, source, str(folder), options=StreamOptions("follow")
        )
    views(folder, (1, 20), (2, 30))
    (folder / "in/0.parquet").unlink()
    with pytest.raises(CannotResumeError, match="has lost"):
        traffic.page_view_counts(spark, source, str(folder))


@pytest.mark.parametrize(
    "scenario",
    [
        hot_items_are_reported_when_their_window_closes,
        the_statement_retracts_a_leader_that_is_overtaken,
        the_table_of_counts_holds_every_item_and_can_be_queried,
        late_requests_replace_a_ranking_or_are_diverted,
        an_open_hour_has_a_current_slot_count,
        a_click_over_the_cap_warns_once_and_is_not_counted,
        a_burst_is_reported_without_another_attempt_by_its_user,
        one_far_later_row_of_no_interest_closes_windows_and_deadlines,
        a_statement_of_ones_own_sees_every_event,
        a_failure_on_the_edge_of_a_step_still_continues_a_run,
        a_receipt_on_the_edge_of_a_step_still_finds_its_payment,
        an_early_receipt_is_kept_until_its_order_is_settled,
        an_order_times_out_without_another_event_of_its_own,
        payments_wait_for_a_receipt_log_that_lags,
        the_join_forgets_rows_that_can_find_no_more_partners,
        files_that_go_back_in_the_log_are_refused,
        a_file_that_was_still_being_written_at_the_end_is_counted_later,
        a_job_refuses_to_resume_when_that_would_be_wrong,
    ],
)
def test_scenario(scenario, narrow_spark, tmp_path, side_by_side):
    def play(scenario):
        (tmp_path / scenario.__name__).mkdir()
        scenario(narrow_spark, tmp_path / scenario.__name__)

    side_by_side(play)


def test_rows_beyond_the_tolerated_disorder_are_kept_and_counted_at_the_end(
    narrow_spark, tmp_path, caplog
):
    spark = narrow_spark

    def run(source, options=LIVE_OPTIONS):
        return to_sorted_rows(
            traffic.page_view_counts(spark, source, str(tmp_path), options=options)
        )

    published = run(views(tmp_path, (1, 10), (1, 3600)))
    with caplog.at_level(logging.WARNING):
        assert run(source := views(tmp_path, (1, 20))) == published == [("pv", 3600, 1)]
    assert "later than the tolerated disorder" in caplog.text
    assert to_sorted_rows(
        spark.read.parquet(f"{tmp_path}/late_rows/user_behavior"), "ts"
    ) == [(20,)]

    for _ in range(2):
        assert run(source, StreamOptions()) == [("pv", 3600, 2), ("pv", 7200, 1)]
    corrections = spark.read.parquet(f"{tmp_path}/corrections/counts")
    assert to_sorted_rows(corrections, "is_add", "window_end", "cnt") == [
        (False, 3600, 1),
        (True, 3600, 2),
    ]
    assert len(list(tmp_path.glob("_checkpoint/corrections/*.begun.json"))) == 1
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_following_picks_up_files_that_appear_later(spark, tmp_path):
    session = spark.newSession()
    source = append_log_file(tmp_path / "in", LINES, [("login", "a.log", "first")])
    options = StreamOptions(mode="follow", trigger=SECOND / 5)

    def await_batch(number):
        deadline = time.monotonic() + 120
        while not (tmp_path / f"_checkpoint/queries/lines/commits/{number}").exists():
            assert time.monotonic() < deadline and not following.done()
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        following = pool.submit(
            ingest.land_log_lines, session, source, str(tmp_path), options=options
        )
        try:
            await_batch(0)
            append_log_file(tmp_path / "in", LINES, [("ad", "b.log", "second")])
            await_batch(1)
        finally:
            for query in session.streams.active:
                query.stop()
    assert to_sorted_rows(following.result(), "log_name", "line_count") == [
        ("ad", 1),
        ("login", 1),
    ]
    assert len(list(tmp_path.glob("lines/log=*"))) == 2
