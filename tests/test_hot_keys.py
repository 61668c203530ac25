"""A long chain, a flooded transaction and a hot page are spread, and each log is read sparingly."""

import random
import re
from collections import Counter
from datetime import timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from shoppulse.analytics import logins as login_analytics
from shoppulse.analytics import pages as page_analytics
from shoppulse.analytics import payments as payment_analytics
from shoppulse.analytics.lateness import with_watermark
from shoppulse.analytics.selection import drop_static_assets, page_requests
from shoppulse.functions.time import DAY, HOUR, MINUTE, SECOND
from shoppulse.jobs import ads, ingest, items, logins, orders, pages, payments
from shoppulse.operators.joins import interval_join
from shoppulse.operators.ranking import top_n
from shoppulse.operators.sliding import Sliding
from shoppulse.operators.timers import with_timer_start
from shoppulse.sources.logs import (
    ACCESS,
    AD_CLICKS,
    BEHAVIOR,
    LINES,
    LOGINS,
    ORDERS,
    RECEIPTS,
)
from shoppulse.sources.tables import create_literal_df
from shoppulse.streaming import running
from shoppulse.streaming.options import StreamOptions
from tests.support import append_log_file, make_log_df, to_sorted_rows


@pytest.fixture(scope="module")
def wide_spark(spark):
    """Many partitions, none of which is merged with another."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def progress(monkeypatch):
    """Spark's reports on the micro-batches that run during a test."""
    reports, wait = [], running._await_first

    def record(query):
        wait(query)
        reports.extend(query.recentProgress)

    monkeypatch.setattr(running, "_await_first", record)
    return reports


def get_max_partition_fraction(result):
    """The share of the rows that the busiest task of the last stage makes."""
    made = Counter(
        row[-1] for row in result.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(made.values()) / made.total()


@pytest.mark.parametrize("span", [0, 1, 7])
def test_timers_in_parallel_blocks_equal_one_scan(wide_spark, span):
    draw, rows, expected = random.Random(span), [], []
    for key, length in [(1, 20_000), (None, 900), (2, 1)]:
        at, opened = -5000, None
        for _ in range(length):
            at += draw.randint(0, span + 1) + 3000 * (draw.random() < 0.001)
            opened = at if opened is None or at > opened + span else opened
            rows.append((key, at))
            expected.append((key, at, opened))
    timed = with_timer_start(
        create_literal_df(wide_spark, rows, "key bigint, at bigint"), ["key"], span
    )
    assert Counter(to_sorted_rows(timed)) == Counter(expected)
    assert get_max_partition_fraction(timed) < 0.2


def test_one_long_chain_of_failures_needs_no_python(wide_spark, tmp_path):
    chain = append_log_file(
        tmp_path, LOGINS, [(7, "", "fail", ts) for ts in range(9000)]
    )
    bursts = login_analytics.detect_failure_bursts(wide_spark.read.parquet(chain))
    assert to_sorted_rows(bursts, "first_fail_ts", "fail_count") == [
        (ts, 3) for ts in range(0, 9000, 3)
    ]
    assert not re.search(
        "Python|Arrow|Pandas", bursts._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize(("paid", "confirmed"), [(2000, 9), (2, 2000), (90, 200)])
def test_a_flood_of_one_transaction_is_joined_by_many_tasks(
    wide_spark, paid, confirmed
):
    pays = make_log_df(
        wide_spark,
        ORDERS,
        [(1, "pay", "flood", 100)] * paid + [(2, "pay", "lone", 100)],
    )
    receipts = [("flood", "card", 101)] * confirmed + [("lone", "card", 97)]
    pairs = payment_analytics.pay_receipt_pairs(
        pays, make_log_df(wide_spark, RECEIPTS, receipts)
    )
    expected = [
        *product(range(1, paid + 1), range(1, confirmed + 1)),
        (paid + 1, confirmed + 1),
    ]
    assert to_sorted_rows(pairs, "pay_seq", "receipt_seq") == expected
    assert get_max_partition_fraction(pairs) < 0.2


def test_a_flood_loses_no_pair_when_the_key_types_differ(wide_spark):
    left = wide_spark.range(600).selectExpr(
        "id", "7 AS key", "timestamp_seconds(5) AS sent"
    )
    right = wide_spark.range(1).selectExpr("7L AS key", "timestamp_seconds(5) AS seen")
    assert (
        interval_join(left, right, "key", ("sent", "seen"), (-SECOND, SECOND)).count()
        == 600
    )


def test_the_late_requests_of_one_page_are_counted_by_many_tasks(
    wide_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(page_analytics, "_UPDATES_PER_PIECE", 50)
    access = append_log_file(
        tmp_path, ACCESS, [("", "-", ts, "GET", "/a") for ts in [5, 70, *[10] * 2000]]
    )
    policy = page_analytics.LateWindows(Sliding(MINUTE, MINUTE))
    updates = policy.count_updates(
        with_watermark(wide_spark.read.parquet(access), SECOND)
    )
    assert to_sorted_rows(updates, "seq", "cnt") == [
        (seq, seq - 1) for seq in range(3, 2003)
    ]
    assert get_max_partition_fraction(updates) < 0.2


def test_a_ranking_beyond_the_limit_that_spark_applies_per_task(wide_spark):
    rows = wide_spark.range(9000).withColumn("odd", F.col("id") % 2)
    ranked = top_n(rows, ["odd"], [F.col("id")], 1500)
    assert to_sorted_rows(ranked, "id", "rank") == [
        (n, n // 2 + 1) for n in range(3000)
    ]


def test_an_unknown_url_is_no_static_asset_and_no_page(spark):
    access = make_log_df(
        spark, ACCESS, [("", "-", 1, "GET", url) for url in (None, "/a.css", "/a")]
    )
    assert to_sorted_rows(drop_static_assets(access), "url") == [(None,), ("/a",)]
    assert to_sorted_rows(page_requests(access), "url") == [("/a",)]


HOT_KEY_ROW_FACTORIES = {
    LOGINS: lambda ts: (7, "", "fail", ts),
    ORDERS: lambda ts: (7, "pay" if ts % 9 else "create", "hot", ts),
    RECEIPTS: lambda ts: ("hot", "card", ts),
    ACCESS: lambda ts: ("", "-", ts, "GET", "/hot"),
    LINES: lambda ts: ("login", "a.log", f"7,,fail,{ts}" if ts % 9 else "damaged"),
}


def ingest_logins(spark, source, output):
    return ingest.ingest_log(spark, LOGINS, source, output)


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (logins.login_fail_pairs, [LOGINS]),
        (orders.order_timeout, [ORDERS]),
        (payments.reconcile_payments, [ORDERS, RECEIPTS]),
        (pages.hot_pages, [ACCESS]),
        (ingest_logins, [LINES]),
    ],
)
def test_a_job_reads_a_log_with_a_hot_key_once(job, tables, spark, tmp_path, progress):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "64")
    sources = [
        append_log_file(
            tmp_path / t.table, t, map(HOT_KEY_ROW_FACTORIES[t], range(900))
        )
        for t in tables
    ]
    assert not job(session, *sources, f"{tmp_path}/out").isEmpty()
    rows_read = sum(batch.numInputRows for batch in progress)
    assert 800 * len(tables) < rows_read <= 900 * len(tables) + 1


def count_state_rows(spark, output):
    """The rows that the latest micro-batch of each query left for the next."""
    latest = (max(query.iterdir()) for query in output.glob("_checkpoint/handover/*"))
    tables = (
        table for folder in latest for table in folder.iterdir() if table.is_dir()
    )
    return sum(spark.read.parquet(str(table)).count() for table in tables)


@pytest.mark.parametrize(
    "job", [items.hot_items_sql, items.hot_items_table, ads.ad_clicks_by_province]
)
def test_what_a_live_job_holds_does_not_grow_from_day_to_day(
    job, narrow_spark, tmp_path, side_by_side
):
    def check(job):
        folder, held = tmp_path / job.__name__, []
        folder.mkdir()
        for day in range(3):
            times = [(day * DAY + hour * HOUR) / SECOND for hour in range(24)] * 40
            if job is ads.ad_clicks_by_province:
                source = append_log_file(
                    folder / "in",
                    AD_CLICKS,
                    [(int(ts), 1, "north", "", ts) for ts in times],
                )
            else:
                source = append_log_file(
                    folder / "in", BEHAVIOR, [(1, 1, 1, "pv", ts) for ts in times]
                )
            job(
                narrow_spark,
                source,
                str(folder),
                options=StreamOptions("catch-up", timedelta(0)),
            )
            held.append(count_state_rows(narrow_spark, folder))
        assert 0 < held[1] == held[2]
        assert (
            job is items.hot_items_table or held[2] < 40
        ), "single events must not be carried"

    side_by_side(check)


def test_compacted_click_counters_count_every_click_once(
    narrow_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ads, "_BATCHES_PER_COMPACTION", 2)
    for hour in range(7):
        source = append_log_file(
            tmp_path / "in", AD_CLICKS, [(1, 1, "north", "", 3600 * hour + 10)] * 2
        )
    paced = StreamOptions(files_per_batch=1)
    warnings = ads.blacklist_warnings(
        narrow_spark, source, str(tmp_path), cap=12, options=paced
    )
    assert to_sorted_rows(warnings, "seq") == [(6001,)]
    counters = narrow_spark.read.parquet(f"{tmp_path}/daily_clicks")
    assert max(to_sorted_rows(counters, "clicks")) >= (10,)


def test_a_paced_run_of_a_finished_log_publishes_as_it_goes(narrow_spark, tmp_path):
    for hour in range(3):
        source = append_log_file(
            tmp_path / "in", ORDERS, [(hour, "create", "", 3600 * hour + 10)]
        )
    orders.order_timeout(
        narrow_spark, source, str(tmp_path), options=StreamOptions(files_per_batch=1)
    )
    assert len(list(tmp_path.glob("outcomes/result_state=timeout/batch=*"))) == 3
