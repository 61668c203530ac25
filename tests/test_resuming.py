"""A streaming job's final result does not depend on how its input is cut or how often it stops."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shoppulse.jobs import (
    ads,
    forecast,
    ingest,
    items,
    logins,
    marketing,
    orders,
    pages,
    payments,
    traffic,
)
from shoppulse.plans import ads as ad_plans
from shoppulse.plans import forecast as forecast_plans
from shoppulse.plans import ingest as ingest_plans
from shoppulse.plans import items as item_plans
from shoppulse.plans import logins as login_plans
from shoppulse.plans import marketing as marketing_plans
from shoppulse.plans import orders as order_plans
from shoppulse.plans import pages as page_plans
from shoppulse.plans import payments as payment_plans
from shoppulse.plans import traffic as traffic_plans
from shoppulse.sources.logs import (
    ACCESS,
    AD_CLICKS,
    BEHAVIOR,
    LINES,
    LOGINS,
    MARKETING,
    ORDERS,
    POINTS,
    RECEIPTS,
)
from shoppulse.streaming.options import StreamOptions
from tests.awkward_logs import MAX_OUT_OF_ORDERNESS
from tests.support import assert_matches_sql

JOBS = {
    items.hot_items: (item_plans.HOT_ITEMS_SQL, BEHAVIOR),
    items.hot_items_sql: (item_plans.NUMBERED_HOT_ITEMS_SQL, BEHAVIOR),
    items.hot_items_table: (item_plans.RANKED_ITEM_COUNTS_SQL, BEHAVIOR),
    pages.hot_pages: (page_plans.LIVE_HOT_PAGES_SQL, ACCESS),
    pages.late_count_updates: (page_plans.LATE_COUNT_UPDATES_SQL, ACCESS),
    pages.late_page_requests: (page_plans.LATE_PAGE_REQUESTS_SQL, ACCESS),
    traffic.page_view_counts: (traffic_plans.HOURLY_PAGE_VIEWS_SQL, BEHAVIOR),
    traffic.unique_visitors: (traffic_plans.HOURLY_UNIQUE_VISITORS_SQL, BEHAVIOR),
    traffic.unique_visitors_bitmap: (traffic_plans.HOURLY_OCCUPIED_SLOTS_SQL, BEHAVIOR),
    traffic.running_unique_visitors: (
        traffic_plans.RUNNING_UNIQUE_VISITORS_SQL,
        BEHAVIOR,
    ),
    traffic.sliding_traffic: (traffic_plans.SLIDING_TRAFFIC_SQL, BEHAVIOR),
    traffic.category_behavior_counts: (
        traffic_plans.CATEGORY_BEHAVIOR_COUNTS_SQL,
        BEHAVIOR,
    ),
    marketing.channel_marketing: (
        marketing_plans.CHANNEL_BEHAVIOR_COUNTS_SQL,
        MARKETING,
    ),
    marketing.marketing_total: (marketing_plans.MARKETING_TOTAL_COUNTS_SQL, MARKETING),
    ads.ad_clicks_by_province: (ad_plans.AD_CLICKS_BY_PROVINCE_SQL, AD_CLICKS),
    ads.blacklist_warnings: (ad_plans.BLACKLIST_WARNINGS_SQL, AD_CLICKS),
    logins.login_fail_pairs: (login_plans.LOGIN_FAIL_PAIRS_SQL, LOGINS),
    logins.login_fail_sequences: (login_plans.LOGIN_FAIL_SEQUENCES_SQL, LOGINS),
    logins.login_fail_bursts: (login_plans.LOGIN_FAIL_BURSTS_SQL, LOGINS),
    logins.login_alerts: (login_plans.LOGIN_ATTACKS_SQL, LOGINS),
    logins.login_fails_by_address: (login_plans.LOGIN_FAILS_BY_ADDRESS_SQL, LOGINS),
    logins.late_logins: (login_plans.LATE_LOGINS_SQL, LOGINS),
    orders.order_timeout: (order_plans.ORDER_OUTCOMES_SQL, ORDERS),
    orders.order_settlement: (order_plans.ORDER_SETTLEMENTS_SQL, ORDERS, RECEIPTS),
    payments.pay_receipt_join: (payment_plans.PAY_RECEIPT_PAIRS_SQL, ORDERS, RECEIPTS),
    payments.reconcile_payments: (
        payment_plans.RECONCILED_PAYMENTS_SQL,
        ORDERS,
        RECEIPTS,
    ),
    ingest.land_log_lines: (ingest_plans.FILE_MANIFEST_SQL, LINES),
    forecast.linear_fit_stream: (forecast_plans.FITTED_LINE_SQL, POINTS),
}

# As shares of each log. The inner ones fall in the middle of a crowd of events.
SPLIT_FRACTIONS = (0, 0.52, 0.85, 1)


def write_input_chunk(
    source: str, folder: Path, piece: int, in_arrival_order: bool = True
) -> str:
    rows = pq.read_table(source)
    if in_arrival_order:
        rows = rows.sort_by("seq" if "seq" in rows.column_names else "ts")
    start, stop = (
        int(len(rows) * share) for share in SPLIT_FRACTIONS[piece : piece + 2]
    )
    folder.mkdir(exist_ok=True)
    pq.write_table(rows[start:stop], folder / f"{piece}.parquet")
    os.utime(folder / f"{piece}.parquet", (piece + 1, piece + 1))
    return str(folder)


def delete_latest_commits(output: Path) -> None:
    """Leave the checkpoint as a crash would just after each query's last write."""
    for commits in output.glob("_checkpoint/queries/*/commits"):
        last = max(int(path.name) for path in commits.glob("[0-9]*"))
        (commits / str(last)).unlink()
        (commits / f".{last}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", JOBS)
def test_a_growing_log_with_stops_and_a_crash(
    job, narrow_spark, awkward, tmp_path, side_by_side
):
    def check(job):
        sql, *tables = JOBS[job]
        folder = tmp_path / job.__name__
        folder.mkdir()

        def run(piece, mode):
            sources = [
                write_input_chunk(t.path_in(awkward), folder / t.table, piece)
                for t in tables
            ]
            options = (
                StreamOptions()
                if mode == "finished"
                else StreamOptions(mode, MAX_OUT_OF_ORDERNESS)
            )
            return job(narrow_spark, *sources, str(folder / "output"), options=options)

        assert not run(
            0, "catch-up"
        ).isEmpty(), "results must appear while the log still grows"
        delete_latest_commits(folder / "output")
        run(1, "catch-up")
        delete_latest_commits(folder / "output")
        assert_matches_sql(run(2, "finished"), awkward, sql)

    side_by_side(check)


ARRIVAL_ORDER_JOBS = {
    pages.hot_pages,
    pages.late_count_updates,
    pages.late_page_requests,
    traffic.running_unique_visitors,
    logins.late_logins,
    ingest.land_log_lines,
    forecast.linear_fit_stream,
}


@pytest.mark.parametrize("job", JOBS)
def test_no_row_is_lost_however_late(
    job, narrow_spark, awkward, tmp_path, side_by_side
):
    def check(job):
        sql, *tables = JOBS[job]
        folder = tmp_path / job.__name__
        folder.mkdir()
        for piece in range(len(SPLIT_FRACTIONS) - 1):
            sources = [
                write_input_chunk(
                    t.path_in(awkward), folder / t.table, piece, in_arrival_order=False
                )
                for t in tables
            ]
        paced = StreamOptions(files_per_batch=1)
        assert_matches_sql(
            job(narrow_spark, *sources, f"{folder}/output", options=paced), awkward, sql
        )
        for table in tables:
            late_files = folder.glob(
                f"output/late_rows/{table.table}/batch=*/*.parquet"
            )
            assert any(late_files) == (job not in ARRIVAL_ORDER_JOBS)

    side_by_side(check)


@pytest.mark.parametrize("job", JOBS)
def test_a_default_run_that_crashed_goes_on_with_more_files(
    job, narrow_spark, awkward, tmp_path, side_by_side
):
    def check(job):
        sql, *tables = JOBS[job]
        folder = tmp_path / job.__name__
        folder.mkdir()

        def run(*pieces):
            for piece in pieces:
                sources = [
                    write_input_chunk(t.path_in(awkward), folder / t.table, piece)
                    for t in tables
                ]
            return job(narrow_spark, *sources, str(folder / "output"))

        run(0)
        delete_latest_commits(folder / "output")
        assert_matches_sql(run(1, 2), awkward, sql)

    side_by_side(check)


def test_files_in_arrival_order_become_one_micro_batch_each(
    narrow_spark, awkward, tmp_path
):
    for piece in range(len(SPLIT_FRACTIONS) - 1):
        source = write_input_chunk(LOGINS.path_in(awkward), tmp_path / "in", piece)
    options = StreamOptions(files_per_batch=1)
    late = logins.late_logins(narrow_spark, source, str(tmp_path), options=options)
    assert_matches_sql(late, awkward, login_plans.LATE_LOGINS_SQL)
    assert len(list(tmp_path.glob("late_events/batch=*"))) == len(SPLIT_FRACTIONS) - 1


@pytest.mark.parametrize(
    "job",
    [items.hot_items, ads.ad_clicks_by_province, orders.order_timeout, pages.hot_pages],
)
def test_a_crash_at_the_end_of_a_finished_log(
    job, narrow_spark, awkward, tmp_path, side_by_side
):
    def check(job):
        (sql, table), output = JOBS[job], tmp_path / job.__name__
        job(narrow_spark, table.path_in(awkward), str(output))
        delete_latest_commits(output)
        assert_matches_sql(
            job(narrow_spark, table.path_in(awkward), str(output)), awkward, sql
        )

    side_by_side(check)
