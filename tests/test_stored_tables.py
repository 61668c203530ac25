"""Test that in-place table updates are idempotent, crash-safe and preserve other partitions."""

import tempfile
from datetime import UTC, date, datetime
from types import SimpleNamespace

import pytest

from shoppulse import storage
from shoppulse.functions.fields import MAX_EPOCH_SECONDS
from shoppulse.functions.time import MINUTE
from shoppulse.jobs import items, merges, pages, traffic
from shoppulse.operators.ranking import apply_changelog
from shoppulse.plans.ads import BLACKLIST_SQL
from shoppulse.plans.items import TOP_N_CHANGELOG_SQL
from shoppulse.plans.pages import HOT_PAGES_BY_DAY_SQL
from shoppulse.sinks import tables
from shoppulse.sources.logs import ACCESS, AD_CLICKS, BEHAVIOR
from shoppulse.sources.tables import create_literal_df
from shoppulse.streaming.handover import BatchStateStore
from tests.support import assert_matches_sql, append_log_file, to_sorted_rows

FIRST_DAY = date(1970, 1, 1)
SECOND_DAY = date(1970, 1, 2)


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


def inject_crash_on_write(monkeypatch, table_name):
    def write_or_crash(df, table_path, partition_by):
        if table_path.endswith(table_name):
            raise SimulatedCrash
        tables.replace_partitions(df, table_path, partition_by)

    monkeypatch.setattr(merges, "replace_partitions", write_or_crash)


def test_hourly_traffic_updates_affected_hours_and_resumes_failed_load(
    spark, tmp_path, monkeypatch
):
    def append_views(*users_and_times):
        rows = [(user, 1, 1, "pv", ts) for user, ts in users_and_times]
        return append_log_file(tmp_path / "in", BEHAVIOR, rows)

    def run_merge(source):
        return to_sorted_rows(
            merges.hourly_traffic(spark, source, str(tmp_path), loads=1)
        )

    assert run_merge(append_views((1, 10), (None, 4000))) == [
        (3600, 1, 1),
        (7200, 1, 0),
    ]
    unaffected_files = list(tmp_path.glob("traffic/hour=2/*"))
    source = append_views((1, 20), (2, 30))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash_on_write(patch, "traffic")
        run_merge(source)
    assert run_merge(source) == run_merge(source) == [(3600, 3, 2), (7200, 1, 0)]
    assert unaffected_files and unaffected_files == list(
        tmp_path.glob("traffic/hour=2/*")
    )


def test_blacklist_merge_is_order_independent_idempotent_and_crash_safe(
    spark, awkward, tmp_path, monkeypatch
):
    def run_merge(day):
        return merges.merge_blacklist(
            spark, AD_CLICKS.path_in(awkward), str(tmp_path), days=[day]
        )

    assert {
        days for (days,) in to_sorted_rows(run_merge(SECOND_DAY), "offence_days")
    } == {1}
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash_on_write(patch, "blacklist")
        run_merge(FIRST_DAY)
    run_merge(FIRST_DAY)
    assert_matches_sql(run_merge(SECOND_DAY), awkward, BLACKLIST_SQL)


def test_merges_handle_max_timestamp(spark, tmp_path):
    views_path = append_log_file(
        tmp_path / "views", BEHAVIOR, [(1, 1, 1, "pv", MAX_EPOCH_SECONDS)]
    )
    clicks_path = append_log_file(
        tmp_path / "clicks", AD_CLICKS, [(1, 1, "", "", MAX_EPOCH_SECONDS)]
    )
    assert to_sorted_rows(
        merges.hourly_traffic(spark, views_path, str(tmp_path)), "pv"
    ) == [(1,)]
    blacklist_df = merges.merge_blacklist(spark, clicks_path, str(tmp_path), cap=0)
    assert to_sorted_rows(blacklist_df, "offence_days", "dropped_clicks") == [(1, 1)]


def test_visitor_sketches_merge_across_overlapping_runs(spark, tmp_path):
    def run_job(dir_name, users):
        source = append_log_file(
            tmp_path / dir_name, BEHAVIOR, [(user, 1, 3, "pv", 0) for user in users]
        )
        return to_sorted_rows(traffic.category_visitors(spark, source, str(tmp_path)))

    run_job("first", [1, 2])
    assert run_job("second", [2, 3]) == [(3, None, 3), (3, FIRST_DAY, 3)]


def test_backfill_overwrites_only_requested_partitions(spark, awkward, tmp_path):
    def run_backfill(day, source=ACCESS.path_in(awkward)):
        return pages.backfill_hot_pages(spark, source, str(tmp_path), days=[day])

    run_backfill(FIRST_DAY)
    unaffected_files = list(tmp_path.glob(f"rankings/day={FIRST_DAY}/*"))
    both_days_sql = f"FROM ({HOT_PAGES_BY_DAY_SQL}) WHERE day >= DATE '{FIRST_DAY}'"
    assert_matches_sql(run_backfill(SECOND_DAY), awkward, both_days_sql)
    remaining_df = run_backfill(
        SECOND_DAY, append_log_file(tmp_path / "empty", ACCESS, [])
    )
    assert set(to_sorted_rows(remaining_df, "day")) == {(FIRST_DAY,)}
    assert unaffected_files and unaffected_files == list(
        tmp_path.glob(f"rankings/day={FIRST_DAY}/*")
    )


def test_backfill_adds_late_requests_to_streaming_reports(spark, tmp_path):
    def read_report_entries():
        lines = "".join(
            path.read_text() for path in tmp_path.glob("reports/*/*.txt")
        ).splitlines()
        return [
            line.removeprefix("No. 1: page = ")
            for line in lines
            if line.startswith("No.")
        ]

    requests = [("/a", 10), ("/c", 500), ("/b", 20), ("/b", 30), ("/d", 200)]
    rows = [("192.0.2.1", "-", ts, "GET", url) for url, ts in requests]
    source = append_log_file(tmp_path / "in", ACCESS, rows)
    output = str(tmp_path)
    job_kwargs = {"size": MINUTE, "slide": MINUTE, "n": 1}
    pages.hot_pages(spark, source, output, **job_kwargs)
    assert read_report_entries() == ["/a, views = 1", "/c, views = 1"]
    pages.backfill_hot_pages(spark, source, output, days=[FIRST_DAY], **job_kwargs)
    assert read_report_entries() == ["/b, views = 2", "/d, views = 1", "/c, views = 1"]
    empty_source = append_log_file(tmp_path / "empty", ACCESS, [])
    pages.backfill_hot_pages(
        spark, empty_source, output, days=[FIRST_DAY], **job_kwargs
    )
    assert read_report_entries() == []


def test_leaderboard_changelog_appends_only_new_changes(spark, awkward, tmp_path):
    def run_job(until=None):
        source = BEHAVIOR.path_in(awkward)
        return items.leaderboard_changelog(spark, source, str(tmp_path), until=until)

    assert max(
        to_sorted_rows(run_job(datetime(1970, 1, 1, 16, tzinfo=UTC)), "window_end")
    ) == (16 * 3600,)
    run_job()
    assert_matches_sql(run_job(), awkward, TOP_N_CHANGELOG_SQL)


def test_incremental_changelog_run_corrects_windows_affected_by_new_rows(
    spark, tmp_path
):
    for items_and_times in (
        [(1, 10)],
        [(2, 1000), (2, 1001)],
        [(3, 20_000)],
        [(1, 5), (1, 310)],
    ):
        rows = [(1, item, 1, "pv", ts) for item, ts in items_and_times]
        source = append_log_file(tmp_path / "in", BEHAVIOR, rows)
        incremental_df = items.leaderboard_changelog(spark, source, f"{tmp_path}/grown")
    assert to_sorted_rows(incremental_df) == to_sorted_rows(
        items.leaderboard_changelog(spark, source, f"{tmp_path}/once")
    )
    stored_df = spark.read.parquet(f"{tmp_path}/grown/changelog").filter(
        "unix_seconds(window_end) <= 3900"
    )
    assert to_sorted_rows(apply_changelog(stored_df.drop("window_end", "batch"))) == [
        (1, 2, 2),
        (2, 1, 1),
    ]


def test_retried_batch_appends_only_missing_rows(spark, tmp_path):
    rows = [(FIRST_DAY, 1), (FIRST_DAY, 3), (FIRST_DAY, 3), (SECOND_DAY, 2)]
    df = create_literal_df(spark, rows, "day date, value int")
    tables.append_batch(df.filter("value = 1"), str(tmp_path), 7, "day")
    files_before_retry = set(tmp_path.rglob("*.parquet"))
    for _ in range(2):
        tables.append_batch(df, str(tmp_path), 7, "day")
    assert to_sorted_rows(
        spark.read.parquet(str(tmp_path)), "day", "value"
    ) == to_sorted_rows(df)
    assert files_before_retry < set(tmp_path.rglob("*.parquet"))


def test_upsert_restores_partition_lost_during_overwrite(spark, tmp_path, monkeypatch):
    table_path = str(tmp_path / "table")
    schema = "part int, key int, value string"

    def upsert(batch_id, *rows):
        tables.upsert(
            create_literal_df(spark, rows, schema),
            table_path,
            ["part", "key"],
            "part",
            batch_id,
        )

    def delete_partition_and_crash(*_):
        for file in tmp_path.glob("table/part=1/*"):
            file.unlink()
        raise SimulatedCrash

    upsert(0, (1, 1, "kept"), (1, 2, "old"), (2, 1, "elsewhere"))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(tables, "replace_partitions", delete_partition_and_crash)
        upsert(1, (1, 2, "new"))
    upsert(1, (1, 2, "new"))
    stored_rows = to_sorted_rows(spark.read.parquet(table_path), "part", "key", "value")
    assert stored_rows == [(1, 1, "kept"), (1, 2, "new"), (2, 1, "elsewhere")]


def test_retried_batch_gets_same_state_and_old_state_is_cleaned_up(spark, tmp_path):
    def run_batch(state_store, batch_id):
        with state_store.of_batch(batch_id) as state:
            state.position["seen"] = [*state.position.get("seen", []), batch_id]
        return state.position["seen"]

    initial_store = BatchStateStore(spark, str(tmp_path))
    assert [run_batch(initial_store, batch_id) for batch_id in (0, 1, 3, 4)][-1] == [
        0,
        1,
        3,
        4,
    ]
    retained_paths = set(tmp_path.iterdir())
    assert len(retained_paths) == 2

    restarted_store = BatchStateStore(spark, str(tmp_path))
    with pytest.raises(SimulatedCrash), restarted_store.of_batch(5):
        raise SimulatedCrash
    assert [run_batch(restarted_store, batch_id) for batch_id in (4, 6, 7)][-1] == [
        0,
        1,
        3,
        4,
        6,
        7,
    ]
    assert retained_paths < set(tmp_path.iterdir())


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    configured_dir = spark.conf.get(storage.CHECKPOINT_DIR_SETTING, None)
    scratch_path = storage.new_scratch_path(spark)
    assert scratch_path.startswith(
        configured_dir or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_path != storage.new_scratch_path(spark)


@pytest.mark.parametrize("master", ["local[8]", "local-cluster[2,1,1024]", "yarn"])
def test_checkpoint_dir_is_required_outside_local_mode(master, tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    stub_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    unconfigured_session = SimpleNamespace(conf={}, sparkContext=stub_context)
    if master == "local[8]":
        assert storage.shared_folder(unconfigured_session).startswith(str(tmp_path))
    else:
        with pytest.raises(RuntimeError, match=storage.CHECKPOINT_DIR_SETTING):
            storage.shared_folder(unconfigured_session)
