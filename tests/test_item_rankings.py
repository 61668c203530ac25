"""Tests that item rankings limit sort and shuffle volume and match a brute-force reference."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shoppulse.analytics import items as item_analytics
from shoppulse.functions.time import MINUTE, SECOND
from shoppulse.jobs import items
from shoppulse.operators import sliding
from shoppulse.sources.logs import BEHAVIOR
from shoppulse.streaming.job import StreamJob
from tests.support import append_log_file, in_order, make_log_df, to_sorted_rows


@pytest.fixture(scope="module")
def fixed_spark(spark):
    """Return a session with AQE disabled so that metrics can be read from the physical plan."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def count_shuffled_rows(df):
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        is_shuffle = node.nodeName() == "Exchange"
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value() if is_shuffle else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def make_edge_case_events():
    """Generate ties, duplicates, nulls, extreme IDs, pre-epoch times, gaps and sparse windows."""
    rng = random.Random(3)
    events = [
        (
            rng.choice([None, -1, *range(9)]),
            rng.choice([None, -(2**63), 2**63 - 1, *[0] * 20, *range(60)]),
            1,
            rng.choice([None, "buy", "PV", "pv ", *["pv"] * 20]),
            rng.choice([None, *[rng.randint(-200, 200) / 2] * 20]),
        )
        for _ in range(900)
    ]
    return [*events, *events[:200], (1, 5, None, "pv", 50_000), (1, 0, 1, "pv", 50_001)]


def group_viewers_by_window(events, size, slide):
    """Return the user ID of each view, grouped by window end and item."""
    viewers = defaultdict(lambda: defaultdict(list))
    for user, item, _, behavior, ts in events:
        if behavior == "pv" and None not in (item, ts):
            for window_index in range(
                int((ts - size) // slide) + 1, int(ts // slide) + 1
            ):
                viewers[window_index * slide + size][item].append(user)
    return viewers


def compute_expected_ranking(events, size, slide, n):
    return in_order(
        (window_end, rank, item, len(users_by_item[item]))
        for window_end, users_by_item in group_viewers_by_window(
            events, size, slide
        ).items()
        for rank, item in enumerate(
            sorted(users_by_item, key=lambda key: (-len(users_by_item[key]), key))[:n],
            1,
        )
    )


def run_ranking_job(job, spark, output_dir, events, size, slide, n):
    source = append_log_file(output_dir / "in", BEHAVIOR, events)
    ranked_df = job(
        spark, source, str(output_dir), size=size * SECOND, slide=slide * SECOND, n=n
    )
    return to_sorted_rows(ranked_df, "window_end", "row_num", "item_id", "cnt")


def test_table_job_stores_all_counts_but_prunes_before_sorting(
    narrow_spark, tmp_path, monkeypatch
):
    sort_input_sizes = []
    original_sql = narrow_spark.sql

    def sql_spy(statement, **kwargs):
        if "counts" in kwargs:
            sort_input_sizes.append(kwargs["counts"].count())
        return original_sql(statement, **kwargs)

    monkeypatch.setattr(narrow_spark, "sql", sql_spy)
    events = [
        (1, item, 1, "pv", 10) for item in range(2000) for _ in range(max(1, 50 - item))
    ]
    ranking = run_ranking_job(
        items.hot_items_table, narrow_spark, tmp_path, events, 3600, 300, 5
    )
    assert ranking == compute_expected_ranking(events, 3600, 300, 5)
    assert narrow_spark.table("item_counts").count() == 12 * 2000
    assert 0 < sum(sort_input_sizes) <= 12 * 50


@pytest.mark.parametrize(("size", "slide", "n"), [(60, 5, 5), (7, 3, 2), (10, 10, 0)])
def test_table_job_matches_reference_on_edge_cases(
    size, slide, n, narrow_spark, tmp_path
):
    args = make_edge_case_events(), size, slide, n
    assert run_ranking_job(
        items.hot_items_table, narrow_spark, tmp_path, *args
    ) == compute_expected_ranking(*args)


def test_windows_sharing_a_pruning_threshold_keep_their_top_n(spark, monkeypatch):
    monkeypatch.setattr(sliding, "_FLOORS", 2)
    totals_df = spark.range(400).selectExpr(
        "id % 100 AS item_id",
        "timestamp_seconds(id div 100 * 60) AS window_end",
        "id AS cnt",
    )
    candidates_df = sliding.prune_top_n_candidates(
        totals_df, sliding.Sliding(MINUTE, MINUTE), "item_id", 2
    )
    expected_top_n = {(item, end) for item in (98, 99) for end in (0, 60, 120, 180)}
    assert expected_top_n <= set(to_sorted_rows(candidates_df, "item_id", "window_end"))


def test_sql_job_shuffles_each_pane_once_not_per_window(
    fixed_spark, tmp_path, monkeypatch
):
    shuffled_row_counts = []
    monkeypatch.setattr(
        StreamJob,
        "publish",
        lambda _job, _table, df, *_: shuffled_row_counts.append(
            count_shuffled_rows(df)
        ),
    )
    source = append_log_file(
        tmp_path / "in", BEHAVIOR, [(1, item, 1, "pv", item) for item in range(3000)]
    )
    items.hot_items_sql(fixed_spark, source, str(tmp_path))
    assert 0 < sum(shuffled_row_counts) < 1.5 * 3000


@pytest.mark.parametrize(
    ("size", "slide", "n"),
    [(60, 5, 5), (7, 3, 2), (10, 10, 1500), (600, 2, 3), (10, 10, 0)],
)
def test_sql_job_matches_reference_on_edge_cases(
    size, slide, n, narrow_spark, tmp_path
):
    args = make_edge_case_events(), size, slide, n
    assert run_ranking_job(
        items.hot_items_sql, narrow_spark, tmp_path, *args
    ) == compute_expected_ranking(*args)


def test_viewer_ranking_shuffles_each_view_once(fixed_spark):
    views_df = make_log_df(
        fixed_spark, BEHAVIOR, [(ts, ts % 1000, 1, "pv", ts) for ts in range(6000)]
    )
    assert (
        0
        < count_shuffled_rows(item_analytics.hot_items_by_viewers(views_df))
        < 1.5 * 6000
    )


def test_repeated_views_are_pre_aggregated_before_shuffle(fixed_spark):
    events = [(7, 7, 1, "pv", 10)] * 5000 + [
        (item, item, 1, "pv", 10) for item in range(200)
    ]
    ranked_df = item_analytics.hot_items_by_viewers(
        make_log_df(fixed_spark, BEHAVIOR, events)
    )
    assert 0 < count_shuffled_rows(ranked_df) < 1000


@pytest.mark.parametrize("hot", ["sampled", "false", "true", "item_id % 2 = 1"])
@pytest.mark.parametrize(("size", "slide"), [(60, 5), (7, 3), (600, 2)])
def test_viewer_ranking_matches_reference_regardless_of_hot_keys(
    size, slide, hot, narrow_spark, monkeypatch
):
    if hot != "sampled":
        monkeypatch.setattr(item_analytics, "is_hot", lambda *_: F.expr(hot))
    expected = []
    events_with_user = [
        event for event in make_edge_case_events() if event[0] is not None
    ]
    for window_end, users_by_item in group_viewers_by_window(
        events_with_user, size, slide
    ).items():
        top_items = sorted(
            (-len(set(users)), item, len(users))
            for item, users in users_by_item.items()
        )[:5]
        expected += [
            (window_end, rank, item, -neg_viewers, cnt)
            for rank, (neg_viewers, item, cnt) in enumerate(top_items, 1)
        ]
    behavior_df = make_log_df(narrow_spark, BEHAVIOR, make_edge_case_events())
    window = sliding.Sliding(size * SECOND, slide * SECOND)
    assert to_sorted_rows(
        item_analytics.hot_items_by_viewers(behavior_df, window)
    ) == in_order(expected)


@pytest.mark.parametrize(
    "events", [[], [(None, 1, 1, "pv", 10), (1, None, 1, "pv", 10)]]
)
def test_viewer_ranking_is_empty_without_valid_views(events, narrow_spark):
    assert item_analytics.hot_items_by_viewers(
        make_log_df(narrow_spark, BEHAVIOR, events)
    ).isEmpty()
