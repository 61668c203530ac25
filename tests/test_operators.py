"""Test the core operators against brute-force reference implementations."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoppulse.functions.time import HOUR, SECOND, to_local_date, day_start, format_utc
from shoppulse.functions.visitors import SlotMapper
from shoppulse.operators import sliding
from shoppulse.operators.components import connected_components
from shoppulse.operators.ranking import apply_changelog, diff_rankings
from shoppulse.operators.regression import fit_least_squares
from shoppulse.operators.sliding import Sliding
from shoppulse.operators.timeline import Timeline
from shoppulse.sources.logs import BEHAVIOR
from shoppulse.sources.tables import create_literal_df
from tests.support import in_order, make_log_df, to_sorted_rows


def compute_reference_scan(rows, backwards):
    values_by_key = defaultdict(list)
    for key, ts, seq, value in sorted(
        rows, key=lambda row: row[1:3], reverse=backwards
    ):
        history = values_by_key[key]
        lagged_values = (history[::-1] + [None] * 3)[:3]
        history.append(value)
        non_null = [value for value in history if value is not None]
        yield seq, len(history), max(non_null, default=None), (
            non_null[-1] if non_null else None
        ), lagged_values


@pytest.mark.parametrize("backwards", [False, True])
@pytest.mark.parametrize("hot_keys", [[], ["hot", None]])
def test_timeline_scans_match_reference(hot_keys, backwards, spark, side_by_side):
    def check(hot_keys, backwards):
        choice = random.Random(1).choice
        keys = [str(number) for number in range(300)] + hot_keys * 300
        values = [None] * 100 + list(range(10))
        rows = [
            (choice(keys), choice([1, 2, 2, 2, 3]), seq, choice(values))
            for seq in range(1500)
        ]
        df = create_literal_df(
            spark, rows, "key string, at bigint, seq bigint, value bigint"
        )

        timeline = Timeline.of(df, ["key"], ["at", "seq"])
        value_col = F.col("value")
        assert timeline.is_split == bool(hot_keys)
        timeline = timeline.reversed() if backwards else timeline
        timeline = timeline.running_sum(place=F.lit(1)).running_max(greatest=value_col)
        result_df = (
            timeline.last_known(known=value_col).trail("trail", value_col, 3).rows
        )

        actual = to_sorted_rows(result_df, "seq", "place", "greatest", "known", "trail")
        assert actual == in_order(compute_reference_scan(rows, backwards))

    side_by_side(check)


def test_timeline_spreads_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(60_000).selectExpr("7 AS key", "0 AS at", "id AS seq")
    numbered_df = (
        Timeline.of(skewed_df, ["key"], ["at", "seq"]).running_sum(place=F.lit(1)).rows
    )
    counts_df = numbered_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.expr("place = seq + 1"))
    )
    partition_sizes = [size for _, size in counts_df.collect()]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 20_000


@pytest.mark.parametrize(("size", "slide"), [(60, 5), (7, 3), (10, 10), (9000, 2)])
def test_sliding_windows_match_reference(size, slide, spark, side_by_side):
    def check(size, slide):
        randint = random.Random(2).randint
        events = [
            (randint(1, 4), randint(1, 6), 0, "pv", randint(-400, 400) / 2)
            for _ in range(150)
        ]
        viewers = defaultdict(list)
        for user, item, _, _, ts in events:
            for start in range(
                int((ts - size) // slide) * slide, int(ts) + slide, slide
            ):
                if start <= ts < start + size:
                    viewers[item, start + size].append(user)
        ranked_keys = sorted(
            viewers, key=lambda key: (key[1], -len(viewers[key]), key[0])
        )
        expected_top_n = [
            (end, rank, item, len(viewers[item, end]))
            for _, keys in itertools.groupby(ranked_keys, key=lambda key: key[1])
            for rank, (item, end) in zip((1, 2), keys, strict=False)
        ]

        log_df = make_log_df(spark, BEHAVIOR, events)
        window = Sliding(size * SECOND, slide * SECOND)
        user_spans_df = sliding.build_count_spans(
            log_df, window, ["item_id", "user_id"]
        )
        distinct_spans_df = sliding.build_distinct_count_spans(
            user_spans_df, ["item_id"], "user_id"
        )
        totals_df = sliding.sum_per_window(distinct_spans_df, window, ["item_id"])
        assert to_sorted_rows(
            totals_df, "item_id", "window_end", "cnt", "members"
        ) == in_order(
            (*key, len(users), len(set(users))) for key, users in viewers.items()
        )
        item_spans_df = sliding.build_count_spans(log_df, window, ["item_id"])
        assert (
            to_sorted_rows(sliding.top_n_by_count(item_spans_df, window, "item_id", 2))
            == expected_top_n
        )

    side_by_side(check)


@pytest.mark.parametrize(("size", "slide"), [(SECOND, HOUR), (HOUR, timedelta(0))])
def test_sliding_window_rejects_invalid_slide(size, slide):
    with pytest.raises(ValueError, match="slide"):
        Sliding(size, slide)


def test_connected_components_handles_chain_and_star_graphs(spark):
    chain = list(range(100, 160))
    random.Random(3).shuffle(chain)
    edges = [
        *itertools.pairwise(chain),
        *((50, leaf) for leaf in range(-20, 20)),
        (99, 99),
    ]
    components_df = connected_components(
        create_literal_df(spark, edges, "one bigint, other bigint")
    )
    expected = [(node, 100) for node in chain] + [
        (node, -20) for node in [50, *range(-20, 20)]
    ]
    assert to_sorted_rows(components_df) == sorted(expected)


def test_applying_ranking_diff_reproduces_new_ranking(spark):
    before_df = create_literal_df(
        spark, [(1, "a"), (2, "b"), (3, None)], "rank int, key string"
    )
    after_df = create_literal_df(
        spark, [(1, "a"), (2, "c"), (3, None)], "rank int, key string"
    )
    changes_df = diff_rankings(before_df, after_df)
    assert to_sorted_rows(changes_df) == [(False, 2, "b"), (True, 2, "c")]
    changelog_df = changes_df.unionByName(before_df.withColumn("is_add", F.lit(True)))
    assert to_sorted_rows(apply_changelog(changelog_df)) == to_sorted_rows(after_df)


def test_least_squares_recovers_coefficients_or_returns_none_if_singular(spark):
    features = np.random.default_rng(4).normal(size=(50, 2)) * [1, 1e6]
    rows = [(a, b, a - b, 1.0, 3 + 2 * a - 1e-6 * b) for a, b in features.tolist()]
    df = create_literal_df(
        spark, rows, "a double, b double, a_minus_b double, one double, y double"
    )
    model = fit_least_squares(df, ["a", "b"], "y")
    assert (model.intercept, *model.weights.values()) == pytest.approx((3, 2, -1e-6))
    assert fit_least_squares(df, ["a", "b", "a_minus_b"], "y") is None
    assert fit_least_squares(df, ["a", "one"], "y") is None
    assert fit_least_squares(df.limit(0), ["a"], "y") is None


@pytest.mark.parametrize(
    "slots", [SlotMapper(), SlotMapper(1000, 31), SlotMapper(2**52, 2**40 + 1)]
)
def test_slot_mapper_matches_polynomial_hash(spark, slots):
    def compute_expected_slot(user):
        slot = 0
        for character in str(user):
            slot = (slot * slots.multiplier + ord(character)) % slots.count
        return slot

    users = [0, -1, 1000, 9596, 2**63 - 1, -(2**63)]
    df = create_literal_df(spark, [(user,) for user in users], "user_id bigint")
    assert dict(df.select("user_id", slots.of("user_id")).collect()) == {
        user: compute_expected_slot(user) for user in users
    }
    assert (
        slots != SlotMapper() or Counter(map(compute_expected_slot, users))[31461] == 2
    )


def test_date_and_format_functions_ignore_session_time_zone(spark):
    # 02:30 on this date does not exist in the session time zone because of the DST transition.
    log_df = make_log_df(spark, BEHAVIOR, [(1, 1, 1, "pv", 1_710_037_800)])
    formatted_ts, utc_date, pacific_date = log_df.select(
        format_utc("ts"),
        to_local_date("ts"),
        to_local_date("ts", "America/Los_Angeles"),
    ).first()
    assert (formatted_ts, str(utc_date), str(pacific_date)) == (
        "2024-03-10 02:30:00",
        "2024-03-10",
        "2024-03-09",
    )
    assert (
        log_df.select(format_utc(day_start(utc_date, "+08:00"))).first()[0]
        == "2024-03-09 16:00:00"
    )
