"""Test physical plan structure, and sketch accuracy at sizes where results are approximate."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from shoppulse.analytics import pages as page_analytics
from shoppulse.functions.visitors import estimate_visitors, visitor_sketch
from shoppulse.plans import (
    ads,
    items,
    logins,
    marketing,
    orders,
    overview,
    pages,
    payments,
)
from shoppulse.streaming.job import StreamJob

UNSCALABLE_OPERATOR_PATTERN = (
    "CartesianProduct|NestedLoop|SinglePartition|Python|Arrow|Pandas"
)


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.mark.parametrize(
    "query",
    [
        items.hot_items_by_viewers,
        items.hot_items_live_retractions,
        items.view_to_buy_conversion,
        pages.hot_pages_revisions,
        orders.payments_without_order,
        payments.pay_receipt_interval_join,
        payments.reconcile_payments,
        overview.hourly_operations_board,
        overview.out_of_order_audit,
    ],
)
def test_query_plan_has_no_cross_join_single_partition_or_python_udf(
    query, spark, sample
):
    plan = get_query_plan(query(spark, sample))
    assert not re.search(UNSCALABLE_OPERATOR_PATTERN, plan)


@pytest.mark.parametrize(
    "job",
    [
        items.hot_items_sql_job,
        logins.login_fail_bursts,
        orders.order_timeout_job,
        payments.pay_receipt_join_job,
    ],
)
def test_job_output_plan_has_no_unscalable_operators(
    job, narrow_spark, sample, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        StreamJob,
        "publish",
        lambda _job, _table, df, *_: plans.append(get_query_plan(df)),
    )
    job(narrow_spark, sample)
    assert plans and not any(
        re.search(UNSCALABLE_OPERATOR_PATTERN, plan) for plan in plans
    )


def test_hot_items_uses_column_pruning_and_predicate_pushdown(spark, sample):
    plan = get_query_plan(items.hot_items(spark, sample))
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts:timestamp>" in plan
    assert "EqualTo(behavior,pv)" in plan


def test_click_cap_is_applied_before_shuffle(spark, sample):
    assert "row_number(), 100, Partial" in get_query_plan(
        ads.cap_ad_clicks(spark, sample)
    )


def test_overlapping_windows_are_expanded_after_last_shuffle(spark, sample):
    plan_tree = get_query_plan(marketing.channel_behavior_counts(spark, sample)).split(
        "\n\n"
    )[0]
    assert "Expand" not in plan_tree and plan_tree.count("Exchange") == 2
    assert plan_tree.index("Generate") < plan_tree.index("Exchange")


def test_visitor_sketch_is_compact_accurate_and_ignores_duplicates(spark):
    def get_estimate_and_size(num_rows, num_partitions):
        users_df = spark.range(0, num_rows, 1, num_partitions).select(
            (F.col("id") % 1_000_000).alias("user")
        )
        sketch = visitor_sketch("user")
        return tuple(users_df.agg(estimate_visitors(sketch), F.length(sketch)).first())

    estimate, sketch_bytes = get_estimate_and_size(1_000_000, 1)
    assert estimate == pytest.approx(1_000_000, rel=0.05) and sketch_bytes < 17_000
    assert get_estimate_and_size(2_500_000, 7)[0] == estimate


def test_frequent_pages_finds_heavy_hitters_in_high_cardinality_data(spark):
    url_expr = (
        "CASE WHEN id % 1000 < 10 THEN '/one-percent' WHEN id % 1000 < 14 THEN '/too-rare' "
        "ELSE concat('/', id) END AS url"
    )
    access_df = spark.range(400_000).selectExpr(
        "timestamp_seconds(0) AS ts", "'GET' AS method", url_expr
    )
    (page,) = page_analytics.frequent_pages(access_df).collect()
    assert page.url == "/one-percent" and abs(page.cnt_estimate - 4000) <= 2000
