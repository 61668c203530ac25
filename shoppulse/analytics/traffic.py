"""Site traffic metrics: page views and unique visitors, exact or approximated in fixed memory."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.analytics.selection import page_views
from shoppulse.functions import visitors
from shoppulse.functions.time import (
    HOUR,
    SHOP_TIMEZONE,
    to_local_date,
    shift,
    window_end,
)
from shoppulse.functions.visitors import SlotMapper
from shoppulse.operators import sliding
from shoppulse.operators.sliding import Sliding
from shoppulse.operators.tumbling import (
    salted_counts,
    group_by_tumbling_window,
    tumbling_counts,
    tumbling_distinct_counts,
)

DEFAULT_SLOTS = SlotMapper()
CANDIDATE_SLOT_COUNTS = (2**10, 2**14, 2**18, 2**29)


def to_metric(counts: DataFrame, metric: str) -> DataFrame:
    """Convert per-window counts to the common traffic metric schema."""
    return counts.select(F.lit(metric).alias("metric"), "window_end", "cnt")


def hourly_page_views(behavior: DataFrame, window_size: timedelta = HOUR) -> DataFrame:
    """Count site-wide page views per window."""
    return to_metric(tumbling_counts(page_views(behavior), window_size), "pv")


def hourly_page_views_salted(
    behavior: DataFrame, window_size: timedelta = HOUR, num_salts: int = 10
) -> DataFrame:
    """Count page views per window, spreading partial counts over ``num_salts`` reducers."""
    return to_metric(salted_counts(page_views(behavior), window_size, num_salts), "pv")


def hourly_unique_visitors(
    behavior: DataFrame, window_size: timedelta = HOUR
) -> DataFrame:
    """Compute the exact number of unique visitors per window."""
    return to_metric(
        tumbling_distinct_counts(
            page_views(behavior, "user_id"), window_size, "user_id"
        ),
        "uv",
    )


def slot_counts_by_page(
    views: DataFrame, window_size: timedelta, slot_mapper: SlotMapper
) -> DataFrame:
    """Count occupied slots per window and bitmap page, using one bit of state per slot."""
    with_slot = views.withColumn("slot", slot_mapper.of("user_id"))
    by_bitmap_page = group_by_tumbling_window(
        with_slot, window_size, [visitors.slot_page(F.col("slot"))]
    )
    return by_bitmap_page.agg(
        visitors.count_occupied_slots(F.col("slot")).alias("cnt")
    ).drop("window")


def total_slot_counts(bitmap_page_counts: DataFrame) -> DataFrame:
    """Sum the output of :func:`slot_counts_by_page` into a visitor count per window."""
    return to_metric(
        bitmap_page_counts.groupBy("window_end").agg(F.sum("cnt").alias("cnt")), "uv"
    )


def hourly_unique_visitors_bitmap(
    behavior: DataFrame,
    window_size: timedelta = HOUR,
    slot_mapper: SlotMapper = DEFAULT_SLOTS,
) -> DataFrame:
    """Count occupied bitmap slots per window, a fixed-memory lower bound on unique visitors."""
    return total_slot_counts(
        slot_counts_by_page(page_views(behavior, "user_id"), window_size, slot_mapper)
    )


def running_unique_visitors(
    behavior: DataFrame,
    window_size: timedelta = HOUR,
    slot_mapper: SlotMapper = DEFAULT_SLOTS,
    prior_result: DataFrame | None = None,
) -> DataFrame:
    """Return the first view per window and ``slot``, with the running slot count as ``cnt``.

    ``prior_result`` is this function's output for the preceding part of the log. A window has at
    most one row per slot, regardless of traffic volume.
    """
    keys = ["window_end", "slot"]
    views = page_views(behavior, "user_id")
    first_views = group_by_tumbling_window(
        views, window_size, [slot_mapper.of("user_id")]
    ).agg(F.min("seq").alias("seq"))
    prior_count = F.lit(0)
    if prior_result is not None:
        prior_totals = prior_result.groupBy("window_end").agg(
            F.max("cnt").alias("taken")
        )
        first_views = first_views.join(prior_result, keys, "left_anti").join(
            prior_totals, "window_end", "left"
        )
        prior_count = F.zeroifnull("taken")
    row_number = F.row_number().over(Window.partitionBy("window_end").orderBy("seq"))
    return first_views.select(
        "seq", *keys, (row_number.cast("bigint") + prior_count).alias("cnt")
    )


def bitmap_size_accuracy(
    behavior: DataFrame, slot_counts: Sequence[int] = CANDIDATE_SLOT_COUNTS
) -> DataFrame:
    """Count the visitors missed due to hash collisions, per hour and slot count.

    Each user is hashed once, modulo the least common multiple of ``slot_counts``, and the slot for
    each bitmap size is derived from that hash.
    """
    users = (
        page_views(behavior, "user_id")
        .select(window_end("ts", HOUR), "user_id")
        .distinct()
    )
    hashed = users.select(
        "window_end", SlotMapper(math.lcm(*slot_counts)).of("user_id")
    )
    candidate_sizes = F.explode(F.lit(list(slot_counts)).cast("array<bigint>"))
    with_slot_count = hashed.withColumn("slot_count", candidate_sizes)
    with_slot = with_slot_count.withColumn("slot", F.expr("slot % slot_count"))
    users_per_slot = with_slot.groupBy("window_end", "slot_count", "slot").count()
    counts = users_per_slot.groupBy("window_end", "slot_count").agg(
        F.sum("count").alias("exact_uv"), F.count("*").alias("slot_uv")
    )
    return counts.withColumn("missed", F.expr("exact_uv - slot_uv"))


def sliding_traffic(user_spans: DataFrame, windows: Sliding) -> DataFrame:
    """Compute views (``pv``) and exact unique visitors (``uv``) per window from per-user spans."""
    totals = sliding.sum_per_window(
        sliding.build_distinct_count_spans(user_spans, [], "user_id"), windows, []
    )
    return totals.withColumnsRenamed({"cnt": "pv", "members": "uv"})


def new_and_returning_visitors(
    behavior: DataFrame, zone: str = SHOP_TIMEZONE
) -> DataFrame:
    """Count each day's unique, new and returning visitors, and those also seen the day before."""
    visits = (
        page_views(behavior, "user_id")
        .select("user_id", to_local_date("ts", zone))
        .distinct()
    )
    prev_visit_day = F.lag("day").over(Window.partitionBy("user_id").orderBy("day"))
    visit_gaps = visits.withColumn("days_away", F.datediff("day", prev_visit_day))
    return visit_gaps.groupBy("day").agg(
        F.count("*").alias("uv"),
        F.count_if(F.col("days_away").isNull()).alias("new_visitors"),
        F.count("days_away").alias("returning_visitors"),
        F.count_if(F.col("days_away") == 1).alias("from_previous_day"),
    )


def visitor_sketches(
    views: DataFrame, window_size: timedelta, keys: Sequence[str] = ()
) -> DataFrame:
    """Build a bounded-size, mergeable HyperLogLog ``sketch`` of visitors per window and key."""
    sketch = visitors.visitor_sketch("user_id").alias("sketch")
    return group_by_tumbling_window(views, window_size, keys).agg(sketch).drop("window")


def roll_up_category_sketches(
    hourly_sketches: DataFrame, zone: str = SHOP_TIMEZONE
) -> DataFrame:
    """Estimate unique visitors per category and day; a null day holds the all-time estimate.

    ``hourly_sketches`` holds :func:`visitor_sketches` per hour and category. Each hour is assigned
    to the day on which it starts.
    """
    with_day = hourly_sketches.withColumn(
        "day", to_local_date(shift("window_end", -HOUR), zone)
    )
    grouped = with_day.groupingSets(
        [["category_id", "day"], ["category_id"]], "category_id", "day"
    )
    merged = grouped.agg(F.hll_union_agg("sketch").alias("sketch"))
    estimate = visitors.estimate_visitors(F.col("sketch"))
    return merged.select("category_id", "day", estimate.alias("uv_estimate"))
