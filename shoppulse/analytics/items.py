"""Trending items: top-N rankings by views, view growth and view-to-purchase conversion."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.analytics.selection import complete, page_views
from shoppulse.functions.time import HOUR, MINUTE, period_number, shift
from shoppulse.operators import sliding
from shoppulse.operators.joins import asof_join
from shoppulse.operators.ranking import diff_rankings, render_reports
from shoppulse.operators.sampling import is_hot
from shoppulse.operators.sliding import Sliding
from shoppulse.session import get_shuffle_partitions

HOT_ITEM_WINDOWS = Sliding(size=HOUR, slide=5 * MINUTE)
TOP_ITEMS = 5

# Counting distinct viewers sorts four rows per view (a span, two deltas and a run), so the
# partition count is scaled up to give each task fewer views.
_SORTED_ROWS_PER_VIEW = 4


def item_view_counts(
    behavior: DataFrame, windows: Sliding = HOT_ITEM_WINDOWS
) -> DataFrame:
    """Count views per item and window."""
    return sliding.sliding_counts(page_views(behavior, "item_id"), windows, ["item_id"])


def hot_items(
    behavior: DataFrame, windows: Sliding = HOT_ITEM_WINDOWS, n: int = TOP_ITEMS
) -> DataFrame:
    """Return the ``n`` most viewed items per window, breaking ties by lowest item id."""
    spans = sliding.build_count_spans(
        page_views(behavior, "item_id"), windows, ["item_id"]
    )
    return sliding.top_n_by_count(spans, windows, "item_id", n)


def hot_items_by_category(
    behavior: DataFrame, windows: Sliding = HOT_ITEM_WINDOWS, n: int = TOP_ITEMS
) -> DataFrame:
    """Return the top ``n`` items per category and window, using each view's own ``category_id``."""
    keys = ["category_id", "item_id"]
    spans = sliding.build_count_spans(page_views(behavior, "item_id"), windows, keys)
    return sliding.top_n_by_count(spans, windows, "item_id", n, groups=["category_id"])


def hot_items_by_viewers(
    behavior: DataFrame, windows: Sliding = HOT_ITEM_WINDOWS, n: int = TOP_ITEMS
) -> DataFrame:
    """Rank items by distinct viewers, so page reloads cannot inflate the ranking.

    Few views share the same item, user and pane, so pre-aggregation saves little. Views are
    shuffled once by item and counted within each partition. Only hot keys too large for one task
    are also partitioned by user and aggregated over several shuffles.
    """

    def count_distinct_viewers(viewer_spans: DataFrame, merge: bool) -> DataFrame:
        spans = sliding.build_distinct_count_spans(
            viewer_spans, ["item_id"], "user_id", merge=merge
        )
        return sliding.levels(spans, ["item_id"]).withColumnRenamed(
            "members", "viewers"
        )

    views = page_views(behavior, "user_id", "item_id")
    num_partitions = _SORTED_ROWS_PER_VIEW * get_shuffle_partitions(
        behavior.sparkSession
    )
    is_hot_key = is_hot(views, "item_id", num_partitions)
    keys = ["item_id", "user_id"]
    hot_spans = sliding.build_count_spans(views.filter(is_hot_key), windows, keys)
    cold_spans = sliding.build_count_spans(
        views.filter(~is_hot_key), windows, keys, merge=False
    )
    cold_by_item = cold_spans.repartition(num_partitions, "item_id")
    runs = count_distinct_viewers(hot_spans, merge=True).unionByName(
        count_distinct_viewers(cold_by_item, merge=False)
    )
    ranked = sliding.top_n_per_window(
        runs, windows, [F.desc("viewers"), F.asc("item_id")], n
    )
    return ranked.select("window_end", "rank", "item_id", "viewers", "cnt")


def rising_items(
    behavior: DataFrame, windows: Sliding = HOT_ITEM_WINDOWS, n: int = TOP_ITEMS
) -> DataFrame:
    """Return the top ``n`` items by view growth since the window ending one window length earlier.

    Each view is counted a second time, shifted forward by one window length, to avoid a self-join.
    """
    shifted_ts = shift("ts", windows.size)
    spans = sliding.explode_spans(
        page_views(behavior, "item_id"),
        ["item_id"],
        sliding.span(windows.first("ts"), windows.last("ts"), cnt=1, previous_cnt=0),
        sliding.span(
            windows.first(shifted_ts), windows.last(shifted_ts), cnt=0, previous_cnt=1
        ),
    )
    runs = sliding.levels(spans, ["item_id"]).withColumn(
        "gain", F.expr("cnt - previous_cnt")
    )
    order_by = [F.desc("gain"), F.asc("item_id")]
    ranked = sliding.top_n_per_window(runs.filter("gain > 0"), windows, order_by, n)
    return ranked.select("window_end", "rank", "item_id", "cnt", "previous_cnt", "gain")


def format_item_reports(rankings: DataFrame) -> DataFrame:
    """Format each window of :func:`hot_items` as a text report."""
    return render_reports(rankings, "item_id", "item")


def ranking_changelog(
    rankings: DataFrame, slide: timedelta = HOT_ITEM_WINDOWS.slide
) -> DataFrame:
    """Return the add and retract rows that turn each window's ranking into the next window's."""
    previous_rankings = rankings.withColumn("window_end", shift("window_end", slide))
    changes = diff_rankings(previous_rankings, rankings)
    return changes.select("window_end", "is_add", "rank", "item_id", "cnt")


def ranking_streaks(
    rankings: DataFrame, slide: timedelta = HOT_ITEM_WINDOWS.slide
) -> DataFrame:
    """Summarize each streak of consecutive windows in which an item is ranked."""
    row_number = F.row_number().over(
        Window.partitionBy("item_id").orderBy("window_end")
    )
    with_streak_id = rankings.withColumn(
        "run", period_number("window_end", slide) - row_number
    )
    streaks = with_streak_id.groupBy("item_id", "run").agg(
        F.min("window_end").alias("first_window_end"),
        F.max("window_end").alias("last_window_end"),
        F.count("*").alias("window_count"),
        F.min("rank").alias("best_rank"),
        F.max("cnt").alias("peak_cnt"),
    )
    return streaks.drop("run")


def incremental_ranking_changelog(
    behavior: DataFrame, windows: Sliding = HOT_ITEM_WINDOWS, n: int = TOP_ITEMS
) -> DataFrame:
    """Return each window's top-N changelog as item counts arrive in ascending item id order.

    An item entering the ranking retracts the row at its rank, which moves down one rank and may
    displace the next row. ``arrived_item_id`` identifies the item that triggered a change and
    ``change_no`` orders the changes within a window. Replaying them yields :func:`hot_items`.
    """
    spans = sliding.build_count_spans(
        page_views(behavior, "item_id"), windows, ["item_id"]
    )
    # Ties go to the earlier item, so only the first n items with a given count can ever be ranked.
    candidates = sliding.top_n_per_window(
        sliding.levels(spans, ["item_id"]),
        windows,
        [F.asc("item_id")],
        n,
        groups=["cnt"],
    ).select(
        "window_end",
        F.col("item_id").alias("arrived_item_id"),
        F.struct((-F.col("cnt")).alias("minus_cnt"), "item_id").alias("offered_1"),
    )
    window_spec = Window.partitionBy("window_end")
    preceding_rows = window_spec.orderBy("arrived_item_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    comparisons = []
    for rank in range(1, n + 1):
        candidate = F.col(f"offered_{rank}")
        current = F.col(f"held_{rank}")
        next_candidate = F.when(current.isNotNull(), F.greatest(candidate, current))
        candidates = candidates.withColumn(
            f"held_{rank}", F.min(candidate).over(preceding_rows)
        )
        candidates = candidates.withColumn(f"offered_{rank + 1}", next_candidate)
        comparisons.append(
            F.struct(
                F.lit(rank).alias("rank"),
                candidate.alias("offered"),
                current.alias("held"),
            )
        )

    updates = candidates.select(
        "window_end", "arrived_item_id", F.inline(F.array(*comparisons))
    ).filter("offered IS NOT NULL AND (held IS NULL OR offered < held)")
    retract_and_add = F.create_map(F.lit(False), "held", F.lit(True), "offered")
    changes = updates.select(
        "*", F.explode(retract_and_add).alias("is_add", "entry")
    ).filter("entry IS NOT NULL")
    change_no = F.row_number().over(
        window_spec.orderBy("arrived_item_id", "rank", "is_add")
    )
    return changes.select(
        "window_end",
        change_no.alias("change_no"),
        "arrived_item_id",
        "is_add",
        "rank",
        "entry.item_id",
        (-F.col("entry.minus_cnt")).alias("cnt"),
    )


def view_to_buy_conversion(
    behavior: DataFrame, within: timedelta = 15 * MINUTE
) -> DataFrame:
    """Compute each item's share of views where the viewer bought it less than ``within`` later."""
    join_keys = ["user_id", "item_id"]
    events = complete(behavior.filter("behavior IN ('pv', 'buy')"), *join_keys, "ts")
    with_next_purchase = asof_join(
        events, join_keys, F.col("behavior") == "buy", following="purchase"
    )
    counts = with_next_purchase.groupBy("item_id").agg(
        F.count("*").alias("view_count"),
        F.count_if(F.col("purchase.ts") < shift("ts", within)).alias("converted"),
    )
    return counts.withColumn("conversion_rate", F.expr("converted / view_count"))
