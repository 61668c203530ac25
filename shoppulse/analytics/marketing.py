"""App marketing analytics: event counts and install funnels per channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.analytics.selection import complete, promotions
from shoppulse.functions.time import HOUR, SECOND
from shoppulse.operators.sliding import Sliding, sliding_counts
from shoppulse.operators.timeline import Timeline
from shoppulse.operators.tumbling import tumbling_counts

MARKETING_WINDOWS = Sliding(size=HOUR, slide=5 * SECOND)
DIMENSION_COLUMNS = ("channel", "behavior")
TOTAL_LABEL = "total"

# Funnel steps in order, mapping each logged behaviour to its user count column.
FUNNEL_STEPS = {
    "CLICK": "clicked",
    "DOWNLOAD": "downloaded",
    "INSTALL": "installed",
    "UNINSTALL": "uninstalled",
}


def channel_behavior_counts(
    marketing: DataFrame, windows: Sliding = MARKETING_WINDOWS
) -> DataFrame:
    """Count events per channel, behaviour and window, excluding uninstalls."""
    return sliding_counts(promotions(marketing), windows, DIMENSION_COLUMNS)


def to_total_counts(counts: DataFrame) -> DataFrame:
    """Project per-window totals to the schema of :func:`channel_behavior_counts`."""
    return counts.select(
        *(F.lit(TOTAL_LABEL).alias(name) for name in DIMENSION_COLUMNS),
        "window_end",
        "cnt",
    )


def marketing_total_counts(
    marketing: DataFrame, windows: Sliding = MARKETING_WINDOWS
) -> DataFrame:
    """Count all events per window, excluding uninstalls."""
    return to_total_counts(sliding_counts(promotions(marketing), windows))


def marketing_rollup(marketing: DataFrame) -> DataFrame:
    """Roll up hourly counts at three levels: ``detail``, ``channel`` subtotal and ``total``."""
    group_cols = ["window_end", *DIMENSION_COLUMNS]
    detail_counts = tumbling_counts(promotions(marketing), HOUR, DIMENSION_COLUMNS)
    rollup = detail_counts.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(
        F.sum("cnt").alias("cnt"),
        (F.grouping("channel") == 1).alias("all_channels"),
        (F.grouping("behavior") == 1).alias("all_behaviors"),
    )
    all_channels = F.col("all_channels")
    all_behaviors = F.col("all_behaviors")
    level = (
        F.when(all_channels, TOTAL_LABEL)
        .when(all_behaviors, "channel")
        .otherwise("detail")
    )
    return rollup.select(
        "window_end",
        level.alias("level"),
        F.when(all_channels, TOTAL_LABEL).otherwise(F.col("channel")).alias("channel"),
        F.when(all_behaviors, TOTAL_LABEL)
        .otherwise(F.col("behavior"))
        .alias("behavior"),
        "cnt",
    )


def install_funnel(marketing: DataFrame) -> DataFrame:
    """Count users per channel who reach each step of :data:`FUNNEL_STEPS` without skipping any.

    An event counts towards its step only if the previous step was reached at or before its time.
    """
    keys = ["user_id", "channel"]
    step = F.array_position(F.lit(list(FUNNEL_STEPS)), F.col("behavior")).alias("step")
    funnel_events = complete(marketing, "user_id", "ts").filter(
        F.col("behavior").isin(*FUNNEL_STEPS)
    )
    timeline = Timeline.of(
        funnel_events.select(*keys, "ts", step).distinct(), keys, ["ts", "step"]
    )
    *prerequisite_cols, final_col = FUNNEL_STEPS.values()
    reaches_step = F.col("step") == 1
    for next_step, step_col in enumerate(prerequisite_cols, start=2):
        timeline = timeline.running_max(**{step_col: reaches_step})
        reaches_step = F.col(step_col) & (F.col("step") == next_step)

    flagged_events = timeline.rows.withColumn(final_col, reaches_step)
    user_steps = flagged_events.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in FUNNEL_STEPS.values())
    )
    step_counts = (F.count_if(name).alias(name) for name in FUNNEL_STEPS.values())
    return user_steps.filter("clicked").groupBy("channel").agg(*step_counts)
