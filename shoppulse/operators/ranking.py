"""Top-n ranking per group, with text report and changelog output formats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.functions.time import format_utc
from shoppulse.session import get_shuffle_partitions


def top_n(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based ``rank`` column.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark pushes the filter down
    as a per-task limit before the shuffle, so a large group is never sent whole to one partition.
    For larger ``n``, rows are first ranked within salted subgroups.
    """
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = F.pmod(
            F.xxhash64(*df.columns), F.lit(get_shuffle_partitions(df.sparkSession))
        )
        partial_rank = F.row_number().over(
            Window.partitionBy(*group_cols, salt).orderBy(*order_by)
        )
        df = df.withColumn("rank", partial_rank).filter(F.col("rank") <= n)
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def render_reports(rankings: DataFrame, key: str, label: str) -> DataFrame:
    """Render each window's short ranking as text: the window end in UTC, then one line per rank."""
    line = F.concat(
        F.lit("No. "), "rank", F.lit(f": {label} = "), key, F.lit(", views = "), "cnt"
    )
    lines = F.sort_array(F.collect_list(F.struct("rank", line.alias("line"))))["line"]
    heading = F.concat(F.lit("Window end: "), format_utc("window_end"))
    return rankings.groupBy("window_end").agg(
        F.concat_ws("\n", heading, lines).alias("report")
    )


def _sum_signed_changes(changelog: DataFrame) -> DataFrame:
    data_cols = [name for name in changelog.columns if name != "is_add"]
    sign = F.when(F.col("is_add"), 1).otherwise(-1)
    return changelog.groupBy(*data_cols).agg(F.sum(sign).alias("balance"))


def diff_rankings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the add and retract rows, flagged by ``is_add``, that turn ``before`` into ``after``."""
    combined_df = before.withColumn("is_add", F.lit(False)).unionByName(
        after.withColumn("is_add", F.lit(True))
    )
    changed_df = _sum_signed_changes(combined_df).filter("balance != 0")
    return changed_df.select((F.col("balance") > 0).alias("is_add"), *after.columns)


def compact_changelog(changelog: DataFrame) -> DataFrame:
    """Remove pairs of add and retract rows that cancel each other out."""
    net_changes_df = _sum_signed_changes(changelog)
    add_flags = F.array_repeat(F.col("balance") > 0, F.abs("balance").cast("int"))
    return net_changes_df.withColumn("is_add", F.explode(add_flags)).select(
        *changelog.columns
    )


def apply_changelog(changelog: DataFrame) -> DataFrame:
    """Return the rows that remain after applying all adds and retractions."""
    return _sum_signed_changes(changelog).filter("balance > 0").drop("balance")
