"""Approximate percentiles from bounded-size sketches that are merged before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The relative rank error is at most 1 / _ACCURACY.
_ACCURACY = 10_000


def compute_percentiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    percents: Sequence[int],
    count_as: str,
) -> DataFrame:
    """Return one row per group and ``percent``, with the exact row count and an observed value."""
    estimates = F.percentile_approx(
        value_col, [percent / 100 for percent in percents], _ACCURACY
    )
    summary_df = df.groupBy(group_col).agg(
        F.count("*").alias(count_as), estimates.alias(value_col)
    )
    pairs = F.arrays_zip(F.lit(list(percents)).alias("percent"), value_col)
    exploded_df = summary_df.select(group_col, count_as, F.inline(pairs))
    return exploded_df.select(group_col, "percent", count_as, value_col)
