"""Sampling helpers that the skew-tolerant operators use to detect hot keys in large tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SAMPLES_PER_PARTITION = 80
_MAX_SAMPLES = 200_000
_MAX_HOT_KEYS = 20_000


def sample_distinct_tuples(
    df: DataFrame, numeric_cols: Sequence[Column], size: int
) -> list[tuple[int, ...]]:
    """Uniformly sample up to ``size`` distinct tuples of ``numeric_cols`` in a single scan.

    Tuples are hashed into ``size`` buckets, and each bucket keeps the tuple with the minimum hash.
    This needs no upfront row count and gives the same sample regardless of partitioning.
    """
    tuple_hash = F.xxhash64(*numeric_cols)
    grouped = df.groupBy(F.pmod(tuple_hash, F.lit(size)).alias("slot"))
    sample_df = grouped.agg(*(F.min_by(col, tuple_hash) for col in numeric_cols))
    return [tuple(row) for row in sample_df.drop("slot").collect()]


def is_hot(df: DataFrame, key: str, num_partitions: int) -> Column:
    """Return a predicate for non-null keys estimated to fill over a quarter of an average partition.

    Duplicate rows are all counted. The hot keys are embedded in the plan as literals, so the
    predicate and its negation split the rows exactly, regardless of the sample.
    """
    sample_size = min(num_partitions * _SAMPLES_PER_PARTITION, _MAX_SAMPLES)
    indexed_df = df.select(key, F.monotonically_increasing_id().alias("_row"))
    sample = sample_distinct_tuples(
        indexed_df, [F.col(key), F.col("_row")], sample_size
    )
    key_counts = Counter(value for value, _ in sample).most_common(_MAX_HOT_KEYS)
    return F.col(key).isin(
        [
            value
            for value, count in key_counts
            if count > sample_size / (4 * num_partitions)
        ]
    )
