"""A salted join that mitigates data skew by spreading each hot key across multiple tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.frames import broadcast_if_small, materialize, temp_column_name

# Expected number of sampled rows for a key with enough rows to fill one task.
_SAMPLES_PER_TASK = 200


def hot_keys(
    sample_df: DataFrame, keys: list[str], num_tasks: Column
) -> DataFrame | None:
    """Return the keys whose ``num_tasks`` aggregate exceeds one, or None if there are none.

    The result is materialized, and its last column is the number of salts for each key.
    """
    count_col = temp_column_name()
    hot_df = materialize(
        sample_df.groupBy(keys)
        .agg(F.ceil(num_tasks).alias(count_col))
        .filter(F.col(count_col) > 1)
    )
    return None if hot_df.isEmpty() else broadcast_if_small(hot_df)


def salted(
    df: DataFrame, lookup_df: DataFrame, hot_df: DataFrame | None, row_hash: Column
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt ``df`` by ``row_hash`` and replicate the rows of ``lookup_df`` once per salt.

    Returns both DataFrames and the additional join keys.
    """
    if hot_df is None:
        return df, lookup_df, []
    (*keys, count_col), salt_col = hot_df.columns, temp_column_name()
    num_salts = F.coalesce(count_col, F.lit(1))
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_df = (
        df.join(hot_df, keys, "left")
        .withColumn(salt_col, F.pmod(row_hash, num_salts))
        .drop(count_col)
    )
    replicated_df = (
        lookup_df.join(hot_df, keys, "left")
        .withColumn(salt_col, all_salts)
        .drop(count_col)
    )
    return salted_df, replicated_df, [salt_col]


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], rows_per_task: int
) -> DataFrame:
    """Left join ``df`` to ``lookup_df`` on ``keys``, salting the hot keys.

    Each key gets one salt per ``rows_per_task`` rows. Row counts are estimated from a sample,
    which affects only the partitioning and never the join result.
    """
    fraction = min(_SAMPLES_PER_TASK / rows_per_task, 1.0)
    hot_df = hot_keys(
        df.sample(fraction, seed=0), keys, F.count("*") / (fraction * rows_per_task)
    )
    salted_df, replicated_df, salt_cols = salted(
        df, lookup_df, hot_df, F.xxhash64(*df.columns)
    )
    return salted_df.join(replicated_df, [*keys, *salt_cols], "left").drop(*salt_cols)
