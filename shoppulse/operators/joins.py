"""Skew-tolerant joins on key and time that avoid a per-key Cartesian product."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.functions.time import MICROSECOND, period_number, shift
from shoppulse.operators.sampling import sample_distinct_tuples
from shoppulse.operators.timeline import Timeline
from shoppulse.operators.tumbling import CLOCK_COL
from shoppulse.session import get_shuffle_partitions

_SALTS_PER_PARTITION = 4
_SAMPLES_PER_SALT = 10
_SKEW_SALTS_PER_PARTITION = 16
_MAX_SKEW_SALTS = 2000


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_cols: tuple[str, str],
    bounds: tuple[timedelta, timedelta],
) -> DataFrame:
    """Join rows on ``key`` where right time minus left time is within ``bounds``, inclusive.

    A time bucket is added to the join key, which distributes a hot key across tasks and compares
    only rows that are close in time. For batch inputs, skewed buckets are also salted. Streaming
    inputs need a watermarked ``clock`` column: a range condition on both clocks tells Spark how
    long to retain each side's state.
    """
    (left_ts, right_ts), (lower, upper) = time_cols, bounds
    if lower > upper:
        raise ValueError(f"the lower bound {lower} is above the upper bound {upper}")
    period = max(upper - lower, MICROSECOND)
    probe_periods = F.sequence(
        *(period_number(shift(left_ts, bound), period) for bound in bounds)
    )
    left_df = left.withColumnRenamed(CLOCK_COL, "_left_clock").withColumn(
        "_period", F.explode(probe_periods)
    )
    right_df = right.withColumnsRenamed({key: "_right_key", CLOCK_COL: "_right_clock"})
    right_period = period_number(right_ts, period)
    condition = (
        (F.col(key) == F.col("_right_key"))
        & (F.col("_period") == right_period)
        & F.col(right_ts).between(shift(left_ts, lower), shift(left_ts, upper))
    )
    if CLOCK_COL in left.columns:
        max_offset = F.lit(max(abs(lower), abs(upper)))
        left_clock = F.col("_left_clock")
        condition &= F.col("_right_clock").between(
            left_clock - max_offset, left_clock + max_offset
        )
    else:
        # Cast to a common type: equal keys of different types (int, bigint) hash differently.
        key_type = left.select(key).union(right.select(key)).schema[0].dataType
        cells = (
            F.xxhash64(F.col(key).cast(key_type), "_period"),
            F.xxhash64(F.col("_right_key").cast(key_type), right_period),
        )
        left_salts, right_salts = _estimate_salt_counts([left_df, right_df], cells)
        if left_salts or right_salts:
            left_df = _salt_skewed_cells(
                left_df, "_piece", cells[0], cut=left_salts, copied=right_salts
            )
            right_df = _salt_skewed_cells(
                right_df, "_right_piece", cells[1], cut=right_salts, copied=left_salts
            )
            condition &= F.col("_piece") == F.col("_right_piece")
    joined_df = left_df.join(right_df, condition).drop("_piece", "_right_piece")
    return joined_df.drop("_period", "_right_key", "_left_clock", "_right_clock")


def _estimate_salt_counts(
    sides: Sequence[DataFrame], cells: Sequence[Column]
) -> list[dict[int, int]]:
    """Estimate, per join side, the salt count for each skewed cell (a hash of key and period).

    A cell that is skewed on both sides is salted on the side with more rows.
    """
    num_salts = min(
        get_shuffle_partitions(sides[0].sparkSession) * _SKEW_SALTS_PER_PARTITION,
        _MAX_SKEW_SALTS,
    )
    left, right = (
        df.select(cell, F.lit(side), F.xxhash64(*df.columns)).toDF(
            "cell", "side", "row"
        )
        for side, (df, cell) in enumerate(zip(sides, cells, strict=True))
    )
    cols = [*map(F.col, left.columns)]
    sample = sample_distinct_tuples(
        left.union(right), cols, num_salts * _SAMPLES_PER_SALT
    )
    salt_counts: list[dict[int, int]] = [{}, {}]
    for (cell, side), count in Counter(sorted(row[:2] for row in sample)).most_common():
        if count >= 2 * _SAMPLES_PER_SALT and cell not in salt_counts[1 - side]:
            salt_counts[side][cell] = count // _SAMPLES_PER_SALT
    return salt_counts


def _salt_skewed_cells(
    df: DataFrame,
    salt_col: str,
    cell: Column,
    cut: dict[int, int],
    copied: dict[int, int],
) -> DataFrame:
    """Assign one salt to each row in ``cut`` cells; replicate rows in ``copied`` cells to all salts."""
    salt = F.pmod(F.xxhash64(*df.columns), _lookup_salt_count(cut, cell))
    return df.withColumn(
        salt_col,
        F.explode(F.sequence(salt, salt + _lookup_salt_count(copied, cell) - 1)),
    )


def _lookup_salt_count(salt_counts: dict[int, int], cell: Column) -> Column:
    if not salt_counts:
        return F.lit(1)
    lookup = F.map_from_arrays(
        F.lit(list(salt_counts)), F.lit(list(salt_counts.values()))
    )
    return F.when(cell.isin(*salt_counts), lookup[cell]).otherwise(1)


def asof_join(
    events: DataFrame,
    keys: Sequence[str],
    is_target: Column,
    following: str,
    preceding: str | None = None,
    target_columns: Sequence[str] = (),
) -> DataFrame:
    """Join each non-target event to the nearest targets with the same key, with no time limit.

    ``events`` contains both sides and must have ``ts`` and a ``seq`` that is unique per side. The
    ``following`` struct holds the ``ts`` and ``target_columns`` of the first target at or after the
    event; the optional ``preceding`` struct holds those of the last target strictly before it. Both
    sides are scanned as one sorted sequence, so no candidate pairs are generated.
    """
    tagged_df = events.withColumn("_side", F.when(is_target, 1).otherwise(0))
    target = F.when(F.col("_side") == 1, F.struct("ts", *target_columns))
    timeline = Timeline.of(tagged_df, keys, ["ts", "_side", "seq"])
    if preceding:
        timeline = timeline.last_known(**{preceding: target})
    timeline = timeline.reversed().last_known(**{following: target})
    return timeline.rows.filter("_side = 0").drop("_side")


def with_group_totals(
    df: DataFrame,
    key: str,
    salt_by: str,
    agg_func: Callable[[Column], Column],
    **values: Column,
) -> DataFrame:
    """Add the per-key sum, minimum or maximum of ``values`` to each row.

    The key is salted with a hash of ``salt_by`` for both the aggregation and the join back.
    """
    num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(num_salts)))
    key_window = Window.partitionBy(key)
    totals_df = salted_df.groupBy(key, "_salt").agg(
        *(
            agg_func(agg_func(value)).over(key_window).alias(name)
            for name, value in values.items()
        )
    )
    return salted_df.join(totals_df, [key, "_salt"]).drop("_salt")
