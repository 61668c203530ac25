"""Skew-tolerant window functions (running totals, lag/lead) that spread hot keys across tasks.

A window partitioned only by key sends all of a key's rows to one task. This module detects hot
keys by sampling and range-partitions each of them by its sort order. The window is evaluated per
range, and state from the preceding ranges is joined in as a single summary row. Boundaries may
fall between rows with equal timestamps, so even heavily duplicated rows are distributed.

If there are no hot keys, the plan is a single regular window.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shoppulse.operators.sampling import sample_distinct_tuples
from shoppulse.session import get_shuffle_partitions

# The range count bounds the sample size, the boundary list and every broadcast in this module.
MAX_RANGES = 20_000
_RANGES_PER_PARTITION = 16
_SAMPLES_PER_RANGE = 10

_IS_HOT_COL = "_hot"
_RANGE_COL = "_range"
_PART_COL = "_part"


@dataclass(frozen=True)
class Timeline:
    """Rows in a fixed order within each key. Every method adds columns and keeps all rows."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    is_split: bool
    _descending: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
    ) -> Timeline:
        """Create a timeline of ``df`` partitioned by ``keys``, or ordered globally if empty.

        ``order_cols`` must be non-null integers or timestamps that uniquely order each key's rows.
        This triggers one lightweight sampling job that reads only the key and order columns.
        """
        key_hash = F.xxhash64(*keys) if keys else F.lit(0)
        dtypes = dict(df.dtypes)
        order_exprs = (
            F.unix_micros(c) if dtypes[c] == "timestamp" else F.col(c)
            for c in order_cols
        )
        sort_cols = [col.cast("bigint") for col in (key_hash, *order_exprs)]
        boundaries = _choose_range_boundaries(df, sort_cols)
        if boundaries:
            range_index = _find_range_index(
                F.col("_at"), sorted(itertools.chain(*boundaries.values()))
            )
            df = df.withColumn(_IS_HOT_COL, key_hash.isin(*boundaries))
            df = df.withColumn(
                "_at", F.when(F.col(_IS_HOT_COL), _encode_sort_key(sort_cols))
            )
            df = df.withColumn(_RANGE_COL, range_index).drop("_at")
        return cls(df, keys, order_cols, is_split=bool(boundaries))

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far, excluding internal ones."""
        return self._rows.drop(_IS_HOT_COL, _RANGE_COL)

    def reversed(self) -> Timeline:
        """Reverse the sort order so that window functions look ahead instead of back."""
        return replace(self, _descending=not self._descending)

    def running_sum(self, **values: Column) -> Timeline:
        """Add the cumulative sum of each value, including the current row."""
        return self._running(
            values, F.sum, F.sum, lambda local, carry: local + F.zeroifnull(carry)
        )

    def running_max(self, **values: Column) -> Timeline:
        """Add the cumulative maximum of each value, including the current row."""
        return self._running(values, F.max, F.max, F.greatest)

    def last_known(self, **values: Column) -> Timeline:
        """Forward-fill each value with the last non-null up to and including the current row."""
        last_by = F.min_by if self._descending else F.max_by

        def last_non_null(value: Column) -> Column:
            return last_by(value, F.when(value.isNotNull(), F.struct(*self._order)))

        return self._running(
            values, lambda value: F.last(value, True), last_non_null, F.coalesce
        )

    def previous(self, name: str, value: Column) -> Timeline:
        """Add the previous row's value, or null for a key's first row."""
        lagged = self.trail(name, value, 1)
        return replace(lagged, _rows=lagged._rows.withColumn(name, F.get(name, 0)))

    def trail(self, name: str, value: Column, length: int) -> Timeline:
        """Add a null-padded array of the previous ``length`` rows' values, nearest first."""
        local_window = self._window()
        lags = F.array(
            *(
                F.lag(value, offset).over(local_window)
                for offset in range(1, length + 1)
            )
        )
        if not self.is_split:
            return replace(self, _rows=self._rows.withColumn(name, lags))

        reverse_row_number = F.row_number().over(self.reversed()._window())
        range_tails = (
            self._hot_rows()
            .select(
                *self._keys,
                _RANGE_COL,
                reverse_row_number.alias("_from_end"),
                value.alias("_value"),
            )
            .filter(F.col("_from_end") <= length)
        )
        range_sort_key = F.col(_RANGE_COL) if self._descending else -F.col(_RANGE_COL)
        entries = F.collect_list(F.struct(range_sort_key, "_from_end", "_value"))
        preceding_entries = F.collect_list(entries).over(
            self._across_ranges().rowsBetween(-length, -1)
        )
        carry_df = range_tails.groupBy(*self._keys, _RANGE_COL).agg(
            F.sort_array(F.flatten(preceding_entries))["_value"].alias("_before")
        )
        df = self._rows.withColumns(
            {name: lags, "_known": F.row_number().over(local_window) - 1}
        )
        padding = F.array_repeat(F.lit(None), length)
        combined_lags = F.concat(
            F.slice(name, 1, F.col("_known")), F.col("_before"), padding
        )
        filled_lags = F.when(
            F.col("_known") < length, F.slice(combined_lags, 1, length)
        )
        df = self._with_carried(df, carry_df).withColumn(
            name, F.coalesce(filled_lags, name)
        )
        return replace(self, _rows=df.drop("_known", "_before"))

    def _running(
        self,
        values: Mapping[str, Column],
        window_fn: Callable[[Column], Column],
        range_agg_fn: Callable[[Column], Column],
        combine_fn: Callable[[Column, Column], Column],
    ) -> Timeline:
        cumulative_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        df = self._rows.withColumns(
            {
                name: window_fn(value).over(cumulative_window)
                for name, value in values.items()
            }
        )
        if not self.is_split:
            return replace(self, _rows=df)

        carry_cols = {name: f"_before_{name}" for name in values}
        preceding_ranges = self._across_ranges().rowsBetween(
            Window.unboundedPreceding, -1
        )
        carry_exprs = (
            window_fn(range_agg_fn(value))
            .over(preceding_ranges)
            .alias(carry_cols[name])
            for name, value in values.items()
        )
        carry_df = self._hot_rows().groupBy(*self._keys, _RANGE_COL).agg(*carry_exprs)
        df = self._with_carried(df, carry_df).withColumns(
            {name: combine_fn(F.col(name), F.col(carry_cols[name])) for name in values}
        )
        return replace(self, _rows=df.drop(*carry_cols.values()))

    def _sorted(self, names: Sequence[str]) -> list[Column]:
        return [F.desc(name) if self._descending else F.asc(name) for name in names]

    def _window(self) -> WindowSpec:
        # Partitioning by the hot-key flag lets Spark push filters on it below the window's shuffle.
        partition_cols = (
            [*self._keys, _IS_HOT_COL, _RANGE_COL] if self.is_split else self._keys
        )
        return Window.partitionBy(*partition_cols).orderBy(*self._sorted(self._order))

    def _across_ranges(self) -> WindowSpec:
        # One row per range fits in one task; the constant avoids Spark's single-partition warning.
        partition_cols = self._keys or [F.col(_RANGE_COL) >= 0]
        return Window.partitionBy(*partition_cols).orderBy(*self._sorted([_RANGE_COL]))

    def _hot_rows(self) -> DataFrame:
        return self._rows.filter(_IS_HOT_COL)

    def _with_carried(self, df: DataFrame, carry_df: DataFrame) -> DataFrame:
        """Broadcast-join one summary row per range, using a struct join key so null keys match.

        The summaries are small and are eagerly materialized as a local table to truncate lineage.
        Otherwise every later scan would recompute them, doubling the cost with each chained scan.
        """
        summaries = df.sparkSession.createDataFrame(carry_df.toArrow(), carry_df.schema)
        join_key = F.when(
            F.col(_RANGE_COL).isNotNull(), F.struct(*self._keys, _RANGE_COL)
        )
        lookup_df = summaries.withColumn(_PART_COL, join_key).drop(
            *self._keys, _RANGE_COL
        )
        return (
            df.withColumn(_PART_COL, join_key)
            .join(F.broadcast(lookup_df), _PART_COL, "left")
            .drop(_PART_COL)
        )


def _encode_sort_key(sort_cols: Sequence[Column]) -> Column:
    """Encode a row's key hash and order columns as a single order-preserving string.

    Each value is encoded as 16 hex digits with its sign bit flipped.
    """
    return F.concat(
        *(F.lpad(F.hex(col.bitwiseXOR(-(2**63))), 16, "0") for col in sort_cols)
    )


def _choose_range_boundaries(
    df: DataFrame, sort_cols: Sequence[Column]
) -> dict[int, list[str]]:
    """Return range boundaries by key hash for keys larger than half a shuffle partition."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sample_size = (
        min(num_partitions * _RANGES_PER_PARTITION, MAX_RANGES) * _SAMPLES_PER_RANGE
    )
    samples_by_key = defaultdict(list)
    for sample in sample_distinct_tuples(df, sort_cols, sample_size):
        samples_by_key[sample[0]].append(
            "".join(f"{value + 2**63:016X}" for value in sample)
        )
    hot_key_threshold = max(sample_size / (2 * num_partitions), _SAMPLES_PER_RANGE)
    return {
        key_hash: sorted(sort_keys)[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]
        for key_hash, sort_keys in samples_by_key.items()
        if len(sort_keys) > hot_key_threshold
    }


def _find_range_index(sort_key: Column, boundaries: Sequence[str]) -> Column:
    """Count the sorted ``boundaries`` that are at or before ``sort_key``, using binary search.

    The boundaries are a literal in the plan, so retried tasks assign the same ranges.
    """
    boundary_array = F.split(F.lit(",".join(boundaries)), ",")
    strides = [2**level for level in reversed(range(len(boundaries).bit_length()))]

    def search_step(index: Column, stride: Column) -> Column:
        next_index = index + stride
        return F.when(
            F.try_element_at(boundary_array, next_index) <= sort_key, next_index
        ).otherwise(index)

    return F.when(
        sort_key.isNotNull(), F.aggregate(F.lit(strides), F.lit(0), search_step)
    )
