"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.storage import truncate_lineage

# With a few numeric columns, a hash table of this many rows takes tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, directory: str | None = None) -> DataFrame:
    """Materialize ``df`` as a table in shared storage, so that it survives executor loss.

    Upstream shuffle files are never read after the write, so Spark can delete them immediately.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return truncate_lineage(df, directory)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def broadcast_if_small(
    narrow: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Count a materialized table of fixed-width rows and broadcast it if it is within ``max_rows``.

    Larger tables produce the same result through a plain shuffle join, the plan shape that lets
    adaptive query execution split a skewed key across several tasks.
    """
    return F.broadcast(narrow) if narrow.count() <= max_rows else narrow


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def constant_array(values: Iterable[float], element_type: str) -> Column:
    """Build a numeric array from one literal, which takes a single JVM call regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often lambdas reference it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a running sum or maximum over an array with an O(n log n) stride-doubling prefix scan."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc, lambda x, i: F.coalesce(combine(F.get(acc, i - stride), x), x)
        )

    def prefix_scan(array: Column) -> Column:
        levels = F.sequence(F.lit(0), F.length(F.bin(F.size(array))) - 1)
        return F.aggregate(levels, array, scan_step)

    return evaluate_once(values, prefix_scan)
