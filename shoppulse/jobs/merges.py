"""Batch jobs that incrementally merge new log data into existing tables.

Each load first writes its intermediate results to its own partitions, then recomputes the affected
output partitions from all stored intermediate results. No table is read and overwritten in place,
so loads are idempotent and can be retried after a failure at any point.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse import storage
from shoppulse.analytics import ads
from shoppulse.analytics.ads import DEFAULT_CLICK_CAP, ClickCap
from shoppulse.analytics.selection import clicks, page_views
from shoppulse.functions.time import HOUR, to_local_date, day_start, period_number
from shoppulse.operators.tumbling import tumbling_counts
from shoppulse.sinks.tables import (
    append_batch,
    build_partition_filter,
    replace_partitions,
)
from shoppulse.sources.logs import AD_CLICKS, BEHAVIOR
from shoppulse.sources.tables import read_table_or_empty, read_table

_EPOCH = date(1970, 1, 1)
_BLACKLIST_SCHEMA = (
    "user_id bigint, ad_id bigint, first_day date, last_day date, offence_days bigint, "
    "dropped_clicks bigint"
)


def _validate_load_count(loads: int) -> None:
    if loads < 1:
        raise ValueError(f"loads must be at least 1, got {loads}")


def hourly_traffic(
    spark: SparkSession, source: str, output: str, *, loads: int = 3
) -> DataFrame:
    """Merge new rows from the behaviour log into the hourly ``traffic`` table.

    New rows are split into up to ``loads`` ranges of ``seq``. Each load overwrites only the hour
    partitions it has views for, regardless of their age. An interrupted load is completed first.
    """
    _validate_load_count(loads)
    behavior = read_table(spark, source, BEHAVIOR.schema)
    checkpoint_dir = f"{output}/_loads"

    def read_upper_bound(load_id: int) -> int | None:
        return storage.read_json(spark, f"{checkpoint_dir}/{load_id}.begun.json")

    def get_rows_after(load_id: int) -> DataFrame:
        return (
            behavior
            if load_id < 0
            else behavior.filter(F.col("seq") > read_upper_bound(load_id))
        )

    def run_load(load_id: int) -> None:
        merge_traffic(
            get_rows_after(load_id - 1).filter(
                F.col("seq") <= read_upper_bound(load_id)
            ),
            output,
            load_id,
        )
        storage.write_json_once(spark, f"{checkpoint_dir}/{load_id}.done.json", True)

    last_load_id = (
        sum(
            name.endswith(".begun.json")
            for name in storage.list_child_names(spark, checkpoint_dir)
        )
        - 1
    )
    if last_load_id >= 0 and not storage.exists(
        spark, f"{checkpoint_dir}/{last_load_id}.done.json"
    ):
        run_load(last_load_id)
    for load_id, bound in enumerate(
        _compute_seq_bounds(get_rows_after(last_load_id), loads), start=last_load_id + 1
    ):
        storage.write_json_once(spark, f"{checkpoint_dir}/{load_id}.begun.json", bound)
        run_load(load_id)
    return read_table_or_empty(
        spark, f"{output}/traffic", "window_end timestamp, pv bigint, uv bigint"
    )


def _compute_seq_bounds(rows: DataFrame, num_ranges: int) -> list[int]:
    """Return the inclusive upper bounds of up to ``num_ranges`` similarly sized ``seq`` ranges."""
    fractions = [i / num_ranges for i in range(1, num_ranges + 1)]
    quantiles, max_seq = rows.agg(
        F.percentile_approx("seq", fractions), F.max("seq")
    ).first()
    return (
        []
        if max_seq is None
        else sorted({*(min(q, max_seq) for q in quantiles[:-1]), max_seq})
    )


def merge_traffic(behavior: DataFrame, output: str, load_id: int) -> None:
    """Merge one incremental load of the behaviour log into ``traffic``.

    ``visits`` stores each load's view counts per hour and user, so that users can be deduplicated
    across loads.
    """
    counts = tumbling_counts(page_views(behavior), HOUR, ["user_id"]).withColumns(
        {"day": to_local_date("window_end"), "hour": period_number("window_end", HOUR)}
    )
    append_batch(
        counts.sortWithinPartitions("day", "hour"), f"{output}/visits", load_id, "day"
    )
    schema = f"{counts.schema.toDDL()}, batch int"
    visits = read_table_or_empty(behavior.sparkSession, f"{output}/visits", schema)
    new_visits = visits.filter(F.col("batch") == load_id)
    partition_filter = build_partition_filter(
        new_visits, "day"
    ) & build_partition_filter(new_visits, "hour")
    visits_by_hour = visits.filter(partition_filter).groupBy("hour", "window_end")
    totals = visits_by_hour.agg(
        F.sum("cnt").alias("pv"), F.count_distinct("user_id").alias("uv")
    )
    num_partitions = behavior.sparkSession.sparkContext.defaultParallelism
    replace_partitions(
        totals.repartition(num_partitions, "hour"), f"{output}/traffic", ["hour"]
    )


def merge_blacklist(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    days: Sequence[date] = (),
    loads: int = 2,
    buckets: int = 16,
    cap: int = DEFAULT_CLICK_CAP.limit,
    zone: str = DEFAULT_CLICK_CAP.zone,
) -> DataFrame:
    """Merge the click-cap violations for ``days`` (default: all days) into ``blacklist``.

    The days are split into up to ``loads`` groups. ``offences`` stores the daily violations, and
    each load re-aggregates and overwrites only the hash buckets in which it has violations. For a
    large blacklist, set ``buckets`` well above the number of offenders per load. The bucket count
    cannot be changed later.
    """
    _validate_load_count(loads)
    storage.write_json_once(spark, f"{output}/_buckets.json", buckets)
    if (
        stored_buckets := storage.read_json(spark, f"{output}/_buckets.json")
    ) != buckets:
        raise ValueError(f"the blacklist in {output} has {stored_buckets} buckets")
    click_cap = ClickCap(cap, zone)
    ad_clicks = clicks(read_table(spark, source, AD_CLICKS.schema))
    epoch_days = sorted(
        {(day - _EPOCH).days for day in days} or _list_epoch_days(ad_clicks, zone)
    )
    for load_days in itertools.batched(
        epoch_days, max(math.ceil(len(epoch_days) / loads), 1)
    ):
        bounds = (
            day_start(F.date_from_unix_date(F.lit(n)), zone)
            for n in (load_days[0], load_days[-1] + 1)
        )
        violations = ads.click_cap_violations(
            ad_clicks.filter(F.col("ts").between(*bounds)), click_cap
        )
        _upsert_blacklist(
            violations.filter(F.unix_date("day").isin(*load_days)), output, buckets
        )
    return read_table_or_empty(spark, f"{output}/blacklist", _BLACKLIST_SCHEMA)


def _list_epoch_days(events: DataFrame, zone: str) -> list[int]:
    """Return the distinct local event dates as days since the Unix epoch."""
    return [
        day
        for (day,) in events.select(F.unix_date(to_local_date("ts", zone)))
        .distinct()
        .collect()
    ]


def _upsert_blacklist(violations: DataFrame, output: str, buckets: int) -> None:
    bucket = F.pmod(F.xxhash64("user_id", "ad_id"), F.lit(buckets))
    with storage.cached(violations) as new_violations:
        partition_filter = build_partition_filter(
            new_violations.withColumn("bucket", bucket), "bucket"
        )
        replace_partitions(
            new_violations.hint("rebalance", "day"), f"{output}/offences", ["day"]
        )
    all_violations = read_table_or_empty(
        violations.sparkSession, f"{output}/offences", violations.schema
    )
    entries = (
        ads.blacklist(all_violations)
        .withColumn("bucket", bucket)
        .filter(partition_filter)
    )
    replace_partitions(
        entries.hint("rebalance", "bucket"), f"{output}/blacklist", ["bucket"]
    )
