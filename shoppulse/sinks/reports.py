"""Writers for human-readable text reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.functions.time import to_local_date
from shoppulse.sinks.tables import overwrite_day_partitions, replace_partitions


def append_reports(reports: DataFrame, folder: str, batch_id: int) -> None:
    """Append each window's ``report`` to its UTC day partition, in one text file per micro-batch."""
    batch_reports = _partition_by_day(
        reports.withColumn("batch", F.lit(batch_id)), "batch"
    )
    replace_partitions(batch_reports, folder, ["day", "batch"], "text")


def replace_reports(reports: DataFrame, folder: str, days: Sequence[date] = ()) -> None:
    """Write one text file per UTC day, overwriting ``days`` (by default, the days in ``reports``)."""
    overwrite_day_partitions(_partition_by_day(reports), folder, days, "text")


def _partition_by_day(reports: DataFrame, *extra_cols: str) -> DataFrame:
    """Repartition reports by day and sort them by ``extra_cols`` and window end.

    Partitions stay small because each window has one short report regardless of traffic volume.
    """
    return (
        reports.withColumn("day", to_local_date("window_end"))
        .repartition("day")
        .sortWithinPartitions("day", *extra_cols, "window_end")
        .select("day", *extra_cols, F.concat("report", F.lit("\n")).alias("report"))
    )
