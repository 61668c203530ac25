"""Idempotent writes to plain Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse import storage
from shoppulse.sources.tables import read_table


def replace_partitions(
    rows: DataFrame,
    table: str,
    partition_by: Sequence[str],
    file_format: str = "parquet",
) -> None:
    """Overwrite the partitions present in ``rows``, leaving all others untouched."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).format(file_format).save(table)


def append_batch(
    rows: DataFrame, table: str, batch_id: int, partition_col: str | None = None
) -> None:
    """Append ``rows`` under ``batch=<batch_id>``, nested in a non-null ``partition_col`` if given.

    A retried batch appends only the rows missing from its partitions. This completes a partial
    commit, which can happen on an object store, and ensures that a downstream stream never sees
    the same rows under new file names.
    """
    spark = rows.sparkSession
    partition_cols = [partition_col, "batch"] if partition_col else ["batch"]
    batch_df = rows.withColumn("batch", F.lit(batch_id))
    batch_glob = "/".join(
        [table, *(f"{name}=*" for name in partition_cols[:-1]), f"batch={batch_id}"]
    )
    if not storage.has_glob_matches(spark, batch_glob):
        replace_partitions(batch_df, table, partition_cols)
        return
    expected_df = batch_df.withColumns(
        {name: F.col(name).cast("string") for name in partition_cols}
    )
    existing_df = spark.read.load(
        batch_glob, "parquet", expected_df.schema, basePath=table
    )
    missing_df = expected_df.exceptAll(existing_df.select(*expected_df.columns))
    missing_df.write.partitionBy(*partition_cols).parquet(table, "append")


def _collect_partition_values(rows: DataFrame, partition_col: str) -> list[str]:
    """Collect one value per partition, as a string so that out-of-range dates are supported."""
    return [
        value
        for (value,) in rows.select(F.col(partition_col).cast("string"))
        .distinct()
        .collect()
    ]


def build_partition_filter(rows: DataFrame, partition_col: str) -> Column:
    """Build a predicate that prunes a scan to the partitions present in ``rows``."""
    data_type = rows.schema[partition_col].dataType
    literals = (
        F.lit(value).cast(data_type)
        for value in _collect_partition_values(rows, partition_col)
    )
    return F.col(partition_col).isin(list(literals))


def overwrite_day_partitions(
    rows: DataFrame, table: str, days: Sequence[date] = (), file_format: str = "parquet"
) -> None:
    """Overwrite the partitions for ``days``, or for every ``day`` in ``rows`` if none are given.

    A requested day that no longer has any rows is emptied so that it does not keep stale data.
    """
    if not days:
        replace_partitions(rows, table, ["day"], file_format)
        return
    with storage.cached(rows.filter(F.col("day").isin(*days))) as selected_df:
        replace_partitions(selected_df, table, ["day"], file_format)
        for day in set(map(str, days)) - set(
            _collect_partition_values(selected_df, "day")
        ):
            if storage.exists(rows.sparkSession, f"{table}/day={day}"):
                empty_df = selected_df.limit(0).drop("day")
                empty_df.write.save(f"{table}/day={day}", file_format, "overwrite")


def upsert(
    updates_df: DataFrame,
    table: str,
    keys: Sequence[str],
    partition_col: str,
    batch_id: int,
) -> DataFrame:
    """Upsert ``updates_df`` into ``table``, replacing rows that match on ``keys``.

    ``partition_col`` must be determined by the keys. Only affected partitions are rewritten, and
    their new contents are returned. The merged data is fully staged first: if the writer fails
    while overwriting a partition, retrying the batch restores it from the staged copy.
    """
    spark = updates_df.sparkSession
    staging_root = f"{table}/_staging"
    if updates_df.count() == 0:
        return updates_df
    if not storage.exists(spark, table):
        replace_partitions(
            updates_df.hint("rebalance", partition_col), table, [partition_col]
        )
        return read_table(spark, table, updates_df.schema)
    partition_filter = build_partition_filter(updates_df, partition_col)

    def commit_staged(folder: str) -> None:
        replace_partitions(
            read_table(spark, f"{folder}/rows", updates_df.schema),
            table,
            [partition_col],
        )

    recoverable_folders = [
        folder
        for staged_batch_id, folder in storage.list_batch_folders(spark, staging_root)
        if staged_batch_id == batch_id
        and storage.exists(spark, f"{folder}/complete.json")
    ]
    if recoverable_folders:
        commit_staged(recoverable_folders[0])
    else:
        existing_df = read_table(spark, table, updates_df.schema).filter(
            partition_filter
        )
        merged_df = existing_df.join(updates_df, list(keys), "left_anti").unionByName(
            updates_df
        )
        staging_folder = storage.OwnedBatchFolder(spark, staging_root, batch_id)
        merged_df.hint("rebalance", partition_col).write.parquet(
            f"{staging_folder.path}/rows"
        )
        storage.write_json_once(spark, f"{staging_folder.path}/complete.json", True)
        commit_staged(staging_folder.path)
        staging_folder.remove()
    return read_table(spark, table, updates_df.schema).filter(partition_filter)


def write_table(
    rows: DataFrame, table: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new table and read it back. Fails if the table already exists."""
    rows.write.partitionBy(*partition_by).parquet(table)
    return read_table(rows.sparkSession, table, rows.schema)
