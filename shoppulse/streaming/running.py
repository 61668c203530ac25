"""Start streaming queries with default state store settings and await their termination."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoppulse import storage
from shoppulse.functions.time import interval

_STATE_STORE = "spark.sql.streaming.stateStore"
# RocksDB keeps state on executor disk, off the heap; changelog checkpointing uploads only deltas.
_STATE_DEFAULTS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = threading.Lock()
_POLL_SECONDS = 5


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Run a query until it has processed all currently available input."""
    with _managed_query(spark, writer.trigger(availableNow=True)) as query:
        _await_first(query)


def follow(
    spark: SparkSession, writers: Sequence[DataStreamWriter], every: timedelta
) -> None:
    """Run queries concurrently until one fails or is stopped, then stop the others."""
    with ExitStack() as stack:
        triggered_writers = (
            writer.trigger(processingTime=interval(every)) for writer in writers
        )
        _await_first(
            *(
                stack.enter_context(_managed_query(spark, writer))
                for writer in triggered_writers
            )
        )


def _await_first(*queries: StreamingQuery) -> None:
    while not any(query.awaitTermination(_POLL_SECONDS) for query in queries):
        continue


@contextmanager
def _managed_query(
    spark: SparkSession, writer: DataStreamWriter
) -> Iterator[StreamingQuery]:
    with _SETTINGS_LOCK, _default_settings(spark):
        query = writer.start()
    try:
        yield query
    finally:
        query.stop()


@contextmanager
def _default_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, which a query copies at startup."""
    defaults = dict(_STATE_DEFAULTS)
    if storage.is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
