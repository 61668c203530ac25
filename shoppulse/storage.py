"""Storage helpers for intermediate data and metadata files on the cluster's shared file system."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode may leave it unset."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shoppulse-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path inside the shared folder."""
    return f"{shared_folder(spark)}/shoppulse-{uuid.uuid4().hex}"


def truncate_lineage(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``rows`` in shared storage, so that losing an executor only costs a re-read.

    Writing a table also resets Spark's size estimate. ``checkpoint`` preserves that estimate and
    every self-join squares it, until an iterative job spends its time multiplying huge numbers.
    """
    path = f"{folder or new_scratch_path(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def has_glob_matches(spark: SparkSession, pattern: str) -> bool:
    """Return whether a glob pattern matches any path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create the folder if it is missing, and return its path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(child.getPath().getName() for child in fs.listStatus(hadoop_path))


def total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of all files at or under a path or glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path) or []
    return sum(fs.getContentSummary(match.getPath()).getLength() for match in matches)


def write_json_once(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically write a small JSON value. Does nothing if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        return
    _, temp_path = _resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not write {path}")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a value written by :func:`write_json_once`, or return ``None`` if it is missing."""
    return json.loads(read_bytes(spark, path)) if exists(spark, path) else None


def list_batch_folders(spark: SparkSession, parent: str) -> list[tuple[int, str]]:
    """List the batch ID and path of each :class:`OwnedBatchFolder` from any run, latest first."""
    names = reversed(list_child_names(spark, parent))
    return [(int(name.partition("-")[0]), f"{parent}/{name}") for name in names]


class OwnedBatchFolder:
    """A unique per-batch folder that the current run creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str, batch_id: int) -> None:
        self._spark = spark
        self.path = ensure_folder(spark, f"{parent}/{batch_id:012d}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Delete the folder, commit markers first, so partly deleted data never looks complete."""
        marker_files = [
            name
            for name in list_child_names(self._spark, self.path)
            if name.endswith(".json")
        ]
        for path in [*(f"{self.path}/{name}" for name in marker_files), self.path]:
            fs, hadoop_path = _resolve_hadoop_path(self._spark, path)
            fs.delete(hadoop_path, True)
