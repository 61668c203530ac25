"""State persisted between micro-batches: pending rows and the current processing position."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoppulse import storage
from shoppulse.sources.tables import read_table

_METADATA_FILE = "handover.json"


class BatchState:
    """Reads the previous micro-batch's state and writes the state for the next one."""

    def __init__(
        self, spark: SparkSession, previous_path: str | None, output_path: str
    ) -> None:
        self._spark = spark
        self._received = previous_path
        self._outgoing = output_path
        metadata = (
            storage.read_json(spark, f"{previous_path}/{_METADATA_FILE}")
            if previous_path
            else {}
        )
        self._received_schemas: dict[str, Any] = metadata.get("tables", {})
        self._outgoing_schemas: dict[str, Any] = {}
        self.position: dict[str, Any] = metadata.get("position", {})

    def carried(self, name: str) -> DataFrame | None:
        """Return the rows that the previous micro-batch saved as ``name``, or ``None`` if absent."""
        if name not in self._received_schemas:
            return None
        schema = StructType.fromJson(self._received_schemas[name])
        return read_table(self._spark, f"{self._received}/{name}", schema)

    def carry(self, name: str, df: DataFrame) -> None:
        """Save ``df`` as ``name`` for the next micro-batch."""
        df.write.parquet(f"{self._outgoing}/{name}")
        self._outgoing_schemas[name] = df.schema.jsonValue()

    def scratch(self, name: str) -> str:
        """Return a scratch path for this micro-batch, which is deleted along with its state."""
        return f"{self._outgoing}/{name}"

    def complete(self) -> None:
        """Commit the saved rows and ``position``, making them visible to later micro-batches."""
        metadata = {"position": self.position, "tables": self._outgoing_schemas}
        storage.write_json_once(
            self._spark, f"{self._outgoing}/{_METADATA_FILE}", metadata
        )


class BatchStateStore:
    """Stores the state of one query, with one folder per micro-batch.

    A micro-batch only reads state committed by an *earlier* one. When Spark retries a micro-batch
    after a failure, it therefore starts from the same state and produces the same result.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._made: list[storage.OwnedBatchFolder] = []

    @contextmanager
    def of_batch(self, batch_id: int) -> Iterator[BatchState]:
        """Yield the state for a micro-batch, and commit it if the block exits without an error."""
        previous_path = self._latest_before(batch_id)
        for stale_folder in [
            folder for folder in self._made if folder.path != previous_path
        ]:
            stale_folder.remove()
            self._made.remove(stale_folder)
        self._made.append(storage.OwnedBatchFolder(self._spark, self._folder, batch_id))
        state = BatchState(self._spark, previous_path, self._made[-1].path)
        yield state
        state.complete()

    def _latest_before(self, batch_id: int) -> str | None:
        for stored_batch_id, folder in storage.list_batch_folders(
            self._spark, self._folder
        ):
            if stored_batch_id < batch_id and storage.exists(
                self._spark, f"{folder}/{_METADATA_FILE}"
            ):
                return folder
        return None
