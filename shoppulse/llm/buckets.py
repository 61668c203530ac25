"""Helpers for packing many small records into one row of array columns per hash bucket.

Shuffle overhead is far higher per row than per value. Packing a batch's records into arrays, as
``collect_list`` would, greatly reduces shuffle time and disk usage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoppulse.llm.arrays import to_list_array


def by_bucket(
    hashes: np.ndarray, num_buckets: int, columns: Mapping[str, np.ndarray]
) -> pa.RecordBatch:
    """Group records by hash into one row per non-empty ``bucket``, preserving their input order."""
    bucket_ids = ((hashes >> 32) * num_buckets >> 32).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    sizes = np.bincount(bucket_ids)
    non_empty_ids = np.flatnonzero(sizes)
    list_columns = {
        name: to_list_array(values[order], sizes[non_empty_ids])
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": non_empty_ids, **list_columns})


def flatten_column(table: pa.Table, name: str) -> np.ndarray:
    """Flatten an array column into a NumPy array, in row order."""
    return pc.list_flatten(table[name]).to_numpy()


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Concatenate record batches into tables of roughly ``target_rows`` rows each."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)
