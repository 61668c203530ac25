"""NumPy helpers for ragged arrays, stored as a flat array of values plus segment lengths."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Number of values per block, small enough to stay in the CPU cache across all hash steps.
_CACHE_BLOCK_SIZE = 1 << 14

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Return a well-distributed, collision-free 64-bit hash of each integer (SplitMix64)."""
    mixed = values.astype(np.uint64, order="C")
    for start in range(0, mixed.size, _CACHE_BLOCK_SIZE):
        block = mixed.reshape(-1)[start : start + _CACHE_BLOCK_SIZE]
        block += _INCREMENT
        for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
            block ^= block >> np.uint64(shift)
            block *= multiplier
        block ^= block >> np.uint64(31)
    return mixed


def hash_tuples(columns: Iterable[np.ndarray], num_rows: int) -> np.ndarray:
    """Return one hash per row for unsigned integer ``columns`` of length ``num_rows``."""
    hashes = np.zeros(num_rows, np.uint64)
    for column in columns:
        hashes = mix64(hashes ^ column)
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its segment."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero."""
    sums = np.zeros((len(lengths), *values.shape[1:]), values.dtype)
    is_non_empty = lengths > 0
    sums[is_non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][is_non_empty]
    )
    return sums


def split_by_weight(weights: np.ndarray, target_weight: int) -> Iterator[slice]:
    """Split into contiguous slices of similar total weight.

    Each slice weighs at most ``target_weight`` plus the weight of its last element.
    """
    offsets = lengths_to_offsets(weights)
    thresholds = np.linspace(
        0, offsets[-1], -(-offsets[-1] // target_weight), endpoint=False
    )
    boundaries = np.unique([0, *np.searchsorted(offsets, thresholds), len(weights)])
    return itertools.starmap(slice, itertools.pairwise(boundaries.tolist()))


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and segment lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from flat bytes and segment lengths."""
    offsets = pa.array(lengths_to_offsets(lengths), pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(data)]
    )


def get_bytes_and_lengths(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and value lengths of a string or binary array that has no nulls."""
    if not len(strings):
        return np.empty(0, np.uint8), np.empty(0, np.int64)
    binary = strings.cast(pa.large_binary())
    offsets = np.frombuffer(
        binary.buffers()[1], np.int64, len(binary) + 1, 8 * binary.offset
    )
    return np.frombuffer(binary.buffers()[2], np.uint8)[
        offsets[0] : offsets[-1]
    ], np.diff(offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across processes."""
    data, lengths = get_bytes_and_lengths(strings)
    return mix64(segment_sums(mix64(segment_positions(lengths) << 8 | data), lengths))


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each byte slice.

    Reads 8-byte words, so ``data`` needs at least seven bytes of padding after the last slice.
    """
    words = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
    hashes = mix64(words[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
    long_ids = np.flatnonzero(lengths > 8)
    tail_word_counts = (lengths[long_ids] - 1) >> 3
    slice_ids = np.repeat(long_ids, tail_word_counts)
    byte_offsets = (segment_positions(tail_word_counts) + 1) << 3
    byte_masks = _LOW_BYTE_MASKS.take(lengths[slice_ids] - byte_offsets, mode="clip")
    tail_words = words[starts[slice_ids] + byte_offsets] & byte_masks
    hashes[long_ids] += segment_sums(
        mix64(tail_words ^ mix64(byte_offsets)), tail_word_counts
    )
    return mix64(hashes + lengths.astype(np.uint64))
