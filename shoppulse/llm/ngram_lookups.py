"""Sum the backoff model weights of each text's n-grams and contexts.

Frequent n-grams and contexts are summed map-side during the scan. Rare ones are cogrouped with the
model rows by hash bucket, and the matches are regrouped by text block. During these shuffles, a
text is identified by its two-byte index within its block.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shoppulse.llm.arrays import (
    hash_tuples,
    lengths_to_offsets,
    segment_ids,
    segment_sums,
    to_list_array,
)
from shoppulse.llm.buckets import by_bucket, flatten_column, coalesce_batches
from shoppulse.llm.frames import materialize
from shoppulse.llm.ngram_tables import (
    BLOCK_BYTES,
    BLOCK_ROWS,
    NO_WORD,
    Level,
    Lookup,
    ngram_columns,
    hash_ngrams,
)
from shoppulse.llm.salting import hot_keys, salted
from shoppulse.llm.texts import blocks
from shoppulse.session import get_shuffle_partitions

if TYPE_CHECKING:
    from shoppulse.llm.katz import KatzModel

Batches = Iterator[pa.RecordBatch]

_LONG, _PLACES = pa.int64(), pa.list_(pa.int16())
_SUMS_SCHEMA = pa.schema(
    {
        "model": _LONG,
        "owner": _LONG,
        "tokens": _LONG,
        "seen": _LONG,
        "weight": pa.float64(),
    }
)
# Each block has ``block_rows`` rows, one of which carries the map-side ``sums`` for its texts.
_BLOCK_FIELDS = {
    "block": _LONG,
    "block_rows": _LONG,
    "sums": pa.list_(pa.struct(_SUMS_SCHEMA)),
}
_LOOKUP_REQUEST_SCHEMA = pa.schema(
    {
        "bucket": _LONG,
        "key": pa.list_(_LONG),
        "place": _PLACES,
        "model": _LONG,
        **_BLOCK_FIELDS,
    }
)
_LOOKUP_RESULT_SCHEMA = pa.schema(
    {
        "place": _PLACES,
        "seen": pa.list_(pa.int32()),
        "weight": pa.list_(pa.float64()),
        **_BLOCK_FIELDS,
    }
)
_MODEL_ENTRIES_SCHEMA = (
    "bucket bigint, key array<bigint>, weight array<double>, is_longest array<boolean>"
)

_BLOCK_TEXTS = 1 << 15
# Rough estimate used only to size the buckets; oversized buckets are salted.
_BYTES_PER_TOKEN = 6
# For this many top-ranked words, weights that depend on at most one word are indexed by word code.
_TABULATED_WORDS = 1 << 17
# Maximum number of key partitions, joined one at a time so only one shuffle is on disk at once.
_LOOKUP_PARTS = 4
# Hot bucket detection samples whole texts, so a full bucket needs this many sampled lookups.
_SAMPLES_PER_BUCKET = 20_000


class _LookupPartition(NamedTuple):
    """Partition of the rows whose first code modulo ``parts`` (a power of two) is ``number``."""

    number: int
    parts: int
    buckets: int


def _hash_bucket_and_key(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two hashes per n-gram: one to select its bucket, one as its key within the bucket."""
    return hash_ngrams(ngrams[:, ::-1]), hash_ngrams(ngrams).view(np.int64)


def _ngram_suffixes(columns: np.ndarray, length: int, is_context: bool) -> np.ndarray:
    """Return the last ``length`` words of columnar n-grams, or their context rows if ``is_context``."""
    suffixes = columns[-length:].copy()
    if is_context:
        suffixes[-1] = NO_WORD
    return suffixes.T


class _LocalScan:
    """Map-side lookup of frequent n-grams and contexts for one model and lookup partition."""

    def __init__(self, levels: Sequence[Level], partition: _LookupPartition) -> None:
        self._part = partition
        self._frequent = {
            (length, is_context): level.frequent_grams.value
            for length, level in enumerate(levels, 1)
            for is_context in (True, False)
        }
        tiled_codes = np.tile(np.arange(_TABULATED_WORDS), (len(levels), 1))
        self._by_code = {
            suffix_type: np.append(
                lookup.get(_ngram_suffixes(tiled_codes, *suffix_type), np.nan), np.nan
            )
            for suffix_type, lookup in self._frequent.items()
            if suffix_type in ((1, True), (1, False), (2, True))
        }

    def split(
        self, ngrams: np.ndarray, token_counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Resolve frequent rows locally and collect rare rows for the distributed lookup.

        Returns each text's seen-token count and total weight, followed by each rare row's bucket
        hash, key and text index.
        """
        text_indices = segment_ids(token_counts)
        weights = np.zeros(len(token_counts))
        rare_rows = []
        for suffix_type, lookup in self._frequent.items():
            columns = ngrams.T[-suffix_type[0] :]
            tabulated_hits = 0
            first_code = NO_WORD if suffix_type == (1, True) else columns[0]
            needs_lookup = first_code & (self._part.parts - 1) == self._part.number
            if suffix_type in self._by_code:
                row_weights = self._by_code[suffix_type].take(columns[0], mode="clip")
                is_missing = np.isnan(row_weights)
                needs_lookup = needs_lookup & is_missing
                # The first partition adds the tabulated weights for all partitions.
                if self._part.number == 0:
                    misses = np.flatnonzero(is_missing)
                    row_weights[misses] = 0
                    weights += segment_sums(row_weights, token_counts)
                    tabulated_hits = token_counts - np.bincount(
                        text_indices[misses], minlength=len(token_counts)
                    )
            selected = np.flatnonzero(needs_lookup)
            rows = _ngram_suffixes(columns.take(selected, 1), *suffix_type)
            row_weights = lookup.get(rows, np.nan)
            misses = np.flatnonzero(np.isnan(row_weights))
            row_weights[misses] = 0
            lookup_counts = np.diff(
                selected.searchsorted(lengths_to_offsets(token_counts))
            )
            miss_text_idx = text_indices[selected[misses]]
            weights += segment_sums(row_weights, lookup_counts)
            rare_rows.append(
                (
                    *_hash_bucket_and_key(rows.T.take(misses, 1).T),
                    miss_text_idx.astype(np.int16),
                )
            )
        # These values come from the last iteration, which handles the highest-order n-grams.
        seen = (
            tabulated_hits
            + lookup_counts
            - np.bincount(miss_text_idx, minlength=len(token_counts))
        )
        return seen, weights, *map(np.concatenate, zip(*rare_rows, strict=True))


def _build_lookup_requests(
    texts: DataFrame, models: Sequence[KatzModel], partition: _LookupPartition
) -> DataFrame:
    """Return the rare n-gram and context keys with their text indices, per model, block and bucket."""
    encoders = [model.codes for model in models]
    levels = [model.levels for model in models]
    order = max(map(len, levels))

    def build_request_batches(
        model_idx: int,
        block_idx: int,
        owners: np.ndarray,
        token_counts: np.ndarray,
        scan_result: Sequence[np.ndarray],
    ) -> Batches:
        seen, weights, hashes, keys, text_indices = scan_result
        rows = by_bucket(
            hashes, partition.buckets, {"key": keys, "place": text_indices}
        )
        id_fields = (
            TaskContext.get().partitionId(),
            model_idx,
            block_idx,
            np.arange(len(owners)),
            owners,
        )
        block_id = int(hash_tuples(map(np.uint64, id_fields), len(owners)).sum() >> 1)
        metadata = np.tile([[model_idx], [block_id], [len(rows) + 1]], len(rows) + 1)
        null_sums = pa.nulls(len(rows), _BLOCK_FIELDS["sums"])
        yield pa.record_batch(
            [*rows.columns, *metadata[:, 1:], null_sums], _LOOKUP_REQUEST_SCHEMA
        )
        sums = pa.record_batch(
            [np.full(len(owners), model_idx), owners, token_counts, seen, weights],
            _SUMS_SCHEMA,
        )
        sums = to_list_array(sums.to_struct_array(), np.array([len(sums)]))
        yield pa.record_batch(
            [[block_id % partition.buckets], [[]], [[]], *metadata[:, :1], sums],
            _LOOKUP_REQUEST_SCHEMA,
        )

    def scan_blocks(batches: Batches) -> Batches:
        scans = [_LocalScan(model_levels, partition) for model_levels in levels]
        bounded_batches = (
            batch[start : start + _BLOCK_TEXTS]
            for batch in batches
            for start in range(0, len(batch), _BLOCK_TEXTS)
        )
        for block_idx, block in enumerate(blocks(bounded_batches, BLOCK_BYTES)):
            encoded = {
                encoder: encoder.grams(block["text"], order)
                for encoder in set(encoders)
            }
            owners = block["owner"].to_numpy()
            for model_idx, scan in enumerate(scans):
                ngrams, token_counts = encoded[encoders[model_idx]]
                yield from build_request_batches(
                    model_idx,
                    block_idx,
                    owners,
                    token_counts,
                    scan.split(ngrams, token_counts),
                )

    return texts.mapInArrow(scan_blocks, from_arrow_schema(_LOOKUP_REQUEST_SCHEMA))


def _known(models: Sequence[KatzModel], partition: _LookupPartition) -> DataFrame:
    """Return the partition's rare model rows of all orders, keyed by model and bucket."""

    def build_order_entries(model: KatzModel, order: int) -> DataFrame:
        columns = ngram_columns(order)
        is_highest_order = order == len(model.levels)

        def bucket_entries(batches: Batches) -> Batches:
            for rows in coalesce_batches(batches, BLOCK_ROWS):
                ngrams = np.array([rows[name].to_numpy() for name in columns]).T
                (hashes, keys), weights = (
                    _hash_bucket_and_key(ngrams),
                    rows["weight"].to_numpy(),
                )
                is_longest = (ngrams[:, -1] != NO_WORD) & is_highest_order
                values = {"key": keys, "weight": weights, "is_longest": is_longest}
                yield by_bucket(hashes, partition.buckets, values)

        in_partition = (
            F.col(columns[0]).bitwiseAND(partition.parts - 1) == partition.number
        )
        is_rare = F.col("count") < model.levels[order - 1].least_count
        rare_rows = model.tables[order - 1].where(is_rare & in_partition)
        return rare_rows.select(*columns, "weight").mapInArrow(
            bucket_entries, _MODEL_ENTRIES_SCHEMA
        )

    tables = (
        build_order_entries(model, order).withColumn(
            "model", F.lit(model_idx).cast("bigint")
        )
        for model_idx, model in enumerate(models)
        for order in range(1, len(model.levels) + 1)
    )
    return functools.reduce(lambda acc, df: acc.union(df), tables)


def _look_up_bucket(wanted: pa.Table, known: pa.Table) -> pa.Table:
    """Match a bucket's lookup requests (``wanted``) against its model entries (``known``).

    Within each request row, consecutive matches for the same text are summed.
    """
    if not len(wanted):
        return _LOOKUP_RESULT_SCHEMA.empty_table()
    lookup = Lookup(flatten_column(known, "key"), flatten_column(known, "weight"))
    entry_idx = lookup.places(flatten_column(wanted, "key"))
    hits = np.flatnonzero(entry_idx >= 0)
    request_idx = segment_ids(pc.list_value_length(wanted["key"]).to_numpy())[hits]
    entry_idx = entry_idx[hits]
    text_idx = flatten_column(wanted, "place")[hits]
    run_starts = np.flatnonzero(
        np.diff(request_idx * _BLOCK_TEXTS + text_idx, prepend=-1)
    )
    seen = np.add.reduceat(
        flatten_column(known, "is_longest")[entry_idx], run_starts, dtype=np.int32
    )
    sums = (
        text_idx[run_starts],
        seen,
        np.add.reduceat(lookup.values[entry_idx], run_starts),
    )
    run_counts = np.bincount(request_idx[run_starts], minlength=len(wanted))
    list_columns = [to_list_array(values, run_counts) for values in sums]
    return pa.table(
        [*list_columns, *(wanted[name] for name in _BLOCK_FIELDS)],
        schema=_LOOKUP_RESULT_SCHEMA,
    )


def _aggregate_block_sums(found: pa.Table) -> pa.Table:
    """Combine the map-side sums with the lookup results of all buckets for each text in a block."""
    if len(found) != found["block_rows"][0].as_py():
        raise ValueError(
            "a repeated task read the texts in another order; store them first"
        )
    sums = pa.Table.from_struct_array(pc.list_flatten(found["sums"]))
    text_idx = flatten_column(found, "place")
    seen, weight = (
        sums[name].to_numpy()
        + np.bincount(text_idx, flatten_column(found, name), len(sums))
        for name in ("seen", "weight")
    )
    return pa.table(
        [*sums.columns[:-2], seen.astype(np.int64), weight], schema=_SUMS_SCHEMA
    )


def compute_partial_sums(
    texts: DataFrame, models: Sequence[KatzModel]
) -> list[DataFrame]:
    """Return one materialized DataFrame of partial sums per lookup partition.

    Each has one row per ``model`` (an index into ``models``) and row of ``texts``, with the text's
    ``owner`` and ``tokens``. Sum ``seen`` and ``weight`` across the DataFrames to get the totals.
    """
    estimated_tokens = texts.select(
        F.sum(F.octet_length("text") / _BYTES_PER_TOKEN + 1)
    ).first()[0]
    shard_tokens = min(model.shard_tokens for model in models)
    num_shards = (
        max(int(estimated_tokens or 0), *(model.tokens for model in models))
        // shard_tokens
        + 1
    )
    order = max(len(model.levels) for model in models)
    num_partitions = min(1 << (min(num_shards.bit_length(), order) - 1), _LOOKUP_PARTS)
    num_buckets = max(num_shards, get_shuffle_partitions(texts.sparkSession))

    keys = ["model", "bucket"]
    sample_fraction = min(_SAMPLES_PER_BUCKET / shard_tokens, 1.0)
    sample = _build_lookup_requests(
        materialize(texts.sample(sample_fraction, seed=0)),
        models,
        _LookupPartition(0, 1, num_buckets),
    )
    hot_buckets = hot_keys(
        sample,
        keys,
        F.sum(F.size("key")) / (sample_fraction * shard_tokens * num_partitions),
    )

    def compute_partition_sums(partition: _LookupPartition) -> DataFrame:
        requests = _build_lookup_requests(texts, models, partition)
        entries = _known(models, partition)
        requests, entries, salt_cols = salted(
            requests, entries, hot_buckets, F.xxhash64("block")
        )
        cogrouped = requests.groupBy(*keys, *salt_cols).cogroup(
            entries.groupBy(*keys, *salt_cols)
        )
        results = cogrouped.applyInArrow(
            _look_up_bucket, from_arrow_schema(_LOOKUP_RESULT_SCHEMA)
        )
        return materialize(
            results.groupBy("block").applyInArrow(
                _aggregate_block_sums, from_arrow_schema(_SUMS_SCHEMA)
            )
        )

    return [
        compute_partition_sums(_LookupPartition(i, num_partitions, num_buckets))
        for i in range(num_partitions)
    ]
