"""Cluster near-duplicate documents using DartMinHash signatures and LSH banding.

Each text is represented as a set of lower-cased word shingles, weighted by frequency. Two texts
share an edge if their signatures match in at least one band and their exact weighted Jaccard
similarity meets the threshold. A duplicate class is a connected component of the resulting graph.

Candidate pairs are never materialized. Texts are compared in tiles of bounded size, each of which
returns a spanning forest, and bucket sizes are not capped:

1. Collapse exact duplicates into a single node.
2. Compare each node with the smallest node ID in its buckets. This connects a group of near
   duplicates in time linear in the group size.
3. In buckets that still contain multiple components, compare the nodes outside the largest
   component with all other nodes, so no edge is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.llm import darts
from shoppulse.llm.arrays import (
    hash_tuples,
    lengths_to_offsets,
    segment_positions,
    segment_ids,
    segment_sums,
    to_list_array,
)
from shoppulse.llm.frames import broadcast_if_small, materialize, temp_column_name
from shoppulse.llm.texts import (
    TokenizedBlock,
    blocks,
    text_or_empty,
    with_text_batch_column,
)
from shoppulse.operators.components import connected_components

_BLOCK_BYTES = 1 << 20
# Even a very short text costs about 1,000 darts, plus a row and a column in its tile's matrix.
_SIGNATURE_BATCH_SIZE = 128
_MIN_TILE_BYTES = 4096
_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria and partitioning settings for near-duplicate detection.

    A pair with similarity ``s`` shares no band with probability ``(1 - s**band_size) ** bands``:
    by default 1 in 20,000 at the threshold and 1 in 5 billion at 0.9. A tile holds about twice
    ``tile_bytes`` of text; this setting does not affect the results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_size: int = 5
    tile_bytes: int = 1 << 20

    def shingles(self, texts: pa.Array) -> darts.WeightedSets:
        """Return each text's shingles and their counts. Short texts are padded to one shingle."""
        words = TokenizedBlock.of(pc.utf8_lower(texts))
        lengths = np.maximum(words.per_text, self.shingle_words)
        starts = lengths_to_offsets(lengths)
        padded = np.zeros(starts[-1], np.uint64)
        padded[
            np.repeat(starts[:-1], words.per_text) + segment_positions(words.per_text)
        ] = words.hashes()
        shifted = (np.roll(padded, -shift) for shift in range(self.shingle_words))
        hashes = hash_tuples(shifted, len(padded))
        shingle_counts = (
            np.unique(hashes[start:end], return_counts=True)
            for start, end in zip(
                starts[:-1], starts[1:] - self.shingle_words + 1, strict=True
            )
        )
        elements, weights = zip(*shingle_counts, strict=True)
        sizes = np.array([*map(len, elements)])
        return darts.WeightedSets(
            np.concatenate(elements), np.concatenate(weights), sizes
        )

    def buckets(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's LSH bucket IDs, one hash per signature band."""
        batches = (
            texts[i : i + _SIGNATURE_BATCH_SIZE]
            for i in range(0, len(texts), _SIGNATURE_BATCH_SIZE)
        )
        signature_size = self.bands * self.band_size
        signatures = np.vstack(
            [
                darts.compute_signatures(self.shingles(batch), signature_size)
                for batch in batches
            ]
        )
        bands = signatures.reshape(-1, self.band_size)
        hashes = hash_tuples(bands.T, len(bands)).view(np.int64)
        return to_list_array(hashes, np.full(len(texts), self.bands))

    def linked(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean matrix of the text pairs whose exact similarity meets the threshold."""
        shingle_sets = self.shingles(texts)
        # Numbering each shingle's occurrences reduces weighted intersection to set intersection,
        # which can be computed as a matrix product.
        occurrence = segment_positions(shingle_sets.weights).view(np.uint64)
        column = pd.factorize(
            np.repeat(shingle_sets.elements, shingle_sets.weights) + occurrence
        )[0]
        totals = segment_sums(shingle_sets.weights, shingle_sets.sizes)
        is_shared = np.bincount(column)[column] > 1
        row = segment_ids(totals)[is_shared]
        column = pd.factorize(column[is_shared])[0]
        intersection = np.zeros((len(texts), len(texts)))
        for start in range(0, column.max(initial=-1) + 1, _COLUMN_BATCH_SIZE):
            in_batch = (column >= start) & (column < start + _COLUMN_BATCH_SIZE)
            incidence = np.zeros(
                (len(texts), column[in_batch].max() - start + 1), np.float32
            )
            incidence[row[in_batch], column[in_batch] - start] = 1
            intersection += incidence @ incidence.T
        return (
            intersection / (totals[:, None] + totals - intersection) >= self.threshold
        )


def _digest(text: str) -> Column:
    return F.unhex(F.sha2(text_or_empty(text), 256).substr(1, 32))


def _num_blocks(size_bytes: Column, similarity: SimilarityConfig) -> Column:
    return F.ceil(size_bytes / similarity.tile_bytes)


def _node_block_id(num_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(num_blocks_col))


def _find_edges_within_tiles(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each tile's spanning forest, given rows of ``tile``, ``node`` and ``component``."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        original = labels = tile["component"].to_numpy()
        adjacency = similarity.linked(tile["text"].combine_chunks()) | (
            original[:, None] == original
        )
        while (
            (new_labels := np.where(adjacency, labels, labels.max()).min(axis=1))
            < labels
        ).any():
            labels = new_labels
        return pa.table(
            {"high": original[original != labels], "low": labels[original != labels]}
        )

    texts_by_tile = texts.join(broadcast_if_small(materialize(tiles)), "node").groupBy(
        "tile"
    )
    return texts_by_tile.applyInArrow(build_spanning_forest, "high bigint, low bigint")


def _build_pivot_tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each node to a tile with its pivot, the smallest node ID across its buckets."""
    node_pivots = members.groupBy("node", "bytes").agg(F.min("pivot").alias("pivot"))
    node_pivots = node_pivots.where("node != pivot")
    num_blocks = _num_blocks(F.sum("bytes"), similarity).alias("blocks")
    pivots = materialize(node_pivots.groupBy("pivot").agg(num_blocks))
    node_blocks = node_pivots.join(broadcast_if_small(pivots), "pivot")
    node_blocks = node_blocks.select(
        "pivot", _node_block_id("blocks").alias("block"), "node"
    )
    block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    assignments = node_blocks.union(pivots.select("pivot", block_ids, "pivot"))
    tile = F.xxhash64("pivot", "block").alias("tile")
    return assignments.select(tile, "node", F.col("node").alias("component"))


def _find_multi_component_buckets(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the buckets that contain more than one component.

    Each row has the largest (``main``) component and the number of blocks inside and outside it.
    Buckets with identical node sets are deduplicated.
    """
    component_stats = members.groupBy("bucket", "component").agg(
        F.sum("bytes").alias("bytes"), F.bit_xor(F.xxhash64("node")).alias("nodes")
    )
    buckets = component_stats.groupBy("bucket").agg(
        F.bit_xor("nodes").alias("nodes"),
        F.max_by("component", "bytes").alias("main"),
        _num_blocks(F.max("bytes"), similarity).alias("main_blocks"),
        _num_blocks(F.sum("bytes") - F.max("bytes"), similarity).alias("stray_blocks"),
    )
    return materialize(
        buckets.where("stray_blocks > 0").dropDuplicates(["nodes"]).drop("nodes")
    )


def _find_isolated_nodes(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the nodes with too many unique shingles to match any other node in ``nodes``.

    Boilerplate shared by many documents fills a bucket with such nodes. This finds them in linear
    time, whereas comparing them in tiles would take quadratic time.
    """

    def compute_shingle_shares(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, _BLOCK_BYTES):
            shingle_sets = similarity.shingles(block["text"])
            row = segment_ids(shingle_sets.sizes)
            share = (
                shingle_sets.weights
                / segment_sums(shingle_sets.weights, shingle_sets.sizes)[row]
            )
            columns = [
                shingle_sets.elements.view(np.int64),
                block["node"].take(row),
                share,
            ]
            yield pa.record_batch(columns, ["shingle", "node", "share"])

    df = texts.join(nodes, "node", "left_semi")
    df = df.mapInArrow(
        compute_shingle_shares, "shingle bigint, node bigint, share double"
    ).groupBy("shingle")
    df = df.agg(F.min("node"), F.min("share"), F.count("*"))
    unique_shingles = df.toDF("shingle", "node", "share", "holders").where(
        "holders = 1"
    )
    unique_shares = unique_shingles.groupBy("node").agg(F.sum("share").alias("share"))
    return materialize(
        unique_shares.where(F.col("share") > 1 - similarity.threshold + 1e-9).select(
            "node"
        )
    )


def _build_cross_component_tiles(
    members: DataFrame, mixed_buckets: DataFrame
) -> DataFrame:
    """Build a tile for each pair of blocks in a bucket, unless both are in its main component."""
    is_main = F.col("component") == F.col("main")
    non_main_blocks = F.col("stray_blocks")
    block = F.when(is_main, non_main_blocks + _node_block_id("main_blocks"))
    num_partners = F.when(is_main, non_main_blocks).otherwise(
        non_main_blocks + F.col("main_blocks")
    )
    assignments = members.join(broadcast_if_small(mixed_buckets), "bucket")
    assignments = assignments.withColumn(
        "block", block.otherwise(_node_block_id("stray_blocks"))
    )
    assignments = assignments.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_partners - 1))
    )
    tile = F.xxhash64(
        "bucket", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return assignments.where("block != partner").select(
        tile.alias("tile"), "node", "component"
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(broadcast_if_small(components), "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _find_components(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node`` and ``component`` for every node with at least one edge."""
    edges = _find_edges_within_tiles(
        _build_pivot_tiles(members, similarity), texts, similarity
    )
    components = materialize(connected_components(edges))
    members = _with_component(members, components)
    mixed_buckets = _find_multi_component_buckets(members, similarity)
    large_buckets = mixed_buckets.where("stray_blocks > 2").select("bucket")
    if not large_buckets.isEmpty():
        large_bucket_members = members.join(
            broadcast_if_small(large_buckets), "bucket", "left_semi"
        )
        isolated_nodes = _find_isolated_nodes(
            large_bucket_members.select("node"), texts, similarity
        )
        members = members.join(broadcast_if_small(large_buckets), "bucket", "left_anti")
        members = members.unionByName(
            large_bucket_members.join(isolated_nodes, "node", "left_anti")
        )
        mixed_buckets = _find_multi_component_buckets(members, similarity)
    if mixed_buckets.isEmpty():
        return components
    edges = materialize(
        _find_edges_within_tiles(
            _build_cross_component_tiles(members, mixed_buckets), texts, similarity
        )
    )
    return (
        components
        if edges.isEmpty()
        else materialize(connected_components(edges.union(components)))
    )


def _find_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig, key: str, text: str
) -> DataFrame:
    """Return one row per text ``digest`` that belongs to a class with multiple rows.

    The ``leads`` column marks the representative text of each class.
    """
    rows = docs.select(key, text_or_empty(text), _digest(text)).toDF(
        "key", "text", "digest"
    )
    bucketed = with_text_batch_column(
        rows, "text", "buckets", "array<bigint>", similarity.buckets, _BLOCK_BYTES
    ).withColumn("bytes", F.greatest(F.octet_length("text"), F.lit(_MIN_TILE_BYTES)))
    nodes = bucketed.groupBy("digest", "bytes", "buckets")
    nodes = nodes.agg(F.min("key").alias("key"), F.count("*").alias("copies"))
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))

    node_buckets = nodes.select("node", "bytes", F.explode("buckets").alias("bucket"))
    shared_buckets = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("size")
    )
    shared_buckets = materialize(shared_buckets.where("size > 1").drop("size"))
    members = materialize(
        node_buckets.join(broadcast_if_small(shared_buckets), "bucket")
    )
    candidates = materialize(
        nodes.select("node", "digest").join(members, "node", "left_semi")
    )
    texts = materialize(
        rows.join(broadcast_if_small(candidates), "digest")
        .select("node", "text")
        .distinct()
    )

    components = broadcast_if_small(_find_components(members, texts, similarity))
    duplicates = nodes.join(components, "node", "left").where(
        "copies > 1 OR component IS NOT NULL"
    )
    duplicates = duplicates.withColumn("component", F.coalesce("component", "node"))
    representative = F.min(
        F.struct(F.col("key").isNull().alias("lacks_key"), "key", "digest")
    )
    classes = duplicates.groupBy("component").agg(
        representative.alias("leader"), F.sum("copies").alias("rows")
    )
    return materialize(
        duplicates.join(broadcast_if_small(materialize(classes)), "component").select(
            "digest",
            F.col("leader.key").alias("class_id"),
            F.col("rows").alias("class_size"),
            (F.col("leader.digest") == F.col("digest")).alias("leads"),
        )
    )


def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``key``, ``class_id`` (the smallest key in its class) and ``class_size``.

    Null, empty and blank texts form one class. Duplicate rows are preserved and each counts towards
    the class size. Rows that share a key are classified independently by text, and ``class_id`` is
    null only if every key in the class is null. Only the key and text columns are read.
    """
    classes = broadcast_if_small(_find_duplicate_classes(docs, similarity, key, text))
    rows = (
        docs.select(key, _digest(text))
        .toDF("key", "digest")
        .join(classes, "digest", "left")
    )
    return rows.select(
        F.col("key").alias(key),
        F.coalesce("class_id", "key").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one full row with the smallest key from each class of :func:`near_duplicate_classes`.

    Full rows go through a single join. Only rows with the same key and text as the retained row
    need an additional aggregation.
    """
    digest_col = temp_column_name()
    class_id_col = temp_column_name()
    leads_col = temp_column_name()
    classes = _find_duplicate_classes(docs, similarity, key, text)
    classes = classes.select("digest", "class_id", "leads").toDF(
        digest_col, class_id_col, leads_col
    )
    rows = docs.withColumn(digest_col, _digest(text))
    is_representative = F.col(leads_col) & F.col(key).eqNullSafe(F.col(class_id_col))

    representatives = rows.join(broadcast_if_small(classes), digest_col).where(
        is_representative
    )
    tied_classes = materialize(
        representatives.groupBy(classes.columns)
        .count()
        .where("count > 1")
        .drop("count")
    )
    if tied_classes.isEmpty():
        deduplicated_ties = rows.limit(0)
    else:
        tied_rows = rows.join(broadcast_if_small(tied_classes), digest_col).where(
            is_representative
        )
        deduplicated_ties = tied_rows.dropDuplicates([digest_col]).drop(
            class_id_col, leads_col
        )
        resolved_classes = tied_classes.withColumn(leads_col, F.lit(False))
        classes = materialize(
            classes.join(tied_classes, digest_col, "left_anti").union(resolved_classes)
        )
    labelled = rows.join(broadcast_if_small(classes), digest_col, "left")
    retained = labelled.where(F.col(leads_col).isNull() | is_representative).drop(
        class_id_col, leads_col
    )
    return retained.unionByName(deduplicated_ties).drop(digest_col)
