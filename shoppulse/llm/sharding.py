"""Partition rows into size-balanced shards that co-locate similar rows, using a metadata k-d tree.

A node larger than one shard is split along its widest dimension at the byte-weighted median. All
nodes on a level are split together. Exact medians are found by iterative histogram refinement, so
the rows are never sorted and only one row per node is collected to the driver.

A row's position along a dimension is its coordinate followed by a hash of its key as a tie-breaker.
Rows with the same value can therefore be split across shards, which handles skew: a source with a
third of all rows fills a third of the shards.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from shoppulse.llm.frames import (
    constant_array,
    evaluate_once,
    materialize,
    temp_column_name,
)
from shoppulse.operators.timeline import Timeline
from shoppulse.sources.tables import create_literal_df

# Limits the tree size, and therefore everything this module collects or broadcasts.
MAX_SHARDS = 1 << 18

_COORDINATE_BITS, _TIE_BITS = 24, 38
_MAX_POSITION = (1 << _COORDINATE_BITS + _TIE_BITS) - 1
_NUM_BINS = 4096


class Node(NamedTuple):
    """A k-d tree node. Rows with position <= ``cut`` go to node ``left``, the rest to ``left + 1``.

    A leaf points to itself.
    """

    first_shard: int
    shards: int
    left: int
    dimension: int = 0
    cut: int = _MAX_POSITION


@dataclass(frozen=True)
class ShardTree:
    """The k-d tree nodes and the per-dimension ranges used to scale coordinates."""

    key: Sequence[str]
    ranges: Mapping[str, tuple[float, float]]
    nodes: Sequence[Node]

    def tie(self) -> Column:
        """Return the key hash that breaks ties between rows with equal coordinates."""
        return F.shiftrightunsigned(F.xxhash64(*self.key), 64 - _TIE_BITS)

    def positions(self, df: DataFrame) -> Column:
        """Return each row's position along every dimension. Missing values sort first."""

        def encode_position(name: str, low: float, high: float) -> Column:
            scaled = (_encode_dimension(df, name) / 2 - low / 2) / (
                high / 2 - low / 2 or 1.0
            )
            clamped = F.when(scaled < 0, 0.0).when(scaled > 1, 1.0).otherwise(scaled)
            coordinate = F.zeroifnull(F.floor(clamped * (2**_COORDINATE_BITS - 2)) + 1)
            return F.shiftleft(coordinate, _TIE_BITS) + self.tie()

        return F.array(
            *(encode_position(name, *bounds) for name, bounds in self.ranges.items())
        )

    def leaf(self, positions: Column) -> Column:
        """Return the index of the leaf that contains ``positions``."""
        left = self.field("left", "int")
        dimension = self.field("dimension", "int")
        cut = self.field("cut", "bigint")
        levels = F.array_repeat(F.lit(0), self.nodes[0].shards.bit_length())

        def traverse(point: Column) -> Column:
            def select_child(node: Column, _: Column) -> Column:
                return left[node] + (point[dimension[node]] > cut[node]).cast("int")

            return F.aggregate(levels, F.lit(0), select_child)

        return evaluate_once(positions, traverse)

    def field(self, name: str, element_type: str) -> Column:
        """Return the given field of every node as a constant array column."""
        return constant_array(
            (getattr(node, name) for node in self.nodes), element_type
        )

    def shard(self, df: DataFrame) -> Column:
        """Return the shard id of each row."""
        return self.field("first_shard", "int")[self.leaf(self.positions(df))]


def _encode_dimension(df: DataFrame, name: str) -> Column:
    """Encode a column as a double, hashing categories. Missing or non-finite values become null."""
    value = F.col(name)
    if not isinstance(df.schema[name].dataType, NumericType):
        return F.when(value.isNotNull(), F.xxhash64(value).cast("double"))
    return F.when(F.abs(value.cast("double")) < float("inf"), value.cast("double"))


def _find_weighted_splits(
    points_df: DataFrame, searches: list[tuple]
) -> dict[int, int]:
    """Find each node's split point, with as close to ``wanted`` bytes at or below it as possible.

    Each search holds a node, a dimension, the position range containing the split point, and the
    target bytes within that range. Each pass narrows every range to one of its histogram bins.
    """
    splits = {}
    schema = "node int, dimension int, low bigint, high bigint, wanted bigint"
    position = F.col("positions")[F.col("dimension")]
    bin_id = F.expr(f"(position - low) DIV ((high - low) DIV {_NUM_BINS} + 1)")
    bytes_before = F.sum("bytes").over(
        Window.partitionBy("node").orderBy("low")
    ) - F.col("bytes")
    while searches:
        searches_df = F.broadcast(
            create_literal_df(points_df.sparkSession, searches, schema)
        )
        joined_df = points_df.join(searches_df, "node").withColumn("position", position)
        bins_df = joined_df.filter("position BETWEEN low AND high")
        bins_df = bins_df.groupBy("node", "dimension", "wanted", bin_id).agg(
            F.min("position").alias("low"),
            F.max("position").alias("high"),
            F.sum("bytes").alias("bytes"),
        )
        remaining_df = bins_df.withColumn("wanted", F.col("wanted") - bytes_before)
        searches = []
        for row in remaining_df.filter("wanted >= 0 AND wanted < bytes").collect():
            if row.low < row.high:
                searches.append(
                    (row.node, row.dimension, row.low, row.high, row.wanted)
                )
            else:
                splits[row.node] = (
                    row.low if 2 * row.wanted >= row.bytes else row.low - 1
                )
    return splits


def _split_leaves(points_df: DataFrame, tree: ShardTree) -> ShardTree:
    """Grow the tree by one level, splitting each non-empty leaf that spans multiple shards."""
    assigned_df = points_df.withColumn("node", tree.leaf(F.col("positions")))
    positions = [F.col("positions")[dimension] for dimension in range(len(tree.ranges))]
    min_max = F.array(
        *(F.array(F.min(position), F.max(position)) for position in positions)
    )
    nodes, searches = list(tree.nodes), []
    leaf_stats = assigned_df.groupBy("node").agg(F.sum("bytes"), min_max).collect()
    for node_id, size, extents in sorted(leaf_stats):
        node = nodes[node_id]
        if node.shards == 1:
            continue
        widths = [(high >> _TIE_BITS) - (low >> _TIE_BITS) for low, high in extents]
        split_dim = widths.index(max(widths))
        left_shards = node.shards // 2
        left = len(nodes)
        searches.append(
            (node_id, split_dim, *extents[split_dim], size * left_shards // node.shards)
        )
        nodes[node_id] = node._replace(left=left, dimension=split_dim)
        nodes.append(Node(node.first_shard, left_shards, left))
        nodes.append(
            Node(node.first_shard + left_shards, node.shards - left_shards, left + 1)
        )
    for node_id, split in _find_weighted_splits(assigned_df, searches).items():
        nodes[node_id] = nodes[node_id]._replace(cut=split)
    return replace(tree, nodes=nodes)


def fit_shard_tree(
    df: DataFrame,
    dimensions: Sequence[str],
    size: str | Column,
    key: Sequence[str] = ("doc_id",),
    target_bytes: int = 1 << 30,
    shards: int | None = None,
) -> ShardTree:
    """Fit a k-d tree with leaves of about ``target_bytes``, or ``shards`` leaves of similar size.

    A node with an odd number of shards is split in proportion to its children's shard counts
    instead of at the median. Ties for the widest dimension go to the first one listed. Each split
    is accurate to within half a row, where rows with the same ``key`` and dimension values count
    as one. A null or negative size counts as zero. Some shards are empty if there are too few
    rows, and a tree fitted on an empty table assigns every row to shard 0.
    """
    encoded = [_encode_dimension(df, name) for name in dimensions]
    min_max = (
        F.array(F.zeroifnull(F.min(value)), F.zeroifnull(F.max(value)))
        for value in encoded
    )
    tree = ShardTree(
        key, dict(zip(dimensions, map(tuple, df.agg(*min_max).first()))), nodes=()
    )
    points_df = df.select(tree.positions(df), size).toDF("positions", "bytes")
    points_df = materialize(
        points_df.withColumn("bytes", F.col("bytes").cast("bigint")).filter("bytes > 0")
    )
    if shards is None:
        shards = -(-(points_df.agg(F.sum("bytes")).first()[0] or 1) // target_bytes)
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"there must be 1 to {MAX_SHARDS} shards, not {shards}")

    tree = replace(tree, nodes=[Node(first_shard=0, shards=shards, left=0)])
    for _ in range((shards - 1).bit_length()):
        tree = _split_leaves(points_df, tree)
    return tree


def assign_shards(df: DataFrame, tree: ShardTree) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by key hash, so the read order is pseudo-random but deterministic. Duplicate
    rows get adjacent slots, and existing ``shard`` or ``slot`` columns are overwritten.
    """
    assigned_df = df.select(F.struct("*"), tree.shard(df), tree.tie()).toDF(
        "row", "shard", "tie"
    )
    numbered_df = (
        Timeline.of(assigned_df, ["shard"], ["tie"]).running_sum(slot=F.lit(1)).rows
    )
    input_cols = [
        F.col("row")[name].alias(name) for name in df.drop("shard", "slot").columns
    ]
    return numbered_df.select(*input_cols, "shard", (F.col("slot") - 1).alias("slot"))


def write_shards(df: DataFrame, tree: ShardTree, path: str) -> None:
    """Write a new Parquet table with one file per shard, in slot order, using a single shuffle."""
    tie_col = temp_column_name()
    assigned_df = df.withColumns({"shard": tree.shard(df), tie_col: tree.tie()})
    partitioned_df = assigned_df.repartitionById(tree.nodes[0].shards, "shard")
    partitioned_df.sortWithinPartitions("shard", tie_col).drop(
        tie_col
    ).write.partitionBy("shard").parquet(path)
