"""Approximate nearest neighbour search by Euclidean distance over sharded Vamana graphs.

Vectors are hash-partitioned into shards of bounded size, so dense clusters and duplicate vectors
do not cause skew. Each shard has its own graph, stored as a table with one row per node. Blocks of
queries run a beam search against every shard, and the candidates are ranked by exact distance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from shoppulse.llm.arrays import segment_positions, to_list_array
from shoppulse.llm.frames import materialize
from shoppulse.llm.pruned_graph import NO_NODE, Graph, to_padded_matrix
from shoppulse.operators.ranking import top_n

_NODE_SCHEMA = "node int, shard int, ids array<bigint>, vector array<double>, edges array<int>, entry boolean"
_SEARCH_RESULT_SCHEMA = "query_id bigint, query bigint, id bigint, distance double"
_QUERY_BATCH_SIZE = 128
_MAX_TASKS = 200_000


@dataclass(frozen=True)
class GraphIndex:
    """Materialized nodes of all graphs. Duplicate vectors in a shard share a node listing their IDs."""

    nodes: DataFrame
    shards: int


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Return distinct ``id``, ``vector`` rows with a non-null ID and a finite, non-zero vector."""
    typed = df.select(F.col(key).cast("bigint"), F.col(vector).cast("array<double>"))
    is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    is_nonzero = F.exists("vector", lambda x: x != 0)
    renamed = typed.toDF("id", "vector")
    return renamed.filter(F.col("id").isNotNull() & is_finite & is_nonzero).distinct()


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id", "vector"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _group_for_tasks(df: DataFrame, group_id: Column, num_groups: int) -> GroupedData:
    """Group by ``group_id`` and vector dimension.

    Groups are small but compute-heavy, so each group ID gets its own task, up to ``_MAX_TASKS``.
    """
    num_tasks = min(num_groups, _MAX_TASKS)
    keys = {
        "task": (group_id % num_tasks).cast("int"),
        "group": group_id,
        "dimensions": F.size("vector"),
    }
    return df.withColumns(keys).repartitionById(num_tasks, "task").groupBy(*keys)


def _to_matrix(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), -1)


def _make_scaler(shard_vectors: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that centres and scales vectors and casts them to float32.

    The scale keeps squared distances within the shard from overflowing or underflowing to zero.
    """
    centre = np.median(shard_vectors, axis=0)
    scale = np.median(np.abs(shard_vectors - centre).max(axis=1)) or 1.0
    return lambda vectors: np.clip((vectors - centre) / scale, -1e15, 1e15).astype(
        np.float32
    )


def build_index(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    shard_rows: int = 8192,
    degree: int = 40,
    beam: int = 64,
    alpha: float = 1.2,
) -> GraphIndex:
    """Index valid rows in graphs of about ``shard_rows`` nodes, with up to ``degree`` edges per node.

    A row is skipped if its integer key is null, or if its vector is null, all zeros or contains a
    null or non-finite element. Duplicate rows are indexed once. Vectors of different dimensions go
    into separate graphs and are never compared. Only the key and vector columns are read.
    """

    def build_shard_graph(rows: pa.Table) -> pa.Table:
        unique_vectors, row_to_node = np.unique(
            _to_matrix(rows), axis=0, return_inverse=True
        )
        graph = Graph.build(
            _make_scaler(unique_vectors)(unique_vectors), degree, beam, alpha
        )
        ids = rows["id"].to_numpy()
        is_edge = graph.edges != NO_NODE
        node_ids = np.arange(len(unique_vectors), dtype=np.int32)
        return pa.table(
            {
                "node": node_ids,
                "shard": rows["shard"][: len(unique_vectors)],
                "ids": to_list_array(
                    ids[np.lexsort([ids, row_to_node])], np.bincount(row_to_node)
                ),
                "vector": to_list_array(
                    unique_vectors.ravel(), np.full(*unique_vectors.shape)
                ),
                "edges": to_list_array(graph.edges[is_edge], is_edge.sum(axis=1)),
                "entry": np.isin(node_ids, graph.entries),
            }
        )

    num_shards = max(-(-vectors.count() // shard_rows), 1)
    sharded = _filter_valid_vectors(vectors, key, vector).withColumn(
        "shard", _hash_partition_id(num_shards)
    )
    nodes = _group_for_tasks(sharded, F.col("shard"), num_shards).applyInArrow(
        build_shard_graph, _NODE_SCHEMA
    )
    return GraphIndex(materialize(nodes), num_shards)


def _search_shard(
    nodes: pa.Table, queries: pa.Table, k: int, beam: int
) -> Iterator[pa.Table]:
    """Yield the ``k`` nearest rows found in one shard for each query, excluding the query's ID."""
    nodes = nodes.sort_by("node")
    points = _to_matrix(nodes)
    edges = nodes["edges"].combine_chunks()
    scaler = _make_scaler(points)
    graph = Graph(
        scaler(points),
        to_padded_matrix(edges.flatten().to_numpy(), edges.value_lengths().to_numpy()),
        np.flatnonzero(nodes["entry"].to_numpy()),
    )
    smallest_ids = pc.list_slice(nodes["ids"].combine_chunks(), 0, k + 1)
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries[start : start + _QUERY_BATCH_SIZE]
        query_vectors = _to_matrix(batch)
        candidates, _ = graph.search(scaler(query_vectors), max(beam, k + 1))
        query_idx = np.nonzero(candidates != NO_NODE)[0]
        node_idx = candidates[candidates != NO_NODE]
        distances = np.sqrt(
            ((points[node_idx] - query_vectors[query_idx]) ** 2).sum(axis=1)
        )

        id_lists = smallest_ids.take(node_idx)
        candidate_idx = pc.list_parent_indices(id_lists).to_numpy()
        ids = id_lists.flatten().to_numpy()
        order = np.lexsort([ids, distances[candidate_idx], query_idx[candidate_idx]])
        order = order[(ids != batch["id"].to_numpy()[query_idx[candidate_idx]])[order]]
        order = order[
            segment_positions(np.bincount(query_idx[candidate_idx[order]])) < k
        ]
        matched_queries = batch.select(["id", "query"]).take(
            query_idx[candidate_idx[order]]
        )
        yield _build_result_table(
            matched_queries, ids[order], distances[candidate_idx[order]]
        )


def _build_result_table(
    queries: pa.Table, ids: np.ndarray, distances: np.ndarray
) -> pa.Table:
    names = ["query_id", "query", "id", "distance"]
    return pa.table([queries["id"], queries["query"], ids, distances], names)


def nearest_neighbours(
    index: GraphIndex,
    queries: DataFrame,
    k: int = 10,
    key: str = "vec_id",
    vector: str = "embedding",
    beam: int = 128,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The output columns are ``query_id``, ``rank``, ``neighbour_id`` and ``distance``. Distances are
    exact, in double precision, and ties are broken by the smaller ID. Rows with the query's own ID
    are excluded. Queries are validated like indexed rows, and two vectors with the same ID are
    separate queries. The result is empty if either the index or ``queries`` is empty.
    """

    def search_block(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        empty_result = _build_result_table(
            query_block[:0], np.empty(0, np.int64), np.empty(0)
        )
        results = _search_shard(nodes, query_block, k, beam) if len(nodes) else ()
        return pa.concat_tables([empty_result, *results])

    num_blocks = max(-(-queries.count() // block_rows), 1)
    valid_queries = _filter_valid_vectors(queries, key, vector).withColumn(
        "query", F.xxhash64("vector")
    )
    valid_queries = valid_queries.withColumn("block", _hash_partition_id(num_blocks))
    replicated = (
        index.nodes.withColumn("block", _explode_partition_ids(num_blocks)),
        valid_queries.withColumn("shard", _explode_partition_ids(index.shards)),
    )
    group_id = F.col("shard").cast("bigint") * num_blocks + F.col("block")
    node_groups, query_groups = (
        _group_for_tasks(df, group_id, index.shards * num_blocks) for df in replicated
    )
    candidates = node_groups.cogroup(query_groups).applyInArrow(
        search_block, _SEARCH_RESULT_SCHEMA
    )
    ranked = top_n(
        candidates, ["query_id", "query"], [F.col("distance"), F.col("id")], k
    )
    return ranked.select(
        "query_id", "rank", F.col("id").alias("neighbour_id"), "distance"
    )
