"""Per-shard search graph, based on Vamana from Subramanya et al., "DiskANN" (2019).

A greedy search finds candidate neighbours for each new point. Robust pruning then drops a candidate
if an already selected neighbour is closer to it by a factor of ``alpha``, which leaves edges in
diverse directions, including long-range ones. Inserts and queries are batched so that every step
is a single vectorized operation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shoppulse.llm.arrays import segment_positions, segment_ids

NO_NODE = -1

_BATCH_SIZE = 256
_PRUNE_BATCH_SIZE = 128
_EXPANDED_PER_STEP = 4
_NUM_ENTRY_POINTS = 16


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...d,...d->...", vectors, vectors)


def _deduplicate_nodes(nodes: np.ndarray) -> np.ndarray:
    """Deduplicate the nodes in each row, move padding to the end and trim unused columns."""
    nodes = np.sort(nodes, axis=1)
    nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = NO_NODE
    nodes = np.sort(nodes, axis=1)[:, ::-1]
    return nodes[:, : (nodes != NO_NODE).sum(axis=1).max(initial=1)]


def to_padded_matrix(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Convert variable-length segments of node IDs to matrix rows padded with ``NO_NODE``."""
    matrix = np.full((len(lengths), lengths.max(initial=1)), NO_NODE, np.int32)
    matrix[segment_ids(lengths), segment_positions(lengths)] = values
    return matrix


@dataclass
class Graph:
    """Graph of distinct points, with a padded row of out-edges per node and search entry points."""

    points: np.ndarray
    edges: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, degree: int, beam: int, alpha: float) -> Graph:
        """Build a graph with at most ``degree`` edges per node, in which every node is reachable."""
        order = np.random.default_rng(0).permutation(len(points))
        medoid = _squared_norms(points - points.mean(axis=0)).argmin()
        order = np.append(medoid, order[order != medoid]).astype(np.int32)
        # A node accumulates reverse edges up to twice its degree before it is pruned again.
        graph = cls(
            points, np.full((len(points), 2 * degree), NO_NODE, np.int32), order[:1]
        )
        num_inserted = 1
        while num_inserted < len(points):
            batch = order[
                num_inserted : num_inserted + min(num_inserted // 4 + 1, _BATCH_SIZE)
            ]
            graph._insert(batch, degree, beam, alpha)
            num_inserted += len(batch)
            graph.entries = order[: min(num_inserted, _NUM_ENTRY_POINTS)]
        overfull_nodes = np.flatnonzero(graph.edges[:, degree] != NO_NODE)
        graph._prune(overfull_nodes, graph.edges[overfull_nodes], degree, alpha)
        graph.entries = np.append(graph.entries, graph._unreachable())
        return graph

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search, returning each query's ``beam`` nearest nodes and all expanded nodes."""
        rows = np.arange(len(queries))[:, None]
        # The extra last column is indexed by NO_NODE, so padding always counts as visited.
        is_unvisited = np.ones((len(queries), len(self.points) + 1), bool)
        is_unvisited[:, NO_NODE] = False
        is_unexpanded = is_unvisited.copy()
        is_unvisited[:, self.entries] = False
        candidates = np.tile(self.entries, (len(queries), 1))
        best = candidates[:, :0]
        distances = np.empty((len(queries), 0), np.float32)
        expansion_history = []
        while True:
            row, column = np.nonzero(candidates != NO_NODE)
            candidate_distances = np.full(candidates.shape, np.inf, np.float32)
            candidate_distances[row, column] = _squared_norms(
                self.points[candidates[row, column]] - queries[row]
            )
            best = np.hstack([best, candidates])
            distances = np.hstack([distances, candidate_distances])
            nearest = np.argsort(distances, axis=1, kind="stable")[:, :beam]
            best = best[rows, nearest]
            distances = distances[rows, nearest]

            is_pending = is_unexpanded[rows, best]
            if not is_pending.any():
                return best, np.hstack(expansion_history)
            expand_idx = np.argsort(~is_pending, axis=1, kind="stable")[
                :, :_EXPANDED_PER_STEP
            ]
            expanded = np.where(
                is_pending[rows, expand_idx], best[rows, expand_idx], NO_NODE
            )
            is_unexpanded[rows, expanded] = False
            expansion_history.append(expanded)
            neighbour_lists = self.edges[expanded.T]
            for neighbours in neighbour_lists:
                neighbours[~is_unvisited[rows, neighbours]] = NO_NODE
                is_unvisited[rows, neighbours] = False
            candidates = np.hstack(neighbour_lists)
            candidates = to_padded_matrix(
                candidates[candidates != NO_NODE], (candidates != NO_NODE).sum(axis=1)
            )

    def _insert(self, nodes: np.ndarray, degree: int, beam: int, alpha: float) -> None:
        _, candidates = self.search(self.points[nodes], beam)
        self._prune(nodes, candidates, degree, alpha)

        row, column = np.nonzero(self.edges[nodes] != NO_NODE)
        edge_targets = self.edges[nodes[row], column]
        targets, incoming_counts = np.unique(edge_targets, return_counts=True)
        incoming = to_padded_matrix(
            nodes[row][np.argsort(edge_targets)], incoming_counts
        )
        merged = _deduplicate_nodes(np.hstack([self.edges[targets], incoming]))
        capacity = self.edges.shape[1]
        self.edges[targets, : merged.shape[1]] = merged[:, :capacity]
        overflows = (merged[:, capacity:] != NO_NODE).any(axis=1)
        self._prune(targets[overflows], merged[overflows], degree, alpha)

    def _prune(
        self, nodes: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
    ) -> None:
        """Replace each node's edges with a diverse subset of its row of ``candidates``."""
        for start in range(0, len(nodes), _PRUNE_BATCH_SIZE):
            batch = slice(start, start + _PRUNE_BATCH_SIZE)
            selected = self._diverse(
                nodes[batch], _deduplicate_nodes(candidates[batch]), degree, alpha
            )
            self.edges[nodes[batch]] = NO_NODE
            self.edges[nodes[batch], :degree] = selected

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
    ) -> np.ndarray:
        """Select up to ``degree`` neighbours per node by robust pruning, nearest first.

        Candidates that pass strict pruning (``alpha`` = 1) come first, then those that pass only
        with the given ``alpha``. Relaxing last prevents a tight cluster from using up the slots
        needed for edges that lead out of it.
        """
        rows = np.arange(len(nodes))
        offsets = self.points[candidates] - self.points[nodes, None]
        distances = _squared_norms(offsets)
        dot_products = offsets @ offsets.transpose(0, 2, 1)
        relaxed_distances = np.where(candidates == NO_NODE, np.inf, distances)
        strict_distances = relaxed_distances.copy()
        selected = np.empty((len(nodes), degree), np.int32)
        for slot in range(degree):
            nearest = strict_distances.argmin(axis=1)
            nearest = np.where(
                np.isinf(strict_distances[rows, nearest]),
                relaxed_distances.argmin(axis=1),
                nearest,
            )
            is_exhausted = np.isinf(relaxed_distances[rows, nearest])
            selected[:, slot] = np.where(
                is_exhausted, NO_NODE, candidates[rows, nearest]
            )
            distances_to_nearest = (
                distances
                + distances[rows, nearest, None]
                - 2 * dot_products[rows, nearest]
            )
            distances_to_nearest[rows, nearest] = 0
            strict_distances[distances_to_nearest <= distances] = np.inf
            relaxed_distances[alpha**2 * distances_to_nearest <= distances] = np.inf
        return selected

    def _unreachable(self) -> np.ndarray:
        is_unvisited = np.append(np.ones(len(self.points), bool), False)
        frontier = self.entries
        while len(frontier):
            is_unvisited[frontier] = False
            frontier = np.unique(self.edges[frontier])
            frontier = frontier[is_unvisited[frontier]]
        return np.flatnonzero(is_unvisited).astype(np.int32)
