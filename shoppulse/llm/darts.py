"""Weighted MinHash signatures using DartMinHash (Christiani, "DartMinHash", 2020).

Each element has a weight-rank plane containing random points ("darts") with a density of one per
unit area. Darts are derived from hashes, so they are identical across sets. A dart hits a set if its
weight is below the set's weight for that element. Each dart maps to one signature coordinate, which
keeps the hit with the minimum rank. The probability that two sets agree on a coordinate equals their
weighted Jaccard similarity.

Darts are generated only up to a rank that fills all coordinates. This costs about k log k darts plus
one pass over the elements, instead of k hashes per element.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shoppulse.llm.arrays import mix64, segment_positions, segment_ids, segment_sums

# Poisson CDF with mean 1, used to sample the number of darts in a unit-area cell.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])


class WeightedSets(NamedTuple):
    """Sets of distinct 64-bit elements with positive weights, concatenated into flat arrays."""

    elements: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray


def _hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(11)) * 2.0**-53


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, max_ranks: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the element index, rank and hash of darts within the weight and rank limits, by region.

    Regions double in size along both axes. Each is divided into unit-area cells, shaped so that few
    cells are visited whether an element has a high weight and a low maximum rank or the reverse.
    """
    for weight_level in range(math.ceil(math.log2(weights.max() + 1))):
        min_weight = 2**weight_level - 1
        active = np.flatnonzero(weights > min_weight)
        for rank_level in itertools.count():
            min_rank = 2**rank_level - 1
            cell_width = 2.0 ** (weight_level - rank_level)
            active = active[max_ranks[active] > min_rank]
            if not len(active):
                break
            x_limit = np.minimum(
                (weights[active] - min_weight) / cell_width, 2**rank_level
            )
            y_limit = np.minimum(
                (max_ranks[active] - min_rank) * cell_width, 2**weight_level
            )
            num_cols = np.ceil(x_limit).astype(np.int64)
            num_rows = np.ceil(y_limit).astype(np.int64)

            active_idx = segment_ids(num_cols * num_rows)
            col, row = np.divmod(
                segment_positions(num_cols * num_rows), num_rows[active_idx]
            )
            cell_hashes = mix64(
                elements[active][active_idx]
                ^ mix64(col << 38 | row << 12 | weight_level << 6 | rank_level)
            )
            dart_counts = np.searchsorted(_POISSON_CDF, _hash_to_uniform(cell_hashes))
            cell_idx = segment_ids(dart_counts)
            x_hash = mix64(
                cell_hashes[cell_idx] + segment_positions(dart_counts).view(np.uint64)
            )
            y_hash = mix64(x_hash)
            active_idx = active_idx[cell_idx]
            x = col[cell_idx] + _hash_to_uniform(x_hash)
            y = row[cell_idx] + _hash_to_uniform(y_hash)
            hits = np.flatnonzero((x < x_limit[active_idx]) & (y < y_limit[active_idx]))
            yield active[active_idx[hits]], min_rank + y[hits] / cell_width, mix64(
                y_hash[hits]
            )


def compute_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Return one signature of ``num_hashes`` hashes per set. All sets must be non-empty."""
    set_ids = segment_ids(sets.sizes)
    total_weights = segment_sums(sets.weights, sets.sizes)
    target_darts = num_hashes * (math.log(num_hashes) + 2)
    min_ranks = np.full((len(total_weights), num_hashes), np.inf)
    for attempt in itertools.count(1):
        pending = np.flatnonzero(np.isinf(min_ranks).any(axis=1)[set_ids])
        if not len(pending):
            break
        pending_set_ids = set_ids[pending]
        max_ranks = (attempt * target_darts / total_weights)[pending_set_ids]
        darts = _generate_darts(
            sets.elements[pending], sets.weights[pending], max_ranks
        )
        for element_idx, rank, dart_hash in darts:
            coordinate = (_hash_to_uniform(dart_hash) * num_hashes).astype(np.int64)
            np.minimum.at(
                min_ranks.reshape(-1),
                pending_set_ids[element_idx] * num_hashes + coordinate,
                rank,
            )
    return mix64(min_ranks.view(np.uint64))
