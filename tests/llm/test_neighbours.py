import math

import numpy as np
import pytest

from shoppulse.llm.neighbours import build_index, nearest_neighbours
from shoppulse.llm.pruned_graph import NO_NODE, Graph
from shoppulse.sources.tables import create_literal_df
from tests.llm.support import plan_contains, with_extra_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def test_pruning_keeps_one_edge_per_direction():
    graph = Graph.build(
        np.arange(200, dtype=np.float32)[:, None], degree=4, beam=16, alpha=1.0
    )
    candidates = np.array([[101, 102, 103, 104, 105, 60]], np.int32)
    assert graph._diverse(np.array([100]), candidates, 4, 1.0).tolist() == [
        [101, 60, NO_NODE, NO_NODE]
    ]
    assert graph._diverse(np.array([100]), candidates, 4, 1.4).tolist() == [
        [101, 60, 104, NO_NODE]
    ]
    assert ((graph.edges != NO_NODE).sum(axis=1) <= 4).all()
    assert (graph.search(graph.points, 16)[0][:, 0] == np.arange(200)).all()


def test_recall_against_brute_force_with_dense_cluster_and_many_duplicates(
    narrow_spark,
):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(4500, 32))
    points[1::3] = points[1] + 0.01 * points[1::3]
    points[2::9] = points[2]
    vectors_df = create_literal_df(
        narrow_spark, list(enumerate(points.tolist())), SCHEMA
    )
    index = build_index(vectors_df, shard_rows=2000)
    assert sorted(
        vec_id for row in index.nodes.collect() for vec_id in row.ids
    ) == list(range(4500))

    result_df = nearest_neighbours(
        index, vectors_df.filter("vec_id % 50 = 0"), block_rows=40
    )
    result_rows, hits = sorted(result_df.collect()), 0
    assert not plan_contains(result_df, "Cartesian|NestedLoop")
    for query_id in range(0, 4500, 50):
        neighbours = [row for row in result_rows if row.query_id == query_id]
        distances = np.sqrt(((points - points[query_id]) ** 2).sum(axis=1))
        distances[query_id] = np.inf
        assert [row.rank for row in neighbours] == list(range(1, 11))
        assert [row.distance for row in neighbours] == pytest.approx(
            sorted(distances[r.neighbour_id] for r in neighbours)
        )
        hits += len(
            {row.neighbour_id for row in neighbours}
            & set(np.argsort(distances, stable=True)[:10])
        )
    assert hits / 900 >= 0.97


def test_handles_invalid_rows_ties_duplicates_and_mismatched_dimensions(narrow_spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [(20 + n, vector) for n, vector in enumerate(invalid_vectors)] + [
        (None, [1.0, 1.0])
    ]
    rows += [
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (4, [1.0, 2.0]),
        (3, [2.0, 1.0]),
        (2, [1.0, 1.0]),
    ]
    rows += [(5, [3e38, 1.0]), (6, [1.0, 1.0, 1.0])]
    vectors_df = with_extra_columns(
        create_literal_df(narrow_spark, rows, SCHEMA), "id", "vector", "shard", "rank"
    )
    index = build_index(vectors_df)
    result_df = nearest_neighbours(
        index, vectors_df.filter("vec_id = 1 OR vec_id > 5 OR vec_id IS NULL")
    )
    expected = [(1, 1, 2, 0.0), (1, 2, 3, 1.0), (1, 3, 4, 1.0), (1, 4, 5, 3e38)]
    assert sorted(result_df.collect()) == expected

    empty_df = create_literal_df(narrow_spark, [], SCHEMA)
    assert nearest_neighbours(index, empty_df).collect() == []
    assert nearest_neighbours(build_index(empty_df), vectors_df).collect() == []
