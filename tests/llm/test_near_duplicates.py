import itertools
import random
from collections import Counter
from functools import partial

import numpy as np
import pytest

from shoppulse.llm.darts import WeightedSets, compute_signatures
from shoppulse.llm.frames import broadcast_if_small
from shoppulse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.support import (
    create_corpus,
    extra_columns_unchanged,
    make_edge_case_rows,
    generate_text,
    with_extra_columns,
    words,
)
from tests.support import in_order


@pytest.mark.parametrize(
    ("size", "scale"), [(3, 1), (40, 0.01), (40, 5000), (30_000, 1)]
)
def test_signature_match_rate_approximates_weighted_jaccard(size, scale):
    weights_a, weights_b = np.random.default_rng(size).exponential(scale, (2, size))
    elements = np.tile(np.arange(size, dtype=np.uint64), 3)
    signatures = compute_signatures(
        WeightedSets(
            elements, np.r_[weights_a, weights_b, weights_a], np.full(3, size)
        ),
        4000,
    )
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        similarity, abs=0.03
    )
    assert (signatures[0] == signatures[2]).all()


def brute_force_clusters(rows):
    """Return (key, minimum key in its cluster, cluster size) for each row by comparing all pairs."""

    def count_shingles(text):
        tokens = (text or "").lower().split()
        return Counter(
            tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
        )

    shingles = [count_shingles(text) for _, text in rows]
    clusters = [{n} for n in range(len(rows))]
    for i, j in itertools.combinations(range(len(rows)), 2):
        overlap = (shingles[i] & shingles[j]).total()
        if overlap / (shingles[i].total() + shingles[j].total() - overlap) >= 0.8:
            merged = clusters[i] | clusters[j]
            for member in merged:
                clusters[member] = merged
    cluster_keys = (
        [rows[n][0] for n in cluster if rows[n][0] is not None] for cluster in clusters
    )
    return in_order(
        (row[0], min(k, default=None), len(c))
        for row, k, c in zip(rows, cluster_keys, clusters)
    )


def mutate_text(tokens, num_edits, seed):
    rng, mutated = random.Random(seed), list(tokens)
    for position in rng.sample(range(len(tokens)), num_edits):
        mutated[position] = f"edit{seed}"
    return mutated


def make_near_duplicate_rows():
    """Build test rows for near-duplicate detection.

    Covers exact duplicates, variants near the similarity threshold, a transitive
    chain of edits, and many texts that share one passage.
    """
    texts = [generate_text(80, 1)] * 30 + [
        generate_text(80, 1).upper(),
        "echo " * 280,
        "echo " * 100,
    ]
    texts += [
        " ".join(mutate_text(words(200, 2), seed % 7, seed)) for seed in range(60)
    ]
    chain_tokens = words(150, 3)
    for seed in range(12):
        texts.append(" ".join(chain_tokens := mutate_text(chain_tokens, 2, seed)))
    texts += [
        f"{generate_text(60, 4)} {generate_text(3 + seed % 30, 100 + seed)}"
        for seed in range(70)
    ]
    texts += [
        generate_text(24, 5),
        generate_text(29, 5),
        generate_text(36, 5),
        *(generate_text(50, 200 + n) for n in range(20)),
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows(), (None, generate_text(80, 1))]


@pytest.mark.parametrize("tile_bytes", [1 << 20, 1 << 14])
def test_clusters_match_brute_force(narrow_spark, tile_bytes):
    rows = make_near_duplicate_rows()
    docs = with_extra_columns(
        create_corpus(narrow_spark, rows), "class_id", "digest", "node", "key"
    )
    clusters_df = near_duplicate_classes(docs, SimilarityConfig(tile_bytes=tile_bytes))
    assert in_order(clusters_df.collect()) == brute_force_clusters(rows)


@pytest.mark.parametrize("broadcast_rows", [500_000, -1])
def test_deduplication_keeps_one_intact_row_per_cluster(
    narrow_spark, monkeypatch, broadcast_rows
):
    broadcast_with_limit = partial(broadcast_if_small, max_rows=broadcast_rows)
    monkeypatch.setattr(
        "shoppulse.llm.near_duplicates.broadcast_if_small", broadcast_with_limit
    )
    spark = narrow_spark.newSession()
    rows = make_near_duplicate_rows()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    extra_cols = "class_id", "digest", "leads", "bytes", "count"
    deduplicated = drop_near_duplicates(
        with_extra_columns(create_corpus(spark, rows), *extra_cols)
    ).collect()
    rows_per_cluster = Counter(
        (min_key, size) for _, min_key, size in brute_force_clusters(rows)
    )
    expected = Counter()
    for (min_key, size), row_count in rows_per_cluster.items():
        expected[min_key] += row_count // size
    assert Counter(row.doc_id for row in deduplicated) == expected
    assert all(
        (row.doc_id, row.text) in rows for row in deduplicated
    ) and extra_columns_unchanged(deduplicated, *extra_cols)


def test_empty_table_has_no_clusters(narrow_spark):
    assert near_duplicate_classes(create_corpus(narrow_spark, [])).collect() == []
