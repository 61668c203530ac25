import random
from collections import defaultdict

import pytest

from shoppulse.llm.sharding import assign_shards, fit_shard_tree, write_shards
from shoppulse.sources.tables import create_literal_df
from tests.llm.support import extra_columns_unchanged, with_extra_columns

SCHEMA = "doc_id bigint, source string, x double, size bigint"


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    return shards


@pytest.fixture(scope="module")
def skewed(narrow_spark):
    rng = random.Random(1)
    rows = [
        (
            n,
            "hot" if n % 2 else f"s{n % 7}",
            5.0 if n % 2 else rng.random(),
            rng.randint(1, 40),
        )
        for n in range(1500)
    ]
    return create_literal_df(narrow_spark, rows, SCHEMA)


def test_shards_reach_target_size_despite_skew(skewed, tmp_path):
    total_size = sum(row.size for row in skewed.collect())
    tree = fit_shard_tree(
        skewed, ["source", "x"], "size", target_bytes=total_size // 5 + 1
    )
    assigned = assign_shards(skewed, tree).collect()
    shards = group_by_shard(assigned)
    assert sorted(shards) == list(range(5)) and len(assigned) == 1500
    for shard_rows in shards.values():
        assert abs(sum(row.size for row in shard_rows) - total_size / 5) <= 40
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))

    write_shards(skewed.repartition(3), tree, str(tmp_path / "out"))
    (shard_file,) = (tmp_path / "out" / "shard=3").glob("*.parquet")
    written = skewed.sparkSession.read.parquet(str(shard_file)).collect()
    assert [r.doc_id for r in written] == [
        r.doc_id for r in sorted(shards[3], key=lambda r: r.slot)
    ]


def test_tree_matches_recursive_split_reference(narrow_spark):
    rng = random.Random(2)
    rows = [
        (n, rng.random(), rng.random() ** 3, rng.randint(1, 99)) for n in range(400)
    ]
    dim_ranges = {d: max(r[d] for r in rows) - min(r[d] for r in rows) for d in (1, 2)}

    def split_into_leaves(subset, num_leaves):
        if num_leaves == 1:
            return [{row[0] for row in subset}]
        widest_dim = max(
            dim_ranges,
            key=lambda d: (max(r[d] for r in subset) - min(r[d] for r in subset))
            / dim_ranges[d],
        )
        subset, half_size = (
            sorted(subset, key=lambda row: row[widest_dim]),
            sum(row[3] for row in subset) // 2,
        )
        split_idx = min(
            range(len(subset)),
            key=lambda n: (abs(sum(r[3] for r in subset[:n]) - half_size), -n),
        )
        return split_into_leaves(
            subset[:split_idx], num_leaves // 2
        ) + split_into_leaves(subset[split_idx:], num_leaves // 2)

    df = create_literal_df(
        narrow_spark, rows, "doc_id bigint, x double, y double, size bigint"
    )
    shards = group_by_shard(
        assign_shards(df, fit_shard_tree(df, "xy", "size", shards=4)).collect()
    )
    assert [
        {row.doc_id for row in shards[shard]} for shard in range(4)
    ] == split_into_leaves(rows, 4)


def test_handles_nulls_duplicates_and_column_name_collisions(narrow_spark):
    edge_values = [None, float("nan"), float("inf"), -1.7e308, 1.7e308, 0.0]
    rows = [(None, None, None, None), (1, "a", 1.0, -5), *[(2, "b", 2.0, 3)] * 3]
    rows += [(10 + n, "c", x, 3) for n, x in enumerate(edge_values)]
    extra_cols = "node", "positions", "bytes", "tie", "row", "_range"
    df = with_extra_columns(
        create_literal_df(narrow_spark, rows, SCHEMA), *extra_cols, "shard", "slot"
    )
    assigned = assign_shards(
        df, fit_shard_tree(df, ["x", "source"], "size", shards=2)
    ).collect()
    assert len(assigned) == len(rows) and extra_columns_unchanged(assigned, *extra_cols)
    assert len({row.shard for row in assigned if row.doc_id == 2}) == 1
    assert sorted(group_by_shard(assigned)) == [0, 1]
    for shard_rows in group_by_shard(assigned).values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))


@pytest.mark.parametrize("rows", [[], [(1, "a", 1.0, 7)]])
def test_fewer_rows_than_shards(narrow_spark, rows):
    df = create_literal_df(narrow_spark, rows, SCHEMA)
    assigned = assign_shards(df, fit_shard_tree(df, ["x"], "size", shards=4)).collect()
    assert [(row.doc_id, row.slot) for row in assigned] == [(1, 0)] * len(rows)


def test_rejects_tree_too_large_to_broadcast(skewed):
    with pytest.raises(ValueError, match="shards"):
        fit_shard_tree(skewed, ["x"], "size", shards=10**6)
