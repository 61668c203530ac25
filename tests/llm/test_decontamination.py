import itertools
import random
import re

import pytest

from shoppulse.llm import decontamination
from shoppulse.llm.decontamination import SpacedSeeds, find_benchmark_overlaps
from shoppulse.sources.tables import create_literal_df
from tests.llm.support import (
    create_corpus,
    extra_columns_unchanged,
    make_edge_case_rows,
    plan_contains,
    generate_text,
    with_extra_columns,
    words,
)
from tests.support import in_order

BENCHMARK_ITEMS = [
    (1, generate_text(13, 1)),
    (2, generate_text(40, 2)),
    (3, generate_text(9, 3)),
    (4, generate_text(4, 4)),
    (5, None),
    (6, ""),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_literal_df(spark, [*items, *items[:2]], "item_id bigint, text string")


def brute_force_overlaps(rows):
    """Yield the expected overlaps by comparing every document window with every item window."""
    for (doc_id, doc_text), (item_id, item_text) in itertools.product(
        set(rows), BENCHMARK_ITEMS
    ):
        doc_words, item_words = (
            re.findall(r"[^\W_]+", (text or "").lower())
            for text in (doc_text, item_text)
        )
        size, max_mismatches = (
            (13, 2) if len(item_words) >= 13 else (len(item_words), 0)
        )
        starts = itertools.product(
            range(len(doc_words) - size + 1), range(len(item_words) - size + 1)
        )
        windows = (
            (i, sum(map(str.__ne__, doc_words[i : i + size], item_words[j:])))
            for i, j in starts
        )
        if size >= 7 and (
            matches := [window for window in windows if window[1] <= max_mismatches]
        ):
            yield doc_id, item_id, matches[0][0], matches[-1][0] + size, min(
                mismatches for _, mismatches in matches
            )


def make_contaminated_text(passage, edit_positions, seed):
    edited_words = (
        "OTHER" if index in edit_positions else word.title()
        for index, word in enumerate(passage)
    )
    return f"{generate_text(seed % 9, 100 + seed)} {', '.join(edited_words)}.\n{generate_text(seed % 5, 600 + seed)}"


def make_contaminated_rows():
    edit_combinations = [
        c
        for num_edits in range(4)
        for c in itertools.combinations(range(13), num_edits)
    ]
    texts = [
        make_contaminated_text(words(13, 1), positions, seed)
        for seed, positions in enumerate(edit_combinations)
    ]
    for seed in range(60):
        rng = random.Random(seed)
        excerpt = words(40, 2)[rng.randint(0, 15) : rng.randint(20, 40)]
        texts.append(
            make_contaminated_text(excerpt, rng.sample(range(40), seed % 12), seed)
        )
    texts += [
        make_contaminated_text(words(9, 3), positions, 5)
        for positions in ((), (8,), (0,))
    ]
    texts += [
        generate_text(8, 3),
        generate_text(9, 3),
        make_contaminated_text(words(4, 4), (), 3),
    ]
    return [
        *enumerate(texts),
        *make_edge_case_rows()[:7],
        (None, generate_text(40, 2)),
        *[(-1, generate_text(13, 1))] * 2,
    ]


@pytest.mark.parametrize("broadcast_seeds", [200_000, 0])
def test_overlaps_match_brute_force(narrow_spark, monkeypatch, broadcast_seeds):
    monkeypatch.setattr(decontamination, "_MAX_BROADCAST_SEEDS", broadcast_seeds)
    spark = narrow_spark.newSession()
    rows = make_contaminated_rows()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs_df = with_extra_columns(
        create_corpus(spark, rows), "seed", "words", "at", "item_id", "document"
    )
    overlaps_df = find_benchmark_overlaps(
        docs_df, with_extra_columns(benchmark(spark), "seed", "doc_id")
    )
    assert in_order(overlaps_df.collect()) == in_order(brute_force_overlaps(rows))
    assert plan_contains(overlaps_df, "SortMergeJoin") == (broadcast_seeds == 0)
    assert not plan_contains(overlaps_df, "Python|Arrow|Pandas|Cartesian|NestedLoop")


def test_drop_contaminated_filters_by_text_not_doc_id(narrow_spark):
    text_with_trailing_overlap = f"{generate_text(50_000, 7)} {generate_text(13, 1)}"
    rows = [
        *make_edge_case_rows(),
        (-2, generate_text(40, 2)),
        (None, generate_text(13, 1)),
        (7, text_with_trailing_overlap),
    ]
    docs_df = with_extra_columns(
        create_corpus(narrow_spark, rows), "n_items", "document", "count"
    )
    clean_rows = decontamination.drop_contaminated(
        docs_df, benchmark(narrow_spark)
    ).collect()
    assert in_order(row[:2] for row in clean_rows) == in_order(make_edge_case_rows())
    assert extra_columns_unchanged(clean_rows, "n_items", "document", "count")


def test_deduplicates_seeds_of_repetitive_item(narrow_spark):
    benchmark_df = benchmark(narrow_spark, [(1, "la " * 3000)])
    assert (
        decontamination._extract_benchmark_seeds(benchmark_df, SpacedSeeds()).count()
        < 50
    )
    docs_df = create_corpus(narrow_spark, [(1, "la " * 3000), (2, "la " * 10)])
    assert find_benchmark_overlaps(docs_df, benchmark_df).collect() == [
        (1, 1, 0, 3000, 0)
    ]


def test_handles_empty_tables(narrow_spark):
    docs_df = create_corpus(narrow_spark, [(1, generate_text(13, 1))])
    assert (
        decontamination.drop_contaminated(docs_df, benchmark(narrow_spark, [])).count()
        == 1
    )
    assert (
        find_benchmark_overlaps(
            create_corpus(narrow_spark, []), benchmark(narrow_spark)
        ).collect()
        == []
    )


def test_rejects_masks_that_could_miss_an_overlap():
    SpacedSeeds(13, 3, ("11111", "110111", "111011", "10100111"))
    with pytest.raises(ValueError, match="no mask fits"):
        SpacedSeeds(13, 2, ("1111111",))
