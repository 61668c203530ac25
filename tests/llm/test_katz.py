import math
import random
import re
from collections import Counter, defaultdict
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoppulse import storage
from shoppulse.llm import ngram_lookups
from shoppulse.llm.katz import fit_katz, score_katz
from shoppulse.llm.ngram_tables import NO_WORD, hash_tokens
from shoppulse.llm.salting import salted, salted_left_join
from tests.llm.support import (
    create_corpus,
    extra_columns_unchanged,
    make_edge_case_rows,
    generate_text,
    with_extra_columns,
)

END_TOKEN = " "


def tokens(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), END_TOKEN]


def grams(text, order):
    padded = [END_TOKEN] * (order - 1) + tokens(text)
    return list(zip(*(padded[start:] for start in range(order))))


def build_reference_model(texts, order, discount_threshold=5):
    """Build a pure-Python Katz backoff model that maps an n-gram to P(last word | context)."""
    counts_by_context = defaultdict(dict)
    count_of_counts = Counter()
    for length in range(1, order + 1):
        for ngram, count in Counter(
            g for text in texts for g in grams(text, length)
        ).items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count
            count_of_counts[length, count] += 1

    def discount_count(length, count):
        if count > discount_threshold or not count_of_counts[length, 1]:
            return count
        correction = (
            (discount_threshold + 1)
            * count_of_counts[length, discount_threshold + 1]
            / count_of_counts[length, 1]
        )
        good_turing_count = (
            (count + 1)
            * count_of_counts[length, count + 1]
            / count_of_counts[length, count]
        )
        ratio = (
            (good_turing_count / count - correction) / (1 - correction)
            if correction != 1
            else 1
        )
        return count * ratio if 0 < ratio < 1 else count

    @cache
    def get_observed_probs(context):
        discounted = {
            word: discount_count(len(context) + 1, n)
            for word, n in counts_by_context[context].items()
        }
        total = sum(counts_by_context[context].values()) + (
            discounted == counts_by_context[context]
        )
        return {word: count / total for word, count in discounted.items()}

    @cache
    def get_backoff_weight(context):
        lower_order_mass = (
            sum(
                probability((*context[1:], word))
                for word in get_observed_probs(context)
            )
            if context
            else 0
        )
        return (1 - sum(get_observed_probs(context).values())) / (1 - lower_order_mass)

    def probability(ngram):
        if not ngram:
            return 1
        return get_observed_probs(ngram[:-1]).get(ngram[-1]) or get_backoff_weight(
            ngram[:-1]
        ) * probability(ngram[1:])

    return probability


def make_zipf_text(seed):
    rng = random.Random(seed)
    ranks = (int(rng.paretovariate(0.45)) for _ in range(rng.randint(1, 60)))
    return " ".join(f"{rng.choice('wW')}{rank}" for rank in ranks) + " of the" * (
        seed % 3 == 0
    )


@pytest.mark.parametrize(
    ("order", "max_shared"), [(1, 10), (2, 1 << 19), (3, 200), (4, 1)]
)
def test_scores_match_reference_model(narrow_spark, order, max_shared):
    train_rows = [
        *((n, make_zipf_text(n)) for n in range(300)),
        *make_edge_case_rows()[:7],
        *make_edge_case_rows()[8:],
    ]
    rows = [
        *train_rows,
        *((n, make_zipf_text(n)) for n in range(300, 360)),
        make_edge_case_rows()[7],
    ]
    model = fit_katz(
        create_corpus(narrow_spark, train_rows),
        order=order,
        shard_tokens=900,
        max_shared=max_shared,
    )
    assert all(len(level.frequent_grams.value) <= max_shared for level in model.levels)
    docs = with_extra_columns(
        create_corpus(narrow_spark, rows), "owner", "score", "shard", "katz"
    )
    scored = score_katz(
        docs, {"katz": model, "base": model.additive_unigrams(0.1)}
    ).collect()
    assert len(scored) == len(rows) and extra_columns_unchanged(
        scored, "owner", "score", "shard"
    )

    texts = [text for _, text in train_rows]
    probability = build_reference_model(texts, order)
    counts = Counter(token for text in texts for token in tokens(text))
    train_ngrams = {ngram for text in texts for ngram in grams(text, order)}
    total = counts.total() + 0.1 * (len(counts) + 1)
    for row in scored:
        ngrams, words = grams(row.text, order), tokens(row.text)
        katz_score = sum(math.log10(probability(ngram)) for ngram in ngrams)
        baseline_score = sum(math.log10((counts[word] + 0.1) / total) for word in words)
        assert row.katz == pytest.approx(
            (len(ngrams), sum(g in train_ngrams for g in ngrams), katz_score), rel=1e-9
        )
        assert row.base == pytest.approx(
            (len(ngrams), sum(w in counts for w in words), baseline_score), rel=1e-9
        )

    for context in [
        ngrams[0][:-1],
        *(ngram[:-1] for ngram in grams(texts[3] + " unseen", order)[-6:]),
    ]:
        total_probability = sum(
            probability((*context, word)) for word in [*counts, "the unknown word"]
        )
        assert total_probability == pytest.approx(1, abs=1e-12)


@pytest.fixture(scope="module")
def bigrams(narrow_spark):
    docs = create_corpus(
        narrow_spark, ((n, f"the a{n} the b{n} the c{n}") for n in range(1500))
    )
    return fit_katz(docs, shard_tokens=900).tables[1]


def test_table_has_one_row_per_ngram(bigrams):
    rows = (
        bigrams.select("context_1", "word", "count")
        .filter(F.col("word") != NO_WORD)
        .collect()
    )
    assert len({row[:2] for row in rows}) == len(rows)
    assert Counter(row["count"] for row in rows) == {1: 9000, 1500: 1}


def test_salted_join_spreads_hot_key_across_partitions(spark, bigrams):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "10")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.createDataFrame(bigrams.select("context_1", "word", "count").toArrow())
    is_context = F.col("word") == NO_WORD
    ngrams_df = df.filter(~is_context).drop("count")
    contexts_df = df.filter(is_context).drop("word")
    joined_df = salted_left_join(ngrams_df, contexts_df, ["context_1"], 5)
    partition_sizes = Counter(
        row.task
        for row in joined_df.withColumn("task", F.spark_partition_id()).collect()
    )
    assert len(partition_sizes) >= 10 and max(partition_sizes.values()) < 1.5 * min(
        partition_sizes.values()
    )


def test_empty_tables(narrow_spark):
    empty_df = create_corpus(narrow_spark, [])
    model = fit_katz(empty_df)
    assert score_katz(empty_df, {"katz": model}).collect() == []
    (row,) = score_katz(
        create_corpus(narrow_spark, [(1, "a b")]), {"katz": model}
    ).collect()
    assert row.katz == (3, 0, 0.0)


_TEXT_FRAGMENTS = [
    "a",
    "A",
    "é",
    "É",
    "\0",
    "\x08",
    "\x0e",
    "\x1c",
    "\x85",
    "1234567",
    "abcdefgh",
]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*_TEXT_FRAGMENTS, *" \t\n\v\f\r"])).map("".join),
        min_size=1,
    )
)
def test_token_hashes_are_consistent_and_collision_free(texts):
    hashes, token_counts = hash_tokens(pa.array(["left out", *texts])[1:])
    expected = [token for text in texts for token in tokens(text)]
    assert token_counts.tolist() == [len(tokens(text)) for text in texts]
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_scoring_materializes_rows_per_document_not_per_token(
    narrow_spark, tmp_path, monkeypatch
):
    docs = create_corpus(narrow_spark, ((n, generate_text(1000, n)) for n in range(20)))
    model = fit_katz(docs, max_shared=10)
    monkeypatch.setattr(storage, "shared_folder", lambda _: str(tmp_path))
    scored = score_katz(docs, {"katz": model}).collect()
    assert [row.katz[:2] for row in scored] == [(1001, 1001)] * 20
    assert (
        0
        < sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        <= 100
    )


def test_skewed_unseen_ngram_is_salted(narrow_spark, monkeypatch):
    group_sizes = []

    def salted_spy(*args):
        requests_df, lookup_df, salt_cols = salted(*args)
        group_sizes_df = requests_df.groupBy("bucket", *salt_cols).agg(
            F.sum(F.size("key"))
        )
        group_sizes.extend(row[-1] for row in group_sizes_df.collect())
        return requests_df, lookup_df, salt_cols

    train_texts = [make_zipf_text(n) for n in range(30)]
    skewed_text = "unseen " * 100
    model = fit_katz(
        create_corpus(narrow_spark, enumerate(train_texts)), shard_tokens=200
    )
    monkeypatch.setattr(ngram_lookups, "salted", salted_spy)
    skewed_df = narrow_spark.range(0, 16, numPartitions=16).withColumn(
        "text", F.lit(skewed_text)
    )
    scored = score_katz(skewed_df, {"katz": model}).collect()
    expected_score = sum(
        map(
            math.log10,
            map(build_reference_model(train_texts, 2), grams(skewed_text, 2)),
        )
    )
    assert [row.katz for row in scored] == [
        pytest.approx((101, 0, expected_score), rel=1e-9)
    ] * 16
    assert max(group_sizes) < 16 * 100 * 0.75
