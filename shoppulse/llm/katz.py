"""Fit a Katz backoff language model (Katz, 1987) on a corpus and use it to score texts.

A seen n-gram has probability ``d(c) * c / total``, where ``c`` is its count, ``total`` is its
context's count and ``d`` is the Good-Turing discount. An unseen n-gram's probability is its context's
backoff weight times its lower-order probability. The backoff weight is the probability mass freed by
discounting, divided by the lower-order mass of the unseen words, so each context's probabilities sum
to one. The mass freed from the unigrams is assigned to the unknown word.

No n-grams are pruned, and no full table is collected to the driver. A context's ``weight`` is the log
of its backoff weight, and an n-gram's is the log ratio of its probability to its backoff estimate. A
token's log-probability is therefore the sum of the weights of its seen contexts and n-grams across
all orders, which are looked up independently.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.arrays import hash_tuples
from shoppulse.llm.buckets import by_bucket, flatten_column, coalesce_batches
from shoppulse.llm.frames import broadcast_if_small, materialize, temp_column_name
from shoppulse.llm.ngram_lookups import compute_partial_sums
from shoppulse.llm.ngram_tables import (
    BLOCK_BYTES,
    BLOCK_ROWS,
    BOUNDARY,
    NO_WORD,
    Level,
    WordCodes,
    unique_ngrams,
    ngram_columns,
    hash_ngrams,
    hash_tokens,
)
from shoppulse.llm.salting import salted_left_join
from shoppulse.llm.texts import blocks, limit_arrow_batch_size, text_or_empty
from shoppulse.session import get_shuffle_partitions

Batches = Iterator[pa.RecordBatch]

# Counting uses over 100 bytes of Python memory per n-gram, so each shard is split into buckets.
_BUCKETS_PER_SHARD = 3


@dataclass(frozen=True)
class KatzModel:
    """A fitted model: one level and table per n-gram order from 1, plus the training corpus size."""

    codes: WordCodes
    levels: Sequence[Level]
    tables: Sequence[DataFrame]
    tokens: int
    vocabulary: int
    shard_tokens: int

    def additive_unigrams(self, alpha: float) -> KatzModel:
        """Return a unigram baseline that adds ``alpha`` to every word count, including the unknown."""
        total = self.tokens + alpha * (self.vocabulary + 1)
        unknown_prob = F.when(F.col("word") == NO_WORD, alpha / total)
        weight = F.log10(unknown_prob.otherwise(F.col("count") / alpha + 1))
        table = self.tables[0].select("word", "count", weight.alias("weight"))
        level = Level.of(table, 1, self.levels[0].least_count)
        return replace(self, levels=[level], tables=[table])


def good_turing_discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Return Katz's discount ratio for each count, given the number of n-grams per count from 0.

    The highest count is treated as reliable. A count is left undiscounted if the data is too sparse
    to give a ratio between 0 and 1.
    """
    mass = np.arange(len(count_of_counts)) * count_of_counts
    with np.errstate(divide="ignore", invalid="ignore"):
        cutoff_ratio = mass[-1] / mass[1]
        ratios = (mass[2:] / mass[1:-1] - cutoff_ratio) / (1 - cutoff_ratio)
    return np.array(
        [1, *np.where((ratios > 0) & (ratios < 1), ratios, 1), 1], np.float64
    )


@dataclass(frozen=True)
class _Histogram:
    """A table's distinct ``counts`` in ascending order, and the number of ``rows`` with each.

    The distinct counts sum to at most the token count, so there are fewer than sqrt(2 * tokens).
    """

    counts: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, table: DataFrame) -> _Histogram:
        histogram = (
            table.groupBy("count")
            .agg(F.count("*").alias("rows"))
            .toArrow()
            .sort_by("count")
        )
        return cls(histogram["count"].to_numpy(), histogram["rows"].to_numpy())

    def least_count(self, max_rows: int) -> int:
        """Return the lowest count threshold above one that selects at most ``max_rows`` rows."""
        return (
            int(self.counts[np.cumsum(self.rows[::-1])[::-1] > max_rows].max(initial=1))
            + 1
        )

    def spectrum(self, max_count: int) -> np.ndarray:
        """Return the number of rows with each count from 0 to ``max_count``."""
        in_range = self.counts <= max_count
        return np.bincount(self.counts[in_range], self.rows[in_range], max_count + 1)


def _bigint_schema(columns: Sequence[str]) -> str:
    return ", ".join(f"{name} bigint" for name in columns)


def _count_words(texts: DataFrame) -> DataFrame:
    """Return a materialized table with the ``word`` hash and ``count`` of each distinct token."""

    def count_per_block(batches: Batches) -> Batches:
        for block in blocks(batches, BLOCK_BYTES):
            inverse, words = pd.factorize(hash_tokens(block["text"])[0])
            yield pa.record_batch(
                {"word": words.view(np.int64), "count": np.bincount(inverse)}
            )

    def combine_counts(batches: Batches) -> Batches:
        for batch in coalesce_batches(count_per_block(batches), 2 * BLOCK_ROWS):
            inverse, words = pd.factorize(batch["word"].to_numpy())
            counts = np.bincount(inverse, batch["count"].to_numpy()).astype(np.int64)
            yield pa.record_batch({"word": words, "count": counts})

    partial_counts = texts.mapInArrow(combine_counts, "word bigint, count bigint")
    return materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )


def _count_ngrams(source: DataFrame, model: KatzModel) -> DataFrame:
    """Materialize the next order's n-gram counts, from word counts for unigrams or else from texts.

    N-grams are clustered by context, which keeps the table small and makes per-context aggregation
    cheap. To avoid skew, n-grams following one of the most frequent words are spread across all
    buckets instead; any other word accounts for at most a quarter of a bucket's share of the tokens.
    """
    codes, order = model.codes, len(model.levels) + 1
    columns = [*ngram_columns(order), "count"]
    num_shards = model.tokens // model.shard_tokens + 1
    num_buckets = max(
        _BUCKETS_PER_SHARD * num_shards, get_shuffle_partitions(source.sparkSession)
    )
    num_hot_words = 4 * num_buckets

    def encode_words(batches: Batches) -> Batches:
        for batch in batches:
            words = codes.of(batch["word"].to_numpy().view(np.uint64))
            yield pa.record_batch([words, batch["count"]], columns)

    def count_per_block(batches: Batches) -> Batches:
        for block in blocks(batches, BLOCK_BYTES):
            ngrams, inverse = unique_ngrams(codes.grams(block["text"], order)[0])
            is_salted = (ngrams[:, -2] < num_hot_words) | (
                len(codes.ranked.value) < num_hot_words
            )
            hashes = hash_tuples(
                np.uint64([ngrams[:, -1] * is_salted, *ngrams.T[:-1]]), len(ngrams)
            )
            values = [*ngrams.T, np.bincount(inverse).astype(np.int32)]
            yield by_bucket(
                hashes, num_buckets, dict(zip(columns, values, strict=True))
            )

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        ngrams, inverse = unique_ngrams(
            np.array([flatten_column(bucket, name) for name in columns[:-1]]).T
        )
        counts = np.bincount(inverse, flatten_column(bucket, "count")).astype(np.int64)
        return pa.table([*ngrams.T, counts], columns).take(
            np.argsort(hash_ngrams(ngrams[:, :-1]))
        )

    if order == 1:
        return materialize(source.mapInArrow(encode_words, _bigint_schema(columns)))
    array_fields = ", ".join(f"{name} array<bigint>" for name in columns[:-1])
    partial_counts = source.mapInArrow(
        count_per_block, f"bucket bigint, {array_fields}, count array<int>"
    )
    return materialize(
        partial_counts.groupBy("bucket").applyInArrow(
            aggregate_bucket, _bigint_schema(columns)
        )
    )


def fit_katz(
    docs: DataFrame,
    text: str = "text",
    order: int = 2,
    discounted_counts: int = 5,
    shard_tokens: int = 2_000_000,
    max_shared: int = 1 << 19,
) -> KatzModel:
    """Fit a model on all n-grams up to ``order`` in the full texts, writing tables to shared storage.

    Every text, even a null or empty one, has an end token, and duplicate rows are each counted. A
    bucket covers at most about ``shard_tokens`` tokens, and join keys with more rows than that are
    salted. At most ``max_shared`` n-grams and contexts per order are collected and broadcast. Neither
    setting affects the scores. A model fitted on empty input contains only the unknown word, so it
    assigns probability 1 to every text.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(text_or_empty(text).alias("text"))
    word_counts = _count_words(texts)
    histogram = _Histogram.of(word_counts)
    top_words = word_counts.where(
        F.col("count") >= histogram.least_count(max_shared)
    ).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    sc = docs.sparkSession.sparkContext
    codes = WordCodes(
        sc.broadcast(pd.Index(top_words["word"].to_numpy().view(np.uint64)))
    )

    num_tokens = int(histogram.counts @ histogram.rows)
    vocab_size = int(histogram.rows.sum())
    model = KatzModel(codes, [], [], num_tokens, vocab_size, shard_tokens)
    for n in range(1, order + 1):
        counts = _count_ngrams(word_counts if n == 1 else texts, model)
        level, table = _fit_next_order(model, counts, discounted_counts + 1, max_shared)
        model = replace(
            model, levels=[*model.levels, level], tables=[*model.tables, table]
        )
    return model


def _fit_next_order(
    lower_model: KatzModel, counts: DataFrame, min_reliable_count: int, max_shared: int
) -> tuple[Level, DataFrame]:
    """Return the level and table for the next order. N-gram rows also include their ``probability``.

    The table is derived from materialized tables without a shuffle, so it is not materialized again.
    """
    columns = ngram_columns(len(lower_model.tables) + 1)
    count = F.col("count")

    def join_lookup(
        ngrams: DataFrame, lookup_df: DataFrame, keys: list[str]
    ) -> DataFrame:
        """Broadcast the most frequent lookup rows, and shuffle only n-grams matching none of them."""
        if not keys:
            return ngrams.crossJoin(F.broadcast(lookup_df.drop("count")))
        min_count = _Histogram.of(lookup_df).least_count(max_shared)
        frequent_df = F.broadcast(lookup_df.where(count >= min_count).drop("count"))
        remaining_df = ngrams.join(frequent_df, keys, "left_anti")
        rare_df = lookup_df.where(count < min_count)
        # A row matches at most ``count`` n-grams, so rare keys are skewed only in a very large corpus.
        if min_count > lower_model.shard_tokens:
            remaining_df = salted_left_join(
                remaining_df, rare_df.drop("count"), keys, lower_model.shard_tokens
            )
        else:
            remaining_df = remaining_df.join(rare_df.drop("count"), keys, "left")
        return ngrams.join(frequent_df, keys).unionByName(materialize(remaining_df))

    if lower_model.tables:
        lower_df = lower_model.tables[-1].where(F.col("word") != NO_WORD).drop("weight")
        ngrams = join_lookup(
            counts, lower_df.withColumnRenamed("probability", "lower"), columns[1:]
        )
        unseen_mass = 1 - F.sum("lower")
    else:
        ngrams, unseen_mass = counts.withColumn("lower", F.lit(1.0)), F.lit(1.0)
    discounts = good_turing_discounts(
        _Histogram.of(counts).spectrum(min_reliable_count)
    )
    discounted_count = count * F.get(
        F.lit(discounts.tolist()), F.least(count, F.lit(min_reliable_count)).cast("int")
    )

    # Add a pseudocount to contexts where discounting frees no mass, so no word has zero probability.
    context_count = F.zeroifnull(F.sum(count))
    freed_mass = F.zeroifnull(F.sum(count - discounted_count))
    pseudocount = (freed_mass == 0).cast("int")
    backoff = (freed_mass + pseudocount) / (context_count + pseudocount) / unseen_mass
    aggs = (
        context_count.alias("count"),
        (context_count + pseudocount).alias("total"),
        backoff.alias("backoff"),
    )
    contexts = materialize(ngrams.groupBy(*columns[:-1]).agg(*aggs))

    probability = (discounted_count / F.col("total")).alias("probability")
    weight = F.log10(probability / F.col("backoff") / F.col("lower")).alias("weight")
    ngram_weights = join_lookup(ngrams, contexts, columns[:-1]).select(
        *columns, count, weight, probability
    )
    context_weights = contexts.withColumns(
        {"word": F.lit(NO_WORD), "weight": F.log10("backoff")}
    )
    context_weights = context_weights.drop("total", "backoff")
    table = ngram_weights.unionByName(context_weights, allowMissingColumns=True)
    histogram = _Histogram.of(counts.select("count").union(contexts.select("count")))
    return Level.of(table, len(columns), histogram.least_count(max_shared)), table


def _score_texts(texts: DataFrame, models: Sequence[KatzModel]) -> DataFrame:
    """Score each ``owner`` with each model. Rows with the same owner must have the same text."""
    partial_sums = compute_partial_sums(texts, models)
    num_copies = F.call_function(
        "div", F.count("*"), F.lit(len(partial_sums) * len(models))
    )

    def aggregate_score(model_idx: int) -> Column:
        matches_model = F.col("model") == model_idx
        seen, weight = (
            F.sum(F.when(matches_model, F.col(name))) for name in ("seen", "weight")
        )
        return F.struct(
            F.max("tokens").alias("n_tokens"),
            F.call_function("div", seen, num_copies).alias("n_seen"),
            (weight / num_copies).alias("log10_probability"),
        )

    combined_df = functools.reduce(lambda acc, df: acc.union(df), partial_sums)
    return combined_df.groupBy("owner").agg(*map(aggregate_score, range(len(models))))


def score_katz(
    docs: DataFrame, models: Mapping[str, KatzModel], text: str = "text"
) -> DataFrame:
    """Add one struct column per named model with ``n_tokens``, ``n_seen`` and ``log10_probability``.

    ``n_seen`` counts the tokens whose highest-order n-gram was seen in training. Null or empty text
    is scored as a single end token. Identical texts get identical scores, duplicate rows are
    preserved, and an existing column with the same name as a model is overwritten.
    """
    limit_arrow_batch_size(docs.sparkSession)
    join_key = temp_column_name()
    text_hash = F.xxhash64(text_or_empty(text))
    texts = docs.select(text_hash, text_or_empty(text)).toDF("owner", "text")
    scores = materialize(
        _score_texts(texts, [*models.values()]).toDF(join_key, *models)
    )
    keyed_df = docs.withColumn(join_key, text_hash).drop(*models)
    return keyed_df.join(broadcast_if_small(scores), join_key).drop(join_key)
