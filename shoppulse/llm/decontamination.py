"""Detect benchmark contamination in training text using spaced seeds and only Spark SQL functions.

A document is contaminated if a window of its words matches a window of a benchmark item, allowing a
few word substitutions. A seed is a hash of the words selected by a fixed mask; words in the mask's
gaps are ignored (Ma et al., "PatternHunter", 2002). The masks are chosen so that at least one avoids
any allowed combination of substitutions, so joining on seeds has no false negatives. Each candidate
match is then verified against the surrounding words.

The corpus is scanned once. A bounded-size Bloom filter of the benchmark seeds discards nearly all
corpus seeds during the scan, so only a few reach the join.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.frames import (
    broadcast_if_small,
    evaluate_once,
    materialize,
    temp_column_name,
)

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# The Bloom filter is broadcast as at most 2**22 64-bit words, enough for about 25 million seeds.
_FILTER_WORD_BITS = 22
_FILTER_BITS_PER_SEED = 4
_MAX_BROADCAST_SEEDS = 200_000


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and masks guaranteed to detect a match. A 0 in a mask ignores that word."""

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "111010111", "111000010111")

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for changed in itertools.combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(changed) for placement in placements):
                raise ValueError(
                    f"no mask fits between substitutions at the words {changed}"
                )

    @property
    def reach(self) -> int:
        """The maximum offset, in words, of a seed from the start of a window containing it."""
        return self.window - min(map(len, self.masks))


def _extract_seeds(texts: DataFrame, seed_config: SpacedSeeds) -> DataFrame:
    """Explode ``text`` into one row per word and mask, with ``words``, ``at`` and ``seed`` columns."""
    tokens = F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)
    words_df = texts.withColumn(
        "words", F.transform(tokens, lambda word: F.xxhash64(word))
    )
    # Use the outer variant so Spark does not tokenize each text again to check for an empty array.
    exploded_df = words_df.select("*", F.posexplode_outer("words").alias("at", "word"))

    def build_seed(mask_idx: int, mask: str) -> Column:
        selected_words = (
            F.get("words", F.col("at") + offset)
            for offset, bit in enumerate(mask)
            if bit == "1"
        )
        return F.when(
            F.col("at") + len(mask) <= F.size("words"),
            F.xxhash64(F.lit(mask_idx), *selected_words),
        )

    seeds = F.stack(
        F.lit(len(seed_config.masks)),
        *itertools.starmap(build_seed, enumerate(seed_config.masks)),
    )
    return (
        exploded_df.withColumn("seed", seeds)
        .filter("seed IS NOT NULL")
        .drop("text", "word")
    )


def _context_words(seed_config: SpacedSeeds) -> Column:
    """Return the slice of words covering every window that could contain the seed."""
    lookback = F.least("at", F.lit(seed_config.reach))
    return F.slice("words", F.col("at") - lookback + 1, lookback + seed_config.window)


def _bloom_filter_seeds(seeds: DataFrame, benchmark_seeds: DataFrame) -> DataFrame:
    """Keep the rows of ``seeds`` whose seed is in ``benchmark_seeds``, plus a few false positives."""
    word_idx = F.shiftrightunsigned("seed", 64 - _FILTER_WORD_BITS)
    bit_template = "shiftleft(1L, CAST(shiftright(seed, {}) & 63 AS INT))"
    bitmask = F.expr(
        " | ".join(bit_template.format(6 * i) for i in range(_FILTER_BITS_PER_SEED))
    )
    bloom_df = benchmark_seeds.groupBy(word_idx.alias("filter_word")).agg(
        F.bit_or(bitmask).alias("filter_bits")
    )
    might_contain = (word_idx == F.col("filter_word")) & (
        bitmask.bitwiseAND(F.col("filter_bits")) == bitmask
    )
    return seeds.join(F.broadcast(bloom_df), might_contain, "left_semi")


def _verify_candidates(candidates: DataFrame, seed_config: SpacedSeeds) -> DataFrame:
    """Return ``first_word``, ``end_word`` and ``substitutions`` for each candidate's matching windows.

    Higher-order functions keep this logic out of the scan's generated code, which would otherwise
    be too large for the JVM to compile.
    """
    seed_pos = F.col("at")
    max_lookback = F.lit(seed_config.reach)
    lookback = F.least(seed_pos, "item_at", max_lookback)
    window_size = F.col("window_words")
    max_substitutions = F.when(
        window_size == seed_config.window, seed_config.substitutions
    ).otherwise(0)

    def align_context(words_col: str, pos_col: str) -> Column:
        return F.slice(
            words_col,
            F.least(pos_col, max_lookback) - lookback + 1,
            lookback + seed_config.window,
        )

    def score_windows(mismatches: Column) -> Column:
        def score_window(start: Column) -> Column:
            # The sum is null if the window extends past the end of either text.
            positions = F.sequence(start, start + window_size - 1)
            num_substitutions = F.aggregate(
                positions, F.lit(0), lambda acc, pos: acc + F.get(mismatches, pos)
            )
            first_word = seed_pos - lookback + start
            return F.struct(
                first_word.alias("first_word"),
                (first_word + window_size).alias("end_word"),
                num_substitutions.alias("substitutions"),
            )

        return F.transform(F.sequence(F.lit(0), lookback), score_window)

    contexts = align_context("around", "at"), align_context("item_around", "item_at")
    windows = evaluate_once(
        F.zip_with(*contexts, lambda left, right: (left != right).cast("int")),
        score_windows,
    )
    matches = F.filter(
        windows, lambda window: window["substitutions"] <= max_substitutions
    )
    return candidates.select("document", "item_id", F.inline(matches))


def _extract_benchmark_seeds(
    benchmark: DataFrame, seed_config: SpacedSeeds
) -> DataFrame:
    """Return each item's seeds with their context words, deduplicated within the item."""
    return (
        _extract_seeds(benchmark.select("item_id", "text"), seed_config)
        .select(
            "seed",
            "item_id",
            F.least("at", F.lit(seed_config.reach)).alias("item_at"),
            F.least(F.size("words"), F.lit(seed_config.window)).alias("window_words"),
            _context_words(seed_config).alias("item_around"),
        )
        .distinct()
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seed_config: SpacedSeeds, key: str, text: str
) -> DataFrame:
    """Return one row per overlapping pair of ``document`` and benchmark item."""
    benchmark_seeds = materialize(_extract_benchmark_seeds(benchmark, seed_config))
    texts = docs.select(_document_identity(key, text), text).toDF("document", "text")
    doc_seeds = _bloom_filter_seeds(_extract_seeds(texts, seed_config), benchmark_seeds)
    doc_seeds = doc_seeds.select(
        "seed", "document", "at", _context_words(seed_config).alias("around")
    )
    candidates = doc_seeds.join(
        broadcast_if_small(benchmark_seeds, _MAX_BROADCAST_SEEDS), "seed"
    )
    return (
        _verify_candidates(candidates, seed_config)
        .groupBy("document", "item_id")
        .agg(
            F.min("first_word").alias("first_word"),
            F.max("end_word").alias("end_word"),
            F.min("substitutions").alias("substitutions"),
        )
    )


def _document_identity(key: str, text: str) -> Column:
    """Build a composite key that distinguishes documents even if ``key`` is null or duplicated."""
    return F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"))


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seed_config: SpacedSeeds = SpacedSeeds(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pair each document's ``key`` with every ``benchmark`` ``item_id`` whose ``text`` it overlaps.

    ``first_word`` and ``end_word`` give the span of the document's words covering all matching
    windows, and ``substitutions`` is the minimum over those windows. Words are case-insensitive runs
    of letters and digits. An item shorter than the window must match exactly and in full; one shorter
    than every mask is ignored as too common a phrase. Null and empty texts never match, duplicate
    rows produce a single row, and no other columns are read.
    """
    overlaps = _find_overlaps(docs, benchmark, seed_config, key, text)
    return overlaps.select(F.col("document.key").alias(key), *overlaps.columns[1:])


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seed_config: SpacedSeeds = SpacedSeeds(),
    key: str = "doc_id",
    text: str = "text",
    output: str = "n_items",
) -> DataFrame:
    """Add the number of benchmark items each document overlaps (see :func:`find_benchmark_overlaps`).

    Every row is preserved and evaluated on its own text, even if its key is null or duplicated. An
    existing ``output`` column is overwritten.
    """
    document_col = temp_column_name()
    count_col = temp_column_name()
    counts = (
        _find_overlaps(docs, benchmark, seed_config, key, text)
        .groupBy("document")
        .count()
    )
    counts = broadcast_if_small(materialize(counts).toDF(document_col, count_col))
    joined_df = docs.join(
        counts, _document_identity(key, text) == F.col(document_col), "left"
    )
    return joined_df.withColumn(output, F.zeroifnull(count_col)).drop(
        document_col, count_col
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seed_config: SpacedSeeds = SpacedSeeds(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that overlap no item, unchanged. An empty benchmark keeps all rows.

    All items get the same id here, so passages shared by many items are compared only once.
    """
    count_col = temp_column_name()
    single_id_benchmark = benchmark.withColumn("item_id", F.lit(0))
    flagged_df = flag_contaminated(
        docs, single_id_benchmark, seed_config, key, text, count_col
    )
    return flagged_df.filter(F.col(count_col) == 0).drop(count_col)
