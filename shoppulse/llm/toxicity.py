"""A fastText-style toxicity classifier over bags of subwords.

A text is represented by the mean embedding of its words' character n-grams, which feeds a linear
softmax layer; both are trained jointly (Joulin et al., "Bag of Tricks for Efficient Text
Classification", 2017). An out-of-vocabulary misspelling shares most of its n-grams, and therefore
most of its embedding, with the intended word.

N-grams are mapped to embeddings by feature hashing, and all hash buckets are trainable. Abuse is
usually a few words in a long text, so a group lasso penalty keeps uninformative embeddings at zero
to stop them from overfitting to the remaining words.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shoppulse.llm.arrays import (
    mix64,
    segment_positions,
    segment_ids,
    segment_sums,
    to_list_array,
)
from shoppulse.llm.near_duplicates import SimilarityConfig
from shoppulse.llm.texts import TokenizedBlock, with_text_batch_column
from shoppulse.llm.training import Adam, SampleLimits, build_labelled_sample, sigmoid

NGRAM_LENGTHS = range(3, 7)

_SCORING_BLOCK_BYTES = 4 << 20
# Number of mini-batches the sample is split into; training cycles through them.
_NUM_BATCHES = 16
_LEARNING_RATE = 0.05
# Scale mean embeddings by this n-gram count (roughly a hundred words) to keep inputs near one.
_NGRAM_COUNT_SCALE = 1000
# Fraction of n-grams dropped per step. Mimics misspellings and avoids relying on any single n-gram.
_DROPOUT = 0.35
# Fraction of a bucket's gradient RMS added to its penalty, so noise alone does not activate it.
_NOISE_PENALTY = 0.3


def _hash_subwords(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and hashes for each n-gram length of ``<word>``, then for whole words."""
    padded = pc.binary_join_element_wise(
        "<", pc.ascii_trim(words, string.punctuation), ">", ""
    )
    lengths = pc.utf8_length(padded).to_numpy()
    joined = "".join(padded.to_numpy(zero_copy_only=False))
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    word_ids = segment_ids(lengths)
    hashes = mix64(code_points)
    for length in range(2, NGRAM_LENGTHS.stop):
        hashes = mix64(hashes[:-1] ^ code_points[length - 1 :])
        if length in NGRAM_LENGTHS:
            within_word = word_ids[: len(hashes)] == word_ids[length - 1 :]
            yield word_ids[length - 1 :][within_word], hashes[within_word].view(
                np.int64
            )
    word_hashes = segment_sums(
        mix64(segment_positions(lengths) << 21 | code_points), lengths
    )
    yield np.arange(len(words)), word_hashes.view(np.int64)


def _lookup_active_subwords(
    words: pa.Array, buckets: int, active_buckets: pd.Index
) -> tuple[pa.ListArray, np.ndarray]:
    """Return each word's n-gram indices into ``active_buckets`` and its total n-gram count."""
    matched_ids = []
    matched_indices = []
    ngram_counts = np.zeros(len(words), np.int64)
    for word_ids, hashes in _hash_subwords(words):
        indices = active_buckets.get_indexer(hashes % buckets)
        matched_ids.append(word_ids[indices >= 0])
        matched_indices.append(indices[indices >= 0])
        ngram_counts += np.bincount(word_ids, minlength=len(words))
    return (
        _group_by_word(
            np.concatenate(matched_ids), np.concatenate(matched_indices), len(words)
        ),
        ngram_counts,
    )


def _group_by_word(
    word_ids: np.ndarray, values: np.ndarray, num_words: int
) -> pa.ListArray:
    return to_list_array(
        values[np.argsort(word_ids, kind="stable")],
        np.bincount(word_ids, minlength=num_words),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class ToxicityModel:
    """Embeddings for ``buckets`` n-gram hash buckets, and a softmax layer over clean and toxic.

    ``embeddings`` stores one row per ``active`` bucket; all other embeddings are exactly zero.
    """

    buckets: int
    active: pd.Index
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return the scaled mean n-gram embedding of each text."""
        words = TokenizedBlock.of(pc.utf8_lower(texts))
        indices, ngram_counts = _lookup_active_subwords(
            words.distinct, self.buckets, self.active
        )
        vectors = self.embeddings[indices.flatten().to_numpy()]
        sums = words.sum_by_text(
            segment_sums(vectors, indices.value_lengths().to_numpy())
        )
        return (
            sums
            * (_NGRAM_COUNT_SCALE / np.maximum(words.sum_by_text(ngram_counts), 1))[
                :, None
            ]
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _softmax(self.embed(texts) @ self.output + self.bias)[:, 1]


@dataclass(frozen=True)
class _NgramBags:
    """The text-by-bucket feature matrix for a batch of labelled texts.

    The matrix is stored as two much smaller sparse factors: the ``words`` of each text with their
    ``weights``, and the ``buckets`` of each word.
    """

    labels: np.ndarray
    words: np.ndarray
    weights: np.ndarray
    per_text: np.ndarray
    buckets: np.ndarray
    per_word: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, buckets: int) -> _NgramBags:
        """Build the matrix from a table with ``text`` and ``label`` columns."""
        words = TokenizedBlock.of(pc.utf8_lower(table["text"].combine_chunks()))
        vocab_size = len(words.distinct)
        word_ids, hashes = map(np.concatenate, zip(*_hash_subwords(words.distinct)))
        word_buckets = _group_by_word(
            word_ids, (hashes % buckets).astype(np.int32), vocab_size
        )
        per_word = np.bincount(word_ids, minlength=vocab_size)
        pair_ids = segment_ids(words.per_text) * vocab_size + words.occurrences
        pair_ids, counts = np.unique(pair_ids, return_counts=True)
        text_ids = pair_ids // vocab_size
        weights = (
            counts * _NGRAM_COUNT_SCALE / words.sum_by_text(per_word)[text_ids]
        ).astype(np.float32)
        labels = table["label"].to_numpy()
        per_text = np.bincount(text_ids, minlength=len(table))
        return cls(
            labels,
            pair_ids % vocab_size,
            weights,
            per_text,
            word_buckets.flatten().to_numpy(),
            per_word,
        )

    def by_text(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return the weighted sum of ``bucket_values`` for each text."""
        word_sums = segment_sums(bucket_values.take(self.buckets), self.per_word)
        return segment_sums(word_sums[self.words] * self.weights, self.per_text)

    def by_bucket(self, text_values: np.ndarray, buckets: int) -> np.ndarray:
        """Return the weighted sum of ``text_values`` for each bucket."""
        word_sums = np.bincount(
            self.words, np.repeat(text_values, self.per_text) * self.weights
        )
        sums = np.bincount(self.buckets, np.repeat(word_sums, self.per_word), buckets)
        return sums.astype(np.float32)


def _build_batches(
    sample: pa.Table, buckets: int
) -> tuple[list[_NgramBags], np.ndarray]:
    """Return mini-batches and the observed bucket IDs; batches index into that ID array."""
    offsets = range(min(len(sample), _NUM_BATCHES))
    tables = (
        sample.take(np.arange(offset, len(sample), _NUM_BATCHES)) for offset in offsets
    )
    batches = [_NgramBags.of(table, buckets) for table in tables]
    is_seen = np.zeros(buckets, bool)
    for batch in batches:
        is_seen[batch.buckets] = True
    dense_ids = np.cumsum(is_seen, dtype=np.int32) - 1
    return [
        replace(batch, buckets=dense_ids[batch.buckets]) for batch in batches
    ], np.flatnonzero(is_seen)


class _ProximalAdam:
    """Adam with a group lasso proximal step that sets uninformative embeddings to exactly zero.

    With two classes, every embedding's gradient is a multiple of the same direction, so each moment
    estimate is a single scalar per embedding.
    """

    def __init__(self, embeddings: np.ndarray, penalty: float, steps: int) -> None:
        self._vectors = embeddings
        self._penalty = penalty
        self._steps = steps
        self._taken = 0
        self._mean, self._square = np.zeros((2, len(embeddings)), np.float32)
        self.active = np.empty(0, np.int64)

    def step(self, bucket_grads: np.ndarray, direction: np.ndarray) -> None:
        """Apply the gradients ``bucket_grads`` times ``direction`` in place, then soft-threshold."""
        lr = _LEARNING_RATE * (1 - self._taken / self._steps)
        direction_norm = float(np.linalg.norm(direction))
        self._taken += 1
        self._mean += 0.1 * (bucket_grads - self._mean)
        self._square += 0.01 * (bucket_grads**2 - self._square)
        grad_mean = self._mean / (1 - 0.9**self._taken)
        grad_rms = np.sqrt(self._square * (direction_norm**2 / (1 - 0.99**self._taken)))
        penalty = self._penalty + _NOISE_PENALTY * grad_rms
        # Skip zero embeddings whose gradient is within the penalty; they would shrink back to zero.
        needs_update = np.abs(grad_mean) * direction_norm > penalty
        needs_update[self.active] = True
        indices = np.flatnonzero(needs_update)
        step_size = lr / (grad_rms[indices] + 1e-8)
        updated = self._vectors[indices] - np.outer(
            step_size * grad_mean[indices], direction
        )
        scale = np.maximum(
            1
            - step_size * penalty[indices] / (np.linalg.norm(updated, axis=1) + 1e-20),
            0,
        )
        self._vectors[indices] = updated * scale[:, None]
        self.active = indices[scale > 0]


def _train(
    batches: list[_NgramBags],
    buckets: int,
    dimensions: int,
    steps: int,
    sparsity: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Jointly fit embeddings, output weights and bias by minimising regularised cross-entropy."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((buckets, dimensions), np.float32)
    output = rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(np.float32)
    class_counts = sum(
        (np.bincount(batch.labels, minlength=2) for batch in batches), np.zeros(2, int)
    )
    bias = np.log(class_counts + 1, dtype=np.float32)
    if not batches:
        return embeddings, output, bias
    penalty = sparsity / int(class_counts.sum())
    signs = np.array([-1, 1], np.float32)
    embedding_optimizer = _ProximalAdam(embeddings, penalty, steps)
    output_optimizer = Adam({"output": output, "bias": bias}, _LEARNING_RATE, steps)
    for step in range(steps):
        batch, active = batches[step % len(batches)], embedding_optimizer.active
        keep_mask = rng.random(buckets, np.float32) >= _DROPOUT
        # A two-class softmax depends only on the difference between the logits.
        direction = output @ signs
        logits = np.zeros(buckets, np.float32)
        logits[active] = embeddings[active] @ direction * keep_mask[active]
        errors = (sigmoid(batch.by_text(logits) + bias @ signs) - batch.labels) / len(
            batch.labels
        )
        bucket_grads = batch.by_bucket(errors, buckets) * keep_mask
        output_grad = (
            np.outer(bucket_grads[active] @ embeddings[active], signs)
            + penalty * output
        )
        embedding_optimizer.step(bucket_grads, direction)
        output_optimizer.step({"output": output_grad, "bias": errors.sum() * signs})
    return embeddings, output, bias


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    key: str = "doc_id",
    text: str = "text",
    bound: SampleLimits = SampleLimits(),
    buckets: int = 1 << 20,
    dimensions: int = 8,
    steps: int = 600,
    sparsity: float = 0.3,
) -> ToxicityModel:
    """Fit the classifier on a sample, capped by ``bound``, of the documents labelled 0 or 1.

    Exact and near duplicates with the same label are deduplicated before the cap is applied. Only
    the sample is collected to the driver. With no labelled documents, every text scores 0.5.
    """
    sample_df = build_labelled_sample(
        docs, labels, label, bound, key, text, copies=SimilarityConfig()
    )
    batches, seen_buckets = _build_batches(sample_df.toArrow().sort_by("draw"), buckets)
    embeddings, output, bias = _train(
        batches, len(seen_buckets), dimensions, steps, sparsity
    )
    is_active = embeddings.any(axis=1)
    return ToxicityModel(
        buckets, pd.Index(seen_buckets[is_active]), embeddings[is_active], output, bias
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text", output: str = "toxicity"
) -> DataFrame:
    """Add the toxicity probability of each full text to ``docs``, without a shuffle.

    Null or blank texts have a zero embedding and score the softmax of the bias. Identical texts get
    identical scores, duplicate rows are kept, and an existing ``output`` column is overwritten.
    """
    return with_text_batch_column(
        docs, text, output, "double", model.probabilities, _SCORING_BLOCK_BYTES
    )
