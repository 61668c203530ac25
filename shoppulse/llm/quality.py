"""A document quality classifier based on attention-based multiple instance learning.

A document is a bag of passages. Each passage is encoded, the encodings are pooled with gated
attention, and the pooled vector is scored (Ilse et al., "Attention-based Deep Multiple Instance
Learning", 2018). Training needs only document-level labels. A single low-quality passage can
dominate the score, and the attention weights identify that passage.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shoppulse.llm.arrays import (
    get_bytes_and_lengths,
    hash_tuples,
    lengths_to_offsets,
    segment_positions,
    segment_ids,
    segment_sums,
    to_list_array,
)
from shoppulse.llm.texts import TokenizedBlock, blocks, with_text_batch_column
from shoppulse.llm.training import Adam, SampleLimits, build_labelled_sample, sigmoid

# Byte classes for the histogram. Two more follow: control characters and non-ASCII bytes.
_ASCII_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *string.punctuation,
)
_NUM_BYTE_CLASSES = len(_ASCII_CLASSES) + 2
_NUM_WORD_LENGTHS = 16
_NUM_WORD_BUCKETS = 32
NUM_FEATURES = _NUM_BYTE_CLASSES + _NUM_WORD_LENGTHS + _NUM_WORD_BUCKETS + 4

_BLOCK_BYTES = 2 << 20
_TRAIN_BATCH_SIZE = 64
_WEIGHT_DECAY = 1e-3


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    class_by_byte = len(_ASCII_CLASSES) + np.arange(256) // 128
    for class_id, characters in enumerate(_ASCII_CLASSES):
        class_by_byte[list(characters.encode())] = class_id
    return class_by_byte[data]


def _duplicate_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose values duplicate an earlier row."""
    hashes = hash_tuples(
        (column.astype(np.uint64) for column in columns), len(columns[0])
    )
    return pa.array(hashes).to_pandas().duplicated().to_numpy()


class Passages(NamedTuple):
    """Passage features and word counts for a block of texts, and the passage count per text."""

    features: np.ndarray
    words: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, passage_words: int) -> Passages:
        """Split each text evenly into passages and extract their features.

        The features are normalised histograms of byte classes, word lengths and word hash buckets,
        the rates of duplicate words within the passage and duplicate trigrams within the text, and
        the log word and byte counts. A text with no words yields one empty passage.
        """
        tokens = TokenizedBlock.of(texts)
        hashes = tokens.hashes()
        text_ids = segment_ids(tokens.per_text)
        per_text = np.maximum(-(-tokens.per_text // passage_words), 1)
        positions = segment_positions(tokens.per_text)
        num_passages = per_text.sum()
        passage_ids = (
            lengths_to_offsets(per_text)[text_ids]
            + positions * per_text[text_ids] // tokens.per_text[text_ids]
        )
        data, lengths = get_bytes_and_lengths(tokens.distinct.take(tokens.occurrences))

        def sqrt_histogram(
            row_ids: np.ndarray, bin_ids: np.ndarray, num_bins: int
        ) -> np.ndarray:
            flat_ids = row_ids * num_bins + bin_ids.astype(np.int64, copy=False)
            counts = np.bincount(flat_ids, minlength=num_passages * num_bins).reshape(
                num_passages, num_bins
            )
            return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

        lagged_hashes = (
            np.where(positions >= lag, np.roll(hashes, lag), 0) for lag in (1, 2)
        )
        word_counts = np.bincount(passage_ids, minlength=num_passages)
        features = (
            sqrt_histogram(
                np.repeat(passage_ids, lengths),
                _classify_bytes(data),
                _NUM_BYTE_CLASSES,
            ),
            sqrt_histogram(
                passage_ids,
                np.minimum(lengths, _NUM_WORD_LENGTHS) - 1,
                _NUM_WORD_LENGTHS,
            ),
            sqrt_histogram(passage_ids, hashes % _NUM_WORD_BUCKETS, _NUM_WORD_BUCKETS),
            sqrt_histogram(passage_ids, _duplicate_mask(passage_ids, hashes), 2)[:, 1],
            sqrt_histogram(
                passage_ids, _duplicate_mask(text_ids, hashes, *lagged_hashes), 2
            )[:, 1],
            np.log1p(word_counts) / 4,
            np.log1p(np.bincount(passage_ids, lengths, num_passages)) / 4,
        )
        return cls(np.column_stack(features).astype(np.float32), word_counts, per_text)


class _Activations(NamedTuple):
    inputs: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probabilities: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A passage encoder followed by gated attention pooling and a scoring layer."""

    passage_words: int
    centre: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(
        cls, passage_words: int, centre: np.ndarray, width: int
    ) -> QualityModel:
        """Initialise random hidden layers and a zero scoring layer, so every text scores 0.5."""
        rng = np.random.default_rng(0)
        shapes = {
            "encoder": (NUM_FEATURES, width),
            "content": (width, width),
            "gate": (width, width),
        }
        weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        vector_sizes = {
            "encoder_bias": width,
            "attention": width,
            "score": width,
            "score_bias": 1,
        }
        return cls(
            passage_words,
            centre,
            weights | {k: np.zeros(n) for k, n in vector_sizes.items()},
        )

    def forward(self, features: np.ndarray, bag_sizes: np.ndarray) -> _Activations:
        """Run the forward pass. Each bag must contain at least one passage."""
        weights = self.weights
        inputs = features - self.centre
        encoded = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
        content = np.tanh(encoded @ weights["content"])
        gate = sigmoid(encoded @ weights["gate"])
        energy = (content * gate) @ weights["attention"]
        max_energy = np.maximum.reduceat(energy, lengths_to_offsets(bag_sizes)[:-1])
        exp_energy = np.exp(energy - np.repeat(max_energy, bag_sizes))
        attention = exp_energy / np.repeat(
            segment_sums(exp_energy, bag_sizes), bag_sizes
        )
        pooled = segment_sums(attention[:, None] * encoded, bag_sizes)
        probabilities = sigmoid(pooled @ weights["score"] + weights["score_bias"])
        return _Activations(
            inputs, encoded, content, gate, attention, pooled, probabilities
        )

    def gradients(
        self, features: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight."""
        weights = self.weights
        inputs, encoded, content, gate, attention, pooled, scores = self.forward(
            features, bag_sizes
        )
        d_logit = (scores - labels) / len(labels)
        d_passage = np.repeat(d_logit, bag_sizes) * attention
        d_energy = d_passage * (
            (encoded - np.repeat(pooled, bag_sizes, 0)) @ weights["score"]
        )
        d_product = np.outer(d_energy, weights["attention"])
        d_content = d_product * gate * (1 - content**2)
        d_gate = d_product * content * gate * (1 - gate)
        d_encoded = d_content @ weights["content"].T + d_gate @ weights["gate"].T
        d_preactivation = (d_encoded + np.outer(d_passage, weights["score"])) * (
            1 - encoded**2
        )
        return {
            "encoder": inputs.T @ d_preactivation,
            "encoder_bias": d_preactivation.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attention": d_energy @ (content * gate),
            "score": d_logit @ pooled,
            "score_bias": d_logit.sum(keepdims=True),
        }

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality."""
        passages = Passages.of(texts, self.passage_words)
        return self.forward(passages.features, passages.per_text).probabilities

    def attention(self, texts: pa.Array) -> pa.ListArray:
        """Return the word count and attention weight of each text's passages, in order."""
        passages = Passages.of(texts, self.passage_words)
        weights = self.forward(passages.features, passages.per_text).attention
        entries = pa.StructArray.from_arrays(
            [passages.words, weights], ["words", "weight"]
        )
        return to_list_array(entries, passages.per_text)


def _train(
    model: QualityModel, bags: list[np.ndarray], labels: np.ndarray, steps: int
) -> None:
    rng = np.random.default_rng(0)
    optimiser = Adam(model.weights, 0.02, steps)
    for _ in range(steps):
        indices = rng.permutation(len(bags))[:_TRAIN_BATCH_SIZE]
        batch = [bags[i] for i in indices]
        grads = model.gradients(
            np.vstack(batch), np.array([*map(len, batch)]), labels[indices]
        )
        optimiser.step(
            {name: grads[name] + _WEIGHT_DECAY * model.weights[name] for name in grads}
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
    bound: SampleLimits = SampleLimits(),
    passage_words: int = 96,
    width: int = 24,
    steps: int = 1500,
) -> QualityModel:
    """Fit the classifier on a sample of the documents labelled 0 or 1, limited by ``bound``.

    Passage features are computed on the executors, so no text is collected to the driver. If there
    are no labelled documents, the model scores every text 0.5.
    """

    def extract_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, _BLOCK_BYTES):
            passages = Passages.of(block["text"], passage_words)
            bag = to_list_array(
                passages.features.ravel(), passages.per_text * NUM_FEATURES
            )
            yield block.select(["draw", "label"]).append_column("bag", bag)

    sample_df = build_labelled_sample(docs, labels, label, bound, key, text)
    rows = sample_df.mapInArrow(
        extract_bags, "draw bigint, label int, bag array<float>"
    )
    rows = rows.toArrow().sort_by("draw")
    if not len(rows):
        return QualityModel.untrained(passage_words, np.zeros(NUM_FEATURES), width)
    bags = [bag.values.to_numpy().reshape(-1, NUM_FEATURES) for bag in rows["bag"]]
    means = (
        pc.list_flatten(rows["bag"])
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
        .mean(0, np.float64)
    )
    model = QualityModel.untrained(passage_words, means, width)
    _train(model, bags, rows["label"].to_numpy(), steps)
    return model


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text", output: str = "quality"
) -> DataFrame:
    """Add a column with the probability that each full text is high quality, without a shuffle.

    A null or blank text is scored as one empty passage. Duplicate rows are preserved, and an
    existing ``output`` column is overwritten.
    """
    return with_text_batch_column(
        docs, text, output, "double", model.probabilities, _BLOCK_BYTES
    )


def explain_quality(
    docs: DataFrame, model: QualityModel, text: str = "text", output: str = "passages"
) -> DataFrame:
    """Add a column with each passage's ``words`` count and attention ``weight``, in text order."""
    result_type = "array<struct<words: bigint, weight: double>>"
    return with_text_batch_column(
        docs, text, output, result_type, model.attention, _BLOCK_BYTES
    )
