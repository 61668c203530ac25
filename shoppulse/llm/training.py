"""Training utilities shared by both classifiers: size-limited sampling and the Adam optimiser."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.frames import broadcast_if_small, materialize
from shoppulse.llm.near_duplicates import SimilarityConfig, near_duplicate_classes
from shoppulse.llm.texts import text_or_empty

_SAMPLE_HASH_BITS = 43
_SAMPLE_PARTITION_BYTES = 2 << 20


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text size, in bytes, of a training sample."""

    rows: int = 8_000
    text_bytes: int = 32 << 20


def _drop_near_duplicates(
    candidates_df: DataFrame, texts_df: DataFrame, copies: SimilarityConfig
) -> DataFrame:
    """Keep the candidate with the lowest ``draw`` per near-duplicate class and label.

    Near duplicates with different labels are both kept, as the few differing words may explain why.
    """
    candidates_df = materialize(candidates_df)
    matched_df = materialize(
        texts_df.join(broadcast_if_small(candidates_df), ["key", "draw"], "left_semi")
    )
    classes_df = near_duplicate_classes(matched_df, copies, key="draw").distinct()
    representative = F.min(F.struct("draw", "key", "bytes")).alias("first")
    grouped = candidates_df.join(classes_df, "draw").groupBy("class_id", "label")
    return grouped.agg(representative).select("first.*", "label")


def build_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    limits: SampleLimits,
    key: str,
    text: str,
    copies: SimilarityConfig | None = None,
) -> DataFrame:
    """Return a materialized uniform sample of labelled texts as ``draw``, ``text`` and ``label``.

    Rows are taken in order of the ``draw`` hash until a limit is reached, so the sample does not
    depend on partitioning. Rows with a null key or a label other than 0 or 1 are excluded,
    duplicate rows count once, and conflicting labels resolve to 1. Only sampled text is shuffled,
    unless ``copies`` is set: then near duplicates with the same label are deduplicated using that
    config, and sampling continues until the distinct texts reach a limit.
    """
    labels_df = labels.filter(F.col(label).cast("int").isin(0, 1))
    labels_df = labels_df.groupBy(F.col(key).alias("key")).agg(
        F.max(label).cast("int").alias("label")
    )
    texts_df = docs.select(F.col(key).alias("key"), text_or_empty(text).alias("text"))
    key_hash = F.shiftrightunsigned(F.xxhash64("key"), 64 - _SAMPLE_HASH_BITS)
    text_hash = F.shiftrightunsigned(F.xxhash64("text"), _SAMPLE_HASH_BITS + 1)
    texts_df = texts_df.withColumn(
        "draw", F.shiftleft(key_hash, 63 - _SAMPLE_HASH_BITS) + text_hash
    )
    sizes_df = texts_df.select("key", "draw", F.octet_length("text").alias("bytes"))
    candidates_df = (
        sizes_df.filter(F.col("bytes") <= limits.text_bytes)
        .distinct()
        .join(labels_df, "key")
    )

    # Join and rank only the lowest key hashes; raise the fraction if that yields too few rows.
    fraction = 2 * limits.rows / max(labels.count(), 1)
    while True:
        below_threshold = key_hash < fraction * 2**_SAMPLE_HASH_BITS
        filtered_df = candidates_df.filter(below_threshold)
        if copies:
            filtered_df = _drop_near_duplicates(
                filtered_df, texts_df.filter(below_threshold), copies
            )
        selected = filtered_df.orderBy("draw").limit(limits.rows).toArrow()
        if len(selected) == limits.rows or fraction >= 1:
            break
        fraction *= 16
    selected = selected.filter(
        np.cumsum(selected["bytes"].to_numpy()) <= limits.text_bytes
    )
    selected_df = F.broadcast(docs.sparkSession.createDataFrame(selected))
    sample_df = (
        texts_df.join(selected_df, ["key", "draw"])
        .select("draw", "text", "label")
        .distinct()
    )
    num_partitions = (
        int(selected["bytes"].to_numpy().sum()) // _SAMPLE_PARTITION_BYTES + 1
    )
    return materialize(sample_df.repartition(num_partitions))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with linear learning rate decay to zero over ``steps``."""

    def __init__(
        self, weights: Mapping[str, np.ndarray], learning_rate: float, steps: int
    ) -> None:
        self._weights = weights
        self._rate = learning_rate
        self._steps = steps
        self._taken = 0
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        """Apply one gradient update to the weights in place."""
        lr = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            grad_rms = np.sqrt(second_moment / (1 - 0.99**self._taken)) + 1e-8
            self._weights[name][...] -= (
                lr / (1 - 0.9**self._taken) * first_moment / grad_rms
            )
