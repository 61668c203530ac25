"""Pass full texts to Python workers in size-bounded blocks and tokenize them with Arrow."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.llm.arrays import hash_strings, segment_sums, split_by_weight

# A task's Python memory usage is a small multiple of this, or of its longest text if larger.
BLOCK_BYTES = 8 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty(text: str | Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches from the JVM to about one block, unless a limit is already configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(BLOCK_BYTES * 7 // 8))


def blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield rows in blocks of about ``block_bytes`` of ``text``, never splitting a text.

    Python workers are reused across stages, so separate Arrow and NumPy allocators would each
    retain their peak memory indefinitely. Both therefore use the system allocator, and unused
    memory is released after every batch.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    for batch in batches:
        for row_slice in split_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), block_bytes
        ):
            yield batch[row_slice]
        pa.system_memory_pool().release_unused()


def with_text_batch_column(
    df: DataFrame,
    text: str,
    output: str,
    result_type: str,
    batch_fn: Callable[[pa.Array], pa.Array | np.ndarray],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add an ``output`` column by applying ``batch_fn`` to blocks of texts, without a shuffle."""

    @F.arrow_udf(result_type)
    def map_blocks(texts: pa.Array) -> pa.Array:
        text_blocks = blocks([pa.record_batch({"text": texts})], block_bytes)
        return pa.chunked_array(
            [batch_fn(block["text"]) for block in text_blocks]
        ).combine_chunks()

    limit_arrow_batch_size(df.sparkSession)
    # Mark the UDF nondeterministic, or Spark inlines it into every filter and expression using it.
    return df.withColumn(output, map_blocks.asNondeterministic()(text_or_empty(text)))


@dataclass(frozen=True)
class TokenizedBlock:
    """Dictionary-encoded words of a block of texts. Per-word work runs once, on ``distinct``."""

    distinct: pa.Array
    occurrences: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of_lists(cls, word_lists: pa.ListArray) -> TokenizedBlock:
        """Build a block from one list of words per text, dropping empty words."""
        words = word_lists.flatten()
        is_nonempty = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(is_nonempty).dictionary_encode()
        word_counts = segment_sums(
            is_nonempty.astype(np.int64), word_lists.value_lengths().to_numpy()
        )
        return cls(encoded.dictionary, encoded.indices.to_numpy(), word_counts)

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedBlock:
        """Tokenize texts on Unicode whitespace."""
        # Trim first, because Arrow can return trailing whitespace at the end of a block as a word.
        return cls.of_lists(pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts)))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word occurrence."""
        return hash_strings(self.distinct)[self.occurrences]

    def sum_by_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, one per distinct word, over the word occurrences in each text."""
        return segment_sums(word_values[self.occurrences], self.per_text)
