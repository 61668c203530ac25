"""Vectorized byte-level BPE encoding and decoding.

Encoding word by word rescans each word for its best pair after every merge. Instead, this module
stores the distinct words of a block of texts in one linked list of tokens, with an inverted index
from each merge to the positions of its pairs. Merges are applied in rank order, each to all of its
positions at once, and only the pairs adjacent to those positions are reindexed.

Each block is encoded within its input partition. A single global pass would produce the same ids,
but every word would have to be shuffled twice to look them up.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.arrays import (
    get_bytes_and_lengths,
    lengths_to_offsets,
    segment_sums,
    to_binary_array,
    to_list_array,
)
from shoppulse.llm.texts import (
    TokenizedBlock,
    limit_arrow_batch_size,
    with_text_batch_column,
)

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16.0 that the ``regex`` package recognizes. The tiktoken
# library treats them as unassigned, so it splits text around them.
_POST_UNICODE_16_PATTERN = (
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    "\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f"
    "\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3"
    "\U00016ff2-\U00016ff3\U00016ff4-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2"
    "\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81"
    "\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2"
    "\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff"
    "\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f]"
)
_NONCHARACTER = chr(0xFFFF)

# Encoding a block uses roughly 20 times its size in memory.
_BLOCK_BYTES = 4 << 20
_SENTINEL = -1


@dataclass(frozen=True)
class BytePairCodec:
    """A ranked BPE vocabulary. A token's id is its rank and that of every merge producing it."""

    pattern: str
    tokens: pa.BinaryArray
    byte_ids: np.ndarray
    pairs: pd.Index
    merged_ids: np.ndarray

    @classmethod
    def of(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> BytePairCodec:
        """Build a codec from a token-to-rank mapping. Every single byte must be a token."""
        vocab_size = max(ranks.values()) + 1
        merges = {
            ranks[token[:split_pos]] * vocab_size + ranks[token[split_pos:]]: rank
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        }
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        return cls(
            pattern,
            tokens=pa.array(map(tokens_by_id.get, range(vocab_size)), pa.binary()),
            byte_ids=np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            pairs=pd.Index(list(merges), dtype=np.int64),
            merged_ids=np.array([*merges.values(), _SENTINEL], np.int32),
        )

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
        """Load a codec from a ``.tiktoken`` file with one base64 token and its rank per line."""
        lines = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls.of(
            {base64.b64decode(token): int(rank) for token, _, rank in lines}, pattern
        )

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each token pair, or -1 if the pair has no merge."""
        keys = left.astype(np.int64) * len(self.tokens) + right
        return self.merged_ids[self.pairs.get_indexer(keys)]

    def split(self, texts: pa.Array) -> TokenizedBlock:
        """Pre-tokenize each text with the split pattern, using Unicode 16.0 letters and numbers."""
        pattern = regex.compile(self.pattern)

        def find_matches(text: str, masked: str) -> list[str]:
            if masked == text:
                return pattern.findall(text)
            return [
                text[match.start() : match.end()] for match in pattern.finditer(masked)
            ]

        masked_texts = pc.replace_substring_regex(
            texts, _POST_UNICODE_16_PATTERN, _NONCHARACTER
        )
        matches = [
            pa.array(find_matches(text.as_py(), masked.as_py()), pa.string())
            for text, masked in zip(texts, masked_texts, strict=True)
        ]
        return TokenizedBlock.of_lists(
            to_list_array(pa.concat_arrays(matches), np.array([*map(len, matches)]))
        )

    def encode_block(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        words = self.split(texts)
        encoded = _MergeState(self, words.distinct).run()
        ids = encoded.take(words.occurrences).flatten()
        return to_list_array(ids, words.sum_by_text(encoded.value_lengths().to_numpy()))

    def decode_block(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        ids = id_lists.flatten().fill_null(_SENTINEL).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        data, lengths = get_bytes_and_lengths(
            self.tokens.take(valid_ids).fill_null("�".encode())
        )
        return to_binary_array(
            data,
            segment_sums(lengths, id_lists.value_lengths().fill_null(0).to_numpy()),
        )


class _MergeState:
    """Words stored as doubly linked token lists, with candidate positions for each pending merge."""

    def __init__(self, codec: BytePairCodec, words: pa.Array) -> None:
        data, self._word_bytes = get_bytes_and_lengths(words)
        offsets = lengths_to_offsets(self._word_bytes)
        positions = np.arange(len(data), dtype=np.int32)
        self._codec = codec
        self._token = codec.byte_ids[data]
        self._before = positions - 1
        self._after = positions + 1
        self._before[offsets[:-1]] = self._after[offsets[1:] - 1] = _SENTINEL
        # The inverted index retains stale entries, so track each position's current merge rank.
        self._awaited = np.full(len(data), _SENTINEL, np.int32)
        self._postings: dict[int, list[np.ndarray]] = {}
        self._pending: list[int] = []
        self._index_pairs(positions)

    def run(self) -> pa.ListArray:
        """Apply all merges and return the remaining tokens of each word."""
        while self._pending:
            rank = heapq.heappop(self._pending)
            positions = np.concatenate(self._postings.pop(rank))
            positions = positions[self._awaited[positions] == rank]
            if len(positions):
                self._merge(self._without_overlaps(np.sort(positions)), rank)
        is_active = self._token != _SENTINEL
        return to_list_array(
            self._token[is_active],
            segment_sums(is_active.astype(np.int32), self._word_bytes),
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair, from the left, in each run of overlapping pairs (e.g. ``aaaa``)."""
        overlaps = self._after[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return positions[(indices - run_start) % 2 == 0]

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        right_positions = self._after[positions]
        following = self._after[right_positions]
        self._token[positions] = rank
        self._token[right_positions] = self._awaited[right_positions] = _SENTINEL
        self._after[positions] = following
        self._before[following[following != _SENTINEL]] = positions[
            following != _SENTINEL
        ]

        preceding = self._before[positions]
        preceding = preceding[
            (preceding != _SENTINEL) & (self._awaited[preceding] != rank)
        ]
        self._awaited[positions] = _SENTINEL
        self._index_pairs(np.concatenate([preceding, positions]))

    def _index_pairs(self, positions: np.ndarray) -> None:
        """Add the pair starting at each position to the inverted index, keyed by merge rank."""
        positions = positions[self._after[positions] != _SENTINEL]
        ranks = self._codec.merge_of(
            self._token[positions], self._token[self._after[positions]]
        )
        self._awaited[positions] = ranks
        order = np.argsort(ranks)
        positions, ranks = positions[order], ranks[order]
        starts = np.flatnonzero(ranks != np.append(_SENTINEL, ranks[:-1])).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._postings:
                self._postings[rank] = []
                heapq.heappush(self._pending, rank)
            self._postings[rank].append(positions[start:end])


def encode(
    docs: DataFrame, codec: BytePairCodec, text: str = "text", output: str = "token_ids"
) -> DataFrame:
    """Add a column with the token ids of each text, without truncation or a shuffle.

    Special tokens are encoded as ordinary text, and ties between equal pairs merge leftmost first.
    Letters and numbers follow Unicode 16.0, as in the tiktoken library. Null or empty text produces
    no ids, duplicate rows are preserved, and an existing ``output`` column is overwritten.
    """
    return with_text_batch_column(
        docs, text, output, "array<int>", codec.encode_block, _BLOCK_BYTES
    )


def decode(
    df: DataFrame,
    codec: BytePairCodec,
    token_ids: str = "token_ids",
    output: str = "decoded",
) -> DataFrame:
    """Add a column with the bytes decoded from the token ids, which may end mid-character.

    A null list decodes to empty bytes, and a null or unknown id decodes to U+FFFD. An existing
    ``output`` column is overwritten.
    """

    @F.arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return codec.decode_block(id_lists)

    limit_arrow_batch_size(df.sparkSession)
    return df.withColumn(output, decode_udf(token_ids))


def round_trip(
    docs: DataFrame,
    codec: BytePairCodec,
    text: str = "text",
    output: str = "round_trip",
) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one step, adding a ``token_ids``/``decoded`` struct."""

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = codec.encode_block(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.decode_block(ids)], ["token_ids", "decoded"]
        )

    schema = "struct<token_ids: array<int>, decoded: binary>"
    return with_text_batch_column(
        docs, text, output, schema, encode_and_decode, _BLOCK_BYTES
    )
