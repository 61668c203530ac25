"""Data structures for a backoff language model: word codes and one table per n-gram order.

An n-gram is a row of word codes, of which all but the last form its context. Each table has one
column per code, and one row with a ``count`` and a ``weight`` for each n-gram and each context. The
model broadcasts only a bounded set of the most frequent rows, so matching tokens need no shuffle.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.arrays import (
    get_bytes_and_lengths,
    hash_slices,
    hash_tuples,
    lengths_to_offsets,
)

# Sentinel code that fills the word column of context rows and pads lower-order n-grams.
NO_WORD = -1

# Hash of the boundary token, which ends every text and pads the context of its first words.
BOUNDARY = np.zeros(1, np.uint64)

# Amount of data a task processes at a time, in bytes of text or table rows.
BLOCK_BYTES = 3 << 20
BLOCK_ROWS = 1 << 19


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every token and the token count of each text.

    Texts are split on ASCII whitespace, only A to Z are lower-cased, and a boundary token is
    appended to each text.
    """
    padding = pa.scalar(" " * 8, texts.type)
    separator = pa.scalar("", texts.type)
    data, lengths = get_bytes_and_lengths(
        pc.binary_join_element_wise(pc.ascii_lower(texts), padding, separator)
    )
    is_space = (data == ord(" ")) | (data >= ord("\t")) & (data <= ord("\r"))
    starts, ends = (
        np.flatnonzero(np.diff(is_space, prepend=True)).reshape(-1, 2).T.copy()
    )
    offsets = np.searchsorted(starts, lengths_to_offsets(lengths))
    word_hashes = hash_slices(data, starts, ends - starts)
    return np.insert(word_hashes, offsets[1:], BOUNDARY), np.diff(offsets) + 1


def ngram_columns(order: int) -> list[str]:
    """Return the code column names for an order. Dropping the first gives the next lower order."""
    return [*(f"context_{offset}" for offset in range(order - 1, 0, -1)), "word"]


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash identifying each n-gram."""
    return hash_tuples(ngrams.view(np.uint64).T, len(ngrams))


def unique_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and the index of each input n-gram among them."""
    inverse, keys = pd.factorize(hash_ngrams(ngrams))
    unique_idx = np.empty(len(keys), np.int64)
    unique_idx[inverse] = np.arange(len(ngrams))
    return ngrams.T.take(unique_idx, 1).T, inverse


@dataclass(frozen=True)
class Lookup:
    """Lookup table from distinct n-gram hashes to numeric values."""

    keys: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.keys)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key in the table, or -1 if it is missing."""
        return self._index.get_indexer(keys)

    def get(self, ngrams: np.ndarray, default: float) -> np.ndarray:
        """Return the value of each n-gram, or ``default`` if it is missing."""
        return np.append(self.values, default)[self.places(hash_ngrams(ngrams))]


@dataclass(frozen=True)
class WordCodes:
    """Encodes frequent words by rank, which compresses well, and all other words by hash."""

    ranked: Broadcast[pd.Index]

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Map word hashes to word codes."""
        rank = self.ranked.value.get_indexer(hashes)
        return np.where(rank >= 0, rank, (hashes >> 2).view(np.int64) | 1 << 62)

    def grams(self, texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram ending at each token and the token count of each text."""
        (hashes, token_counts), boundary_code = hash_tokens(texts), self.of(BOUNDARY)[0]
        columns = np.empty((order, len(hashes)), np.int64)
        columns[-1] = self.of(hashes)
        for current, previous in itertools.pairwise(columns[::-1]):
            previous[1:] = current[:-1]
            previous[lengths_to_offsets(token_counts)[:-1]] = boundary_code
        return columns.T, token_counts


@dataclass(frozen=True)
class Level:
    """Broadcast weights of one n-gram order, for rows with a count of at least ``least_count``."""

    least_count: int
    frequent_grams: Broadcast[Lookup]

    @classmethod
    def of(cls, table: DataFrame, order: int, min_count: int) -> Level:
        """Collect and broadcast the frequent rows from the table of the given order."""
        columns = ngram_columns(order)
        rows = (
            table.where(F.col("count") >= min_count)
            .select(*columns, "weight")
            .toArrow()
        )
        ngrams = np.column_stack([rows[name].to_numpy() for name in columns])
        weights = Lookup(hash_ngrams(ngrams), rows["weight"].to_numpy())
        return cls(min_count, table.sparkSession.sparkContext.broadcast(weights))
