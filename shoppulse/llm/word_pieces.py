"""Linear-time token counting for greedy longest-match WordPiece tokenization.

Implements LinMaxMatch from Song et al., "Fast WordPiece Tokenization" (2021): a vocabulary trie
whose failure links point to where matching resumes after the longest matching pieces are popped.
Counting needs only the number of failure pops per link, so the tokens are never constructed.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from shoppulse.llm.texts import TokenizedBlock, with_text_batch_column

CONTINUATION_PREFIX = "##"

# Unicode punctuation and all ASCII symbols; each match is treated as a separate word.
_PUNCTUATION = r"[\p{P}[:punct:]]"
_WORD_START, _INSIDE_WORD, _NO_LINK = 0, 1, -1


def vocabulary_from_sentencepiece(path: str) -> list[str]:
    """Load a SentencePiece model and convert its vocabulary to WordPiece format.

    Pieces with the word-start marker become word-initial pieces; the rest become continuations.
    Single characters get both forms, because SentencePiece allows them after a standalone marker.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    vocabulary = set()
    for piece_id in range(model.vocab_size()):
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        piece = model.id_to_piece(piece_id)
        vocabulary.add(
            piece[1:] if piece.startswith("▁") else CONTINUATION_PREFIX + piece
        )
        if len(piece) == 1:
            vocabulary.add(piece)
    return sorted(vocabulary - {""})


@dataclass(frozen=True)
class PieceAutomaton:
    """A vocabulary trie storing each node's edges, failure link and failure pop count."""

    edges: list[dict[str, int]]
    links: list[int]
    pops: list[int]

    @classmethod
    def of(cls, vocabulary: Iterable[str]) -> PieceAutomaton:
        """Build the automaton from a vocabulary whose continuation pieces start with ``##``."""
        edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = set()
        for piece in vocabulary:
            node = (
                _INSIDE_WORD if piece.startswith(CONTINUATION_PREFIX) else _WORD_START
            )
            for character in piece.removeprefix(CONTINUATION_PREFIX):
                node = edges[node].setdefault(character, len(edges))
                if node == len(edges):
                    edges.append({})
            terminal_nodes.add(node)

        links = [_NO_LINK] * len(edges)
        pops = [0] * len(edges)
        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    links[node], pops[node] = _INSIDE_WORD, 1
                    continue
                fallback, pop_count = links[parent], pops[parent]
                while fallback != _NO_LINK and character not in edges[fallback]:
                    fallback, pop_count = links[fallback], pop_count + pops[fallback]
                if fallback != _NO_LINK:
                    links[node], pops[node] = edges[fallback][character], pop_count
        return cls(edges, links, pops)

    def count_word(self, word: str) -> int:
        """Return the word's token count, or 1 (the unknown token) if it cannot be tokenized."""
        edges = self.edges
        links = self.links
        pops = self.pops
        node, count = _WORD_START, 0
        for character in word:
            while (next_node := edges[node].get(character)) is None:
                node, count = links[node], count + pops[node]
                if node == _NO_LINK:
                    return 1
            node = next_node
        while node > _INSIDE_WORD:
            node, count = links[node], count + pops[node]
        return 1 if node == _NO_LINK else count

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text in a block."""
        chunks = TokenizedBlock.of(texts)
        words = TokenizedBlock.of(
            pc.replace_substring_regex(chunks.distinct, _PUNCTUATION, r" \0 ")
        )
        distinct_words = words.distinct.to_numpy(zero_copy_only=False)
        counts = np.fromiter(
            map(self.count_word, distinct_words), np.int64, len(distinct_words)
        )
        return chunks.sum_by_text(words.sum_by_text(counts))


def count_word_pieces(
    docs: DataFrame,
    vocabulary: Iterable[str],
    text: str = "text",
    output: str = "n_tokens",
) -> DataFrame:
    """Add the WordPiece token count of each full text to ``docs``, without a shuffle.

    Words are split on whitespace and punctuation, are case-sensitive and have no length limit.
    Null or blank texts count as 0, duplicate rows are each counted, and an existing ``output``
    column is overwritten.
    """
    return with_text_batch_column(
        docs, text, output, "bigint", PieceAutomaton.of(vocabulary).count_texts
    )
