import base64
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from shoppulse.llm import byte_pairs, word_pieces
from shoppulse.sources.tables import create_literal_df
from tests.llm.support import (
    create_corpus,
    extra_columns_unchanged,
    make_edge_case_rows,
    plan_contains,
    generate_text,
    get_tokenizer_path,
    with_extra_columns,
)

ROWS = [
    *make_edge_case_rows(),
    (1, "It's 12,345 o'clock -- isn't it?  <|endoftext|>\r\n\r\n\tunbelievably   "),
    (2, "a" * 33 + " " + "!" * 70 + "ab" * 21 + " " * 9 + "0" * 41),
    *((10 + n, generate_text(200, n)) for n in range(10)),
]


def count_greedy_tokens(word, vocabulary):
    count, start = 0, 0
    while start < len(word):
        prefix, ends = "##" * (start > 0), range(min(len(word), start + 40), start, -1)
        start = next(
            (end for end in ends if prefix + word[start:end] in vocabulary), None
        )
        if start is None:
            return 1
        count += 1
    return count


_WORDPIECE_STRATEGY = st.builds(
    str.__add__, st.sampled_from(["", "##"]), st.text("ab", min_size=1, max_size=5)
)


@settings(max_examples=500, deadline=None)
@given(st.sets(_WORDPIECE_STRATEGY, max_size=25), st.lists(st.text("ab", max_size=14)))
def test_automaton_counts_match_greedy_tokenization(vocabulary, words):
    automaton = word_pieces.PieceAutomaton.of(vocabulary)
    assert [automaton.count_word(w) for w in words] == [
        count_greedy_tokens(w, vocabulary) for w in words
    ]


def test_wordpiece_counts_match_hugging_face_tokenizer(narrow_spark):
    pieces = word_pieces.vocabulary_from_sentencepiece(
        get_tokenizer_path("piece_bpe_32k.model")
    )
    vocabulary = {piece: token_id for token_id, piece in enumerate(["[UNK]", *pieces])}
    tokenizer = Tokenizer(
        models.WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=1000)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()

    docs = with_extra_columns(create_corpus(narrow_spark, ROWS), "n_tokens", "words")
    counts_df = word_pieces.count_word_pieces(docs, pieces)
    rows = counts_df.collect()
    assert len(rows) == len(ROWS) and extra_columns_unchanged(rows, "words")
    for text, count in ((row.text or "", row.n_tokens) for row in rows):
        is_one_long_word = len(text) > 1000 and text.isalpha()
        assert count == (
            count_greedy_tokens(text, vocabulary)
            if is_one_long_word
            else len(tokenizer.encode(text))
        )
    assert not plan_contains(counts_df, "Exchange")
    assert (
        word_pieces.count_word_pieces(create_corpus(narrow_spark, []), ["a"]).collect()
        == []
    )


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def codecs(request):
    path = get_tokenizer_path(request.param)
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    pattern = byte_pairs.SPLIT_PATTERN
    reference = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return byte_pairs.BytePairCodec.from_rank_file(path), reference


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text("aeht 's.0\n\x1c é漢🙂", max_size=40), min_size=1, max_size=8))
def test_bpe_encoding_matches_tiktoken(codecs, texts):
    codec, reference = codecs
    assert codec.encode_block(pa.array(texts)).to_pylist() == [
        *map(reference.encode_ordinary, texts)
    ]


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_unicode_character_classes_match_tiktoken(kind):
    ranks = {bytes([byte]): byte for byte in range(256)}
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    reference = tiktoken.Encoding(
        "test", pat_str=kind, mergeable_ranks=ranks, special_tokens={}
    )
    (matched_bytes,) = (
        byte_pairs.BytePairCodec.of(ranks, kind)
        .encode_block(pa.array([text]))
        .to_pylist()
    )
    mismatched_chars = set(bytes(matched_bytes).decode()) ^ set(
        bytes(reference.encode_ordinary(text)).decode()
    )
    assert len(mismatched_chars) == 0


def test_splitting_matches_tiktoken_for_recent_unicode_characters(codecs):
    codec, reference = codecs
    texts = ["a\u0558's b", "plain's", "", "7\U00011de0's \U000323b0'll\uffff's"]
    assert codec.encode_block(pa.array(texts)).to_pylist() == [
        *map(reference.encode_ordinary, texts)
    ]


def test_edge_case_rows_round_trip(narrow_spark, codecs):
    codec, reference = codecs
    docs = with_extra_columns(
        create_corpus(narrow_spark, ROWS), "token_ids", "decoded", "words"
    )
    result_df = byte_pairs.round_trip(
        byte_pairs.decode(byte_pairs.encode(docs, codec), codec), codec
    )
    rows = result_df.collect()
    assert len(rows) == len(ROWS) and extra_columns_unchanged(rows, "words")
    for row in rows:
        expected = reference.encode_ordinary(row.text or ""), (row.text or "").encode()
        assert (row.token_ids, row.decoded) == tuple(row.round_trip) == expected
    assert not plan_contains(result_df, "Exchange")
    assert byte_pairs.round_trip(create_corpus(narrow_spark, []), codec).collect() == []


def test_null_and_unknown_ids_decode_to_replacement_character(narrow_spark):
    codec = byte_pairs.BytePairCodec.of({bytes([byte]): byte for byte in range(256)})
    df = create_literal_df(
        narrow_spark, [(None,), ([],), ([97, None, -1, 256],)], "token_ids array<int>"
    )
    decoded = [row.decoded.decode() for row in byte_pairs.decode(df, codec).collect()]
    assert decoded == ["", "", "a���"]
