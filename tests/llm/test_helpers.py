import itertools
import operator

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoppulse.llm import arrays
from shoppulse.llm.frames import broadcast_if_small, running, materialize
from shoppulse.llm.salting import salted_left_join
from shoppulse.llm.texts import TokenizedBlock, blocks
from shoppulse.sources.tables import create_literal_df


@settings(deadline=None)
@given(st.lists(st.text(" ab\n ", max_size=12), min_size=1), st.integers(1, 30))
def test_blocks_preserve_texts_and_tokenization_matches_str_split(texts, block_size):
    text_blocks = [
        block["text"]
        for block in blocks([pa.record_batch({"text": texts})], block_size)
    ]
    assert [text for block in text_blocks for text in block.to_pylist()] == texts
    assert all(
        len("".join(block.to_pylist()[:-1]).encode()) <= block_size
        for block in text_blocks
    )
    tokenized = TokenizedBlock.of(pa.array(texts))
    assert (
        tokenized.distinct.take(tokenized.occurrences).to_pylist()
        == " ".join(texts).split()
    )
    assert tokenized.per_text.tolist() == [len(text.split()) for text in texts]


def test_string_hashes_are_distinct_and_independent_of_array_offset():
    strings = [
        "".join(chars)
        for n in range(7)
        for chars in itertools.product("ab\0", repeat=n)
    ]
    hashes = arrays.hash_strings(pa.array(strings))
    assert len(set(hashes)) == len(strings)
    assert (arrays.hash_strings(pa.array(strings)[100:]) == hashes[100:]).all()


def test_salted_left_join_matches_plain_left_join(spark):
    skewed_df = spark.range(3000).selectExpr("if(id % 2 = 0, 0, id) AS key", "id")
    lookup_df = spark.range(2000).selectExpr("id AS key", "id + 7 AS value")
    actual = salted_left_join(skewed_df, lookup_df, ["key"], 100).collect()
    assert sorted(actual) == sorted(skewed_df.join(lookup_df, "key", "left").collect())


def test_running_computes_array_prefix_sums(spark):
    rows = [(list(range(3, 3 + size)),) for size in (0, 1, 2, 7, 8, 9, 100)]
    df = create_literal_df(spark, rows, "values array<int>")
    actual = df.select("values", running(F.col("values"), operator.add)).collect()
    assert all(sums == list(itertools.accumulate(values)) for values, sums in actual)


def test_broadcasts_only_tables_within_row_limit(spark):
    df = materialize(spark.range(10))
    assert broadcast_if_small(df, 9) is df
    assert broadcast_if_small(df, 10) is not df
