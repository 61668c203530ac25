"""Tests for the predefined queries and the corpus pipeline on the sample tables."""

import hashlib
import os
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shoppulse.llm import queries, statements
from shoppulse.llm.frames import materialize
from shoppulse.sources.tables import create_empty_df, create_literal_df
from tests.llm.support import (
    extra_columns_unchanged,
    make_edge_case_rows,
    get_tokenizer_path,
    with_extra_columns,
)
from tests.llm.test_secret_scan import find_reference_spans
from tests.support import assert_same_rows, to_sorted_rows


@pytest.fixture(scope="module")
def tables(sample):
    return {name: pq.read_table(f"{sample}/{name}.parquet") for name in queries.SCHEMAS}


@pytest.fixture(scope="module")
def texts(tables):
    return dict(to_sorted_rows(tables["documents"], "doc_id", "text"))


def in_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds == 0


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.katz_scores, statements.UNIGRAM_BASELINE_SQL),
        (queries.near_duplicate_classes, statements.NEAR_DUPLICATE_CLASSES_SQL),
        (queries.contaminated_documents, statements.CONTAMINATED_DOCUMENTS_SQL),
    ],
    ids=["katz", "near_duplicates", "contamination"],
)
def test_queries_match_reference_sql(narrow_spark, sample, tables, texts, query, sql):
    folds = pa.table(
        {"doc_id": list(texts), "held_out": [in_fold(doc_id, 10) for doc_id in texts]}
    )
    with duckdb.connect() as conn:
        for name, table in {**tables, "folds": folds}.items():
            conn.register(name, table)
        expected = conn.sql(sql).to_arrow_table()
    assert len(set(expected.columns[-1].to_pylist())) > 1
    assert_same_rows(
        to_sorted_rows(query(narrow_spark, sample), *expected.column_names),
        to_sorted_rows(expected),
    )


def test_shard_sizes_are_within_one_document_of_mean(narrow_spark, sample, texts):
    rows = queries.balanced_shards(narrow_spark, sample).collect()
    shard_sizes = Counter()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in rows) == expected
    for row in rows:
        shard_sizes[row.shard] += row.size
    max_doc_size = max(row.size for row in rows)
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 16) < max_doc_size
        for shard in range(16)
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_labels_do_not_leak_into_scores(
    narrow_spark, sample, tables, tmp_path, query, label
):
    labels = tables["labels"].to_pylist()
    flipped_labels = [
        row | {label: 1 - row[label]} if in_fold(row["doc_id"], 5) else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(tables["documents"], tmp_path / "documents.parquet")
    scored = to_sorted_rows(query(narrow_spark, sample))
    assert_same_rows(to_sorted_rows(query(narrow_spark, str(tmp_path))), scored)
    assert all(held_out == in_fold(doc_id, 5) for doc_id, held_out, _, _ in scored)
    predictions = {doc_id: prediction for doc_id, _, _, prediction in scored}
    assert np.mean([predictions[row["doc_id"]] == row[label] for row in labels]) > 0.9


def test_token_digests_match_hugging_face_tokenizer(narrow_spark, sample, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    token_ids_by_doc = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    expected = [
        (
            doc_id,
            len(token_ids),
            digest(" ".join(map(str, token_ids))),
            digest(texts[doc_id]),
        )
        for doc_id, token_ids in token_ids_by_doc.items()
    ]
    assert (
        to_sorted_rows(queries.byte_pair_round_trip(narrow_spark, sample)) == expected
    )
    counts = dict(to_sorted_rows(queries.word_piece_counts(narrow_spark, sample)))
    assert all(
        len(text.split()) <= counts[doc_id] <= len(text)
        for doc_id, text in texts.items()
    )


def test_nearest_neighbours_match_brute_force(narrow_spark, sample, tables):
    ids, vectors = map(
        np.array, zip(*to_sorted_rows(tables["embeddings"], "vec_id", "embedding"))
    )
    expected = []
    for query_idx in np.flatnonzero(ids % 100 == 0):
        distances = np.linalg.norm(vectors - vectors[query_idx], axis=1)
        nearest = enumerate(np.argsort(distances)[1:11], 1)
        expected += [
            (ids[query_idx], rank, ids[idx], distances[idx]) for rank, idx in nearest
        ]
    assert_same_rows(
        to_sorted_rows(queries.nearest_neighbours(narrow_spark, sample)), expected
    )


def test_secret_digests_match_python_reference(narrow_spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    texts = dict(
        to_sorted_rows(pq.read_table(f"{data_dir}/documents.parquet"), "doc_id", "text")
    )
    rows = queries.secret_spans(narrow_spark, data_dir).collect()
    assert len(rows) == len(texts) and any("random" in row.spans for row in rows)
    for row in rows:
        matches = find_reference_spans(texts[row.doc_id], whole_matches=True)
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end in matches]
        assert row.base_sha256 == digest(",".join(expected_spans))
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == expected_spans
        assert row[1:4] == tuple(
            row.spans.count(kind) for kind in ("assign", "access", "hex")
        )


def test_assignment_span_starts_at_keyword(narrow_spark, tmp_path):
    # These keys and passwords are fake test data.
    expected = {
        "🙂 PassWord : 'hunter22'": (1, 0, 0, "assign:2:22"),
        f"token={'0f' * 16}": (1, 0, 1, "assign:0:38,hex:6:38"),
        f"{'0f' * 16}apikey=AKIA{'Z' * 12}": (
            1,
            1,
            1,
            "hex:0:33,assign:32:55,access:39:55",
        ),
        f"password = hunter2 AKIA{'Z' * 11} {'f' * 31}": (0, 0, 0, ""),
        "": (0, 0, 0, ""),
        None: (0, 0, 0, ""),
    }
    docs = pa.table({"doc_id": range(len(expected)), "text": list(expected)})
    pq.write_table(docs, tmp_path / "documents.parquet")
    rows = sorted(queries.secret_spans(narrow_spark, str(tmp_path)).collect())
    assert [row[1:5] for row in rows] == [
        (*fields[:3], digest(fields[3])) for fields in expected.values()
    ]


def test_each_stage_takes_effect_and_preserves_clean_documents(
    narrow_spark, sample, tables, texts
):
    high_quality_ids = [
        doc_id
        for doc_id, quality in to_sorted_rows(tables["labels"], "doc_id", "quality")
        if quality
    ]
    vocabulary = (
        " ".join(texts[doc_id] for doc_id in high_quality_ids)
        .replace("token", "")
        .split()
    )
    vocabulary = [word for word in vocabulary if len(word) < 14]

    def make_clean_text(seed):
        return " ".join(np.random.default_rng(seed).choice(vocabulary, 300))

    # This password is fake test data.
    injected_docs = {
        5001: make_clean_text(1),
        5002: make_clean_text(2).replace(" ", "### "),
        5003: make_clean_text(1) + " one more",
        5004: f"{make_clean_text(4)} {tables['benchmark']['text'][0]}",
        5005: f"{make_clean_text(5)} password = hunter2hunter2",
    }
    rows = [*texts.items(), *injected_docs.items(), *make_edge_case_rows()]
    rows = [(doc_id, text, None, None, len(text or "")) for doc_id, text in rows]
    extra_cols = "score", "quality", "class_id", "n_items", "secrets"
    docs = materialize(
        with_extra_columns(
            create_literal_df(narrow_spark, rows, queries.SCHEMAS["documents"]),
            *extra_cols,
        )
    )
    columns, dropped_ids_by_stage = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage_input_df, docs = docs, materialize(stage(narrow_spark, docs, sample))
        dropped_ids_by_stage.append(
            injected_docs.keys()
            - {row.doc_id for row in docs.select("doc_id").collect()}
        )
    assert dropped_ids_by_stage == [{5002}, {5002, 5003}, *[{5002, 5003, 5004}] * 3]

    redacted = injected_docs[5005].replace("hunter2hunter2", "[SECRET]")
    expected = [(text, len(text)) for text in (injected_docs[5001], redacted)]
    assert [
        row[1:]
        for row in to_sorted_rows(
            stage_input_df.filter("doc_id > 5000"), "doc_id", "text", "n_chars"
        )
    ] == expected
    encoded = docs.collect()
    decoded = queries.load_byte_pair_codec().decode_block(
        pa.array([row.token_ids for row in encoded])
    )
    assert Counter(decoded.to_pylist()) == Counter(
        (row.text or "").encode() for row in stage_input_df.collect()
    )
    assert extra_columns_unchanged(encoded, *extra_cols) and all(
        row.round_trips for row in encoded
    )


def test_pipeline_runs_on_empty_tables(narrow_spark, tmp_path):
    for name, schema in queries.SCHEMAS.items():
        create_empty_df(narrow_spark, schema).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    encoded_df = corpus_pipeline.run(narrow_spark, str(tmp_path))
    assert (
        encoded_df.columns[-3:] == ["token_ids", "n_tokens", "round_trips"]
        and encoded_df.isEmpty()
    )
