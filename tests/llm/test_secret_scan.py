"""Tests for secret detection and redaction. All keys and passwords are fake test data."""

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from shoppulse.llm import secret_scan
from shoppulse.sources.tables import create_literal_df
from tests.llm.support import (
    create_corpus,
    extra_columns_unchanged,
    make_edge_case_rows,
    plan_contains,
    generate_text,
    with_extra_columns,
    words,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def find_reference_spans(text, whole_matches=False):
    spans = [
        (match.start(0 if whole_matches else group), pattern_idx, match.end(), kind)
        for pattern_idx, (kind, pattern, group, min_length) in enumerate(
            SECRET_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


def make_random_key(seed):
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=28)
    )


@pytest.fixture(scope="module")
def model(narrow_spark):
    docs = create_corpus(
        narrow_spark,
        [*((n, generate_text(150, n)) for n in range(60)), *make_edge_case_rows()],
    )
    return secret_scan.fit_secret_model(secret_scan.build_weakly_labelled_samples(docs))


def test_pattern_spans_match_python_reference(narrow_spark, model):
    fragments = [
        "token",
        "API_KEY",
        "Secret",
        "passwd",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "🙂",
        "é",
        "AKIA",
    ]
    fragments += [
        "ABCDEF012345",
        "0123456789abcdef",
        "0123456789abcde",
        "short",
        "token=",
        "ſecret=",
    ]
    texts = ["".join(random.Random(n).choices(fragments, k=60)) for n in range(300)]
    texts += ["token: secret: abcdefghij", "password = 'hunter2hunter2' " * 3000]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    docs = with_extra_columns(
        create_corpus(narrow_spark, rows), "secrets", "kind", "start"
    )
    scanned_df = secret_scan.find_secrets(docs, model)
    scanned_rows = scanned_df.collect()
    assert len(scanned_rows) == len(rows) and extra_columns_unchanged(
        scanned_rows, "kind", "start"
    )
    assert {span.kind for row in scanned_rows for span in row.secrets} == {
        "assign",
        "access",
        "hex",
        "random",
    }
    for row in scanned_rows:
        pattern_spans = [tuple(span) for span in row.secrets if span.kind != "random"]
        assert pattern_spans == find_reference_spans(row.text)
    assert not plan_contains(scanned_df, "Python|Arrow|Pandas|Exchange")


def test_distinguishes_held_out_keys_from_identifiers(narrow_spark, model):
    naming_styles = [
        "_".join,
        "".join,
        "/".join,
        lambda parts: "".join(map(str.title, parts)) + "2",
    ]
    identifiers = [naming_styles[n % 4](words(7, 1000 + n)) for n in range(200)] + [
        "4000123412341234"
    ]
    rows = [(1, f"é {make_random_key(n)}.") for n in range(200)] + [
        (0, f"é {name}.") for name in identifiers
    ]
    for row in secret_scan.find_secrets(
        create_corpus(narrow_spark, rows), model
    ).collect():
        assert row.secrets == [("random", 2, 30)] * row.doc_id


def test_model_learns_from_training_samples(narrow_spark):
    schema = "value string, is_secret boolean"
    rows = [
        ("abababab", True),
        ("aaaabbbb", False),
        (None, True),
        ("", False),
        ("é", None),
    ]
    samples_df = create_literal_df(narrow_spark, rows, schema)
    log_ratio = secret_scan.fit_secret_model(samples_df).log_likelihood_ratio
    secret_score, non_secret_score = samples_df.select(
        log_ratio(F.lit("ababab")), log_ratio(F.lit("aaabbb"))
    ).first()
    assert secret_score > 0 > non_secret_score

    empty_df = create_corpus(narrow_spark, [])
    untrained_model = secret_scan.fit_secret_model(
        secret_scan.build_weakly_labelled_samples(empty_df)
    )
    assert not any(untrained_model.log_ratios)
    assert secret_scan.find_secrets(empty_df, untrained_model).collect() == []


def test_redaction_merges_overlapping_spans(narrow_spark, model):
    key = make_random_key(1)
    digest = "0f1e2d3c4b5a6978" * 2
    expected = {
        f'🙂 token = "{digest}" and {key}.': '🙂 token = "[SECRET]" and [SECRET].',
        key: "[SECRET]",
        f"password:my.{digest}.pass {key} {key}": "password:[SECRET] [SECRET] [SECRET]",
    } | {text: text for _, text in make_edge_case_rows() if text != "x" * 30_000}
    docs = create_corpus(narrow_spark, enumerate(expected)).withColumn(
        "before", F.col("text")
    )
    redacted = secret_scan.redact_secrets(docs, model).collect()
    assert {row.before: row.text for row in redacted} == expected
