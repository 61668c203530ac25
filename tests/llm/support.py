"""Helpers for small test corpora. All texts, labels and credentials in these tests are synthetic."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shoppulse.sources.tables import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "Ünïcödé wörds, 漢字 and 🙂 emoji with odd\x0bspaces\x00",
    "echo " * 300,
    "x" * 30_000,
    " ".join(f"w{i % 997}" for i in range(40_000)),
]

_SYLLABLES = (
    "an be cor da el fi gon ha in ju ka lo men no or pa ri sa te un ver wi".split()
)


def words(count: int, seed: int) -> list[str]:
    """Generate synthetic words, where shorter words repeat more often."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(num_words: int, seed: int) -> str:
    """Generate a text of ``num_words`` synthetic words."""
    return " ".join(words(num_words, seed))


def create_corpus(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return create_literal_df(spark, list(rows), "doc_id bigint, text string")


def make_edge_case_rows(first_id: int = 1000) -> list[tuple[int | None, str | None]]:
    """Return the edge-case texts plus a duplicate row, two texts sharing an ID, and a null ID."""
    rows: list[tuple[int | None, str | None]] = list(
        enumerate(EDGE_CASE_TEXTS, first_id)
    )
    duplicate_row = (-1, generate_text(20, 901))
    same_id_rows = [(-2, generate_text(20, 902)), (-2, generate_text(20, 903))]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        *same_id_rows,
        (None, generate_text(20, 904)),
    ]


def with_extra_columns(df: DataFrame, *col_names: str) -> DataFrame:
    """Add passthrough columns to ``df``, each containing its own name as a literal."""
    return df.withColumns({name: F.lit(name) for name in col_names})


def extra_columns_unchanged(rows: list[Row], *col_names: str) -> bool:
    """Return whether the columns added by :func:`with_extra_columns` are unchanged."""
    return bool(rows) and all(row[name] == name for row in rows for name in col_names)


def get_tokenizer_path(name: str) -> str:
    """Return the path of a public tokenizer vocabulary."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plan_contains(df: DataFrame, pattern: str) -> bool:
    """Return whether the physical plan of ``df`` contains a match for the regex ``pattern``."""
    return bool(re.search(pattern, df._jdf.queryExecution().executedPlan().toString()))
