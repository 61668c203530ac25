"""From raw documents to token ids for training: filter, deduplicate, decontaminate, redact, encode.

Each stage takes a SparkSession, the previous stage's output and the input directory, from which it
may read the ``labels`` or ``benchmark`` table. Every stage except the last preserves the input
columns. Run it as ``spark-submit corpus_pipeline.py <folder> <output>``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.llm import (
    byte_pairs,
    decontamination,
    near_duplicates,
    quality,
    queries,
    secret_scan,
)
from shoppulse.llm.frames import materialize, temp_column_name
from shoppulse.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring below the quality threshold. Keep all if none are labelled."""
    score_col = temp_column_name()
    scored = quality.score_quality(
        docs, queries.train_quality_model(spark, docs, sf_dir), output=score_col
    )
    return scored.filter(F.col(score_col) >= queries.QUALITY_THRESHOLD).drop(score_col)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts without words form one cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, queries.load(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars`` for redacted rows. Other rows are unchanged."""
    original_text_col = temp_column_name()
    redacted = secret_scan.redact_secrets(
        docs.withColumn(original_text_col, F.col("text")),
        queries.train_secret_model(docs),
    )
    n_chars = F.when(
        F.col("text") != F.col(original_text_col), F.length("text")
    ).otherwise(F.col("n_chars"))
    return redacted.withColumn("n_chars", n_chars).drop(original_text_col)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null or empty text yields no tokens.

    ``round_trips`` indicates whether the ids decode to exactly the original bytes, which is true
    for any valid UTF-8.
    """
    result_col = temp_column_name()
    encoded = byte_pairs.round_trip(
        docs, queries.load_byte_pair_codec(), output=result_col
    )
    token_ids = F.col(result_col)["token_ids"]
    original_bytes = F.coalesce("text", F.lit("")).cast("binary")
    columns = {
        "token_ids": token_ids,
        "n_tokens": F.size(token_ids).cast("bigint"),
        "round_trips": F.col(result_col)["decoded"] == original_bytes,
    }
    return encoded.withColumns(columns).drop("text", result_col)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("byte_pairs", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage."""
    docs = queries.load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write its result as a new Parquet table."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "folder", help="holds the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="where to write the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
