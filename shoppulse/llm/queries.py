"""Predefined corpus queries over a folder of tables, each called as ``query(spark, folder)``.

Each query applies one operator with default parameters to a full table and returns a compact
result. Tokenizer files are read from the directory in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.llm import (
    byte_pairs,
    decontamination,
    katz,
    near_duplicates,
    neighbours,
    quality,
    secret_scan,
    sharding,
    toxicity,
    word_pieces,
)
from shoppulse.llm.frames import materialize
from shoppulse.sources.tables import read_table

# Narrower numeric types in the files are upcast on read.
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<double>",
}

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
CLASSIFIER_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10


def load(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a corpus table from ``folder`` with its declared schema."""
    return read_table(spark, f"{folder.rstrip('/')}/{table}.parquet", SCHEMAS[table])


def _tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _is_held_out(folds: int) -> Column:
    """Return whether a document is in the held-out fold. A null id is never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(0)


def _load_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "labels").filter(~_is_held_out(CLASSIFIER_FOLDS))


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    held_out = _is_held_out(CLASSIFIER_FOLDS).alias("held_out")
    return scored_df.select("doc_id", held_out, "score", predicted)


def train_quality_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> quality.QualityModel:
    """Fit the quality classifier on the ``docs`` that have training labels in ``folder``."""
    return quality.fit_quality(docs, _load_training_labels(spark, folder))


def load_byte_pair_codec() -> byte_pairs.BytePairCodec:
    """Load the public byte-level BPE vocabulary with 50,000 merges."""
    return byte_pairs.BytePairCodec.from_rank_file(
        _tokenizer_path("byte_bpe_50k.tiktoken")
    )


def train_secret_model(docs: DataFrame) -> secret_scan.SecretModel:
    """Fit the random-string and ordinary-string models on weakly labelled samples of ``docs``."""
    return secret_scan.fit_secret_model(secret_scan.build_weakly_labelled_samples(docs))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 16 size-balanced shards, partitioned by language, source and length.

    A document's size is its byte length plus one for a separator. A null text has length zero.
    """
    text = F.coalesce("text", F.lit(""))
    text_stats = {
        "size": F.octet_length(text).cast("bigint") + 1,
        "text_crc32": F.crc32(text),
    }
    metadata_df = materialize(
        load(spark, folder, "documents").withColumns(text_stats).drop("text")
    )
    tree = sharding.fit_shard_tree(
        metadata_df,
        ["lang", "source", "n_chars"],
        "size",
        key=["doc_id", "text_crc32"],
        shards=16,
    )
    return sharding.assign_shards(metadata_df, tree).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained on 80% of the labels."""
    docs = load(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, _load_training_labels(spark, folder))
    return _select_predictions(
        toxicity.score_toxicity(docs, model, output="score"), TOXICITY_THRESHOLD
    )


def katz_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's Katz and baseline log10 probabilities, training on 90% of them."""
    docs = load(spark, folder, "documents").withColumn(
        "held_out", _is_held_out(LANGUAGE_MODEL_FOLDS)
    )
    model = katz.fit_katz(docs.filter("NOT held_out"))
    scored_df = katz.score_katz(
        docs, {"base": model.additive_unigrams(0.1), "katz": model}
    )
    return scored_df.select(
        "doc_id",
        "held_out",
        "katz.n_tokens",
        F.col("base.n_seen").alias("n_known"),
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        F.col("base.log10_probability").alias("base_score"),
        F.col("katz.log10_probability").alias("score"),
    )


def word_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the greedy WordPiece tokens per document, using a public 32,000-token vocabulary."""
    vocabulary = word_pieces.vocabulary_from_sentencepiece(
        _tokenizer_path("piece_bpe_32k.model")
    )
    counts_df = word_pieces.count_word_pieces(
        load(spark, folder, "documents"), vocabulary
    )
    return counts_df.select("doc_id", "n_tokens")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster, identified by its smallest document id."""
    return near_duplicates.near_duplicate_classes(load(spark, folder, "documents"))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded bytes."""
    round_trip_df = byte_pairs.round_trip(
        load(spark, folder, "documents"), load_byte_pair_codec()
    )
    token_ids = F.col("round_trip.token_ids")
    return round_trip_df.select(
        "doc_id",
        F.size(token_ids).cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", token_ids.cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("round_trip.decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a classifier trained on 80% of the labels."""
    docs = load(spark, folder, "documents")
    scored_df = quality.score_quality(
        docs, train_quality_model(spark, docs, folder), output="score"
    )
    return _select_predictions(scored_df, QUALITY_THRESHOLD)


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    vectors = load(spark, folder, "embeddings")
    index = neighbours.build_index(vectors)
    neighbours_df = neighbours.nearest_neighbours(
        index, vectors.filter("vec_id % 100 = 0")
    )
    return neighbours_df.withColumnsRenamed(
        {"neighbour_id": "vec_id", "distance": "score"}
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with rule match counts and a digest."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.concat_ws(",", formatted)

    docs = load(spark, folder, "documents")
    kinds = [rule.kind for rule in secret_scan.RULES]
    return secret_scan.find_secrets(
        docs, train_secret_model(docs), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark passages and count the matching benchmark items."""
    docs = load(spark, folder, "documents")
    benchmark = load(spark, folder, "benchmark")
    flagged_df = decontamination.flag_contaminated(docs, benchmark)
    return flagged_df.select(
        "doc_id", (F.col("n_items") > 0).alias("contaminated"), "n_items"
    )
