"""Read headerless text logs, assign sequence numbers and parse lines into typed columns."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.sources.logs import Log
from shoppulse.sources.tables import to_stream_path
from shoppulse.storage import truncate_lineage

InputFormat = Literal["table", "text"]
BadLinePolicy = Literal["fail", "quarantine"]

_SPLIT_COLUMNS = ["modified", "file_name", "split_start"]
_SOURCE_COLUMNS = ["log_name", "file_name", "line"]


class MalformedLineError(ValueError):
    """Raised when a line does not match the layout of its log."""


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_modification_time").alias("modified"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or folder with the file metadata that :func:`number_lines` needs."""
    return _with_file_metadata(spark.read.text(path))


def stream_text(
    spark: SparkSession, path: str, options: Mapping[str, str]
) -> DataFrame:
    """Stream a text file or folder; apply :func:`number_lines` to each micro-batch."""
    return _with_file_metadata(
        spark.readStream.options(**options).text(to_stream_path(spark, path))
    )


def number_lines(
    text_df: DataFrame, log_name: str, after: int = 0, scratch_path: str | None = None
) -> DataFrame:
    """Assign ``seq`` from ``after + 1``, ordered by file modification time, name and position.

    The lines are never sorted or collected. Each task numbers its own split, and only the line
    counts are collected to compute offsets: one row per split, comparable to the file listing. The
    offsets form a local relation of known size, so Spark broadcasts them if they fit and shuffles
    otherwise.

    File splits can differ between scans, so the lines and their IDs are materialized once, in
    ``scratch_path`` or the shared folder, and both counted and numbered from that copy.
    """
    indexed_df = truncate_lineage(
        text_df.withColumn("place", F.monotonically_increasing_id()), scratch_path
    )
    counts_df = indexed_df.groupBy(*_SPLIT_COLUMNS).agg(
        F.count("*").alias("lines"), F.max("place").alias("last")
    )
    splits = counts_df.toArrow().sort_by(
        [(name, "ascending") for name in _SPLIT_COLUMNS]
    )
    offsets = after + splits["lines"].to_numpy().cumsum() - splits["last"].to_numpy()
    offsets_df = text_df.sparkSession.createDataFrame(
        splits.append_column("offset", pa.array(offsets))
    )
    return indexed_df.join(offsets_df, _SPLIT_COLUMNS).select(
        (F.col("place") + F.col("offset")).alias("seq"),
        F.lit(log_name).alias("log_name"),
        "file_name",
        "line",
    )


@dataclass(frozen=True)
class ParsedLines:
    """Parsed log lines, each accepted or rejected. Cache ``rows`` to avoid parsing twice."""

    log: Log
    rows: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """The valid rows, with typed columns."""
        return self.rows.filter("reason IS NULL").select(*self.log.columns)

    @property
    def rejected(self) -> DataFrame:
        """The raw malformed lines, each with its rejection ``reason``."""
        rejected_df = self.rows.filter("reason IS NOT NULL")
        return rejected_df.select("log_name", "file_name", "seq", "reason", "line")

    def require_clean(self) -> None:
        """Raise :class:`MalformedLineError` for the first rejected line, if there is one."""
        bad_row = self.rejected.drop("line").orderBy("seq").first()
        if bad_row is not None:
            raise MalformedLineError(
                f"{bad_row.reason} at seq {bad_row.seq} in {bad_row.file_name}"
            )


def _rejection_reason(log: Log) -> Column:
    reason = F.when(F.col("line").isNull(), "null line")
    reason = reason.when(F.size("parts") < len(log.fields), "too few fields")
    for field in log.fields:
        if field and field.parse:
            reason = reason.when(F.col(field.name).isNull(), f"bad {field.name}")
    return reason


def parse_lines(lines_df: DataFrame, log: Log) -> ParsedLines:
    """Parse the lines of one log. Extra fields are ignored; nothing is trimmed or unquoted."""
    split_df = lines_df.filter(F.col("log_name") == log.name).withColumn(
        "parts", F.split("line", log.separator, len(log.fields) + 1)
    )
    raw_cols = {
        field: F.get("parts", index) for index, field in enumerate(log.fields) if field
    }
    typed_df = split_df.withColumns(
        {
            field.name: field.parse(raw) if field.parse else raw
            for field, raw in raw_cols.items()
        }
    ).withColumn("reason", _rejection_reason(log))
    # The explode blocks predicate pushdown, which would repeat the split for every field.
    validated_df = typed_df.withColumn("reason", F.explode(F.array("reason")))
    source_cols = (
        F.when(F.col("reason").isNotNull(), F.col(name)).alias(name)
        for name in _SOURCE_COLUMNS
    )
    return ParsedLines(log, validated_df.select(*log.columns, "reason", *source_cols))
