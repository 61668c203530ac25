"""Summary statistics for raw log files, computed before parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.sources.logs import LOGS


def build_file_manifest(lines: DataFrame) -> DataFrame:
    """Return each file's line count, ``seq`` range and UTF-8 byte size, excluding line endings."""
    return lines.groupBy("log_name", "file_name").agg(
        F.count("*").alias("line_count"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.sum(F.zeroifnull(F.octet_length("line"))).alias("total_bytes"),
    )


def validate_files(lines: DataFrame) -> DataFrame:
    """Count blank lines and lines with too few, the expected or too many fields, per file.

    Files of unknown log types are skipped.
    """
    line = F.coalesce("line", F.lit(""))
    field_count_diffs = []
    for log in LOGS.values():
        separator_count = F.octet_length(line) - F.octet_length(
            F.replace(line, F.lit(log.separator))
        )
        field_count_diffs.append(
            F.when(F.col("log_name") == log.name, separator_count + 1 - len(log.fields))
        )

    known_log_lines = lines.filter(F.col("log_name").isin(*LOGS))
    with_diffs = known_log_lines.withColumn(
        "surplus", F.when(line != "", F.coalesce(*field_count_diffs))
    )
    field_count_diff = F.col("surplus")
    return with_diffs.groupBy("log_name", "file_name").agg(
        F.count("*").alias("line_count"),
        F.count_if(field_count_diff.isNull()).alias("blank_lines"),
        F.count_if(field_count_diff < 0).alias("short_lines"),
        F.count_if(field_count_diff == 0).alias("exact_lines"),
        F.count_if(field_count_diff > 0).alias("long_lines"),
        F.max(F.length(line)).cast("bigint").alias("max_chars"),
    )
