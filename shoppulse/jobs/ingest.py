"""Jobs that ingest raw log files into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.analytics.files import build_file_manifest
from shoppulse.functions.time import to_local_date
from shoppulse.sources.logs import LINES, Log
from shoppulse.sources.text import ParsedLines
from shoppulse.streaming.job import StreamJob, with_cached_parsing
from shoppulse.streaming.options import FINISHED_LOG_OPTIONS, StreamOptions

QUARANTINE_OPTIONS = StreamOptions(bad_lines="quarantine")


def land_log_lines(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    log_name: str | None = None,
    options: StreamOptions = FINISHED_LOG_OPTIONS,
) -> DataFrame:
    """Append every line, unchanged and exactly once, to ``lines`` and return a file manifest.

    The table is partitioned by log. Text input requires ``log_name``; table input already has it
    as a column.
    """
    job = StreamJob(spark, output, options, log_name=log_name)

    def add_partition_column(lines: DataFrame) -> DataFrame:
        # Partition by a copy of log_name, since Spark reads an empty partition value back as null.
        return lines.withColumn("log", F.url_encode("log_name"))

    def write_lines(lines: DataFrame, batch_id: int) -> None:
        job.publish("lines", add_partition_column(lines), batch_id, "log")

    if options.input_format == "table":
        job.append("lines", add_partition_column(job.read(LINES, source)), ["log"])
    elif log_name:
        job.each_text_batch(log_name, source, write_lines)
    else:
        raise ValueError("text files need a log_name")
    job.run()
    return build_file_manifest(job.table("lines", LINES.schema))


def ingest_log(
    spark: SparkSession,
    log: Log,
    source: str,
    output: str,
    *,
    options: StreamOptions = QUARANTINE_OPTIONS,
) -> DataFrame:
    """Load one log from raw lines or text files into the typed table ``accepted``.

    Events are partitioned by UTC date. Malformed lines go to ``quarantine`` with a reason, or fail
    the job. Loads are incremental: processed files are checkpointed, and table input is also
    deduplicated by ``seq`` in case lines are redelivered in another file.
    """
    job = StreamJob(spark, output, options, log=log.name)
    state_store = job.handovers("lines")

    def write_batch(parsed: ParsedLines, batch_id: int) -> None:
        valid_df = job.accept(parsed, batch_id)
        if "ts" in valid_df.columns:
            job.publish(
                "accepted",
                valid_df.withColumn("day", to_local_date("ts")),
                batch_id,
                "day",
            )
        else:
            job.publish("accepted", valid_df, batch_id)

    def deduplicate_and_write(parsed: ParsedLines, batch_id: int) -> None:
        min_seq, max_seq = parsed.rows.agg(F.min("seq"), F.max("seq")).first()
        if min_seq is None:
            return
        with state_store.of_batch(batch_id) as state:
            high_water_mark = state.position.get("seq", min_seq - 1)
            if min_seq <= high_water_mark:
                processed_seqs = _get_processed_seqs(job, batch_id).filter(
                    F.col("seq").between(min_seq, max_seq)
                )
                parsed = ParsedLines(
                    log, parsed.rows.join(processed_seqs, "seq", "left_anti")
                )
            write_batch(parsed, batch_id)
            state.position["seq"] = max(high_water_mark, max_seq)

    if options.input_format == "text":
        job.each_text_batch(log.name, source, with_cached_parsing(log, write_batch))
    else:
        log_lines = job.read(LINES, source).filter(F.col("log_name") == log.name)
        job.each_batch(
            "lines", log_lines, with_cached_parsing(log, deduplicate_and_write)
        )
    job.run()
    return job.table("accepted", log.schema)


def _get_processed_seqs(job: StreamJob, batch_id: int) -> DataFrame:
    """Return the ``seq`` of every line that an earlier micro-batch accepted or quarantined."""
    schema = "seq bigint, batch bigint"
    processed_seqs = job.table("accepted", schema).unionByName(
        job.table("quarantine", schema)
    )
    return processed_seqs.filter(F.col("batch") < batch_id)
