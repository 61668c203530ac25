"""Job that streams a result table to the console."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse import storage
from shoppulse.sinks.console import print_rows
from shoppulse.streaming.job import StreamJob
from shoppulse.streaming.options import FINISHED_LOG_OPTIONS, StreamOptions

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTING_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.parquet"}
_FILE_BATCH_SIZE = 1000


def tail(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    label: str | None = None,
    options: StreamOptions = FINISHED_LOG_OPTIONS,
) -> DataFrame:
    """Print each row appended to a result table under ``label``, and return the table's files.

    ``output`` only holds the checkpoint that tracks what has been printed. The table need not
    exist yet, because the job streams its file listing.
    """
    job = StreamJob(spark, output, options)

    def print_batch(files: DataFrame, _batch_id: int) -> None:
        if paths := [file.path for file in files.collect()]:
            print_rows(spark.read.option("basePath", source).parquet(*paths), label)

    reader_options = {
        "maxFilesPerTrigger": str(_FILE_BATCH_SIZE),
        **job.reader_options(),
    }
    storage.ensure_folder(spark, source)
    new_files = spark.readStream.load(
        source, "binaryFile", _BINARY_FILE_SCHEMA, **_LISTING_OPTIONS, **reader_options
    )
    job.each_batch("console", new_files.select("path"), print_batch)
    job.run()
    return spark.read.load(
        source, "binaryFile", _BINARY_FILE_SCHEMA, **_LISTING_OPTIONS
    ).drop("content")
