"""Orchestration of a job's streaming queries and their shared output, checkpoints and options."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from shoppulse import storage
from shoppulse.functions.time import timestamp_literal, interval
from shoppulse.operators.ranking import apply_changelog, diff_rankings
from shoppulse.operators.tumbling import CLOCK_COL
from shoppulse.sinks.console import print_rows
from shoppulse.sinks.tables import append_batch
from shoppulse.sources.logs import Log, Table
from shoppulse.sources.tables import (
    are_files_ordered_by_seq,
    create_empty_df,
    read_table_or_empty,
    read_table,
    stream_table,
)
from shoppulse.sources.text import ParsedLines, number_lines, parse_lines, stream_text
from shoppulse.streaming.handover import BatchStateStore
from shoppulse.streaming.options import StreamOptions
from shoppulse.streaming.running import run_available_now, follow

logger = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, int], None]

# In epoch microseconds, some 30,000 years ahead: later than any event, and longer than any delay.
END_OF_TIME = 10**18
# Correction batch IDs start here so that they never collide with micro-batch IDs.
FIRST_CORRECTION_BATCH_ID = 10**9


class CannotResumeError(RuntimeError):
    """Raised when resuming from the stored checkpoint would produce incorrect results."""


@dataclass(frozen=True)
class EventSource:
    """The events that a job selects from one log, readable as a stream or as a batch."""

    name: str
    log: DataFrame
    path: str
    select: Callable[[DataFrame], DataFrame]

    def events(self) -> DataFrame:
        """Return the selected events as a stream."""
        return self.select(self.log)

    def all_events(self) -> DataFrame:
        """Return all selected events so far as a batch DataFrame."""
        return self.select(self._whole_log())

    def files(self) -> list[str]:
        """Return the log's current input files."""
        return self._whole_log().inputFiles()

    def _whole_log(self) -> DataFrame:
        return read_table(self.log.sparkSession, self.path, self.log.schema)


@dataclass(frozen=True)
class _Query:
    writer: DataStreamWriter
    awaits_end: bool


class StreamJob:
    """Registers a job's streaming queries in dependency order and runs them.

    Each output table is a folder under ``output``, and all state needed to resume is under
    ``output/_checkpoint``. ``parameters`` are the values on which the stored state depends.

    ``reads_all_at_once`` is set if the log was already finished when the job first started, and is
    therefore read in a single micro-batch.

    Late rows, which arrive behind the watermark or after the log was marked finished, are not
    lost. A run that finalizes the log recomputes the results from the full input and appends the
    differences to ``corrections/<table>`` as a changelog of add and retract rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        options: StreamOptions,
        **parameters: object,
    ) -> None:
        self.spark, self.options = spark, options
        self._output = output
        self._checkpoint = f"{output}/_checkpoint"
        self._end_folder = f"{self._checkpoint}/end_of_log"
        self._end_note = f"{self._end_folder}/input_size.json"
        self._size_at_end = storage.read_json(spark, self._end_note)
        self._feeds: list[EventSource] = []
        self._queries: list[_Query] = []
        self._correctors: list[Callable[[int], None]] = []
        self._awaits_end = False
        self._start_note = f"{self._checkpoint}/first_start.json"
        parameters["input_format"] = options.input_format
        self._parameters = {name: str(value) for name, value in parameters.items()}
        self.reads_all_at_once = (
            options.mode == "finished" and not options.files_per_batch
        )
        if start_metadata := storage.read_json(spark, self._start_note):
            if start_metadata["parameters"] != self._parameters:
                raise CannotResumeError(
                    f"{output} was started with {start_metadata['parameters']}"
                )
            self.reads_all_at_once = start_metadata["at_once"]

    def path(self, table: str) -> str:
        """Return the path of an output table."""
        return f"{self._output}/{table}"

    def table(self, name: str, schema: StructType | str) -> DataFrame:
        """Read the current contents of an output table, with corrections applied."""
        df = read_table_or_empty(self.spark, self.path(name), schema)
        corrections_path = self.path(f"corrections/{name}")
        if not storage.has_glob_matches(self.spark, f"{corrections_path}/batch=*"):
            return df
        added_df = df.withColumn("is_add", F.lit(True))
        return apply_changelog(
            added_df.union(read_table(self.spark, corrections_path, added_df.schema))
        )

    def handovers(self, query_name: str) -> BatchStateStore:
        """Return the store that persists a query's state between micro-batches."""
        return BatchStateStore(self.spark, f"{self._checkpoint}/handover/{query_name}")

    def read(self, table: Table, source_path: str) -> DataFrame:
        """Stream typed rows from a Parquet table or its text files.

        Text input has no ``seq``, so an upstream query numbers, validates and stores the lines.
        """
        if self.options.input_format == "table":
            return self._stream_source(source_path, table.schema)
        if not isinstance(table, Log):
            raise ValueError(f"{table.table} has no text form")

        def write_parsed(parsed: ParsedLines, batch_id: int) -> None:
            append_batch(
                self.accept(parsed, batch_id),
                self.path(_parsed_input_path(table)),
                batch_id,
            )

        self.each_text_batch(
            table.name, source_path, with_cached_parsing(table, write_parsed)
        )
        return self.read_own(_parsed_input_path(table), table.schema)

    def feed(
        self,
        table: Table,
        source_path: str,
        select: Callable[[DataFrame], DataFrame],
        in_seq_order: bool = False,
    ) -> EventSource:
        """Register an event source that applies ``select`` to a log. Each event needs a ``ts``."""
        log_df = (self._read_in_seq_order if in_seq_order else self.read)(
            table, source_path
        )
        table_path = (
            source_path
            if self.options.input_format == "table"
            else self.path(_parsed_input_path(table))
        )
        self._feeds.append(EventSource(table.table, log_df, table_path, select))
        return self._feeds[-1]

    def _read_in_seq_order(self, log: Table, source_path: str) -> DataFrame:
        """Stream a log, disabling the rate limit if its files are not ordered by ``seq``."""
        is_rate_limited = self.options.input_format == "table" and self._is_paced()
        if is_rate_limited and not are_files_ordered_by_seq(self.spark, source_path):
            logger.warning(
                "reading the files of %s together: they are not in seq order",
                source_path,
            )
            return self._stream_source(source_path, log.schema, limited=False)
        return self.read(log, source_path)

    def each_text_batch(
        self, log_name: str, source_path: str, handler: BatchHandler
    ) -> None:
        """Call ``handler`` on each micro-batch of lines, with ``seq`` continuing across batches."""
        query_name = f"lines_{log_name}"
        state_store = self.handovers(query_name)

        def process_batch(text_df: DataFrame, batch_id: int) -> None:
            with state_store.of_batch(batch_id) as state:
                last_seq = state.position.get("lines", 0)
                lines_df = number_lines(
                    text_df, log_name, last_seq, state.scratch("lines")
                )
                state.position["lines"] = last_seq + lines_df.count()
                handler(lines_df, batch_id)

        self.each_batch(
            query_name,
            stream_text(self.spark, source_path, self.reader_options()),
            process_batch,
        )

    def accept(self, parsed: ParsedLines, batch_id: int) -> DataFrame:
        """Return a micro-batch's valid rows; bad lines fail the job or go to ``quarantine``."""
        if self.options.bad_lines == "fail":
            parsed.require_clean()
        else:
            self.publish("quarantine", parsed.rejected, batch_id, "log_name")
        return parsed.accepted

    def publish(
        self, table: str, df: DataFrame, batch_id: int, partition_col: str | None = None
    ) -> None:
        """Idempotently append a micro-batch's rows to an output table."""
        append_batch(df, self.path(table), batch_id, partition_col)
        if self.options.echo:
            written_df = read_table_or_empty(
                self.spark, self.path(table), f"{df.schema.toDDL()}, batch int"
            )
            self.echo(
                table, written_df.filter(F.col("batch") == batch_id).drop("batch")
            )

    def echo(self, table: str, df: DataFrame) -> None:
        """Print rows that were just written to a table, if the ``echo`` option is enabled."""
        if self.options.echo:
            print_rows(df, table)

    def on_correction(self, callback: Callable[[int], None]) -> None:
        """Register a callback that runs with a new batch ID whenever results omit late rows."""
        self._correctors.append(callback)

    def correct(self, table: str, expected_df: DataFrame, batch_id: int) -> None:
        """Append the corrections that make a table match ``expected_df``."""
        changelog_df = diff_rankings(self.table(table, expected_df.schema), expected_df)
        self.publish(f"corrections/{table}", changelog_df, batch_id)

    def read_own(self, table: str, schema: str) -> DataFrame:
        """Stream a table that an upstream query of this job writes with :meth:`publish`."""
        folder = storage.ensure_folder(self.spark, self.path(table))
        options = {**self.reader_options(limited=False), "recursiveFileLookup": "true"}
        return stream_table(self.spark, folder, schema, options)

    def with_end_marker(self, events_df: DataFrame) -> DataFrame:
        """Add an end-of-stream marker row to ``events_df`` once the log is finished.

        The marker is null except for a far-future ``clock``. Spark cannot detect the end of a file
        stream and would otherwise leave the last windows open.
        """
        self._awaits_end = True
        end_signal_df = self.spark.readStream.text(
            storage.ensure_folder(self.spark, self._end_folder)
        )
        marker_df = end_signal_df.select(
            timestamp_literal(2 * END_OF_TIME).alias(CLOCK_COL)
        )
        # Constant columns must be nullable with or without the marker, or the state schema changes.
        non_nullable_names = [
            field.name for field in events_df.schema if not field.nullable
        ]
        nullable_cols = {
            name: F.when(F.col("ts").isNotNull(), F.col(name))
            for name in non_nullable_names
        }
        return events_df.withColumns(nullable_cols).unionByName(
            marker_df, allowMissingColumns=True
        )

    def watermarked(self, source: EventSource, delay: timedelta) -> DataFrame:
        """Return a source's events with a watermark on ``clock``.

        Every log row advances the watermark, including rows that the source filters out. When the
        log ends, the watermark moves past all events.
        """
        events_df = self.with_end_marker(
            source.events().withColumn(CLOCK_COL, to_watermark_time("ts"))
        )
        if not self.reads_all_at_once:
            heartbeats_df = source.log.select(to_watermark_time("ts").alias(CLOCK_COL))
            events_df = events_df.unionByName(heartbeats_df, allowMissingColumns=True)
        # Spark would push a filter on ``ts`` alone below the watermark, dropping heartbeats early.
        is_event = F.coalesce(F.col("ts") <= F.col(CLOCK_COL), F.lit(False))
        return events_df.withWatermark(CLOCK_COL, interval(delay)).filter(is_event)

    def watermark(self, query_name: str, batch_id: int) -> int:
        """Return the watermark, in epoch microseconds, up to which a micro-batch evicts state."""
        if batch_id < 0:
            return 0
        offset_log = storage.read_bytes(
            self.spark, f"{self._query_folder(query_name)}/offsets/{batch_id}"
        )
        return json.loads(offset_log.splitlines()[1])["batchWatermarkMs"] * 1000

    def append(
        self, table: str, stream_df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Register a query that appends ``stream_df`` to an output table exactly once."""
        writer = stream_df.writeStream.format("parquet").option(
            "path", self.path(table)
        )
        self.add(table, writer.partitionBy(*partition_by))

    def each_batch(
        self,
        query_name: str,
        stream_df: DataFrame,
        handler: BatchHandler,
        output_mode: str = "append",
    ) -> None:
        """Register a ``foreachBatch`` query. ``handler`` must be idempotent."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # A stateful query has its own session, with adaptive execution disabled. A union uses
            # the session of its left side, so this rebinds the batch to the job's session.
            handler(
                create_empty_df(self.spark, batch_df.schema).unionByName(batch_df),
                batch_id,
            )

        self.add(
            query_name,
            stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        )

    def add(self, query_name: str, writer: DataStreamWriter) -> None:
        """Register a query with any sink; ``query_name`` determines its checkpoint location."""
        writer = writer.option("checkpointLocation", self._query_folder(query_name))
        self._queries.append(_Query(writer, self._awaits_end))

    def run(self) -> None:
        """Run the registered queries in the configured ``mode``."""
        is_single_batch = self.reads_all_at_once and self._awaits_end
        was_finished = is_single_batch or self._size_at_end is not None
        if was_finished and self.options.mode == "follow":
            raise CannotResumeError(
                f"{self._output} was finished; follow into a new output folder"
            )
        start_metadata = {"parameters": self._parameters, "at_once": is_single_batch}
        storage.write_json_once(self.spark, self._start_note, start_metadata)
        self._note_first_files()
        if self.options.mode == "follow":
            follow(
                self.spark,
                [query.writer for query in self._queries],
                self.options.trigger,
            )
            return
        should_finalize = was_finished or self.options.mode == "finished"
        for query in self._queries:
            if query.awaits_end and should_finalize and self._size_at_end is None:
                if self._is_paced():
                    run_available_now(self.spark, query.writer)
                self._size_at_end = self._input_size()
                storage.write_json_once(self.spark, self._end_note, self._size_at_end)
            run_available_now(self.spark, query.writer)
        if self._size_at_end is not None:
            self._correct_if_rows_were_missed()

    def _correct_if_rows_were_missed(self) -> None:
        """Run the correction callbacks if the results are missing late rows.

        Each attempt gets a new batch ID, so a retry also completes an interrupted attempt.
        """
        spark = self.spark
        attempts_path = f"{self._checkpoint}/corrections"
        num_attempts = sum(
            name.endswith(".begun.json")
            for name in storage.list_child_names(spark, attempts_path)
        )
        corrected_sizes = storage.read_json(
            spark, f"{attempts_path}/{num_attempts - 1}.done.json"
        )
        current_sizes = [
            self._input_size(),
            storage.total_bytes(spark, self.path("late_rows")),
        ]
        if current_sizes == (
            corrected_sizes if num_attempts else [self._size_at_end, 0]
        ):
            return
        for source in self._feeds:
            first_file = storage.read_json(spark, self._first_file_note(source))
            if first_file and first_file not in source.files():
                raise CannotResumeError(
                    f"late rows cannot be counted: the log has lost {first_file}"
                )
        storage.write_json_once(
            spark, f"{attempts_path}/{num_attempts}.begun.json", True
        )
        for callback in self._correctors:
            callback(FIRST_CORRECTION_BATCH_ID + num_attempts)
        storage.write_json_once(
            spark, f"{attempts_path}/{num_attempts}.done.json", current_sizes
        )

    def _note_first_files(self) -> None:
        """Record each source's first file so that its deletion can be detected.

        Corrections computed from a log whose first files were deleted would retract valid results.
        """
        for source in self._feeds if self._correctors else ():
            is_recorded = storage.exists(self.spark, self._first_file_note(source))
            if not is_recorded and (files := source.files()):
                storage.write_json_once(
                    self.spark, self._first_file_note(source), min(files)
                )

    def _first_file_note(self, source: EventSource) -> str:
        return f"{self._checkpoint}/first_file/{source.name}.json"

    def _query_folder(self, query_name: str) -> str:
        return f"{self._checkpoint}/queries/{query_name}"

    def _stream_source(
        self, source_path: str, schema: str, limited: bool = True
    ) -> DataFrame:
        return stream_table(
            self.spark, source_path, schema, self.reader_options(limited)
        )

    def reader_options(self, limited: bool = True) -> dict[str, str]:
        """Return the file source options, applying the configured rate limit if ``limited``."""
        # By default a file stream skips files that are a week older than the newest it has seen.
        options = {"maxFileAge": "36500d"}
        if limited and self._is_paced():
            options["maxFilesPerTrigger"] = str(self.options.files_per_batch)
        return options

    def _is_paced(self) -> bool:
        """Return whether the ``files_per_batch`` rate limit applies.

        Once the end marker exists, all remaining files must share a micro-batch with it.
        """
        is_log_open = self._size_at_end is None and not self.reads_all_at_once
        return is_log_open and bool(self.options.files_per_batch)

    def _input_size(self) -> list[list[int]]:
        """Return each log's file and byte counts. Bytes alone would miss an in-progress file."""
        return [
            [len(source.files()), storage.total_bytes(self.spark, source.path)]
            for source in self._feeds
        ]


def to_watermark_time(ts: Column | str) -> Column:
    """Clamp ``ts`` to just after the initial watermark (1970), so earlier events are not late."""
    return F.greatest(ts, timestamp_literal(1))


def with_cached_parsing(
    log: Log, handler: Callable[[ParsedLines, int], None]
) -> BatchHandler:
    """Wrap ``handler`` so that each micro-batch of raw lines is read and parsed only once."""

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        with storage.cached(parse_lines(lines_df, log).rows) as parsed_df:
            handler(ParsedLines(log, parsed_df), batch_id)

    return process_batch


def _parsed_input_path(table: Table) -> str:
    return f"input/{table.table}"
