"""Options that control how a streaming job reads its input and when it stops."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import timedelta
from typing import Literal, get_args

from shoppulse.functions.time import SECOND
from shoppulse.sources.text import BadLinePolicy, InputFormat

RunMode = Literal["finished", "catch-up", "follow"]


@dataclass(frozen=True)
class StreamOptions:
    """Options shared by all streaming jobs."""

    mode: RunMode = field(
        default="finished",
        metadata={
            "help": "finished: the log is complete, so read it all and close every window; "
            "catch-up: read what is there and stop, leaving open work for the next run; "
            "follow: keep running and pick up new files"
        },
    )
    disorder: timedelta = field(
        default=3 * SECOND,
        metadata={
            "help": "how long live results wait for rows that trail the newest event time; later "
            "rows are kept in late_rows, and counted once the log is finished"
        },
    )
    input_format: InputFormat = field(
        default="table", metadata={"help": "a Parquet table or headerless text files"}
    )
    bad_lines: BadLinePolicy = field(
        default="fail", metadata={"help": "what a malformed text line does"}
    )
    files_per_batch: int | None = field(
        default=None, metadata={"help": "the most input files in one micro-batch"}
    )
    trigger: timedelta = field(
        default=10 * SECOND,
        metadata={"help": "how often to look for new files when following"},
    )
    echo: bool = field(
        default=False, metadata={"help": "print result rows as they are published"}
    )

    def __post_init__(self) -> None:
        literal_types = {
            "mode": RunMode,
            "input_format": InputFormat,
            "bad_lines": BadLinePolicy,
        }
        for name, choices in literal_types.items():
            if getattr(self, name) not in get_args(choices):
                raise ValueError(f"{name} must be one of {get_args(choices)}")
        if self.disorder < timedelta(0):
            raise ValueError(f"disorder must not be negative, got {self.disorder}")


FINISHED_LOG_OPTIONS = StreamOptions()
