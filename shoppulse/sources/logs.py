"""Table schemas and text layouts for the shop's logs.

``seq`` is a row's position in its log: unique and increasing in arrival order. ``ts`` is the event
time, which often has ties and may be out of order relative to ``seq``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column

from shoppulse.functions.fields import (
    clock_time,
    epoch_seconds,
    finite_double,
    int32,
    int64,
)


@dataclass(frozen=True)
class Field:
    """A log column. If ``parse`` is not set, the raw string is kept."""

    name: str
    data_type: str = "string"
    parse: Callable[[Column], Column] | None = None


@dataclass(frozen=True)
class Table:
    """A Parquet table with a fixed schema."""

    table: str
    schema: str

    def path_in(self, folder: str) -> str:
        """Return the table's path in ``folder``, which has one Parquet file or folder per table."""
        return f"{folder}/{self.table}.parquet"


@dataclass(frozen=True)
class Log(Table):
    """A table that also has a text format: unquoted positional fields, ``None`` where unused."""

    name: str
    fields: tuple[Field | None, ...]
    separator: str

    @property
    def columns(self) -> list[str]:
        """The column names of the parsed table."""
        return ["seq", *(field.name for field in self.fields if field)]


def _define_log(
    name: str, table: str, *fields: Field | None, separator: str = ","
) -> Log:
    fields_ddl = ", ".join(
        f"{field.name} {field.data_type}" for field in fields if field
    )
    return Log(table, f"seq bigint, {fields_ddl}", name, fields, separator)


def _id_field(name: str) -> Field:
    return Field(name, "bigint", int64)


def define_access_log(zone: str = "UTC") -> Log:
    """Define the web server access log, with timestamps parsed in the time zone ``zone``."""
    return _define_log(
        "access",
        "access_requests",
        Field("ip"),
        Field("user_id"),
        None,
        Field("ts", "timestamp", partial(clock_time, zone=zone)),
        None,
        Field("method"),
        Field("url"),
        separator=" ",
    )


_EPOCH_SECONDS_FIELD = Field("ts", "timestamp", epoch_seconds)

BEHAVIOR = _define_log(
    "behavior",
    "user_behavior",
    _id_field("user_id"),
    _id_field("item_id"),
    Field("category_id", "bigint", int32),
    Field("behavior"),
    _EPOCH_SECONDS_FIELD,
)
ACCESS = define_access_log()
AD_CLICKS = _define_log(
    "ad",
    "ad_clicks",
    _id_field("user_id"),
    _id_field("ad_id"),
    Field("province"),
    Field("city"),
    _EPOCH_SECONDS_FIELD,
)
LOGINS = _define_log(
    "login",
    "login_events",
    _id_field("user_id"),
    Field("ip"),
    Field("login_state"),
    _EPOCH_SECONDS_FIELD,
)
ORDERS = _define_log(
    "order",
    "order_events",
    _id_field("order_id"),
    Field("event_type"),
    Field("tx_id"),
    _EPOCH_SECONDS_FIELD,
)
RECEIPTS = _define_log(
    "receipt",
    "pay_receipts",
    Field("tx_id"),
    Field("pay_channel"),
    _EPOCH_SECONDS_FIELD,
)
POINTS = _define_log(
    "points",
    "labeled_points",
    Field("x", "double", finite_double),
    Field("label", "double", finite_double),
)

LOGS = {
    log.name: log
    for log in (BEHAVIOR, ACCESS, AD_CLICKS, LOGINS, ORDERS, RECEIPTS, POINTS)
}

MARKETING = Table(
    "marketing_events", "user_id bigint, behavior string, channel string, ts timestamp"
)
LINES = Table("log_lines", "seq bigint, log_name string, file_name string, line string")
