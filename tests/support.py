"""Test helpers for building small event logs and comparing query results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shoppulse.sources.logs import LINES, LOGS, MARKETING, Table

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
TABLES = (*LOGS.values(), MARKETING, LINES)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(table: Table, rows: Iterable[Sequence[Any]]) -> pa.Table:
    """Build an Arrow table from rows in schema order, with ``ts`` given as epoch seconds."""
    column_types = dict(column.split() for column in table.schema.split(", "))
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    for record in records:
        if record.get("ts") is not None:
            record["ts"] = EPOCH + timedelta(seconds=record["ts"])
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in column_types.items()}
    )
    return pa.Table.from_pylist(records, schema)


def add_sequence_numbers(rows: Iterable[Sequence[Any]], start: int = 1) -> list[tuple]:
    """Prepend an incrementing ``seq`` value to each row."""
    return [(seq, *row) for seq, row in enumerate(rows, start)]


def make_log_df(
    spark: SparkSession, table: Table, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Create a log DataFrame from rows given in arrival order."""
    return spark.createDataFrame(
        make_arrow_table(
            table, rows if table is MARKETING else add_sequence_numbers(rows)
        )
    )


def append_log_file(log_dir: Path, table: Table, rows: Iterable[Sequence[Any]]) -> str:
    """Append a Parquet file to a log, keeping ``seq`` increasing, and return the log's path."""
    log_dir.mkdir(exist_ok=True)
    num_files = len(list(log_dir.iterdir()))
    log_rows = (
        rows
        if table is MARKETING
        else add_sequence_numbers(rows, start=1000 * num_files + 1)
    )
    pq.write_table(make_arrow_table(table, log_rows), log_dir / "_arriving")
    (log_dir / "_arriving").rename(log_dir / f"{num_files}.parquet")
    return str(log_dir)


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL query in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            if Path(table.path_in(data_dir)).exists():
                conn.execute(
                    f"CREATE VIEW {table.table} AS FROM '{table.path_in(data_dir)}'"
                )
        return conn.sql(sql).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Convert a result to sorted tuples, with timestamps as epoch seconds."""
    table = result.toArrow() if isinstance(result, DataFrame) else result

    def normalize(value: Any) -> Any:
        return (value - EPOCH).total_seconds() if isinstance(value, datetime) else value

    column_values = (
        map(normalize, table[name].to_pylist())
        for name in columns or table.column_names
    )
    return in_order(zip(*column_values, strict=True))


def in_order(rows: Iterable[Sequence[Any]]) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that the rows match in order, within floating-point tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(map(_values_match, actual_row, expected_row)) and len(
            actual_row
        ) == len(expected_row), f"{actual_row} != {expected_row}"


def _values_match(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return abs(got - wanted) < 1e-6 and math.isclose(
            got, wanted, rel_tol=1e-9, abs_tol=1e-9
        )
    return got == wanted


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that the schema and rows match the DuckDB query result, and return the row count."""
    actual = result_df.toArrow()
    expected = run_duckdb_query(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    sort_keys = [(name, "ascending") for name in expected.column_names]
    if actual.sort_by(sort_keys).columns != expected.sort_by(sort_keys).columns:
        assert_same_rows(to_sorted_rows(actual), to_sorted_rows(expected))
    return len(expected)
