"""Console sink for monitoring job output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def print_rows(df: DataFrame, label: str | None = None) -> None:
    """Print each row as a JSON line, prefixed with ``label>`` if given. Fetches one partition at a time."""
    json_col = F.to_json(
        F.struct("*"), {"timeZone": "UTC", "ignoreNullFields": "false"}
    )
    for (line,) in df.select(json_col).toLocalIterator():
        print(f"{label}> {line}" if label else line, flush=True)
