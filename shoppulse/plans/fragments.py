"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations

VIEWS_SQL = "SELECT * FROM user_behavior WHERE behavior = 'pv' AND ts IS NOT NULL"
ITEM_VIEWS_SQL = f"{VIEWS_SQL} AND item_id IS NOT NULL"
USER_VIEWS_SQL = f"{VIEWS_SQL} AND user_id IS NOT NULL"


def hour_end(ts: str = "ts") -> str:
    """Return SQL for the exclusive end of the UTC hour containing ``ts``."""
    return f"to_timestamp((floor(epoch({ts}) / 3600) + 1) * 3600)"


def day(ts: str = "ts", hours_ahead: int = 0) -> str:
    """Return SQL for the date of ``ts`` at a UTC offset of ``hours_ahead`` hours."""
    return f"DATE '1970-01-01' + floor((epoch({ts}) + {hours_ahead * 3600}) / 86400)::INTEGER"


def shop_day(ts: str = "ts") -> str:
    """Return SQL for the date of ``ts`` in the shop's time zone (UTC+8)."""
    return day(ts, hours_ahead=8)


def sliding_windows_sql(source_sql: str, size_s: int, slide_s: int) -> str:
    """Return SQL that emits each row once per sliding window containing it, with ``window_end``."""
    offsets = f"unnest(generate_series(1, {size_s // slide_s}))"
    window_end = f"to_timestamp((floor(epoch(ts) / {slide_s}) + {offsets}) * {slide_s})"
    return f"SELECT *, {window_end} AS window_end FROM ({source_sql})"


def window_counts_sql(windowed_sql: str, keys: str) -> str:
    """Return SQL that counts rows per key and window as ``cnt``."""
    return (
        f"SELECT {keys}, window_end, count(*) AS cnt FROM ({windowed_sql}) GROUP BY ALL"
    )


def ranked(
    counts_sql: str, columns: str, order_by: str, n: int, groups: str = "window_end"
) -> str:
    """Return SQL that selects the top ``n`` rows per group with their ``rank``."""
    return f"""
SELECT {groups}, (row_number() OVER (PARTITION BY {groups} ORDER BY {order_by}))::INTEGER AS rank,
       {columns}
FROM ({counts_sql}) QUALIFY rank <= {n}
"""
