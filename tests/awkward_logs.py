"""Generate small edge-case logs. All users, addresses and malformed lines are synthetic.

Events cluster around three timestamps: the epoch, the shop's local midnight and the next UTC
midnight. Each log has a hot key with at least a third of its rows, tied timestamps, duplicate rows
and nulls in every column.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from datetime import timedelta
from pathlib import Path
from typing import Any

import pyarrow.parquet as pq

from shoppulse.sources import logs
from shoppulse.sources.logs import Log, Table
from tests.support import EPOCH, make_arrow_table

# Upper bound on out-of-orderness for every log except the access log.
MAX_OUT_OF_ORDERNESS = timedelta(seconds=30)

_ARRIVAL_DELAYS = (0, 0, 0, 1, 4, 25)
_BURST_OFFSETS = (0, 16 * 3600, 24 * 3600)
_USER_IDS = [7] * 8 + [-(2**63), 2**63 - 1, 0, -1, 1000, 9596, 11, 12, 13]
_MALFORMED_LINES = [
    None,
    "",
    ",,,,",
    "user_id,item_id,category_id,behavior,seconds",
    " 1,2,3,pv,4",
    "1,2,2147483648,pv,4",
    "9223372036854775808,2,3,pv,4",
    "1,2,3,1709145164000,1709145164000",
    "+1,-0,007,8,9,extra",
    "１,２,３,４,５",
    '"1","2","3","4","5"',
    "1e999,NaN",
    " .5 , -7. ",
    "192.0.2.1 - - 30/02/2024:10:00:00 +0000 GET /",
    "192.0.2.1 - - 29/02/2024:24:00:00 +0000 GET /",
    "192.0.2.1  - - 01/01/1970:00:00:05 +0000 GET /",
    "192.0.2.1 - - 01/01/1970:00:00:05 +0000 GET ",
]


class _EventGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, values: Sequence[Any]) -> Any:
        return None if self.random.random() < 0.02 else self.random.choice(values)

    def time(self, jitter: int) -> int:
        return self.random.choice(_BURST_OFFSETS) + self.random.randint(-jitter, jitter)

    def events(
        self, count: int, jitter: int, *column_values: Sequence[Any]
    ) -> list[tuple]:
        return [
            (*map(self.pick, column_values), self.pick([self.time(jitter)]))
            for _ in range(count)
        ]

    def arrivals(
        self, rows: list[tuple], delays: Sequence[int] = _ARRIVAL_DELAYS
    ) -> list[tuple]:
        """Add duplicates, assign non-contiguous ``seq`` values by delayed arrival, and shuffle."""
        rows = rows + self.random.sample(rows, len(rows) // 20)
        rows.sort(key=lambda row: (row[-1] or 0) + self.random.choice(delays))
        sequenced_rows = [(3 * index - 100, *row) for index, row in enumerate(rows)]
        self.random.shuffle(sequenced_rows)
        return sequenced_rows


def _generate_behavior(generator: _EventGenerator) -> list[tuple]:
    item_ids = [1] * 7 + [-(2**63), 2**63 - 1, *range(2, 12)]
    behaviors = ["pv"] * 12 + ["buy", "buy", "cart", "PV", "pv ", ""]
    user_ids = _USER_IDS * 4 + list(range(100, 130))
    return generator.arrivals(
        generator.events(1200, 9000, user_ids, item_ids, [1, 1, 2, 3], behaviors)
    )


def _generate_access_requests(generator: _EventGenerator) -> list[tuple]:
    urls = ["/"] * 5 + [
        "/a.js",
        "/a.js?v=1",
        "/a.CSS",
        "/b.css\n",
        "",
        "/Z",
        "/￮",
        "/🧦",
    ]
    methods = ["GET"] * 8 + ["get", "POST"]
    events = generator.events(
        700, 600, ["192.0.2.1", "2001:db8::1"], ["-"], methods, urls
    )
    sequenced_rows = generator.arrivals(
        events, delays=(0, 0, 0, 0, 3, 8, 40, 62, 300, 655, 665, 900)
    )
    return [
        (seq, ip, user, ts, method, url)
        for seq, ip, user, method, url, ts in sequenced_rows
    ]


def _generate_marketing_events(generator: _EventGenerator) -> list[tuple]:
    behaviors = ["CLICK", "DOWNLOAD", "INSTALL", "UNINSTALL"] * 3 + [
        "uninstall",
        "total",
    ]
    events = generator.events(
        400, 10, _USER_IDS, behaviors, ["app shop"] * 3 + ["App Shop", "total", ""]
    )
    return [(*row[:-1], row[-1] and row[-1] * 1.001) for row in events + events[:20]]


def _generate_ad_clicks(generator: _EventGenerator) -> list[tuple]:
    regions = ["north"] * 4 + ["North", "north ", "", "東"]
    user_ids = [7] * 8 + [-1] * 6 + [0, 2**63 - 1]
    ad_ids = [1] * 30 + list(range(2, 9))
    return generator.arrivals(
        generator.events(2400, 900, user_ids, ad_ids, regions, ["alpha"])
    )


def _generate_logins(generator: _EventGenerator) -> list[tuple]:
    ips = ["192.0.2.1"] * 4 + ["192.0.2.2", "192.0.2.3", ""]
    statuses = ["fail"] * 12 + ["success", "success", "FAIL", "fail "]
    duplicates = [(7, "192.0.2.9", "fail", 16 * 3600)] * 120
    return generator.arrivals(
        generator.events(1100, 50, _USER_IDS, ips, statuses) + duplicates
    )


def _generate_orders_and_receipts(
    generator: _EventGenerator,
) -> tuple[list[tuple], list[tuple]]:
    orders, receipts = [], []
    for i in range(400):
        order_id = generator.pick([5, i, i])
        created_at = generator.time(80)
        paid_at = created_at + generator.random.choice(
            [-2, 0, 0, 1, 3, 20, 899, 900, 2000]
        )
        tx_id = generator.pick(["UNKNOWN"] * 5 + [f"t{i}"] * 8 + [""])
        orders.append(
            (
                order_id,
                generator.pick(["create"] * 9 + ["create "]),
                "",
                generator.pick([created_at]),
            )
        )
        orders.append(
            (order_id, generator.pick(["pay"] * 8 + ["PAY", "cancel"]), tx_id, paid_at)
        )
        receipt_offset = generator.random.choice([-6, -5, -4, -3, 0, 0, 2, 5, 6, 100])
        receipt_tx_id = generator.pick([tx_id] * 9 + [f"T{i}"])
        receipts.append(
            (
                receipt_tx_id,
                generator.pick(["card", "Card", ""]),
                generator.pick([paid_at + receipt_offset]),
            )
        )
    return generator.arrivals(orders), generator.arrivals(receipts)


def _generate_points(generator: _EventGenerator) -> list[tuple]:
    def maybe_corrupt(value: float) -> float | None:
        return generator.pick(
            [value] * 30 + [float("nan"), float("inf"), float("-inf")]
        )

    features = (generator.random.uniform(-10, 50) for _ in range(300))
    return [
        (
            3 * index - 100,
            maybe_corrupt(x),
            maybe_corrupt(2 * x + 5 + generator.random.gauss(0, 3)),
        )
        for index, x in enumerate(features)
    ]


def format_log_line(log: Log, row: Sequence[Any]) -> str:
    """Format a typed row, given without its ``seq``, as a raw log line."""
    values = iter(row)

    def format_access_time(seconds: float) -> str:
        return (EPOCH + timedelta(seconds=seconds)).strftime("%d/%m/%Y:%H:%M:%S")

    format_time: Callable[[float], Any] = (
        format_access_time if log is logs.ACCESS else int
    )
    formatted_fields = []
    for field in log.fields:
        value = next(values) if field else "-"
        is_timestamp = field is not None and field.name == "ts"
        formatted_fields.append(
            "" if value is None else str(format_time(value) if is_timestamp else value)
        )
    return log.separator.join(formatted_fields)


def write_all_tables(output_dir: Path, seed: int = 1) -> None:
    """Generate every table and write it to ``output_dir`` as Parquet."""
    generator = _EventGenerator(seed)
    orders, receipts = _generate_orders_and_receipts(generator)
    rows_by_log = {
        logs.BEHAVIOR: _generate_behavior(generator),
        logs.ACCESS: _generate_access_requests(generator),
        logs.AD_CLICKS: _generate_ad_clicks(generator),
        logs.LOGINS: _generate_logins(generator),
        logs.ORDERS: orders,
        logs.RECEIPTS: receipts,
        logs.POINTS: _generate_points(generator),
    }
    lines = [("", "unnamed.log", "x"), ("Ad/é", "other.log", None)]
    for log, rows in rows_by_log.items():
        lines += [
            (log.name, f"{log.name}-{row[0] % 2}.log", format_log_line(log, row[1:]))
            for row in rows
        ]
        lines += [(log.name, "damaged.log", line) for line in _MALFORMED_LINES]
    tables: dict[Table, list[tuple]] = {
        **rows_by_log,
        logs.MARKETING: _generate_marketing_events(generator),
        logs.LINES: [(seq, *line) for seq, line in enumerate(lines)],
    }
    for table, rows in tables.items():
        pq.write_table(make_arrow_table(table, rows), table.path_in(str(output_dir)))
