"""Queries that ingest, validate and analyse raw log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse.analytics import files
from shoppulse.jobs import from_text
from shoppulse.jobs import ingest as jobs
from shoppulse.plans.items import HOT_ITEMS_SQL
from shoppulse.plans.pages import HOT_PAGES_SQL
from shoppulse.plans.payments import PAY_RECEIPT_PAIRS_SQL
from shoppulse.sources import logs
from shoppulse.sources.logs import LINES, Log
from shoppulse.sources.tables import load
from shoppulse.storage import new_scratch_path


def _ingest(spark: SparkSession, folder: str, log: Log) -> DataFrame:
    return jobs.ingest_log(spark, log, LINES.path_in(folder), new_scratch_path(spark))


def _parse_integer_sql(field_index: int, sql_type: str = "BIGINT") -> str:
    digits = f"regexp_extract(f[{field_index}], '^[+-]?[0-9]+$')"
    return f"TRY_CAST({digits} AS {sql_type})::BIGINT"


def _parse_epoch_seconds_sql(field_index: int) -> str:
    seconds = _parse_integer_sql(field_index)
    return f"if({seconds} BETWEEN 0 AND 253402300799, to_timestamp({seconds}), NULL)"


def _parse_log_sql(log_name: str, columns: str, separator: str = ",") -> str:
    """Return SQL that parses ``columns`` from a log's field array ``f``, dropping invalid lines."""
    return f"""
SELECT * FROM (
    SELECT seq, {columns}
    FROM (SELECT seq, string_split(line, '{separator}') AS f FROM log_lines
          WHERE log_name = '{log_name}')
) WHERE COLUMNS(*) IS NOT NULL
"""


FILE_MANIFEST_SQL = """
SELECT log_name, file_name, count(*) AS line_count, min(seq) AS first_seq, max(seq) AS last_seq,
       coalesce(sum(strlen(line)), 0)::BIGINT AS total_bytes
FROM log_lines GROUP BY ALL
"""


def land_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Land all log lines in the raw table and return its file manifest."""
    return jobs.land_log_lines(spark, LINES.path_in(folder), new_scratch_path(spark))


FILE_VALIDATION_SQL = """
WITH layouts(log_name, mark, expected) AS (
    VALUES ('behavior', ',', 5), ('access', ' ', 7), ('ad', ',', 5), ('login', ',', 4),
           ('order', ',', 4), ('receipt', ',', 3), ('points', ',', 2)
)
SELECT log_name, file_name, count(*) AS line_count, count(*) FILTER (fields IS NULL) AS blank_lines,
       count(*) FILTER (fields < expected) AS short_lines,
       count(*) FILTER (fields = expected) AS exact_lines,
       count(*) FILTER (fields > expected) AS long_lines,
       coalesce(max(length(line)), 0) AS max_chars
FROM (SELECT *, len(string_split(nullif(line, ''), mark)) AS fields
      FROM log_lines JOIN layouts USING (log_name))
GROUP BY ALL
"""


def validate_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each file's lines against the expected field count for its log."""
    return files.validate_files(load(spark, folder, LINES))


TYPED_BEHAVIOR_SQL = _parse_log_sql(
    "behavior",
    f"""{_parse_integer_sql(1)} AS user_id, {_parse_integer_sql(2)} AS item_id, {_parse_integer_sql(3, "INTEGER")} AS category_id,
        f[4] AS behavior, {_parse_epoch_seconds_sql(5)} AS ts""",
)


def ingest_user_behavior(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw behaviour log into a typed table, quarantining malformed lines."""
    return _ingest(spark, folder, logs.BEHAVIOR)


_ACCESS_TIME_TEXT_SQL = (
    r"regexp_extract(f[4], '^\d\d/\d\d/\d{4}:([01]\d|2[0-3]):[0-5]\d:[0-5]\d$')"
)
_ACCESS_TIMESTAMP_SQL = f"try_strptime({_ACCESS_TIME_TEXT_SQL}, '%d/%m/%Y:%H:%M:%S')"
TYPED_ACCESS_LOG_SQL = _parse_log_sql(
    "access",
    f"""f[1] AS ip, f[2] AS user_id,
        if(year({_ACCESS_TIMESTAMP_SQL}) > 0, to_timestamp(epoch({_ACCESS_TIMESTAMP_SQL})), NULL) AS ts,
        f[6] AS method, f[7] AS url""",
    separator=" ",
)


def ingest_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw access log into a typed table, quarantining malformed lines."""
    return _ingest(spark, folder, logs.ACCESS)


TYPED_AD_CLICKS_SQL = _parse_log_sql(
    "ad",
    f"""{_parse_integer_sql(1)} AS user_id, {_parse_integer_sql(2)} AS ad_id, f[3] AS province, f[4] AS city,
        {_parse_epoch_seconds_sql(5)} AS ts""",
)


def ingest_ad_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw ad-click log into a typed table, quarantining malformed lines."""
    return _ingest(spark, folder, logs.AD_CLICKS)


TYPED_LOGINS_SQL = _parse_log_sql(
    "login",
    f"{_parse_integer_sql(1)} AS user_id, f[2] AS ip, f[3] AS login_state, {_parse_epoch_seconds_sql(4)} AS ts",
)


def ingest_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw login log into a typed table, quarantining malformed lines."""
    return _ingest(spark, folder, logs.LOGINS)


TYPED_ORDER_EVENTS_SQL = _parse_log_sql(
    "order",
    f"{_parse_integer_sql(1)} AS order_id, f[2] AS event_type, f[3] AS tx_id, {_parse_epoch_seconds_sql(4)} AS ts",
)


def ingest_order_events(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw order log into a typed table, quarantining malformed lines."""
    return _ingest(spark, folder, logs.ORDERS)


TYPED_RECEIPTS_SQL = _parse_log_sql(
    "receipt",
    f"f[1] AS tx_id, f[2] AS pay_channel, {_parse_epoch_seconds_sql(3)} AS ts",
)


def ingest_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw receipt log into a typed table, quarantining malformed lines."""
    return _ingest(spark, folder, logs.RECEIPTS)


_DECIMAL_PATTERN = r"'^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$'"
_PARSED_POINTS_SQL = _parse_log_sql(
    "points",
    f"""TRY_CAST(regexp_extract(f[1], {_DECIMAL_PATTERN}) AS DOUBLE) AS x,
        TRY_CAST(regexp_extract(f[2], {_DECIMAL_PATTERN}) AS DOUBLE) AS label""",
)
TYPED_POINTS_SQL = (
    f"SELECT * FROM ({_PARSED_POINTS_SQL}) WHERE isfinite(x) AND isfinite(label)"
)


def ingest_labeled_points(spark: SparkSession, folder: str) -> DataFrame:
    """Load raw feature-label pairs into a typed table, quarantining malformed lines."""
    return _ingest(spark, folder, logs.POINTS)


HOT_ITEMS_FROM_TEXT_SQL = (
    f"WITH user_behavior AS ({TYPED_BEHAVIOR_SQL}) {HOT_ITEMS_SQL}"
)


def hot_items_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the top five items per window directly from raw log lines."""
    return from_text.hot_items_from_text(
        spark, LINES.path_in(folder), new_scratch_path(spark)
    )


HOT_PAGES_FROM_TEXT_SQL = (
    f"WITH access_requests AS ({TYPED_ACCESS_LOG_SQL}) {HOT_PAGES_SQL}"
)


def hot_pages_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the top three pages per window directly from raw log lines."""
    return from_text.hot_pages_from_text(
        spark, LINES.path_in(folder), new_scratch_path(spark)
    )


PAYMENT_MATCHES_FROM_TEXT_SQL = f"""
WITH order_events AS ({TYPED_ORDER_EVENTS_SQL}), pay_receipts AS ({TYPED_RECEIPTS_SQL})
{PAY_RECEIPT_PAIRS_SQL}
"""


def payment_matches_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Match payments to receipts directly from raw log lines."""
    lines_path = LINES.path_in(folder)
    return from_text.payment_matches_from_text(
        spark, lines_path, lines_path, new_scratch_path(spark)
    )
