"""Jobs that monitor the stream of login attempts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.analytics import logins
from shoppulse.analytics.logins import (
    IP_WINDOWS,
    MAX_OUT_OF_ORDERNESS,
    MIN_ACCOUNTS_PER_IP,
    MAX_FAILURE_GAP,
    SEQUENCE_LENGTH,
    SEQUENCE_TIME_LIMIT,
)
from shoppulse.analytics.selection import (
    complete,
    filter_failures_with_ip,
    login_attempts,
)
from shoppulse.functions.time import SECOND, MICROSECOND, shift
from shoppulse.jobs.lateness import late_events
from shoppulse.operators.sliding import Sliding
from shoppulse.sources.logs import LOGINS
from shoppulse.streaming.job import StreamJob
from shoppulse.streaming.options import FINISHED_LOG_OPTIONS, StreamOptions
from shoppulse.streaming.steps import (
    EventTimeBatch,
    process_panes_in_event_order,
    process_rows_in_event_order,
)

_WARNINGS_SCHEMA = (
    "user_id bigint, first_fail_ts timestamp, last_fail_ts timestamp, last_seq bigint, "
    "fail_count bigint, warning_msg string"
)
_ALERTS_SCHEMA = (
    "user_id bigint, first_seq bigint, first_fail_ts timestamp, last_fail_ts timestamp, "
    "fail_count bigint"
)
# Salt the join to avoid skew: one ongoing attack's IPs are spread over up to this many tasks.
_ATTACK_SALTS = 64


def _select_login_outcomes(log: DataFrame) -> DataFrame:
    return login_attempts(log).drop("ip")


def login_fail_sequences(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    count: int = SEQUENCE_LENGTH,
    within: timedelta = SEQUENCE_TIME_LIMIT,
    options: StreamOptions = FINISHED_LOG_OPTIONS,
) -> DataFrame:
    """Write a row to ``warnings`` for each ``count`` consecutive failures in under ``within``."""
    job = StreamJob(spark, output, options, count=count, within=within)

    def publish_warnings(batch: EventTimeBatch) -> None:
        warnings = logins.detect_failure_sequences(
            batch.with_history(within), count, within
        )
        batch.publish("warnings", warnings.filter(batch.decides("last_fail_ts")))

    process_rows_in_event_order(
        job,
        [job.feed(LOGINS, source, _select_login_outcomes)],
        SECOND,
        publish_warnings,
    )
    job.run()
    return job.table("warnings", _WARNINGS_SCHEMA)


def login_fail_pairs(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    gap: timedelta = MAX_FAILURE_GAP,
    options: StreamOptions = FINISHED_LOG_OPTIONS,
) -> DataFrame:
    """Write a row to ``warnings`` for each pair of consecutive failures at most ``gap`` apart."""
    return login_fail_sequences(
        spark, source, output, count=2, within=gap + MICROSECOND, options=options
    )


def _open_runs_to_attempt_counts(open_runs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Convert open failure runs to attempt counts so the next batch can continue them."""
    return open_runs.selectExpr(
        "user_id", "'fail' AS login_state", "last_fail_ts AS ts", "began", *extra_exprs
    )


def login_fail_bursts(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    span: timedelta = MAX_FAILURE_GAP,
    min_failures: int = 2,
    options: StreamOptions = FINISHED_LOG_OPTIONS,
) -> DataFrame:
    """Write a row to ``bursts`` when a timer expires with at least ``min_failures`` failures.

    A failure starts a timer that runs for ``span``, and any non-failed attempt cancels it. Timers
    expire as event time advances, whether or not the user tries again.
    """
    job = StreamJob(spark, output, options, span=span, min_failures=min_failures)

    def process_timers(batch: EventTimeBatch) -> None:
        attempt_counts = batch.resume("running", logins.to_attempt_counts(batch.rows))
        timers = batch.cache_to_carry(
            logins.failure_timers(attempt_counts, span).filter("NOT cancelled")
        )
        is_running = shift("began.ts", span) >= batch.end
        batch.publish(
            "bursts", logins.to_alerts(timers.filter(~is_running), min_failures)
        )
        running_timers = timers.filter(is_running)
        batch.carry(
            "running",
            _open_runs_to_attempt_counts(
                running_timers, "began.seq AS seq", "fail_count AS attempts"
            ),
        )

    process_rows_in_event_order(
        job, [job.feed(LOGINS, source, _select_login_outcomes)], SECOND, process_timers
    )
    job.run()
    return job.table("bursts", _ALERTS_SCHEMA)


def login_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    gap: timedelta = MAX_FAILURE_GAP,
    min_failures: int = 2,
    options: StreamOptions = FINISHED_LOG_OPTIONS,
) -> DataFrame:
    """Write one row to ``alerts`` when a chain of failures at most ``gap`` apart ends.

    Ongoing chains are kept in state as one attempt count per IP address.
    """
    job = StreamJob(spark, output, options, gap=gap, min_failures=min_failures)
    chain_keys = ["user_id", "chain"]

    def process_failure_chains(batch: EventTimeBatch) -> None:
        attempt_counts = batch.resume("ongoing", logins.to_attempt_counts(batch.rows))
        chained_failures = batch.cache_to_carry(
            logins.assign_failure_chains(attempt_counts, gap)
        )
        chains = logins.summarize_chains(chained_failures)
        is_ongoing = ~F.col("interrupted") & (shift("last_fail_ts", gap) >= batch.end)
        ended_chains = chains.filter(~is_ongoing)
        batch.publish(
            "alerts", logins.to_alerts(ended_chains, min_failures, "ip_count")
        )
        attempts_by_ip = chained_failures.groupBy(*chain_keys, "ip").agg(
            F.min("seq").alias("seq"), F.sum("attempts").alias("attempts")
        )
        salted_attempts = attempts_by_ip.withColumn(
            "salt", F.pmod(F.hash("ip"), F.lit(_ATTACK_SALTS))
        )
        all_salts = F.explode(F.sequence(F.lit(0), F.lit(_ATTACK_SALTS - 1)))
        replicated_chains = chains.filter(is_ongoing).withColumn("salt", all_salts)
        ongoing_attempts = salted_attempts.join(
            replicated_chains, [*chain_keys, "salt"]
        )
        batch.carry(
            "ongoing",
            _open_runs_to_attempt_counts(ongoing_attempts, "seq", "attempts", "ip"),
        )

    process_rows_in_event_order(
        job, [job.feed(LOGINS, source, login_attempts)], SECOND, process_failure_chains
    )
    job.run()
    return job.table("alerts", f"{_ALERTS_SCHEMA}, ip_count bigint")


def login_fails_by_address(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    size: timedelta = IP_WINDOWS.size,
    slide: timedelta = IP_WINDOWS.slide,
    min_users: int = MIN_ACCOUNTS_PER_IP,
    options: StreamOptions = FINISHED_LOG_OPTIONS,
) -> DataFrame:
    """Write IPs with failed logins for at least ``min_users`` users in a window to ``addresses``."""
    windows = Sliding(size, slide)
    job = StreamJob(spark, output, options, size=size, slide=slide, min_users=min_users)

    def publish_suspicious_ips(batch: EventTimeBatch) -> None:
        suspicious_ips = logins.detect_suspicious_ips(
            batch.spans(windows), windows, min_users
        )
        batch.publish("addresses", batch.closed_windows(suspicious_ips))

    failures = job.feed(
        LOGINS, source, lambda df: complete(filter_failures_with_ip(df), "ts")
    )
    process_panes_in_event_order(
        job, failures, windows.pane, ["ip", "user_id"], publish_suspicious_ips
    )
    job.run()
    schema = "window_end timestamp, ip string, user_count bigint, fail_count bigint"
    return job.table("addresses", schema)


def late_logins(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    delay: timedelta = MAX_OUT_OF_ORDERNESS,
    options: StreamOptions = FINISHED_LOG_OPTIONS,
) -> DataFrame:
    """Write login attempts that arrive more than ``delay`` out of order to ``late_events``."""
    return late_events(spark, LOGINS, source, output, delay=delay, options=options)
