"""Login risk detection: rapid consecutive failures on an account, and their source IPs.

Each user's attempts are ordered by ``ts``, then ``seq``. Only the state ``fail`` counts as a
failure; any other attempt ends a failure sequence.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.analytics.selection import filter_failures_with_ip, login_attempts
from shoppulse.functions.time import MINUTE, SECOND, MICROSECOND, micros, shift
from shoppulse.operators import sliding
from shoppulse.operators.components import connected_components
from shoppulse.operators.joins import with_group_totals
from shoppulse.operators.sliding import Sliding
from shoppulse.operators.timeline import Timeline
from shoppulse.operators.timers import with_timer_start

MAX_FAILURE_GAP = 2 * SECOND
SEQUENCE_LENGTH = 3
SEQUENCE_TIME_LIMIT = 5 * SECOND
MAX_OUT_OF_ORDERNESS = 3 * SECOND
IP_WINDOWS = Sliding(size=10 * MINUTE, slide=5 * MINUTE)
MIN_ACCOUNTS_PER_IP = 3


def _is_failure() -> Column:
    return F.col("login_state").eqNullSafe("fail")


def _build_user_timeline(logins: DataFrame) -> Timeline:
    return Timeline.of(login_attempts(logins), ["user_id"], ["ts", "seq"])


def _check_preceding_failures(
    timeline: Timeline, count: int
) -> tuple[Timeline, Column]:
    """Add the previous ``count`` attempts as ``before`` and return a predicate that all failed."""
    with_history = timeline.trail(
        "before", F.when(_is_failure(), F.struct("ts", "seq")), count
    )
    return with_history, F.expr(
        " AND ".join(f"before[{offset}] IS NOT NULL" for offset in range(count))
    )


def consecutive_failures(logins: DataFrame, count: int, within: timedelta) -> DataFrame:
    """Find ``count`` consecutive failures spanning less than ``within``. Matches may overlap."""
    if count < 2:
        raise ValueError(f"a run needs at least two failures, got {count}")
    timeline, all_failed = _check_preceding_failures(
        _build_user_timeline(logins), count - 1
    )
    first_failure = F.col("before")[count - 2]
    matches = timeline.rows.filter(
        _is_failure() & all_failed & (F.col("ts") < shift(first_failure.ts, within))
    )
    return matches.select(
        "user_id",
        first_failure.seq.alias("first_seq"),
        F.col("seq").alias("last_seq"),
        first_failure.ts.alias("first_fail_ts"),
        F.col("ts").alias("last_fail_ts"),
    )


def detect_failure_sequences(
    logins: DataFrame,
    count: int = SEQUENCE_LENGTH,
    within: timedelta = SEQUENCE_TIME_LIMIT,
) -> DataFrame:
    """Return a warning for each match of :func:`consecutive_failures`."""
    return consecutive_failures(logins, count, within).select(
        "user_id",
        "first_fail_ts",
        "last_fail_ts",
        "last_seq",
        F.lit(count).cast("bigint").alias("fail_count"),
        F.lit(f"{count} failed logins in quick succession").alias("warning_msg"),
    )


def detect_failure_pairs(
    logins: DataFrame, max_gap: timedelta = MAX_FAILURE_GAP
) -> DataFrame:
    """Return a warning for each pair of consecutive failures within ``max_gap``, inclusive."""
    return detect_failure_sequences(logins, 2, max_gap + MICROSECOND)


def detect_account_takeovers(
    logins: DataFrame,
    count: int = SEQUENCE_LENGTH,
    within: timedelta = SEQUENCE_TIME_LIMIT,
) -> DataFrame:
    """Find successful logins right after a failure sequence, with the full failure streak count."""
    timeline, all_failed = _check_preceding_failures(
        _build_user_timeline(logins), count
    )
    last_failure = F.col("before")[0]
    first_failure = F.col("before")[count - 1]
    with_counts = timeline.running_sum(failures=_is_failure().cast("int")).last_known(
        before_run=F.when(_is_failure() & last_failure.isNull(), F.col("failures") - 1)
    )
    follows_sequence = all_failed & (last_failure.ts < shift(first_failure.ts, within))
    return with_counts.rows.filter(
        (F.col("login_state") == "success") & follows_sequence
    ).select(
        "seq",
        "user_id",
        "ip",
        "ts",
        last_failure.ts.alias("last_fail_ts"),
        F.expr("failures - before_run").alias("fail_count"),
    )


def to_attempt_counts(logins: DataFrame) -> DataFrame:
    """Convert login attempts to a schema in which one row can represent multiple attempts.

    Each row holds a count of ``attempts`` ending at ``ts``, with ``began`` identifying the first.
    This lets a streaming job carry an open failure chain of any length into the next micro-batch
    as a few rows.
    """
    return logins.withColumns(
        {"attempts": F.lit(1).cast("bigint"), "began": F.struct("ts", "seq")}
    )


def assign_failure_chains(attempt_counts: DataFrame, max_gap: timedelta) -> DataFrame:
    """Assign a per-user ``chain`` id to consecutive failures at most ``max_gap`` apart.

    Non-failure attempts that follow a chain get the same id, since they terminate it.
    """
    timeline, previous_failed = _check_preceding_failures(
        _build_user_timeline(attempt_counts), 1
    )
    continues_chain = previous_failed & (
        F.col("ts") <= shift(F.col("before")[0].ts, max_gap)
    )
    chained_attempts = timeline.running_sum(
        chain=(_is_failure() & ~continues_chain).cast("int")
    ).rows
    return (
        chained_attempts.filter("chain > 0")
        .drop("before")
        .withColumn("failed", _is_failure())
    )


def summarize_chains(chained_attempts: DataFrame) -> DataFrame:
    """Aggregate to one row per chain, marked ``interrupted`` if a non-failure follows it."""
    failed = F.col("failed")
    return chained_attempts.groupBy("user_id", "chain").agg(
        F.min("began").alias("began"),
        F.max(F.when(failed, F.col("ts"))).alias("last_fail_ts"),
        F.sum(F.when(failed, F.col("attempts"))).alias("fail_count"),
        F.count_distinct(F.when(failed & (F.col("ip") != ""), F.col("ip"))).alias(
            "ip_count"
        ),
        F.bool_or(~failed).alias("interrupted"),
    )


def to_alerts(summaries: DataFrame, min_failures: int, *extra_cols: str) -> DataFrame:
    """Project chains or bursts with at least ``min_failures`` failures to the alert schema."""
    return summaries.filter(F.col("fail_count") >= min_failures).select(
        "user_id",
        F.col("began.seq").alias("first_seq"),
        F.col("began.ts").alias("first_fail_ts"),
        "last_fail_ts",
        "fail_count",
        *extra_cols,
    )


def detect_attacks(
    logins: DataFrame, max_gap: timedelta = MAX_FAILURE_GAP, min_failures: int = 2
) -> DataFrame:
    """Return one alert per chain of failures at most ``max_gap`` apart, with its IP count."""
    chains = summarize_chains(assign_failure_chains(to_attempt_counts(logins), max_gap))
    return to_alerts(chains, min_failures, "ip_count")


def failure_timers(attempt_counts: DataFrame, duration: timedelta) -> DataFrame:
    """Return one row per timer. A failure starts a timer of ``duration`` if none is running.

    A timer is ``cancelled`` if a non-failure attempt occurs while it is running.
    """
    chained_attempts = assign_failure_chains(attempt_counts, duration)
    failure_ts = F.when(F.col("failed"), F.col("ts")).alias("moment")
    counts_by_ts = chained_attempts.groupBy(
        "user_id", "chain", "failed", failure_ts
    ).agg(
        F.min("began").alias("began"),
        F.sum("attempts").alias("attempts"),
        F.unix_micros(F.min("began").ts).alias("at"),
    )
    with_timers = with_timer_start(counts_by_ts, ["user_id", "chain"], micros(duration))
    timers = with_timers.groupBy("user_id", "chain", "opened").agg(
        F.min("began").alias("began"),
        F.max("moment").alias("last_fail_ts"),
        F.sum(F.when(F.col("failed"), F.col("attempts"))).alias("fail_count"),
        F.bool_or(~F.col("failed")).alias("cancelled"),
    )
    return timers.filter("fail_count > 0").drop("chain", "opened")


def detect_failure_bursts(
    logins: DataFrame, duration: timedelta = MAX_FAILURE_GAP, min_failures: int = 2
) -> DataFrame:
    """Return an alert per uncancelled :func:`failure_timers` row with at least ``min_failures``."""
    return to_alerts(
        failure_timers(to_attempt_counts(logins), duration).filter("NOT cancelled"),
        min_failures,
    )


def detect_suspicious_ips(
    failure_spans: DataFrame,
    windows: Sliding = IP_WINDOWS,
    min_users: int = MIN_ACCOUNTS_PER_IP,
) -> DataFrame:
    """Find IPs with failed logins on at least ``min_users`` distinct accounts in a window.

    ``failure_spans`` holds the failure count spans per IP and user.
    """
    spans = sliding.build_distinct_count_spans(failure_spans, ["ip"], "user_id")
    runs = sliding.levels(spans, ["ip"]).filter(F.col("members") >= min_users)
    return sliding.explode_windows(runs, windows).selectExpr(
        "window_end", "ip", "members AS user_count", "cnt AS fail_count"
    )


def find_attack_clusters(logins: DataFrame) -> DataFrame:
    """Find clusters of two or more accounts connected by failed logins from shared IPs.

    Each user of an IP is linked only to that IP's lowest user id, which yields the same connected
    components as linking every pair.
    """
    ip_users = filter_failures_with_ip(logins).select("ip", "user_id").distinct()
    edges = with_group_totals(ip_users, "ip", "user_id", F.min, hub=F.col("user_id"))
    members = connected_components(edges.select("user_id", "hub")).toDF(
        "user_id", "cluster_id"
    )
    ip_counts = (
        ip_users.groupBy("ip")
        .agg(F.min("user_id").alias("user_id"))
        .groupBy("user_id")
        .count()
    )
    with_cluster_sizes = with_group_totals(
        members.join(ip_counts, "user_id", "left"),
        "cluster_id",
        "user_id",
        F.sum,
        user_count=F.lit(1),
        ip_count=F.col("count"),
    )
    return with_cluster_sizes.select("user_id", "cluster_id", "user_count", "ip_count")
