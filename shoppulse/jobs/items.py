"""Jobs that rank items by view count."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse import storage
from shoppulse.analytics import items
from shoppulse.analytics.items import HOT_ITEM_WINDOWS, TOP_ITEMS
from shoppulse.analytics.selection import complete, page_views
from shoppulse.functions.time import timestamp_literal, interval, micros, shift
from shoppulse.operators import sliding
from shoppulse.operators.ranking import (
    apply_changelog,
    diff_rankings,
    compact_changelog,
)
from shoppulse.operators.sliding import Sliding
from shoppulse.operators.tumbling import pane_counts
from shoppulse.session import get_shuffle_partitions
from shoppulse.sinks.reports import append_reports, replace_reports
from shoppulse.sinks.tables import append_batch, write_table
from shoppulse.sources.logs import BEHAVIOR
from shoppulse.sources.tables import create_empty_df, read_table_or_empty, read_table
from shoppulse.streaming.job import StreamJob
from shoppulse.streaming.options import FINISHED_LOG_OPTIONS, StreamOptions
from shoppulse.streaming.steps import (
    EventTimeBatch,
    process_as_single_batch,
    process_panes_in_event_order,
    process_rows_in_event_order,
)

# SQL version of the ``operators.sliding`` algorithm. Each pane emits a positive delta at its first
# window and a negative delta after its last, so a running sum per item yields ranges of windows
# with a constant count. Only the top ``n`` items per range can rank, so only those are exploded
# into one row per window.
_RANK_PANES_SQL = """
WITH panes AS (
    SELECT item_id, unix_micros(ts) AS at, cnt FROM {view} WHERE behavior = 'pv'
), steps AS (
    SELECT item_id, (edge - pmod(edge, {slide_micros})) DIV {slide_micros} + 1 AS first, step
    FROM panes LATERAL VIEW stack(2, at - {size_micros}, cnt, at, -cnt) edges AS edge, step
), runs AS (
    SELECT item_id, first, lead(first) OVER in_order - 1 AS last, sum(step) OVER in_order AS cnt
    FROM steps
    WINDOW in_order AS (PARTITION BY item_id ORDER BY first)
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY first, last ORDER BY cnt DESC, item_id) AS place
    FROM runs
    WHERE first <= last AND cnt > 0
), counts AS (
    SELECT item_id, cnt, timestamp_micros(number * {slide_micros} + {size_micros}) AS window_end
    FROM placed LATERAL VIEW explode(sequence(first, last)) numbers AS number
    WHERE place <= {n}
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS row_num
    FROM counts
)
SELECT item_id, cnt, window_end, row_num FROM ranked WHERE row_num <= {n}
"""

_RANK_COUNTS_SQL = """
SELECT item_id, window_end, cnt, row_num, file
FROM (
    SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS row_num
    FROM {counts}
)
WHERE row_num <= {n}
"""

_COUNTS_SCHEMA = "item_id bigint, window_end timestamp, cnt bigint"


def _select_item_views(behavior: DataFrame) -> DataFrame:
    return page_views(behavior, "item_id").drop("user_id", "category_id")


def _select_behavior_events(behavior: DataFrame) -> DataFrame:
    return complete(behavior, "ts").drop("user_id", "category_id")


def hot_items(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    size: timedelta = HOT_ITEM_WINDOWS.size,
    slide: timedelta = HOT_ITEM_WINDOWS.slide,
    n: int = TOP_ITEMS,
    options: StreamOptions = FINISHED_LOG_OPTIONS,
) -> DataFrame:
    """Publish the most viewed items of each sliding window as it closes.

    Writes ``rankings`` and the text ``reports``. After a correction, ``corrections/reports`` holds
    the full set of corrected reports.
    """
    windows = Sliding(size, slide)
    job = StreamJob(spark, output, options, size=size, slide=slide, n=n)

    def rank_items(batch: EventTimeBatch) -> None:
        top_items = sliding.top_n_by_count(batch.spans(windows), windows, "item_id", n)
        rankings = batch.cache(batch.closed_windows(top_items))
        batch.publish("rankings", rankings)
        if batch.corrects:
            replace_reports(
                items.format_item_reports(rankings), job.path("corrections/reports")
            )
        else:
            append_reports(
                items.format_item_reports(rankings), job.path("reports"), batch.batch_id
            )

    item_views = job.feed(BEHAVIOR, source, _select_item_views)
    process_panes_in_event_order(job, item_views, windows.pane, ["item_id"], rank_items)
    job.run()
    return job.table(
        "rankings", "window_end timestamp, rank int, item_id bigint, cnt bigint"
    )


def hot_items_sql(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    size: timedelta = HOT_ITEM_WINDOWS.size,
    slide: timedelta = HOT_ITEM_WINDOWS.slide,
    n: int = TOP_ITEMS,
    view: str = "behavior_events",
    statement: str | None = None,
    options: StreamOptions = FINISHED_LOG_OPTIONS,
) -> DataFrame:
    """Run a SQL statement over the behaviour stream and emit the result as add and retract rows.

    In each batch, ``view`` exposes the stream's ``item_id``, ``behavior`` and ``ts`` for all
    windows that are not yet final. Each result row must have a ``window_end`` and depend only on
    events within ``size`` before it. Open windows are also published, and updated as events arrive.

    The default statement ranks items. It needs only counts, so its ``view`` is pre-aggregated to
    one row per item and pane, with the view count in ``cnt``. No raw events are stored or shuffled.

    Writes ``changelog`` and returns the result of applying it.
    """
    windows = Sliding(size, slide)
    sql = (statement or _RANK_PANES_SQL).format(
        view=view,
        n=n,
        size=interval(size),
        slide=interval(slide),
        pane=interval(windows.pane),
        size_micros=micros(size),
        slide_micros=micros(slide),
    )
    job = StreamJob(spark, output, options, size=size, slide=slide, statement=sql)
    events = job.feed(
        BEHAVIOR, source, _select_behavior_events if statement else _select_item_views
    )
    view_df = _select_behavior_events(events.log).drop("seq")

    def run_query(df: DataFrame) -> DataFrame:
        df.drop("seq").createOrReplaceTempView(view)
        return spark.sql(sql)

    empty_result = run_query(
        create_empty_df(
            spark, view_df.schema.toDDL() + ("" if statement else ", cnt bigint")
        )
    )

    def read_published() -> DataFrame:
        return apply_changelog(
            job.table("changelog", diff_rankings(empty_result, empty_result).schema)
        )

    def update_changelog(batch: EventTimeBatch) -> None:
        input_df = batch.with_history(size)
        if not statement:
            # Shuffle the panes before each expands into two deltas. Rows are far larger in a sort
            # than in a shuffle, so set the partition count explicitly to stop AQE from coalescing.
            input_df = input_df.repartition(get_shuffle_partitions(spark), "item_id")
        current = run_query(input_df).filter(F.col("window_end") > batch.start)
        current = batch.cache_to_carry(current)
        previous = (
            read_published()
            if batch.corrects
            else batch.resume("provisional", empty_result)
        )
        job.publish("changelog", diff_rankings(previous, current), batch.batch_id)
        batch.carry("provisional", current.filter(F.col("window_end") > batch.end))

    keys = ["item_id", "behavior"]
    if statement:
        process_rows_in_event_order(job, [events], windows.pane, update_changelog)
    elif job.reads_all_at_once:
        process_as_single_batch(
            job,
            [events],
            update_changelog,
            lambda df: pane_counts(df, windows.pane, keys),
        )
    else:
        process_panes_in_event_order(job, events, windows.pane, keys, update_changelog)
    try:
        job.run()
    finally:
        view_df.createOrReplaceTempView(view)
    return read_published()


def hot_items_table(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    size: timedelta = HOT_ITEM_WINDOWS.size,
    slide: timedelta = HOT_ITEM_WINDOWS.slide,
    n: int = TOP_ITEMS,
    view: str = "item_counts",
    options: StreamOptions = FINISHED_LOG_OPTIONS,
) -> DataFrame:
    """Append view counts per item and window to a table, and rank that table with SQL.

    The first query writes ``counts``, which is registered as ``view`` after the run. The second
    streams from that table and writes ``changelog``. Returns the result of applying the changelog.
    """
    windows = Sliding(size, slide)
    job = StreamJob(spark, output, options, size=size, slide=slide, n=n)
    state_store = job.handovers("ranking")
    empty_rankings = create_empty_df(
        spark, f"{_COUNTS_SCHEMA}, row_num int, file string"
    )

    def count_views(batch: EventTimeBatch) -> None:
        counts = sliding.sum_per_window(batch.spans(windows), windows, ["item_id"])
        batch.publish("counts", batch.closed_windows(counts))

    def read_published() -> DataFrame:
        return apply_changelog(
            job.table("changelog", f"is_add boolean, {_COUNTS_SCHEMA}, row_num int")
        )

    def publish_changes(previous: DataFrame, current: DataFrame, batch_id: int) -> None:
        changes = diff_rankings(previous.drop("file"), current.drop("file"))
        job.publish("changelog", changes, batch_id)

    def update_rankings(counts: DataFrame, batch_id: int) -> None:
        with state_store.of_batch(batch_id) as state:
            saved_rankings = state.carried("published")
            previous = empty_rankings if saved_rankings is None else saved_rankings
            new_candidates = sliding.prune_top_n_candidates(
                counts, windows, "item_id", n
            )
            candidates = new_candidates.unionByName(previous.drop("row_num"))
            with storage.cached(
                spark.sql(_RANK_COUNTS_SQL, counts=candidates, n=n)
            ) as rankings:
                publish_changes(previous, rankings, batch_id)
                # All counts for a window come from one upstream batch, and only the latest batch
                # can still have unread files, so only its rankings are kept in state.
                source_batch_id = F.regexp_extract(
                    "file", r"batch=(\d+)/[^/]+$", 1
                ).cast("bigint")
                (latest_batch_id,) = rankings.agg(F.max(source_batch_id)).first()
                state.carry(
                    "published",
                    rankings.filter(source_batch_id == F.lit(latest_batch_id)),
                )

    def recompute_rankings(batch_id: int) -> None:
        counts = job.table("counts", _COUNTS_SCHEMA).withColumn("file", F.lit(""))
        publish_changes(
            read_published(), spark.sql(_RANK_COUNTS_SQL, counts=counts, n=n), batch_id
        )

    item_views = job.feed(BEHAVIOR, source, _select_item_views)
    process_panes_in_event_order(
        job, item_views, windows.pane, ["item_id"], count_views
    )
    counts_stream = job.read_own("counts", _COUNTS_SCHEMA).withColumn(
        "file", F.col("_metadata.file_path")
    )
    job.each_batch("ranking", counts_stream, update_rankings)
    job.on_correction(recompute_rankings)
    job.run()
    job.table("counts", _COUNTS_SCHEMA).createOrReplaceTempView(view)
    return read_published()


def ranking_report(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    size: timedelta = HOT_ITEM_WINDOWS.size,
    slide: timedelta = HOT_ITEM_WINDOWS.slide,
    n: int = TOP_ITEMS,
) -> DataFrame:
    """Render the top items of a finished log as one text block per window.

    Writes the table ``blocks`` and the text ``reports``.
    """
    behavior = read_table(spark, source, BEHAVIOR.schema)
    reports = items.format_item_reports(
        items.hot_items(behavior, Sliding(size, slide), n)
    )
    blocks = write_table(reports, f"{output}/blocks")
    replace_reports(blocks, f"{output}/reports")
    return blocks


def leaderboard_changelog(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    size: timedelta = HOT_ITEM_WINDOWS.size,
    slide: timedelta = HOT_ITEM_WINDOWS.slide,
    n: int = TOP_ITEMS,
    until: datetime | None = None,
) -> DataFrame:
    """Append the add and retract rows that a consumer applies to maintain the current leaderboard.

    Runs are incremental: each appends new changes to ``changelog``, including corrections to
    published windows that received new rows, and reads only the events it needs. Windows that end
    after ``until`` are deferred to a later run. Returns the compacted changelog.
    """
    changelog_path = f"{output}/changelog"
    runs_path = f"{output}/_runs"
    schema = (
        "window_end timestamp, is_add boolean, rank int, item_id bigint, cnt bigint"
    )
    run_markers = storage.list_child_names(spark, runs_path)
    done_markers = [name for name in run_markers if name.endswith(".done.json")]
    checkpoint = (
        storage.read_json(spark, f"{runs_path}/{done_markers[-1]}")
        if done_markers
        else {"seq": None}
    )
    item_views = page_views(read_table(spark, source, BEHAVIOR.schema), "item_id")
    new_views = (
        item_views
        if checkpoint["seq"] is None
        else item_views.filter(F.col("seq") > checkpoint["seq"])
    )
    cutoff = F.unix_micros(F.lit(until).cast("timestamp"))
    max_seq, min_ts, cutoff = new_views.agg(
        F.max("seq"), F.unix_micros(F.min("ts")), cutoff
    ).first()

    window_filter = (
        F.lit(True)
        if until is None
        else F.col("window_end") <= timestamp_literal(cutoff)
    )
    if checkpoint["seq"] is not None:
        recompute_after = F.least(
            timestamp_literal(min_ts), timestamp_literal(checkpoint["until"])
        )
        item_views = item_views.filter(
            F.col("ts") >= shift(recompute_after, -size - slide)
        )
        window_filter &= F.col("window_end") > recompute_after
    changes = items.ranking_changelog(
        items.hot_items(item_views, Sliding(size, slide), n), slide
    )
    reversals = read_table_or_empty(spark, changelog_path, schema).withColumn(
        "is_add", ~F.col("is_add")
    )

    run_id = sum(name.endswith(".begun.json") for name in run_markers)
    storage.write_json_once(spark, f"{runs_path}/{run_id:012d}.begun.json", True)
    append_batch(
        compact_changelog(changes.union(reversals).filter(window_filter)),
        changelog_path,
        run_id,
    )
    new_checkpoint = {
        "seq": checkpoint["seq"] if max_seq is None else max_seq,
        "until": cutoff,
    }
    storage.write_json_once(
        spark, f"{runs_path}/{run_id:012d}.done.json", new_checkpoint
    )
    return compact_changelog(read_table_or_empty(spark, changelog_path, schema))
