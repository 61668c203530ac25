"""Top pages in the web server access log, with and without a limit on allowed lateness."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.analytics.selection import page_requests
from shoppulse.functions.time import (
    MINUTE,
    SECOND,
    to_local_date,
    floor_div,
    period_number,
    period_start,
    shift,
)
from shoppulse.operators import sliding
from shoppulse.operators.ranking import render_reports
from shoppulse.operators.sliding import Sliding
from shoppulse.operators.timeline import Timeline

HOT_PAGE_WINDOWS = Sliding(size=10 * MINUTE, slide=5 * SECOND)
TOP_PAGES = 3
REQUEST_WATERMARK_DELAY = SECOND
ALLOWED_LATENESS = MINUTE

# Maximum late requests per salted join key (page, window, piece), to limit skew in any one task.
_UPDATES_PER_PIECE = 10_000


def url_view_counts(
    access_log: DataFrame, windows: Sliding = HOT_PAGE_WINDOWS
) -> DataFrame:
    """Count requests per page and window, including all late arrivals."""
    return sliding.sliding_counts(page_requests(access_log), windows, ["url"])


def hot_pages(
    access_log: DataFrame, windows: Sliding = HOT_PAGE_WINDOWS, n: int = TOP_PAGES
) -> DataFrame:
    """Return the ``n`` most requested pages per window, including all late arrivals."""
    spans = sliding.build_count_spans(page_requests(access_log), windows, ["url"])
    return sliding.top_n_by_count(spans, windows, "url", n)


def format_page_reports(rankings: DataFrame) -> DataFrame:
    """Format each window's page ranking as a text report."""
    return render_reports(rankings, "url", "page")


def frequent_pages(access_log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find pages with at least ``min_share`` of a UTC day's requests, using a fixed-size sketch.

    The sketch is sized to keep the count error below a quarter of ``min_share``. Every page that
    meets the threshold is therefore reported, and no page below half of it is.
    """
    num_candidates = math.ceil(2 / min_share)
    top_k = F.expr(f"approx_top_k(url, {num_candidates}, {10 * num_candidates})")
    by_day = page_requests(access_log).groupBy(to_local_date("ts"))
    daily_top_k = by_day.agg(top_k.alias("leaders"), F.count("*").alias("day_total"))
    pages = daily_top_k.select(
        "day", F.inline("leaders").alias("url", "cnt_estimate"), "day_total"
    )
    return pages.filter(
        F.col("cnt_estimate") >= F.col("day_total") * (0.75 * min_share)
    )


@dataclass(frozen=True)
class LateWindows:
    """Windows that close when the watermark reaches their end and expire ``lateness`` after that.

    For each of its windows, a request is *on time* while the window is open, *late* but still
    counted until the window expires, and dropped afterwards. The methods take page requests with
    a ``watermark`` column, as added by :func:`shoppulse.analytics.lateness.with_watermark`, or the
    same requests pre-aggregated by :meth:`condensed`.
    """

    windows: Sliding = HOT_PAGE_WINDOWS
    lateness: timedelta = ALLOWED_LATENESS

    def first_unexpired(self, watermark: Column | str) -> Column:
        """Return the index of the earliest window that still accepts requests."""
        return self.windows.first(shift(watermark, -self.lateness))

    def condensed(self, requests: DataFrame) -> DataFrame:
        """Add ``cnt``, pre-aggregating by page and pane the requests on time in all windows."""
        is_late = self.windows.first("watermark") > self.windows.first("ts")
        pane_start = period_start(
            period_number("ts", self.windows.pane), self.windows.pane
        )
        on_time_keys = {"url": F.col("url"), "ts": pane_start, "watermark": pane_start}
        group_keys = (
            F.when(is_late, F.col(name)).otherwise(on_time_keys.get(name)).alias(name)
            for name in requests.columns
        )
        return requests.groupBy(*group_keys).agg(F.count("*").alias("cnt"))

    def too_late(self, requests: DataFrame) -> DataFrame:
        """Return the requests whose windows have all expired."""
        has_expired = self.windows.last("ts") < self.first_unexpired("watermark")
        return requests.filter(has_expired).drop("cnt")

    def counted_spans(self, requests: DataFrame) -> DataFrame:
        """Return merged spans of the windows in which the requests are counted, on time or late."""
        return _merge_url_spans(self._counted(requests))

    def count_updates(
        self, requests: DataFrame, prior_spans: DataFrame | None = None
    ) -> DataFrame:
        """Return the page's updated count after each late request, for every affected window.

        ``prior_spans`` holds the :meth:`counted_spans` of the log before ``requests``. The
        watermark never decreases, so a window's on-time requests all precede its late ones, and
        the updated count is the on-time count plus the request's position among the late requests.
        """
        keys = ["url", "window_end"]
        late_spans = sliding.clip(
            self._counted(requests), last=self.windows.first("watermark") - 1
        )
        base_spans = self._on_time(requests).drop("seq", "watermark")
        if prior_spans is not None:
            base_spans = base_spans.unionByName(prior_spans)
        spans = base_spans.withColumn("late", F.lit(0)).unionByName(
            late_spans.selectExpr("url", "first", "last", "0 AS cnt", "1 AS late")
        )
        affected_spans = sliding.levels(_merge_url_spans(spans), ["url"]).filter(
            "late > 0"
        )
        salts = F.explode(
            F.sequence(F.lit(0), floor_div(F.col("late"), _UPDATES_PER_PIECE))
        )
        base_counts = sliding.explode_windows(affected_spans, self.windows).withColumn(
            "piece", salts
        )
        updates = sliding.explode_windows(late_spans, self.windows).select("seq", *keys)
        numbered = Timeline.of(updates, keys, ["seq"]).running_sum(place=F.lit(1)).rows
        numbered = numbered.withColumn(
            "piece", floor_div(F.col("place"), _UPDATES_PER_PIECE)
        )
        return numbered.join(base_counts, [*keys, "piece"]).selectExpr(
            "seq", *keys, "cnt + place AS cnt"
        )

    def revisions(self, requests: DataFrame, n: int = TOP_PAGES) -> DataFrame:
        """Return the ranks where a window's final ranking differs from its ranking at close."""
        first_open = F.greatest("first", self.windows.first("watermark"))
        stages = F.stack(F.lit(2), F.lit("first"), first_open, F.lit("final"), "first")
        spans = self._counted(requests).select(
            "url", "last", "cnt", stages.alias("stage", "first")
        )
        spans = sliding.merge_spans(spans, ["stage", "url"])
        ranked = sliding.top_n_by_count(spans, self.windows, "url", n, ["stage"])
        pivot_columns = (
            F.max(F.when(F.col("stage") == stage, F.col(name))).alias(f"{stage}_{name}")
            for stage in ("first", "final")
            for name in ("url", "cnt")
        )
        pivoted = ranked.groupBy("window_end", "rank").agg(*pivot_columns)
        return pivoted.filter(
            "NOT (first_url <=> final_url AND first_cnt <=> final_cnt)"
        )

    def _counted(self, requests: DataFrame) -> DataFrame:
        count_expr = "cnt" if "cnt" in requests.columns else "1 AS cnt"
        request_counts = requests.selectExpr(
            "seq", "watermark", "url", "ts", count_expr
        )
        spans = sliding.panes_to_spans(request_counts, self.windows)
        return sliding.clip(spans, first=self.first_unexpired("watermark"))

    def _on_time(self, requests: DataFrame) -> DataFrame:
        return sliding.clip(
            self._counted(requests), first=self.windows.first("watermark")
        )


def _merge_url_spans(request_spans: DataFrame) -> DataFrame:
    return sliding.merge_spans(request_spans.drop("seq", "watermark"), ["url"])
