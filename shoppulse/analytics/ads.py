"""Ad click analytics with a daily cap per user and ad to limit click fraud."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.analytics.items import HOT_ITEM_WINDOWS
from shoppulse.analytics.selection import clicks
from shoppulse.functions.time import HOUR, SHOP_TIMEZONE, to_local_date
from shoppulse.operators.ranking import top_n
from shoppulse.operators.sliding import Sliding, sliding_counts
from shoppulse.operators.timeline import Timeline
from shoppulse.operators.tumbling import tumbling_counts

CLICK_CAP_KEY = ["user_id", "ad_id", "day"]


@dataclass(frozen=True)
class ClickCap:
    """Accept the first ``limit`` clicks per user, ad and calendar day in time zone ``zone``."""

    limit: int = 100
    zone: str = SHOP_TIMEZONE

    def __post_init__(self) -> None:
        if self.limit < 0:
            raise ValueError(f"the cap must not be negative, got {self.limit}")

    def daily_clicks(self, ad_clicks: DataFrame) -> DataFrame:
        """Count ``clicks`` per user, ad and day."""
        return (
            self._dated(ad_clicks)
            .groupBy(*CLICK_CAP_KEY)
            .agg(F.count("*").alias("clicks"))
        )

    def number(
        self, ad_clicks: DataFrame, prior_counts: DataFrame | None = None
    ) -> DataFrame:
        """Add ``day`` and ``click_no``, keeping clicks up to and including the first over the cap.

        ``prior_counts`` is the :meth:`daily_clicks` output for the period before ``ad_clicks``.
        """
        dated_clicks = self._dated(ad_clicks)
        max_rank = self.limit + 1
        conf_key = "spark.sql.optimizer.windowGroupLimitThreshold"
        if max_rank <= int(dated_clicks.sparkSession.conf.get(conf_key)):
            ranked = top_n(
                dated_clicks, CLICK_CAP_KEY, [F.asc("ts"), F.asc("seq")], max_rank
            )
        else:
            ranked = (
                Timeline.of(dated_clicks, CLICK_CAP_KEY, ["ts", "seq"])
                .running_sum(rank=F.lit(1))
                .rows
            )
        click_no = F.col("rank")
        if prior_counts is not None:
            ranked = ranked.filter(click_no <= max_rank).join(
                prior_counts, CLICK_CAP_KEY, "left"
            )
            click_no = click_no + F.zeroifnull("clicks")
        return ranked.filter(click_no <= max_rank).select(
            *dated_clicks.columns, click_no.alias("click_no")
        )

    def passed(self, numbered_clicks: DataFrame) -> DataFrame:
        """Return the clicks that are within the cap."""
        return numbered_clicks.filter(F.col("click_no") <= self.limit).drop("click_no")

    def warnings(self, numbered_clicks: DataFrame) -> DataFrame:
        """Return one warning per user, ad and day, triggered by the first click over the cap."""
        message = F.lit(f"more than {self.limit} clicks on one ad in a day").alias(
            "warning_msg"
        )
        first_over_cap = numbered_clicks.filter(F.col("click_no") == self.limit + 1)
        return first_over_cap.select(*CLICK_CAP_KEY, "seq", "ts", message)

    def _dated(self, ad_clicks: DataFrame) -> DataFrame:
        return clicks(ad_clicks).withColumn("day", to_local_date("ts", self.zone))


DEFAULT_CLICK_CAP = ClickCap()


def cap_ad_clicks(ad_clicks: DataFrame, cap: ClickCap = DEFAULT_CLICK_CAP) -> DataFrame:
    """Drop clicks over the cap. A user's earlier clicks within the cap are kept."""
    return cap.passed(cap.number(ad_clicks))


def ad_clicks_by_province(
    ad_clicks: DataFrame,
    cap: ClickCap = DEFAULT_CLICK_CAP,
    windows: Sliding = HOT_ITEM_WINDOWS,
) -> DataFrame:
    """Count clicks within the cap per province and window."""
    return sliding_counts(cap_ad_clicks(ad_clicks, cap), windows, ["province"])


def top_ads_by_province(
    ad_clicks: DataFrame, cap: ClickCap = DEFAULT_CLICK_CAP, n: int = 5
) -> DataFrame:
    """Return the top ``n`` ads per province and hour, ranked by clicks within the cap."""
    counts = tumbling_counts(cap_ad_clicks(ad_clicks, cap), HOUR, ["province", "ad_id"])
    ranked = top_n(
        counts, ["window_end", "province"], [F.desc("cnt"), F.asc("ad_id")], n
    )
    return ranked.select("window_end", "province", "rank", "ad_id", "cnt")


def click_cap_impact(
    ad_clicks: DataFrame, cap: ClickCap = DEFAULT_CLICK_CAP
) -> DataFrame:
    """Count the clicks dropped and users blocked by the cap, per ad and day."""
    passed_clicks = F.least("clicks", F.lit(cap.limit))
    by_ad_and_day = cap.daily_clicks(ad_clicks).groupBy("ad_id", "day")
    return by_ad_and_day.agg(
        F.sum("clicks").alias("raw_clicks"),
        F.sum(passed_clicks).alias("passed_clicks"),
        F.sum(F.col("clicks") - passed_clicks).alias("dropped_clicks"),
        F.count("*").alias("user_count"),
        F.count_if(F.col("clicks") > cap.limit).alias("blocked_users"),
    )


def click_cap_violations(
    ad_clicks: DataFrame, cap: ClickCap = DEFAULT_CLICK_CAP
) -> DataFrame:
    """Return each user, ad and day that exceeds the cap, with its ``dropped_clicks`` count."""
    over_cap = cap.daily_clicks(ad_clicks).filter(F.col("clicks") > cap.limit)
    return over_cap.select(
        *CLICK_CAP_KEY, (F.col("clicks") - cap.limit).alias("dropped_clicks")
    )


def blacklist(daily_violations: DataFrame) -> DataFrame:
    """Aggregate :func:`click_cap_violations` into one row per user and ad."""
    return daily_violations.groupBy("user_id", "ad_id").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("*").alias("offence_days"),
        F.sum("dropped_clicks").alias("dropped_clicks"),
    )
