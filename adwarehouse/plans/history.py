"""Jobs over the history of the daily feeds.

Each first checks every line in one pass.  Damaged files, those with a short
line, are left out and reported in the log.  The same pass measures the feeds,
so that small sides are broadcast and hot keys of the others are split.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adwarehouse.functions.fields import field_at
from adwarehouse.functions.times import event_millis
from adwarehouse.operators import audience, sessions, versions
from adwarehouse.operators.joins import enrich_impressions
from adwarehouse.operators.skew import pieces_for, target_partitions
from adwarehouse.plans.backfill import check_days
from adwarehouse.plans.day import feed_table
from adwarehouse.schemas import FEED_SEP, FEEDS, IMPRESSIONS, WAREHOUSE
from adwarehouse.session import broadcast_limit, list_subfolders, new_folder
from adwarehouse.sources.feeds import FeedStats, feed_lines, not_short, parse_lines

log = logging.getLogger(__name__)

ALL_FEEDS = ("impressions", "ads", "users")

#: Estimated size, in bytes, up to which a task holds its share of a join's smaller side in memory.
HASHED_SHARE = 256 << 20


@dataclass
class FeedHistory:
    """The feeds' lines, what the check pass found per feed and day, and the days used of each feed."""

    lines: dict[str, DataFrame]
    checks: dict[tuple[str, str], dict]
    days: dict[str, list[str]]
    limit: int
    partitions: int

    def rows(self, feed: str) -> DataFrame:
        """``feed_day`` and the feed's columns, from the days in use."""
        used = self.lines[feed].where(F.col("feed_day").isin(self.days[feed]))  # none of their lines is short
        return used.select("feed_day", *[field_at("value", FEED_SEP, i).alias(c) for i, c in enumerate(FEEDS[feed].columns)])

    def estimated_bytes(self, feed: str) -> int:
        found = [self.checks[feed, d] for d in self.days[feed]]
        return FeedStats(sum(c["lines"] for c in found), 0, sum(c["bytes"] for c in found), len(FEEDS[feed]) + 1).estimated_bytes()

    def small(self, feed: str) -> bool:
        return self.estimated_bytes(feed) <= self.limit

    def small_per_task(self, feed: str) -> bool:
        return self.estimated_bytes(feed) <= HASHED_SHARE * self.partitions

    def pieces(self, column: str) -> dict[str, int]:
        """Hot values of ``_hot_ads`` or ``_hot_users``, by their largest share on any day."""
        shares: dict[str, float] = {}
        for day in self.days["impressions"]:
            found = self.checks["impressions", day]
            for e in found[column] or []:
                shares[e["item"]] = max(shares.get(e["item"], 0.0), e["count"] / found["lines"])
        return pieces_for(shares, self.partitions)


def load_history(spark: SparkSession, lines: dict[str, DataFrame], whole_days: bool = True, limit: int | None = None) -> FeedHistory:
    """Check the ``feed_day, value`` lines of some feeds and choose the days to use.

    With ``whole_days`` a short line in any feed rules out the day for all of
    them; otherwise only that feed's file is left out.
    """
    partitions = target_partitions(spark)
    checks = {(r["feed"], r["feed_day"]): r.asDict() for r in check_days(lines, max(16, partitions))}
    damaged = {k: r["short"] for k, r in checks.items() if r["short"]}
    for (feed, day), short in sorted(damaged.items()):
        log.warning("feed day %s left out%s: %d short lines in %s", day, "" if whole_days else f" of {feed}", short, feed)
    bad_days = {day for _, day in damaged}
    days = {
        feed: sorted(d for f, d in checks if f == feed and (d not in bad_days if whole_days else (f, d) not in damaged))
        for feed in lines
    }
    return FeedHistory(lines, checks, days, broadcast_limit(spark, limit), partitions)


def _lines(spark: SparkSession, tables_dir: str, feeds: tuple[str, ...] = ALL_FEEDS) -> dict[str, DataFrame]:
    return {feed: feed_lines(spark, feed_table(tables_dir, feed)) for feed in feeds}


def publisher_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions and distinct users of each publisher and OS, per feed day and, with a null day, over all days.

    An impression counts once for a publisher and OS, however many ad and user
    lines match it.
    """
    h = load_history(spark, _lines(spark, tables_dir))
    served = audience.publisher_users(h.rows("impressions"), h.rows("ads"), h.small("ads"), h.pieces("_hot_ads"))
    return audience.audience(served, h.rows("users"), h.small("users"))


def publisher_audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users each pair of publishers has in common, over all feed days together."""
    h = load_history(spark, _lines(spark, tables_dir))
    served = audience.publisher_users(h.rows("impressions"), h.rows("ads"), h.small("ads"), h.pieces("_hot_ads"))
    return audience.shared_users(audience.with_known_user(served, h.rows("users"), h.small("users")))


def user_dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each version of a user's OS and postal code, with the first and last day of every unbroken run."""
    h = load_history(spark, _lines(spark, tables_dir, ("users",)))
    return versions.unbroken_runs(h.rows("users"), h.days["users"], FEEDS["users"].columns)


def warehouse_at_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse rows of all days with the ad and user versions valid when each impression happened."""
    h = load_history(spark, _lines(spark, tables_dir), whole_days=False)
    return versions.join_at_event_time(
        h.rows("impressions"), h.rows("ads"), h.rows("users"), h.days["ads"], h.days["users"],
        h.small("ads"), h.small("users"), h.pieces("_hot_ads"), h.pieces("_hot_users"),
    )


def user_sessions(spark: SparkSession, tables_dir: str, pause_minutes: int = 30) -> DataFrame:
    """Each user's sessions over all feed days, late deliveries included, in order of event time."""
    lines = feed_lines(spark, feed_table(tables_dir, "impressions")).where(not_short(IMPRESSIONS))
    events = parse_lines(lines, IMPRESSIONS).select("UserID", "AdUnitID", event_millis(F.col("GfpActivityAdEventTIme")).alias("ms"))
    return sessions.user_sessions(events, pause_minutes * 60 * 1000)


def store_reach_summaries(spark: SparkSession, lines: dict[str, DataFrame], folder: str) -> list[str]:
    """Summarize each publisher's users of every feed day that ``folder`` does not hold yet.

    Summaries of earlier days stay as they are.  Returns the days added.
    """
    stored = {name.removeprefix("feed_day=") for name in list_subfolders(spark, folder)}
    h = load_history(spark, lines)
    new = [d for d in h.days["impressions"] if d not in stored]
    if new:
        h.days = {feed: [d for d in days if d in new] for feed, days in h.days.items()}
        reached = audience.reached_users(
            h.rows("impressions"), h.rows("ads"), h.rows("users"), h.small("ads"), h.small("users"),
            h.pieces("_hot_ads"), h.pieces("_hot_users"), h.small_per_task("ads"), h.small_per_task("users"),
        )
        audience.summarize_users(reached).write.partitionBy("feed_day").mode("append").parquet(folder)
    return new


def read_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated users of each publisher over every range of the summarized days, from the summaries alone."""
    days = sorted(n.removeprefix("feed_day=") for n in list_subfolders(spark, folder) if n.startswith("feed_day="))
    summaries = spark.read.schema("Publisher string, summary binary, feed_day string").parquet(folder)
    return audience.reach_by_range(summaries, days)


def publisher_reach_by_range(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Summarize the feed days that are new to ``folder``, and estimate reach over every range of days."""
    folder = folder or new_folder(spark, "reach")
    store_reach_summaries(spark, _lines(spark, tables_dir), folder)
    return read_reach(spark, folder)


def warehouse_reconcile(spark: SparkSession, tables_dir: str, warehouse: str = "warehouse_daily_prior") -> DataFrame:
    """Rows that a warehouse with a ``feed_day`` column holds more or less often than its feeds give them.

    ``warehouse`` names a table of ``tables_dir``.  Returns ``expected_rows`` and
    ``stored_rows`` per day and combination of values; nulls equal nulls here.
    Compared are the impression feed's undamaged days; others are reported in the log.
    """
    h = load_history(spark, _lines(spark, tables_dir))
    columns = ("feed_day", *WAREHOUSE.columns)
    expected = enrich_impressions(
        h.rows("impressions"), h.rows("ads"), h.rows("users"), h.small("ads"), h.small("users"), ("feed_day",),
        h.pieces("_hot_ads"), h.pieces("_hot_users"),
    )
    stored = spark.read.parquet(f"{tables_dir.rstrip('/')}/{warehouse}.parquet").select(*columns)
    feeds = {day for feed, day in h.checks if feed == "impressions"}
    for (day,) in stored.select("feed_day").distinct().collect():
        if day not in feeds:
            log.warning("feed day %s not compared: it has no impression feed", day)
    compared = stored.where(F.col("feed_day").isin(h.days["impressions"]))
    if not h.small("users"):  # the join leaves each user's rows together; with the stored ones beside them, nothing is shuffled again
        compared = compared.repartition("feed_day", "UserID")
    counted = [
        rows.select(*columns, F.lit(e).alias("_expected"), F.lit(1 - e).alias("_stored")) for rows, e in ((expected, 1), (compared, 0))
    ]
    totals = counted[0].union(counted[1]).groupBy(*columns).agg(
        F.sum("_expected").alias("expected_rows"), F.sum("_stored").alias("stored_rows")
    )
    return totals.where(F.col("expected_rows") != F.col("stored_rows"))
