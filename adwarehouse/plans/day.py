"""One feed day's parsed feeds, checked and measured.

A job over a day first runs one check job over the day's feeds: it fails on a
short line (nothing downstream runs) and measures each feed.  The measured
size of a dimension decides whether it is broadcast; beyond the limit the
join shuffles both sides and adaptive execution handles skew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adwarehouse.operators.skew import pieces_for, target_partitions
from adwarehouse.schemas import FEEDS
from adwarehouse.session import broadcast_limit
from adwarehouse.sources.feeds import FeedStats, check_feeds, feed_lines, parse_lines
from adwarehouse.sources.text import read_lines

# Landed line tables, one per feed, each holding every day's lines.
FEED_TABLES = {"ads": "ad_feed_lines", "users": "user_feed_lines", "impressions": "impression_feed_lines"}

# File names of the three feeds inside one dated folder.
FEED_FILES = {"ads": "Advertisement.csv", "users": "Users.csv", "impressions": "Impression.csv"}


def feed_table(tables_dir: str, feed: str) -> str:
    return f"{tables_dir.rstrip('/')}/{FEED_TABLES[feed]}.parquet"


def earliest_day(spark: SparkSession, table_path: str) -> str:
    """The first ``feed_day`` present in a landed line table."""
    day = spark.read.parquet(table_path).agg(F.min("feed_day")).first()[0]
    if day is None:
        raise ValueError(f"no feed day in {table_path}")
    return day


@dataclass
class Day:
    """Parsed feeds of one day plus what the check job measured."""

    day: str | None
    feeds: dict[str, DataFrame]
    stats: dict[str, FeedStats]
    limit: int

    def __getattr__(self, name: str) -> DataFrame:
        feeds = self.__dict__.get("feeds", {})
        if name in feeds:
            return feeds[name]
        raise AttributeError(name)

    partitions: int = 200

    def small(self, feed: str) -> bool:
        """True when the feed's measured size is within the broadcast limit."""
        return self.limit >= 0 and self.stats[feed].estimated_bytes() <= self.limit

    def pieces(self, key: str) -> dict[str, int]:
        """Hot impression keys (``AdUnitID`` or ``UserID``) and their split counts."""
        stats = self.stats.get("impressions")
        return pieces_for(stats.hot.get(key, {}), self.partitions) if stats else {}


def from_lines(
    spark: SparkSession, lines: dict[str, DataFrame], day: str | None = None, limit: int | None = None
) -> Day:
    """Check, measure and parse the given feeds' lines (``value`` columns).

    The check pass also sketches the heaviest ad units and users of the
    impressions, so shuffle joins can split them.
    """
    partitions = target_partitions(spark)
    stats = check_feeds(
        {f: (df, FEEDS[f]) for f, df in lines.items()},
        sketch={"impressions": ("AdUnitID", "UserID")},
        top=max(16, partitions),
    )
    parsed = {f: parse_lines(df, FEEDS[f]) for f, df in lines.items()}
    return Day(day, parsed, stats, broadcast_limit(spark, limit), partitions)


def load_day(
    spark: SparkSession,
    tables_dir: str,
    day: str | None = None,
    feeds: tuple[str, ...] = ("impressions", "ads", "users"),
    limit: int | None = None,
) -> Day:
    """One day of the landed line tables under ``tables_dir``.

    Without ``day`` the earliest day of the first listed feed is taken.
    """
    if day is None:
        day = earliest_day(spark, feed_table(tables_dir, feeds[0]))
    lines = {f: feed_lines(spark, feed_table(tables_dir, f), day).select("value") for f in feeds}
    return from_lines(spark, lines, day, limit)


def load_folder(
    spark: SparkSession,
    folder: str,
    feeds: tuple[str, ...] = ("impressions", "ads", "users"),
    files: dict[str, str] | None = None,
    limit: int | None = None,
) -> Day:
    """One dated folder of feed text files (each a file or a folder of parts)."""
    names = files or FEED_FILES
    lines = {f: read_lines(spark, f"{folder.rstrip('/')}/{names[f]}") for f in feeds}
    return from_lines(spark, lines, None, limit)
