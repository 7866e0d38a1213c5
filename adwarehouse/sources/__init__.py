"""Readers: raw text lines, comma-separated feeds, percent extracts, tables."""

from adwarehouse.sources.feeds import (
    FeedStats,
    ShortLineError,
    check_feeds,
    feed_lines,
    parse_lines,
    read_ads,
    read_feed,
    read_impressions,
    read_users,
)
from adwarehouse.sources.extracts import read_delimited, read_extract
from adwarehouse.sources.tables import read_table
from adwarehouse.sources.text import read_lines

__all__ = [
    "FeedStats",
    "ShortLineError",
    "check_feeds",
    "feed_lines",
    "parse_lines",
    "read_ads",
    "read_delimited",
    "read_extract",
    "read_feed",
    "read_impressions",
    "read_lines",
    "read_table",
    "read_users",
]
