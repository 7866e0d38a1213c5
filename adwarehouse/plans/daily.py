"""Per-day jobs over a folder of landed feed line tables.

Each job takes the folder holding ``impression_feed_lines``,
``ad_feed_lines`` and ``user_feed_lines`` (Parquet tables of ``feed_day,
value``) and a feed day; without a day the earliest day in the feed is used.
Every job first checks the day's lines (one job) and fails on a short line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adwarehouse.operators import diagnostics
from adwarehouse.operators.joins import enrich_impressions, with_ads, with_users
from adwarehouse.operators.nested import cogroup, flatten_matches, keep_matched, key_by, nest_join
from adwarehouse.plans.day import Day, load_day
from adwarehouse.schemas import ADS, EXTRACT_SEP, USERS, WAREHOUSE
from adwarehouse.sinks.text import to_lines

IMPRESSIONS_AND_ADS = ("impressions", "ads")
ALL_FEEDS = ("impressions", "ads", "users")


def _first_join(d: Day) -> DataFrame:
    return with_ads(d.impressions, d.ads, d.small("ads"), split=d.pieces("AdUnitID"))


def _warehouse(d: Day) -> DataFrame:
    return enrich_impressions(
        d.impressions,
        d.ads,
        d.users,
        d.small("ads"),
        d.small("users"),
        split_ads=d.pieces("AdUnitID"),
        split_users=d.pieces("UserID"),
    )


def ingest_day(spark: SparkSession, tables_dir: str, feed: str, day: str | None = None) -> DataFrame:
    """One day's lines of one feed, parsed into its layout."""
    return getattr(load_day(spark, tables_dir, day, (feed,)), feed)


def join_impressions_ads(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Impressions inner-joined to ads on ``AdUnitID`` (the first join)."""
    return _first_join(load_day(spark, tables_dir, day, IMPRESSIONS_AND_ADS))


def join_users(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """The first join inner-joined to users on ``UserID``, in warehouse order."""
    d = load_day(spark, tables_dir, day, ALL_FEEDS)
    return with_users(_first_join(d), d.users, d.small("users"), split=d.pieces("UserID"))


def join_star(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """The day's warehouse rows: impressions against both ads and users."""
    return _warehouse(load_day(spark, tables_dir, day, ALL_FEEDS))


def join_nested(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Each impression with the list, possibly empty, of its ads."""
    d = load_day(spark, tables_dir, day, IMPRESSIONS_AND_ADS)
    return nest_join(d.impressions, d.ads, ADS.key, "ads", d.small("ads"), d.pieces("AdUnitID"))


def join_nested_users(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Each first-join row with the list, possibly empty, of its users."""
    d = load_day(spark, tables_dir, day, ALL_FEEDS)
    return nest_join(_first_join(d), d.users, USERS.key, "users", d.small("users"), d.pieces("UserID"))


def explode_matches(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """The nested join flattened back to one row per impression and ad."""
    return flatten_matches(join_nested(spark, tables_dir, day), "ads")


def filter_matched(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Impressions with at least one ad, each once."""
    d = load_day(spark, tables_dir, day, IMPRESSIONS_AND_ADS)
    return keep_matched(d.impressions, d.ads, ADS.key, d.small("ads"), d.pieces("AdUnitID"))


def filter_matched_users(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """First-join rows with at least one user, each once."""
    d = load_day(spark, tables_dir, day, ALL_FEEDS)
    return keep_matched(_first_join(d), d.users, USERS.key, d.small("users"), d.pieces("UserID"))


def cogroup_by_key(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Per ad unit, the bag of its impressions and the bag of its ads."""
    d = load_day(spark, tables_dir, day, IMPRESSIONS_AND_ADS)
    return cogroup(d.impressions, d.ads, ADS.key, "impressions", "ads", "n_impressions", "n_ads")


def cogroup_by_key_in_parts(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Like :func:`cogroup_by_key`, with the bags of a hot ad unit spread over several rows."""
    d = load_day(spark, tables_dir, day, IMPRESSIONS_AND_ADS)
    return cogroup(
        d.impressions, d.ads, ADS.key, "impressions", "ads", "n_impressions", "n_ads", split=d.pieces("AdUnitID")
    )


def cogroup_by_user(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Per user, the bag of first-join rows and the bag of user rows."""
    d = load_day(spark, tables_dir, day, ALL_FEEDS)
    return cogroup(_first_join(d), d.users, USERS.key, "rows", "users", "n_rows", "n_users")


def project_key_payload(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """First-join rows as a user key and a record of the other columns."""
    return key_by(_first_join(load_day(spark, tables_dir, day, IMPRESSIONS_AND_ADS)), USERS.key)


def export_delimited(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """The day's warehouse rows as percent-delimited lines."""
    return to_lines(join_star(spark, tables_dir, day), WAREHOUSE.columns, EXTRACT_SEP)


def unmatched_impressions(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Impressions the warehouse join drops, with ``no_ad`` or ``no_user``."""
    d = load_day(spark, tables_dir, day, ALL_FEEDS)
    return diagnostics.unmatched_impressions(
        d.impressions,
        d.ads,
        d.users,
        d.small("ads"),
        d.small("users"),
        d.pieces("AdUnitID"),
        d.pieces("UserID"),
    )


def join_fanout_by_key(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Per ad unit: impressions, ads and the first-join rows they produce."""
    d = load_day(spark, tables_dir, day, IMPRESSIONS_AND_ADS)
    return diagnostics.join_fanout(d.impressions, d.ads)


def dimension_duplicate_keys(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Ad and user keys with more than one row on the day."""
    d = load_day(spark, tables_dir, day, ("ads", "users"))
    return diagnostics.duplicate_keys({"ads": (d.ads, ADS), "users": (d.users, USERS)})


def unused_dimension_keys(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Ad units and users of the day that no impression of the day refers to."""
    d = load_day(spark, tables_dir, day, ALL_FEEDS)
    return diagnostics.unused_keys(d.impressions, d.ads, d.users)


def hot_join_keys(spark: SparkSession, tables_dir: str, day: str | None = None, k: int = 10) -> DataFrame:
    """The ``k`` ad units producing the most warehouse rows, with their share."""
    d = load_day(spark, tables_dir, day, ALL_FEEDS)
    return diagnostics.top_join_keys(d.impressions, d.ads, d.users, k)
