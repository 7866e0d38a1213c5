"""Jobs over every day of the landed feed line tables and the extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adwarehouse.functions.fields import line_key
from adwarehouse.operators import diagnostics
from adwarehouse.operators.heavy_hitters import heavy_hitters
from adwarehouse.operators.joins import with_users
from adwarehouse.operators.skew import pieces_for, target_partitions
from adwarehouse.plans.day import earliest_day, feed_table
from adwarehouse.schemas import ADS, EXTRACT_SEP, FEED_SEP, IMPRESSION_ADS, IMPRESSIONS, USERS, WAREHOUSE
from adwarehouse.session import broadcast_limit
from adwarehouse.sources.extracts import read_delimited
from adwarehouse.sources.feeds import check_feeds, feed_lines, not_short, parse_lines
from adwarehouse.sources.tables import read_table


def _all_lines(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    return feed_lines(spark, feed_table(tables_dir, feed))


def feed_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every short line of every feed and day: ``feed, feed_day, value, fields``.

    A narrow scan with no shuffle; run it before a load to find damaged days.
    """
    return diagnostics.short_lines(
        {
            "ads": (_all_lines(spark, tables_dir, "ads"), ADS),
            "users": (_all_lines(spark, tables_dir, "users"), USERS),
            "impressions": (_all_lines(spark, tables_dir, "impressions"), IMPRESSIONS),
        }
    )


def join_coverage_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per impression feed day: lines, short lines and rows surviving each join."""
    return diagnostics.coverage_by_day(
        _all_lines(spark, tables_dir, "impressions"),
        _all_lines(spark, tables_dir, "ads"),
        _all_lines(spark, tables_dir, "users"),
    )


def approx_hot_join_keys(spark: SparkSession, tables_dir: str, report_share: float = 0.0075) -> DataFrame:
    """Estimated heavy-hitter ad units over the whole impression feed.

    The key of a line is its first field exactly.  Returns ``AdUnitID, share``.
    """
    lines = _all_lines(spark, tables_dir, "impressions")
    return heavy_hitters(lines, line_key("value", FEED_SEP), report_share=report_share, name="AdUnitID")


def late_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions whose event time lies before their feed day, and those with an unreadable time.

    Shows how far back a late feed reaches, to size reprocessing windows.
    """
    lines = _all_lines(spark, tables_dir, "impressions").where(not_short(IMPRESSIONS))
    return diagnostics.late_rows(parse_lines(lines, IMPRESSIONS, FEED_SEP, keep=("feed_day",)))


def _extract_lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet").select("value")


def ingest_impression_ads_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first-join extract (``impression_ads_extract``) as its 6 columns."""
    return read_delimited(_extract_lines(spark, tables_dir, "impression_ads_extract"), IMPRESSION_ADS)


def ingest_warehouse_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse extract (``warehouse_extract``) as its 8 columns."""
    return read_delimited(_extract_lines(spark, tables_dir, "warehouse_extract"), WAREHOUSE)


def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged users table with its fixed column list."""
    return read_table(spark, f"{tables_dir.rstrip('/')}/staged_users.parquet", USERS)


def warehouse_from_first_join_extract(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Finish the warehouse from a saved first-join extract and one day's users.

    Both inputs are checked in one job; a short line in either fails it.  The
    same pass sketches the extract's heaviest users, which a shuffle join
    splits over several tasks.
    """
    users_table = feed_table(tables_dir, "users")
    if day is None:
        day = earliest_day(spark, users_table)
    extract = _extract_lines(spark, tables_dir, "impression_ads_extract")
    users = feed_lines(spark, users_table, day).select("value")
    partitions = target_partitions(spark)
    stats = check_feeds(
        {"extract": (extract, IMPRESSION_ADS, EXTRACT_SEP), "users": (users, USERS, FEED_SEP)},
        sketch={"extract": ("UserID",)},
        top=max(16, partitions),
    )
    small = 0 <= stats["users"].estimated_bytes() <= broadcast_limit(spark)
    return with_users(
        parse_lines(extract, IMPRESSION_ADS, EXTRACT_SEP),
        parse_lines(users, USERS, FEED_SEP),
        small,
        split=pieces_for(stats["extract"].hot.get("UserID", {}), partitions),
    )
