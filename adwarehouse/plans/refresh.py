"""Loads that replace the rows of existing catalog tables.

Each load reads its inputs, checks every feed line (a short line fails the
load before anything is written), builds the rows, and replaces the target's
rows through :func:`adwarehouse.sinks.tables.overwrite_tables`: the targets
must already exist, columns land by name, and a failure leaves the old rows.
A rerun gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adwarehouse.functions.times import day_of, event_millis
from adwarehouse.operators.joins import enrich_impressions, with_ads
from adwarehouse.operators.skew import measured_pieces
from adwarehouse.plans.day import FEED_FILES, Day, load_day, load_folder
from adwarehouse.schemas import ADS, IMPRESSIONS, USERS
from adwarehouse.sinks.tables import overwrite_partition, overwrite_table, overwrite_tables, replace_in_partitions, require_table
from adwarehouse.sources.tables import read_table


def refresh_warehouse(
    spark: SparkSession, folder: str, target: str, files: dict[str, str] | None = None
) -> int:
    """Rebuild ``target`` from one dated folder of the three feed files.

    The folder holds the ad, user and impression feeds (names in
    ``FEED_FILES`` unless ``files`` says otherwise).  Returns the rows loaded.
    """
    return overwrite_table(_warehouse_rows(load_folder(spark, folder, files=files)), target)


def refresh_warehouse_day(spark: SparkSession, tables_dir: str, day: str, target: str) -> None:
    """Replace one day of ``target``, a warehouse partitioned by ``feed_day``.

    The day's rows come from the landed line tables under ``tables_dir``.  A
    short line fails the call; then, as after any failure, the target keeps all
    its rows.  A day whose new result is empty ends up empty.
    """
    overwrite_partition(_warehouse_rows(load_day(spark, tables_dir, day)), target, "feed_day", day)


def refresh_event_days(spark: SparkSession, tables_dir: str, day: str, target: str) -> set[str]:
    """Load one feed day into ``target``, a warehouse partitioned by ``event_day``.

    Late impressions land in the day they belong to; those with an unreadable time
    in their feed day.  Rows that an earlier load of the same feed day left, in
    whatever event day, give way to the new ones.  Only event days that hold old or
    new rows of the feed day are rewritten, and a rerun gives the same table.  A
    short line fails the call; then, as after any failure, the target keeps all its
    rows.  Returns the partitions rewritten.
    """
    require_table(spark, target)
    rows = _warehouse_rows(load_day(spark, tables_dir, day)).withColumn("feed_day", F.lit(day))
    return replace_in_partitions(with_event_day(rows), target, F.col("feed_day") == day)


def with_event_day(rows: DataFrame) -> DataFrame:
    """``rows`` with the UTC date of their event time, or their ``feed_day`` if it is unreadable."""
    return rows.withColumn("event_day", F.coalesce(day_of(event_millis(F.col("GfpActivityAdEventTIme"))), F.col("feed_day")))


def _warehouse_rows(d: Day) -> DataFrame:
    return enrich_impressions(
        d.impressions,
        d.ads,
        d.users,
        d.small("ads"),
        d.small("users"),
        split_ads=d.pieces("AdUnitID"),
        split_users=d.pieces("UserID"),
    )


def warehouse_from_tables(
    spark: SparkSession, impressions_table: str, ads_table: str, users_table: str
) -> DataFrame:
    """Warehouse rows from three staged tables (names or Parquet paths).

    Nulls stay nulls; a null key matches nothing.  One pass over the impressions
    finds the hot ad units and users, which the joins split over several tasks.
    """
    impressions = read_table(spark, impressions_table, IMPRESSIONS)
    hot = measured_pieces(spark, impressions, ("AdUnitID", "UserID"))
    return enrich_impressions(
        impressions,
        read_table(spark, ads_table, ADS),
        read_table(spark, users_table, USERS),
        split_ads=hot["AdUnitID"],
        split_users=hot["UserID"],
    )


def refresh_warehouse_from_tables(
    spark: SparkSession, impressions_table: str, ads_table: str, users_table: str, target: str
) -> int:
    """Rebuild ``target`` from three staged tables.  Returns the rows loaded."""
    return overwrite_table(warehouse_from_tables(spark, impressions_table, ads_table, users_table), target)


def stage_feeds(
    spark: SparkSession, folder: str, tables: dict[str, str], files: dict[str, str] | None = None
) -> dict[str, int]:
    """Replace the rows of existing staging tables with one folder's parsed feeds.

    ``tables`` maps ``ads``, ``users`` and ``impressions`` to table names.  All
    feeds are checked first; then all tables are replaced, or none.  Returns
    each table's row count afterwards, keyed by feed.
    """
    d = load_folder(spark, folder, tuple(tables), files=files)
    counts = overwrite_tables(spark, {tables[f]: getattr(d, f) for f in tables})
    return {f: counts[tables[f]] for f in tables}


def refresh_impression_ads(
    spark: SparkSession, folder: str, target: str, files: dict[str, str] | None = None
) -> int:
    """Rebuild the existing first-join table from one folder's impressions and ads."""
    d = load_folder(spark, folder, ("impressions", "ads"), files=files)
    return overwrite_table(with_ads(d.impressions, d.ads, d.small("ads"), split=d.pieces("AdUnitID")), target)


def refresh_warehouse_via_staging(
    spark: SparkSession, folder: str, staging: dict[str, str], target: str, files: dict[str, str] | None = None
) -> int:
    """Stage one folder's feeds in tables, then rebuild ``target`` from them."""
    stage_feeds(spark, folder, staging, files)
    return refresh_warehouse_from_tables(spark, staging["impressions"], staging["ads"], staging["users"], target)


__all__ = [
    "FEED_FILES",
    "refresh_impression_ads",
    "refresh_warehouse",
    "refresh_warehouse_day",
    "refresh_warehouse_from_tables",
    "refresh_warehouse_via_staging",
    "stage_feeds",
    "warehouse_from_tables",
]
