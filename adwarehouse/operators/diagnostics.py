"""Diagnostics that explain a load: bad lines, drops, fan-out and skew.

All of them are aggregations: each side is counted per key first (partial
aggregation runs before the shuffle, so a hot key costs one row per map task),
and only the per-key counts are joined.  No warehouse row is materialized.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adwarehouse.functions.fields import field_count
from adwarehouse.functions.times import DAY_MS, day_of, event_millis
from adwarehouse.operators.skew import split_join
from adwarehouse.schemas import ADS, FEED_SEP, IMPRESSIONS, USERS, Layout
from adwarehouse.sources.feeds import not_short, parse_lines


def short_lines(feeds: dict[str, tuple[DataFrame, Layout]], sep: str = FEED_SEP) -> DataFrame:
    """Every line that the strict parser rejects, with its feed and field count.

    ``feeds`` maps a feed name to lines carrying ``feed_day`` and ``value``.
    Returns ``feed, feed_day, value, fields``; repeats are kept.
    """
    parts = [
        lines.select(
            F.lit(name).alias("feed"),
            "feed_day",
            "value",
            field_count("value", sep).alias("fields"),
        ).where(F.col("fields") < len(layout))
        for name, (lines, layout) in feeds.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _flag_join(
    left: DataFrame, dim: DataFrame, key: str, name: str, broadcast: bool, split: dict[str, int] | None
) -> DataFrame:
    """Left rows with a ``name`` column that is true when ``dim`` has the key."""
    keys = dim.select(key).distinct().withColumn(name, F.lit(True))
    if broadcast:
        return left.join(F.broadcast(keys), key, "left")
    return split_join(left, keys, [key], key, split or {}, "left")


def unmatched_impressions(
    impressions: DataFrame,
    ads: DataFrame,
    users: DataFrame,
    broadcast_ads: bool = False,
    broadcast_users: bool = False,
    split_ads: dict[str, int] | None = None,
    split_users: dict[str, int] | None = None,
) -> DataFrame:
    """Impressions that produce no warehouse row, and why.

    ``reason`` is ``no_ad`` when no ad row shares the ``AdUnitID``, else
    ``no_user`` when no user row shares the ``UserID``.  Each side contributes
    only its distinct keys, and the impressions are left-joined to them once;
    hot keys of a shuffled side are split over several tasks.
    """
    flagged = _flag_join(impressions, ads, "AdUnitID", "_ad", broadcast_ads, split_ads)
    flagged = _flag_join(flagged, users, "UserID", "_user", broadcast_users, split_users)
    has_ad = F.coalesce(F.col("_ad"), F.lit(False))
    has_user = F.coalesce(F.col("_user"), F.lit(False))
    return flagged.where(~(has_ad & has_user)).select(
        *IMPRESSIONS.columns, F.when(has_ad, F.lit("no_user")).otherwise(F.lit("no_ad")).alias("reason")
    )


def late_rows(impressions: DataFrame) -> DataFrame:
    """Impressions from before their ``feed_day``, with ``event_day`` and ``late_ms``.

    ``late_ms`` runs from the event to the first midnight (UTC) of the feed day.
    Both are null for an unreadable time.
    """
    midnight = F.unix_date(F.to_date("feed_day", "yyyyMMdd")).cast("long") * DAY_MS
    timed = impressions.withColumn("_ms", event_millis(F.col("GfpActivityAdEventTIme")))
    return timed.where(F.col("_ms").isNull() | (F.col("_ms") < midnight)).select(
        "feed_day",
        *IMPRESSIONS.columns,
        day_of(F.col("_ms")).alias("event_day"),
        (midnight - F.col("_ms")).alias("late_ms"),
    )


def _counts(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def join_fanout(impressions: DataFrame, ads: DataFrame) -> DataFrame:
    """Per ad unit in both inputs: impressions, ads and first-join rows produced."""
    return (
        _counts(impressions, ["AdUnitID"], "n_impressions")
        .join(_counts(ads, ["AdUnitID"], "n_ads"), "AdUnitID")
        .select(
            "AdUnitID",
            "n_impressions",
            "n_ads",
            (F.col("n_impressions") * F.col("n_ads")).alias("n_rows"),
        )
    )


def duplicate_keys(dimensions: dict[str, tuple[DataFrame, Layout]]) -> DataFrame:
    """Keys with two or more rows in a dimension: the cause of join fan-out.

    Returns ``feed, key, n_rows, n_distinct``: all rows on the key, and the
    distinct rows among them (every field compared exactly).
    """
    parts = []
    for name, (df, layout) in dimensions.items():
        per_row = df.groupBy(*layout.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = per_row.groupBy(layout.key).agg(
            F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
        )
        parts.append(
            per_key.where(F.col("n_rows") >= 2).select(
                F.lit(name).alias("feed"),
                F.col(layout.key).alias("key"),
                F.col("n_rows").cast("bigint"),
                F.col("n_distinct").cast("bigint"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def unused_keys(impressions: DataFrame, ads: DataFrame, users: DataFrame) -> DataFrame:
    """Ad units and users that no impression refers to, with their row counts."""

    def unused(dim: DataFrame, key: str, feed: str) -> DataFrame:
        used = impressions.select(key).distinct()
        return (
            _counts(dim, [key], "n_rows")
            .join(used, key, "left_anti")
            .select(F.lit(feed).alias("feed"), F.col(key).alias("key"), "n_rows")
        )

    return unused(ads, ADS.key, "ads").unionByName(unused(users, USERS.key, "users"))


def coverage_by_day(
    impression_lines: DataFrame, ad_lines: DataFrame, user_lines: DataFrame, sep: str = FEED_SEP
) -> DataFrame:
    """Per impression feed day: lines, short lines and what survives each join.

    Inputs carry ``feed_day`` and ``value``.  ``with_ad``, ``with_ad_and_user``
    and ``warehouse_rows`` are null for a day with any short line in any feed,
    because such a day is not loaded.  Joins use per-key counts only:
    ``warehouse_rows`` is the sum over (ad unit, user) of
    impressions x ads x users.
    """
    feeds = {"impressions": (impression_lines, IMPRESSIONS), "ads": (ad_lines, ADS), "users": (user_lines, USERS)}
    tagged = [
        lines.select(
            "feed_day",
            F.lit(name == "impressions").alias("_imp"),
            (field_count("value", sep) < len(layout)).alias("_short"),
        )
        for name, (lines, layout) in feeds.items()
    ]
    lines_per_day = (
        reduce(DataFrame.unionByName, tagged)
        .groupBy("feed_day")
        .agg(
            F.count_if("_imp").cast("bigint").alias("impression_lines"),
            F.count_if("_short").cast("bigint").alias("short_lines"),
        )
        .where(F.col("impression_lines") > 0)
    )

    def parsed(lines: DataFrame, layout: Layout) -> DataFrame:
        return parse_lines(lines.where(not_short(layout, sep)), layout, sep, keep=("feed_day",))

    imp = _counts(parsed(impression_lines, IMPRESSIONS), ["feed_day", "AdUnitID", "UserID"], "_ni")
    ad = _counts(parsed(ad_lines, ADS), ["feed_day", "AdUnitID"], "_na")
    usr = _counts(parsed(user_lines, USERS), ["feed_day", "UserID"], "_nu")
    # One row per day and ad unit before the ads join, so that a hot ad unit is a single row there.
    per_unit = imp.join(usr, ["feed_day", "UserID"], "left").groupBy("feed_day", "AdUnitID").agg(
        F.sum("_ni").alias("_all"),
        F.sum(F.when(F.col("_nu").isNotNull(), F.col("_ni"))).alias("_with_user"),
        F.sum(F.col("_ni") * F.col("_nu")).alias("_user_rows"),
    )
    survived = per_unit.join(ad, ["feed_day", "AdUnitID"]).groupBy("feed_day").agg(
        F.sum("_all").alias("_with_ad"),
        F.sum("_with_user").alias("_with_both"),
        F.sum(F.col("_user_rows") * F.col("_na")).alias("_rows"),
    )
    loaded = F.col("short_lines") == 0

    def when_loaded(c: str) -> Column:
        return F.when(loaded, F.coalesce(F.col(c), F.lit(0))).cast("bigint")

    return lines_per_day.join(survived, "feed_day", "left").select(
        "feed_day",
        "impression_lines",
        "short_lines",
        when_loaded("_with_ad").alias("with_ad"),
        when_loaded("_with_both").alias("with_ad_and_user"),
        when_loaded("_rows").alias("warehouse_rows"),
    )


def warehouse_rows_by_ad_unit(impressions: DataFrame, ads: DataFrame, users: DataFrame) -> DataFrame:
    """Warehouse rows each ad unit produces, computed from per-key counts.

    Impressions are counted per (ad unit, user), multiplied by the rows of the
    user and summed per ad unit.  That sum, one row however hot the unit is,
    is multiplied by the unit's ad rows.
    """
    imp = _counts(impressions, ["AdUnitID", "UserID"], "_ni")
    ad = _counts(ads, ["AdUnitID"], "_na")
    usr = _counts(users, ["UserID"], "_nu")
    return (
        imp.join(usr, "UserID")
        .groupBy("AdUnitID")
        .agg(F.sum(F.col("_ni") * F.col("_nu")).alias("_user_rows"))
        .join(ad, "AdUnitID")
        .select("AdUnitID", (F.col("_user_rows") * F.col("_na")).alias("rows"))
    )


def top_join_keys(impressions: DataFrame, ads: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` ad units producing the most warehouse rows, with their share.

    Ranked by rows descending, ties by ``AdUnitID`` ascending (binary order).
    The share's denominator is a scalar subquery over the same per-unit
    counts, so the two share one aggregation plan.
    """
    per_unit = warehouse_rows_by_ad_unit(impressions, ads, users)
    total = per_unit.agg(F.sum("rows")).scalar()
    top = per_unit.orderBy(F.col("rows").desc(), F.col("AdUnitID").asc()).limit(k)
    return top.select(
        F.row_number().over(_rank_window()).cast("int").alias("rank"),
        "AdUnitID",
        F.col("rows").cast("bigint"),
        (F.col("rows") / total).cast("double").alias("share"),
    )


def _rank_window():
    from pyspark.sql import Window

    # Applied to at most k rows after the limit.
    return Window.orderBy(F.col("rows").desc(), F.col("AdUnitID").asc())
