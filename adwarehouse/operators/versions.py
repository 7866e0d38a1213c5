"""Versions of daily dimension files: how long each held, and which one an impression met."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adwarehouse.functions.times import day_of, event_millis
from adwarehouse.operators.joins import with_ads, with_users
from adwarehouse.schemas import WAREHOUSE


def unbroken_runs(rows: DataFrame, days: list[str], keys: tuple[str, ...]) -> DataFrame:
    """``keys, first_day, last_day``: the runs of ``days`` on which each combination of keys occurs.

    ``rows`` has ``feed_day`` and the keys.  Rows of other days are left out, and
    a day of ``days`` without the combination ends its run.  One shuffle brings
    the days of a combination together; repeated rows are merged before it.
    """
    order = rows.sparkSession.createDataFrame(list(enumerate(sorted(days))), "_nth int, feed_day string")
    held = (
        rows.join(F.broadcast(order), "feed_day")
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_set(F.struct("_nth", "feed_day"))).alias("_days"))
        .select(*keys, F.posexplode("_days").alias("_place", "_day"))
    )
    # Day number and place in the list both grow by one within a run.
    run = (F.col("_day._nth") - F.col("_place")).alias("_run")
    runs = held.groupBy(*keys, run).agg(F.min("_day.feed_day").alias("first_day"), F.max("_day.feed_day").alias("last_day"))
    return runs.drop("_run")


def _calendar(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    """``_day``, and per feed the latest of its files at that day: one row per date that has all of them."""
    day, last = (datetime.strptime(pick(pick(days) for days in files.values()), "%Y%m%d") for pick in (min, max))
    rows = []
    while day <= last:
        written = day.strftime("%Y%m%d")
        latest = [max((d for d in days if d <= written), default=None) for days in files.values()]
        if None not in latest:
            rows.append((written, *latest))
        day += timedelta(days=1)
    return spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in ("_day", *files)))


def join_at_event_time(
    impressions: DataFrame,
    ads: DataFrame,
    users: DataFrame,
    ad_days: list[str],
    user_days: list[str],
    broadcast_ads: bool = False,
    broadcast_users: bool = False,
    split_ads: dict[str, int] | None = None,
    split_users: dict[str, int] | None = None,
) -> DataFrame:
    """``feed_day, event_day`` and the warehouse columns, with the versions valid at each event.

    Valid are the distinct rows of the latest ad and user file from the event's
    day or before.  ``ad_days`` and ``user_days`` name the files there are.  An
    impression with an unreadable time or from before the first file is left out.
    The file is looked up in a table of dates, so both joins stay equi-joins.
    """
    columns = ("feed_day", "event_day", *WAREHOUSE.columns)
    timed = impressions.withColumn("event_day", day_of(event_millis(F.col("GfpActivityAdEventTIme"))))
    if not ad_days or not user_days:
        empty = timed.where(F.lit(False))
        return empty.select(*[F.col(c) if c in timed.columns else F.lit(None).cast("string").alias(c) for c in columns])
    dates = _calendar(impressions.sparkSession, {"_ad_day": ad_days, "_user_day": user_days})
    known = F.least(F.col("event_day"), F.lit(max(*ad_days, *user_days)))
    dated = timed.where(F.col("event_day").isNotNull()).withColumn("_day", known).join(F.broadcast(dates), "_day")
    ad_versions = ads.withColumnRenamed("feed_day", "_ad_day").distinct()
    user_versions = users.withColumnRenamed("feed_day", "_user_day").distinct()
    first = with_ads(dated, ad_versions, broadcast_ads, ("_ad_day",), ("feed_day", "event_day", "_user_day"), split_ads)
    return with_users(first, user_versions, broadcast_users, ("_user_day",), ("feed_day", "event_day"), split_users).select(*columns)
