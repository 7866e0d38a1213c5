"""Multi-day load into day partitions, resumable.

One check pass over all feeds measures every day and sketches its heaviest ad
units and users, which shuffle joins split over several tasks.  Then each
pending day is joined on its own and replaces its partition.  Once that is
written, the day is appended to a manifest (``_loaded_days``, ignored by readers
of the table).  A rerun skips days in the manifest and reloads any other day
from scratch, so a stop costs at most the day under way, leaves no day twice
and, after the rerun, none missing.  A day with a short line in any feed is
reported as failed and not loaded.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adwarehouse.functions.fields import field_at, field_count
from adwarehouse.operators.heavy_hitters import sketch_size
from adwarehouse.operators.joins import enrich_impressions
from adwarehouse.operators.skew import pieces_for, target_partitions
from adwarehouse.plans.day import feed_table
from adwarehouse.schemas import FEED_SEP, FEEDS, WAREHOUSE
from adwarehouse.session import broadcast_limit, new_folder, path_exists
from adwarehouse.sources.feeds import FeedStats, feed_lines, parse_lines

MANIFEST = "_loaded_days"

log = logging.getLogger(__name__)

PARTITIONED_SCHEMA = T.StructType(
    [*WAREHOUSE.schema.fields, T.StructField("feed_day", T.StringType(), True)]
)


@dataclass
class BackfillReport:
    """What one backfill run did."""

    loaded: list[str] = field(default_factory=list)
    already_loaded: list[str] = field(default_factory=list)
    failed: dict[str, int] = field(default_factory=dict)


def check_days(lines: dict[str, DataFrame], top: int) -> list:
    """One job: per feed and day, lines, short lines, bytes and the heaviest
    impression ad units and users (a mergeable sketch per group), which mean
    nothing for a day with short lines."""

    def field(feed: str, i: int):
        if feed != "impressions":
            return F.lit(None).cast("string")
        return field_at("value", FEED_SEP, i)

    tagged = [
        df.select(
            F.lit(feed).alias("feed"),
            "feed_day",
            (field_count("value", FEED_SEP) < len(FEEDS[feed])).alias("_short"),
            F.coalesce(F.octet_length("value"), F.lit(0)).alias("_bytes"),
            field(feed, 0).alias("_ad"),
            field(feed, 1).alias("_user"),
        )
        for feed, df in lines.items()
    ]
    return (
        reduce(DataFrame.unionByName, tagged)
        .groupBy("feed", "feed_day")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if("_short").alias("short"),
            F.sum("_bytes").alias("bytes"),
            F.expr(f"approx_top_k(_ad, {top}, {sketch_size(top)})").alias("_hot_ads"),
            F.expr(f"approx_top_k(_user, {top}, {sketch_size(top)})").alias("_hot_users"),
        )
        .collect()
    )


def _day_rows(lines: dict[str, DataFrame], day: str, checks: dict, cap: int, partitions: int) -> DataFrame:
    """The warehouse rows of one day; ``checks`` has what the check pass found, by feed and day."""

    def small(feed: str) -> bool:
        found = checks.get((feed, day))
        return found is None or FeedStats(found["lines"], 0, found["bytes"], len(FEEDS[feed])).estimated_bytes() <= cap

    def pieces(column: str) -> dict[str, int]:
        found = checks["impressions", day]
        return pieces_for({e["item"]: e["count"] / found["lines"] for e in found[column] or []}, partitions)

    parsed = {feed: parse_lines(df.where(F.col("feed_day") == day), FEEDS[feed], FEED_SEP) for feed, df in lines.items()}
    return enrich_impressions(
        parsed["impressions"], parsed["ads"], parsed["users"], small("ads"), small("users"),
        split_ads=pieces("_hot_ads"), split_users=pieces("_hot_users"),
    )


def loaded_days(spark: SparkSession, target: str) -> set[str]:
    path = f"{target}/{MANIFEST}"
    if not path_exists(spark, path):
        return set()
    return {r[0] for r in spark.read.parquet(path).select("feed_day").distinct().collect()}


def backfill_warehouse(
    spark: SparkSession,
    lines: dict[str, DataFrame],
    target: str,
    days: list[str] | None = None,
    limit: int | None = None,
) -> BackfillReport:
    """Load the warehouse rows of every feed day into ``target/feed_day=D``.

    ``lines`` maps ``ads``, ``users`` and ``impressions`` to ``feed_day,
    value`` lines.  Days are those of the impression feed (or ``days``).
    """
    partitions = target_partitions(spark)
    checks = check_days(lines, max(16, partitions))
    short: dict[str, int] = {}
    imp_days: set[str] = set()
    for r in checks:
        if r["short"]:
            short[r["feed_day"]] = short.get(r["feed_day"], 0) + int(r["short"])
        if r["feed"] == "impressions":
            imp_days.add(r["feed_day"])
    wanted = sorted(imp_days if days is None else imp_days & set(days))
    report = BackfillReport(failed={d: short[d] for d in wanted if d in short})
    for d, n in sorted(report.failed.items()):
        log.warning("feed day %s not loaded: %d short lines", d, n)
    done = loaded_days(spark, target)
    report.already_loaded = [d for d in wanted if d in done and d not in short]
    pending = [d for d in wanted if d not in done and d not in short]

    cap = broadcast_limit(spark, limit)
    found = {(r["feed"], r["feed_day"]): r for r in checks}
    for day in pending:
        rows = _day_rows(lines, day, found, cap, partitions)
        rows.write.mode("overwrite").parquet(f"{target}/feed_day={day}")
        spark.createDataFrame([(day,)], "feed_day string").coalesce(1).write.mode("append").parquet(f"{target}/{MANIFEST}")
        report.loaded.append(day)
    return report


def read_backfilled(spark: SparkSession, target: str) -> DataFrame:
    """The partitioned warehouse with ``feed_day`` first (as text); no rows if nothing was loaded."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], PARTITIONED_SCHEMA).select("feed_day", *WAREHOUSE.columns)
    return spark.read.schema(PARTITIONED_SCHEMA).parquet(target).select("feed_day", *WAREHOUSE.columns)


def warehouse_backfill(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Backfill every feed day of the landed line tables; return the whole target."""
    out = target or new_folder(spark, "backfill")
    lines = {feed: feed_lines(spark, feed_table(tables_dir, feed)) for feed in ("impressions", "ads", "users")}
    backfill_warehouse(spark, lines, out)
    return read_backfilled(spark, out)
