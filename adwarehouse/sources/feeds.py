"""Parsing comma-separated feed lines into typed rows.

A line splits at every separator (there is no quoting); trailing empty fields
are dropped; a line with fewer fields than its layout is *short*; extra fields
are ignored; values are kept exactly, an empty field as ``''``.  Header lines
are ordinary data.

Strict readers check every input line first, in one aggregation job over all
feeds of a load, and raise :class:`ShortLineError` before anything downstream
runs.  The same job measures each feed, so callers can decide from a checked
size whether a side is small enough to broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adwarehouse.functions.fields import field_count, split_fields
from adwarehouse.operators.heavy_hitters import sketch_size
from adwarehouse.schemas import ADS, FEED_SEP, IMPRESSIONS, USERS, Layout
from adwarehouse.sources.text import read_lines


class ShortLineError(ValueError):
    """Some input line has fewer fields than its layout needs."""


@dataclass(frozen=True)
class FeedStats:
    """What one check pass measured for a feed.

    ``hot`` maps a sketched key name to its heaviest values and their
    estimated share of the feed's lines.
    """

    lines: int
    short: int
    value_bytes: int
    columns: int
    hot: dict = field(default_factory=dict)

    def estimated_bytes(self) -> int:
        """Rough in-memory size of the parsed rows (row header plus fields)."""
        return self.value_bytes + self.lines * (16 + 16 * self.columns)


def parse_lines(lines: DataFrame, layout: Layout, sep: str = FEED_SEP, keep: tuple[str, ...] = ()) -> DataFrame:
    """Split ``value`` into the layout's columns.

    Short lines yield nulls in their missing columns; callers either checked
    beforehand that there are none or filter them with :func:`not_short`.
    Columns listed in ``keep`` (such as ``feed_day``) are carried in front.
    """
    parts = split_fields("value", sep)
    cols = [F.get(parts, i).alias(c) for i, c in enumerate(layout.columns)]
    return lines.select(*keep, *cols)


def not_short(layout: Layout, sep: str = FEED_SEP):
    """Predicate on ``value``: the line has every field of ``layout``."""
    return field_count("value", sep) >= len(layout)


def check_feeds(
    feeds: dict[str, tuple],
    sep: str = FEED_SEP,
    strict: bool = True,
    sketch: dict[str, tuple[str, ...]] | None = None,
    top: int = 0,
) -> dict[str, FeedStats]:
    """Count lines, short lines and bytes of several feeds in one job.

    ``feeds`` maps a feed name to ``(lines, layout)`` or ``(lines, layout,
    sep)``, where ``lines`` has a ``value`` column.  With ``strict`` a short
    line anywhere raises :class:`ShortLineError`.

    ``sketch`` names, per feed, layout columns whose heaviest ``top`` values
    are estimated in the same pass with a mergeable frequent-items sketch
    (``approx_top_k``); they land in :attr:`FeedStats.hot`.
    """
    sketch = sketch or {}
    names = sorted({c for cols in sketch.values() for c in cols})
    slots = {c: f"_k{i}" for i, c in enumerate(names)}

    def tagged_lines(name, spec):
        lines, layout = spec[0], spec[1]
        fsep = spec[2] if len(spec) > 2 else sep
        keys = []
        for c, slot in slots.items():
            if c in sketch.get(name, ()):
                keys.append(F.get(split_fields("value", fsep), layout.columns.index(c)).alias(slot))
            else:
                keys.append(F.lit(None).cast("string").alias(slot))
        return lines.select(
            F.lit(name).alias("feed"),
            (field_count("value", fsep) < len(layout)).alias("short"),
            F.coalesce(F.octet_length("value"), F.lit(0)).alias("n_bytes"),
            *keys,
        )

    tagged = [tagged_lines(name, spec) for name, spec in feeds.items()]
    sketches = [F.expr(f"approx_top_k({slot}, {max(1, top)}, {sketch_size(top)})").alias(slot) for slot in slots.values()] if top else []
    rows = (
        reduce(DataFrame.unionByName, tagged)
        .groupBy("feed")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if("short").alias("short"),
            F.sum("n_bytes").alias("value_bytes"),
            *sketches,
        )
        .collect()
    )

    def hot_of(name):
        if name not in found or not top:
            return {}
        n = max(1, int(found[name]["lines"]))
        return {
            c: {e["item"]: e["count"] / n for e in (found[name][slot] or []) if e["item"] is not None}
            for c, slot in slots.items()
            if c in sketch.get(name, ())
        }

    found = {r["feed"]: r for r in rows}
    stats = {
        name: FeedStats(
            lines=int(found[name]["lines"]) if name in found else 0,
            short=int(found[name]["short"]) if name in found else 0,
            value_bytes=int(found[name]["value_bytes"] or 0) if name in found else 0,
            columns=len(spec[1]),
            hot=hot_of(name),
        )
        for name, spec in feeds.items()
    }
    bad = {n: s.short for n, s in stats.items() if s.short}
    if strict and bad:
        detail = ", ".join(f"{n}: {k}" for n, k in sorted(bad.items()))
        raise ShortLineError(f"short lines found ({detail}); nothing was loaded")
    return stats


def read_feed(
    spark: SparkSession, path: str | list[str], layout: Layout, sep: str = FEED_SEP, strict: bool = True
) -> DataFrame:
    """Read a feed file (or folder of files) as text lines and parse it.

    With ``strict`` (the default) a short line fails the call before any row
    is returned; otherwise short lines are dropped.
    """
    lines = read_lines(spark, path)
    if strict:
        check_feeds({layout.name: (lines, layout)}, sep)
        return parse_lines(lines, layout, sep)
    return parse_lines(lines.where(not_short(layout, sep)), layout, sep)


def read_ads(spark: SparkSession, path: str | list[str], strict: bool = True) -> DataFrame:
    """The ad feed as ``AdUnitID, ContentID, Publisher``."""
    return read_feed(spark, path, ADS, strict=strict)


def read_users(spark: SparkSession, path: str | list[str], strict: bool = True) -> DataFrame:
    """The user feed as ``UserID, OS, PostalCode``."""
    return read_feed(spark, path, USERS, strict=strict)


def read_impressions(spark: SparkSession, path: str | list[str], strict: bool = True) -> DataFrame:
    """The impression feed as ``AdUnitID, UserID, ClientID, GfpActivityAdEventTIme``."""
    return read_feed(spark, path, IMPRESSIONS, strict=strict)


def feed_lines(spark: SparkSession, table_path: str, day: str | None = None) -> DataFrame:
    """Raw lines landed in a Parquet table of ``feed_day, value``.

    With ``day`` only that day's lines are read; the predicate reaches the
    Parquet scan, so row groups of other days are skipped.
    """
    df = spark.read.parquet(table_path).select("feed_day", "value")
    if day is not None:
        df = df.where(F.col("feed_day") == F.lit(day))
    return df
