"""Percent-delimited extracts written by earlier runs.

Lines split at every ``%`` (no escaping); trailing empty fields are dropped and
a line with fewer fields than the layout fails the load; extra fields are
ignored.  The text ``null`` is an ordinary value, not a null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adwarehouse.schemas import EXTRACT_SEP, Layout
from adwarehouse.sources.feeds import check_feeds, not_short, parse_lines
from adwarehouse.sources.text import read_lines


def read_delimited(lines: DataFrame, layout: Layout, sep: str = EXTRACT_SEP, strict: bool = True) -> DataFrame:
    """Parse a ``value`` column of delimited lines into ``layout``'s columns."""
    if strict:
        check_feeds({layout.name: (lines, layout)}, sep)
        return parse_lines(lines, layout, sep)
    return parse_lines(lines.where(not_short(layout, sep)), layout, sep)


def read_extract(
    spark: SparkSession, path: str | list[str], layout: Layout, sep: str = EXTRACT_SEP, strict: bool = True
) -> DataFrame:
    """Read a text extract (file or folder) into ``layout``'s columns."""
    return read_delimited(read_lines(spark, path), layout, sep, strict)
