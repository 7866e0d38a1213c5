"""Splitting delimited lines into fields and rendering rows as lines.

The line format has no quoting and no escaping: every separator splits.
Trailing empty fields are dropped before counting, so ``a1,c1,`` has two
fields and a blank line has none.  Leading and interior empty fields are kept
as empty strings.  All of this stays in built-in expressions so it runs inside
whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing(value: str | Column, sep: str) -> Column:
    """The line with its trailing separators removed; a null line counts as blank."""
    if len(sep) != 1:
        raise ValueError("separator must be a single character")
    line = F.coalesce(_col(value), F.lit(""))
    return F.when(F.endswith(line, F.lit(sep)), F.rtrim(line, F.lit(sep))).otherwise(line)  # most lines need no trimming


def split_fields(value: str | Column, sep: str) -> Column:
    """Array of the fields of a line, trailing empty fields dropped."""
    return F.split(strip_trailing(value, sep), re.escape(sep), -1)


def field_count(value: str | Column, sep: str) -> Column:
    """Number of fields once trailing empty ones are dropped (0 for a blank line)."""
    stripped = strip_trailing(value, sep)
    sep_bytes = F.octet_length(stripped) - F.octet_length(F.replace(stripped, F.lit(sep), F.lit("")))
    return F.when(stripped == "", F.lit(0)).otherwise(sep_bytes / len(sep.encode()) + 1).cast("int")


def line_key(value: str | Column, sep: str) -> Column:
    """The first field of a line, exactly as written (empty for a blank line)."""
    return F.substring_index(F.coalesce(_col(value), F.lit("")), sep, 1)


def field_at(value: str | Column, sep: str, i: int) -> Column:
    """Field ``i`` of a line that has so many fields, found without splitting the whole line."""
    return F.substring_index(F.substring_index(value, sep, i + 1), sep, -1)


def join_fields(columns: list[str] | tuple[str, ...], sep: str) -> Column:
    """Render columns as one delimited line, writing null as the empty string.

    ``concat_ws`` alone would skip nulls and shift the later fields.
    """
    return F.concat_ws(sep, *[F.coalesce(F.col(c), F.lit("")) for c in columns])


def unsafe_for_line(columns: list[str] | tuple[str, ...], sep: str) -> Column:
    """True when some value holds the separator or a line break.

    Such a row cannot be written as one line and read back unchanged.
    """
    pattern = "[" + re.escape(sep) + "\\r\\n]"
    checks = [F.coalesce(F.col(c).rlike(pattern), F.lit(False)) for c in columns]
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out
