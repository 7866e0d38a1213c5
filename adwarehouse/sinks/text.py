"""Delimited text output: the extract format and single-file exports.

The format has no quoting or escaping.  A null is written as an empty field.
A value holding the separator or a line break cannot be written and read back
unchanged; :func:`split_for_export` routes such rows to a reject output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adwarehouse.functions.fields import join_fields, unsafe_for_line


def to_lines(df: DataFrame, columns: list[str] | tuple[str, ...], sep: str) -> DataFrame:
    """Each row as one line of ``columns`` joined by ``sep`` (``value`` column)."""
    return df.select(join_fields(columns, sep).alias("value"))


def split_for_export(
    df: DataFrame, columns: list[str] | tuple[str, ...], sep: str, extra_reject: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (writable, rejected).

    A row is rejected when a value holds ``sep`` or a line break, or when
    ``extra_reject`` is true for it.
    """
    bad = unsafe_for_line(columns, sep)
    if extra_reject is not None:
        bad = bad | F.coalesce(extra_reject, F.lit(False))
    return df.where(~bad), df.where(bad)


def write_lines(lines: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> None:
    """Write a ``value`` column as text.

    Sharded output (one file per task) is the default.  ``single_file`` adds a
    shuffle into one partition so the upstream work stays parallel and only
    the final write is a single task; Spark still writes a folder holding that
    one part file.
    """
    out = lines.select("value")
    if single_file:
        out = out.repartition(1)
    out.write.mode(mode).text(path)
