"""Column expressions and small helpers that the text operators share."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adwarehouse.session import work_root

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Tables of at most this many narrow rows are broadcast.
BROADCAST_ROWS = 100_000


def text_of(col: str) -> Column:
    """The column's text, with null as the empty string."""
    return F.coalesce(F.col(col), F.lit(""))


def word_count(text: Column) -> Column:
    """Number of words, as a long."""
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only, leaving every other character as it is."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder."""
    work_root(df.sparkSession)
    return df.checkpoint()


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` computed once, and marked for broadcast if it has at most ``rows`` rows.

    A larger table is left to Spark's own choice of join.
    """
    done = materialize(df)
    return F.broadcast(done) if done.count() <= rows else done
