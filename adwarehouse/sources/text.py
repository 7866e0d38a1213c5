"""Raw text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line of a text file or of every file in a folder.

    The line is kept as written: no splitting, trimming or case change; empty
    and repeated lines stay.  Returns ``DataFrame[value: string]``.
    """
    return spark.read.text(path)
