"""Staged tables read back as join inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adwarehouse.schemas import Layout


def read_table(spark: SparkSession, table: str, layout: Layout) -> DataFrame:
    """Every row of a staged table with exactly ``layout``'s columns, in order.

    ``table`` is a catalog table name, or a path when it contains ``/``
    (read as Parquet).  Values and nulls are returned unchanged; a missing
    table or column raises an analysis error.
    """
    df = spark.read.parquet(table) if "/" in table else spark.table(table)
    return df.select(*layout.columns)
