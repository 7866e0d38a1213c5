"""Delimited text exports of the warehouse rows.

An export is one pass over its rows: each row becomes either a ``%``-joined
line or, when it cannot be written and read back unchanged, a JSON reject
record.  Both go out in the same write, partitioned by ``output``, so the rows
are computed once.  A single file is copied from rows that were stored in
parallel, so that its one task only passes lines on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adwarehouse.functions.fields import join_fields, unsafe_for_line
from adwarehouse.plans.daily import join_star
from adwarehouse.schemas import EXTRACT_SEP, WAREHOUSE, Layout
from adwarehouse.session import new_folder, path_exists, remove_folder
from adwarehouse.sources.extracts import read_extract
from adwarehouse.sources.text import read_lines


def export_rows(
    rows: DataFrame,
    path: str,
    layout: Layout = WAREHOUSE,
    sep: str = EXTRACT_SEP,
    single_file: bool = False,
    extra_reject: Column | None = None,
) -> tuple[str, str]:
    """Write rows as delimited lines under ``path``; return (lines, rejects) folders.

    A row is rejected when a value holds ``sep`` or a line break, or when
    ``extra_reject`` holds.  With ``single_file`` the lines folder always holds
    exactly one part file.  Its task neither sorts nor collects lines, so its
    memory doesn't grow with them.
    """
    bad = unsafe_for_line(layout.columns, sep)
    if extra_reject is not None:
        bad = bad | F.coalesce(extra_reject, F.lit(False))
    out = rows.select(
        F.when(bad, F.lit("rejects")).otherwise(F.lit("lines")).alias("output"),
        F.when(bad, F.to_json(F.struct(*layout.columns)))
        .otherwise(join_fields(layout.columns, sep))
        .alias("value"),
    )
    lines, rejects = f"{path}/output=lines", f"{path}/output=rejects"
    if not single_file:
        out.write.mode("errorifexists").partitionBy("output").text(path)
        return lines, rejects
    spark, staged = rows.sparkSession, new_folder(rows.sparkSession, "staging")
    try:
        out.write.parquet(staged)
        stored = spark.read.schema(out.schema).parquet(staged)
        stored.where(F.col("output") == "rejects").write.mode("errorifexists").partitionBy("output").text(path)
        stored.where(F.col("output") == "lines").select("value").coalesce(1).write.text(lines)
    finally:
        remove_folder(spark, staged)
    return lines, rejects


def _lines_or_empty(spark: SparkSession, path: str) -> DataFrame:
    if path_exists(spark, path):
        return read_lines(spark, path)
    return spark.createDataFrame([], "value string")


def sink_single_text_file(
    spark: SparkSession, tables_dir: str, day: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Write one day's warehouse rows as one unsharded text file; return its lines."""
    lines, _ = export_rows(join_star(spark, tables_dir, day), out_dir or new_folder(spark, "export"), single_file=True)
    return _lines_or_empty(spark, lines)


def export_import_roundtrip(
    spark: SparkSession, tables_dir: str, day: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Export one day's warehouse rows as an extract and load it back.

    Rows that cannot come back unchanged are rejected at export: a value
    holding ``%`` or a line break, or an empty last field (``PostalCode``),
    which the reader would drop as a trailing empty field.
    """
    last = WAREHOUSE.columns[-1]
    empty_last = F.coalesce(F.col(last), F.lit("")) == ""
    lines, _ = export_rows(
        join_star(spark, tables_dir, day), out_dir or new_folder(spark, "roundtrip"), extra_reject=empty_last
    )
    if not path_exists(spark, lines):
        return spark.createDataFrame([], WAREHOUSE.schema)
    return read_extract(spark, lines, WAREHOUSE)
