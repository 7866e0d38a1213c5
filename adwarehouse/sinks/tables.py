"""Replacing rows of existing catalog tables, safely.

New rows are written once, to a fresh folder beside the table's files.  Only
when every write has succeeded are the tables pointed at their new folders, a
change of metadata alone.  A failure before that leaves all tables as they
were, and one during it points them back.  The former files stay where they
are, for readers that still use them.  Targets are never created, columns are
matched by name, and values are cast to the target's types.

A partitioned table keeps a location per partition, and these are switched in
the same way.  Rows for partitioned or bucketed tables are written through a
short-lived twin of the table, so that they get its partitions and buckets.
"""

from __future__ import annotations

import re
import uuid
from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adwarehouse.session import make_folder, new_folder, remove_folder

#: How Spark names the folder of a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_VERSION = re.compile(r"--rows-[0-9a-f]{32}$")


class MissingTableError(LookupError):
    """The target table does not exist; it is never created."""


class SchemaMismatchError(ValueError):
    """The new rows do not have exactly the target's columns."""


def require_table(spark: SparkSession, table: str) -> None:
    """Raise :class:`MissingTableError` unless the table exists."""
    if not spark.catalog.tableExists(table):
        raise MissingTableError(f"table {table!r} does not exist")


def _as_target(spark: SparkSession, table: str, df: DataFrame, without: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with the target's columns, in its order and of its types."""
    require_table(spark, table)
    target = [f for f in spark.table(table).schema.fields if f.name not in without]
    missing = sorted({f.name for f in target} - set(df.columns))
    extra = sorted(set(df.columns) - {f.name for f in target})
    if missing or extra:
        raise SchemaMismatchError(f"table {table!r}: missing columns {missing}, unexpected columns {extra}")
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in target])


def _described(spark: SparkSession, table: str) -> dict[str, str]:
    return {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE FORMATTED {table}").collect()}


def _partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def _write_beside(spark: SparkSession, table: str, rows: DataFrame) -> tuple[str, str]:
    """Write rows beside the table's files; return the table's present and the new location."""
    about = _described(spark, table)
    new = f"{_VERSION.sub('', about['Location'].rstrip('/'))}--rows-{uuid.uuid4().hex}"
    try:
        rows.write.format(about.get("Provider", "parquet")).save(new)
    except Exception:
        remove_folder(spark, new)
        raise
    return about["Location"], new


def _write_twin(spark: SparkSession, table: str, rows: DataFrame) -> tuple[str, str, set[str]]:
    """Like :func:`_write_beside`, laid out as the table is; also returns the new partitions, if it has any."""
    present = _described(spark, table)["Location"]
    new = f"{_VERSION.sub('', present.rstrip('/'))}--rows-{uuid.uuid4().hex}"
    twin = f"rows_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {twin} LIKE {table} LOCATION '{new}'")
    try:
        rows.write.insertInto(twin)
        partitions = _partitions(spark, twin) if _partition_columns(spark, table) else set()
    except Exception:
        remove_folder(spark, new)
        raise
    finally:
        spark.sql(f"DROP TABLE {twin}")  # the files stay, as the twin named their place
    return present, new, partitions


def _partitions(spark: SparkSession, table: str) -> set[str]:
    """The table's partitions as ``column=value/...``, escaped as in their folders' names."""
    return {r["partition"] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}


def _clause(partition: str) -> str:
    """``column=value/...`` as a PARTITION clause."""
    parts = []
    for part in partition.split("/"):
        column, value = map(unquote, part.split("=", 1))
        quoted = value.replace("\\", "\\\\").replace("'", "\\'")
        parts.append(f"`{column}` = " + ("null" if value == NULL_PARTITION else f"'{quoted}'"))
    return f"PARTITION ({', '.join(parts)})"


def _switch_partitions(spark: SparkSession, table: str, new: str, written: set[str], emptied: set[str]) -> list[str]:
    """Point partitions at their folders in ``new``; return the statements that undo it.

    A failure on the way undoes what was done before it is raised.
    """
    existing, undo = _partitions(spark, table), []
    try:
        for partition in sorted(written | emptied):
            clause, place = _clause(partition), f"{new}/{partition}"
            if partition not in written:
                make_folder(spark, place)
            if partition in existing:
                about = spark.sql(f"DESCRIBE FORMATTED {table} {clause}").collect()
                old = next(r["data_type"] for r in about if r["col_name"] == "Location")
                undo.append(f"ALTER TABLE {table} {clause} SET LOCATION '{old}'")
                spark.sql(f"ALTER TABLE {table} {clause} SET LOCATION '{place}'")
            else:
                undo.append(f"ALTER TABLE {table} DROP IF EXISTS {clause}")
                spark.sql(f"ALTER TABLE {table} ADD {clause} LOCATION '{place}'")
    except Exception:
        _undo(spark, undo)
        raise
    spark.catalog.refreshTable(table)
    return undo


def _undo(spark: SparkSession, statements: list[str]) -> None:
    for statement in reversed(statements):
        spark.sql(statement)


def overwrite_tables(spark: SparkSession, writes: dict[str, DataFrame]) -> dict[str, int]:
    """Replace the rows of several existing tables, all or none.

    Returns the rows written per table.
    """
    ordered = {name: _as_target(spark, name, df) for name, df in writes.items()}
    places = {}
    for name, df in ordered.items():
        if _partition_columns(spark, name) or "Num Buckets" in _described(spark, name):
            places[name] = _write_twin(spark, name, df)
        else:
            places[name] = (*_write_beside(spark, name, df), set())
    undo: list[str] = []
    try:
        for name, (old, new, written) in places.items():
            if _partition_columns(spark, name):
                undo += _switch_partitions(spark, name, new, written, _partitions(spark, name) - written)
            else:
                undo.append(f"ALTER TABLE {name} SET LOCATION '{old}'")
                spark.sql(f"ALTER TABLE {name} SET LOCATION '{new}'")
    except Exception:
        _undo(spark, undo)
        raise
    return {name: spark.table(name).count() for name in writes}


def replace_in_partitions(df: DataFrame, table: str, old_rows: Column) -> set[str]:
    """Replace the rows of a partitioned table that fulfil ``old_rows`` by ``df``, wherever both lie.

    Only partitions that hold old or new rows are rewritten; their other rows stay
    as they are.  All of them change or none.  Returns the partitions rewritten.
    """
    spark = df.sparkSession
    new_rows = _as_target(spark, table, df)
    by = _partition_columns(spark, table)
    present = spark.table(table)
    is_old = F.coalesce(old_rows, F.lit(False))
    staged = new_folder(spark, "staging")
    new_rows.write.parquet(staged)
    new_rows = spark.read.schema(new_rows.schema).parquet(staged)
    touched = new_rows.select(*by).union(present.where(is_old).select(*by)).distinct()
    touched = spark.createDataFrame(touched.collect(), touched.schema)  # one row per rewritten partition
    kept = present.where(~is_old).alias("p").join(F.broadcast(touched).alias("t"), _same(by), "left_semi")
    _, new, written = _write_twin(spark, table, kept.select(*present.columns).union(new_rows))
    emptied = _named(spark, table, touched) - written
    _switch_partitions(spark, table, new, written, emptied)
    remove_folder(spark, staged)
    return written | emptied


def _same(columns: list[str]) -> Column:
    return reduce(and_, [F.col(f"p.`{c}`").eqNullSafe(F.col(f"t.`{c}`")) for c in columns])


def _named(spark: SparkSession, table: str, values: DataFrame) -> set[str]:
    """The table's partitions, as ``column=value/...``, that have the given values."""
    rows = []
    for partition in _partitions(spark, table):
        texts = [unquote(part.split("=", 1)[1]) for part in partition.split("/")]
        rows.append((partition, *[None if t == NULL_PARTITION else t for t in texts]))
    named = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in ("_name", *values.columns)))
    typed = named.select("_name", *[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in values.schema])
    return {r["_name"] for r in typed.alias("p").join(F.broadcast(values).alias("t"), _same(values.columns), "left_semi").collect()}


def overwrite_table(df: DataFrame, table: str) -> int:
    """Replace all rows of the existing ``table`` with ``df``, by column name.

    Raises :class:`MissingTableError` if the table is absent and
    :class:`SchemaMismatchError` if the column sets differ; in both cases, and
    if computing or writing ``df`` fails, the table keeps its rows.  Returns the
    rows written.
    """
    return overwrite_tables(df.sparkSession, {table: df})[table]


def overwrite_partition(df: DataFrame, table: str, column: str, value: str) -> None:
    """Replace one partition of an existing table that is partitioned by ``column`` alone.

    ``df`` has the table's other columns.  An empty ``df`` leaves the partition
    empty.  All other partitions stay as they are, and so does this one if
    computing or writing ``df`` fails.
    """
    spark = df.sparkSession
    _, new = _write_beside(spark, table, _as_target(spark, table, df, without=(column,)))
    quoted = value.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({column} = '{quoted}')")
    spark.sql(f"ALTER TABLE {table} PARTITION ({column} = '{quoted}') SET LOCATION '{new}'")
    spark.catalog.refreshTable(table)
