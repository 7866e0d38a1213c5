"""Loads that fail half-way, partitioned targets, late impressions and empty exports."""

import glob
import uuid

import pytest
from pyspark.sql import functions as F

from adwarehouse.operators.diagnostics import late_rows
from adwarehouse.operators.skew import PIECE
from adwarehouse.plans.exports import export_rows
from adwarehouse.plans.refresh import warehouse_from_tables
from adwarehouse.schemas import IMPRESSIONS, WAREHOUSE
from adwarehouse.sinks import tables
from adwarehouse.sinks.tables import overwrite_partition, overwrite_table, overwrite_tables


def make_table(spark, scratch, columns, rows, partition=None):
    name = f"t_{uuid.uuid4().hex[:10]}"
    by = f"PARTITIONED BY ({partition})" if partition else ""
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {by} LOCATION '{scratch}/{name}'")
    spark.createDataFrame(rows, columns).write.insertInto(name)
    return name


def rows_of(spark, table):
    return sorted(tuple(r) for r in spark.table(table).collect())


def test_value_too_large_for_the_target_keeps_its_rows(spark, scratch):
    table = make_table(spark, scratch, "n INT", [(1,)])
    with pytest.raises(Exception):
        overwrite_table(spark.createDataFrame([(2**40,)], "n long"), table)
    assert rows_of(spark, table) == [(1,)]


def test_failing_second_table_keeps_the_first(spark, scratch):
    first, second = (make_table(spark, scratch, "n INT", [(i,)]) for i in (1, 2))
    good, bad = spark.createDataFrame([(7,)], "n int"), spark.createDataFrame([(2**40,)], "n long")
    with pytest.raises(Exception):
        overwrite_tables(spark, {first: good, second: bad})
    assert rows_of(spark, first) == [(1,)] and rows_of(spark, second) == [(2,)]
    assert overwrite_tables(spark, {first: good, second: good}) == {first: 1, second: 1}
    assert overwrite_tables(spark, {first: good.union(good)}) == {first: 2}


def test_every_old_partition_goes_in_dynamic_mode(spark, scratch):
    table = make_table(spark, scratch, "v STRING, day STRING", [("a", "1"), ("b", "2")], "day")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        overwrite_table(spark.createDataFrame([("2", "c")], "day string, v string"), table)
        assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "dynamic"
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert rows_of(spark, table) == [("c", "2")]


def test_one_partition_is_replaced_or_emptied(spark, scratch):
    table = make_table(spark, scratch, "v STRING, day STRING", [("a", "1"), ("b", "2"), (None, "2")], "day")
    new = spark.createDataFrame([("x",), ("x",)], "v string")
    overwrite_partition(new, table, "day", "1")
    assert sorted(r["v"] for r in spark.table(table).where("day = '1'").collect()) == ["x", "x"]
    overwrite_partition(new.where("false"), table, "day", "1")
    overwrite_partition(new, table, "day", "3")
    assert {(r["v"], r["day"]) for r in spark.table(table).collect()} == {("b", "2"), (None, "2"), ("x", "3")}


def test_late_and_unreadable_times(spark):
    times = {
        "2026-03-01 23:59:59": ("20260301", 1000),
        "2026-03-01T12:00:00.250Z": ("20260301", 43_199_750),
        "1772323200": ("20260301", 86_400_000),
        "2026-02-30 10:00:00": (None, None),
        "yesterday": (None, None),
        "": (None, None),
        "2026-03-02 00:00:00": "on time",
    }
    rows = [("20260302", "a", "u", "c", t) for t in times]
    found = late_rows(spark.createDataFrame(rows, "feed_day string, " + ", ".join(f"{c} string" for c in IMPRESSIONS.columns)))
    got = {r["GfpActivityAdEventTIme"]: (r["event_day"], r["late_ms"]) for r in found.collect()}
    assert got == {t: x for t, x in times.items() if x != "on time"}


@pytest.mark.parametrize("rows", [[], [("a%b",) * 8]])
def test_single_file_export_without_lines_is_one_empty_file(spark, scratch, rows):
    lines, _ = export_rows(spark.createDataFrame(rows, WAREHOUSE.schema), f"{scratch}/out", single_file=True)
    (file,) = glob.glob(f"{lines}/part-*")
    assert open(file).read() == ""


def test_hot_keys_of_staged_tables_are_split(spark, scratch):
    hot = [("a0", "u0", "c", str(i)) for i in range(60)] + [(f"a{i}", f"u{i}", "c", "t") for i in range(20)]
    for name, rows, columns in (
        ("i", hot, "AdUnitID string, UserID string, ClientID string, GfpActivityAdEventTIme string"),
        ("a", [(f"a{i % 20}", str(i), "p") for i in range(40)], "AdUnitID string, ContentID string, Publisher string"),
        ("u", [(f"u{i}", "os", "zip") for i in range(20)], "UserID string, OS string, PostalCode string"),
    ):
        spark.createDataFrame(rows, columns).write.parquet(f"{scratch}/{name}")
    joined = warehouse_from_tables(spark, f"{scratch}/i", f"{scratch}/a", f"{scratch}/u")
    assert PIECE in joined._jdf.queryExecution().analyzed().toString()
    assert joined.count() == 160


def test_bucketed_table_stays_bucketed(spark, scratch):
    name = f"t_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE TABLE {name} (k STRING, v STRING) USING parquet CLUSTERED BY (k) INTO 4 BUCKETS LOCATION '{scratch}/{name}'")
    rows = spark.range(100).selectExpr("string(id % 10) k", "string(id) v")
    assert overwrite_table(rows, name) == 100 and overwrite_table(rows, name) == 100
    counted = spark.table(name).groupBy("k").count()
    assert {r["count"] for r in counted.collect()} == {10}
    assert "Exchange" not in counted._jdf.queryExecution().sparkPlan().toString()
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and "Exchange" not in plan


def test_failure_while_switching_partitions_keeps_all_rows(spark, scratch, monkeypatch):
    table = make_table(spark, scratch, "v STRING, day STRING", [("a", "1"), ("b", "2")], "day")
    clause = tables._clause

    def stop_at_third(partition):
        if partition == "day=3":
            raise RuntimeError("stopped")
        return clause(partition)

    monkeypatch.setattr(tables, "_clause", stop_at_third)
    new = spark.createDataFrame([("x", "1"), ("y", "3")], "v string, day string")
    with pytest.raises(RuntimeError, match="stopped"):
        overwrite_table(new, table)
    assert rows_of(spark, table) == [("a", "1"), ("b", "2")]
    monkeypatch.undo()
    assert overwrite_table(new, table) == 2 and rows_of(spark, table) == [("x", "1"), ("y", "3")]


def test_rows_are_replaced_across_partitions(spark, scratch):
    old = [("a", "f1", "e'1"), ("b", "f1", "e2"), ("c", "f2", "e2"), ("d", "f2", "e3"), (None, None, "e2"), (None, None, None)]
    table = make_table(spark, scratch, "v STRING, feed STRING, day STRING", old, "day")
    files = {r["f"] for r in spark.table(table).where("day = 'e3'").select(F.input_file_name().alias("f")).collect()}
    new = spark.createDataFrame([("f1", "e2", "x"), ("f1", "e4", "y"), ("f1", None, "z")], "feed string, day string, v string")
    for _ in range(2):  # a rerun changes nothing
        touched = tables.replace_in_partitions(new, table, F.col("feed") == "f1")
        assert "day=e3" not in touched
        assert set(map(tuple, spark.table(table).collect())) == {
            ("x", "f1", "e2"), ("c", "f2", "e2"), (None, None, "e2"), ("d", "f2", "e3"), ("y", "f1", "e4"), (None, None, None), ("z", "f1", None),
        }
    assert files == {r["f"] for r in spark.table(table).where("day = 'e3'").select(F.input_file_name().alias("f")).collect()}
