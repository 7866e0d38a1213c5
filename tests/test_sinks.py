"""Guarded table overwrite, staged loads and delimited exports."""

import glob
import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from adwarehouse.plans.exports import export_rows
from adwarehouse.plans.refresh import (
    refresh_impression_ads,
    refresh_warehouse,
    refresh_warehouse_via_staging,
    stage_feeds,
)
from adwarehouse.schemas import ADS, IMPRESSION_ADS, IMPRESSIONS, USERS, WAREHOUSE, Layout
from adwarehouse.sinks import MissingTableError, SchemaMismatchError, overwrite_table
from adwarehouse.sources import ShortLineError
from adwarehouse.sources.extracts import read_extract
from adwarehouse.sources.text import read_lines
from tests.helpers import GOLDEN_WAREHOUSE_LINES, golden_folder


def make_table(spark, scratch, layout: Layout, rows=(), columns=None):
    name = f"t_{uuid.uuid4().hex[:10]}"
    cols = columns or layout.columns
    spark.sql(
        f"CREATE TABLE {name} ({', '.join(f'`{c}` STRING' for c in cols)}) USING parquet "
        f"LOCATION '{scratch}/{name}'"
    )
    if rows:
        spark.createDataFrame(list(rows), ", ".join(f"`{c}` string" for c in cols)).write.insertInto(name)
    return name


STALE = [tuple(f"old{i}" for i in range(8))]


def lines_of(spark, table):
    from adwarehouse.sinks.text import to_lines

    return Counter(r["value"] for r in to_lines(spark.table(table), WAREHOUSE.columns, "%").collect())


def test_refresh_replaces_rows_and_reruns(spark, scratch):
    folder = golden_folder(scratch)
    target = make_table(spark, scratch, WAREHOUSE, STALE)
    assert refresh_warehouse(spark, folder, target) == 8
    assert lines_of(spark, target) == Counter(GOLDEN_WAREHOUSE_LINES)
    refresh_warehouse(spark, folder, target)
    assert lines_of(spark, target) == Counter(GOLDEN_WAREHOUSE_LINES)


def test_missing_target_is_an_error_and_not_created(spark, scratch):
    folder = golden_folder(scratch)
    with pytest.raises(MissingTableError):
        refresh_warehouse(spark, folder, "no_such_warehouse")
    assert not spark.catalog.tableExists("no_such_warehouse")


def test_short_line_leaves_target_untouched(spark, scratch):
    folder = golden_folder(scratch, users=["u1,iOS,02139", "u2,Android"])
    target = make_table(spark, scratch, WAREHOUSE, STALE)
    with pytest.raises(ShortLineError):
        refresh_warehouse(spark, folder, target)
    assert [tuple(r) for r in spark.table(target).collect()] == STALE


def test_short_impression_with_empty_ads_still_fails(spark, scratch):
    folder = golden_folder(scratch, ads=[], impressions=["a1,u1"])
    target = make_table(spark, scratch, WAREHOUSE, STALE)
    with pytest.raises(ShortLineError):
        refresh_warehouse(spark, folder, target)
    assert spark.table(target).count() == 1


def test_empty_result_empties_target(spark, scratch):
    folder = golden_folder(scratch, impressions=["zz,u1,k,t"])
    target = make_table(spark, scratch, WAREHOUSE, STALE)
    assert refresh_warehouse(spark, folder, target) == 0
    assert spark.table(target).count() == 0


def test_values_land_by_column_name(spark, scratch):
    target = make_table(spark, scratch, WAREHOUSE, STALE, columns=list(reversed(WAREHOUSE.columns)))
    row = tuple(f"v_{c}" for c in WAREHOUSE.columns)
    df = spark.createDataFrame([row], WAREHOUSE.schema).select(*sorted(WAREHOUSE.columns))
    overwrite_table(df, target)
    got = spark.table(target).first().asDict()
    assert got == {c: f"v_{c}" for c in WAREHOUSE.columns}


def test_missing_column_is_an_error_and_keeps_rows(spark, scratch):
    target = make_table(spark, scratch, WAREHOUSE, STALE)
    df = spark.createDataFrame([tuple("x" * 7)], ", ".join(f"`{c}` string" for c in WAREHOUSE.columns[:-1]))
    with pytest.raises(SchemaMismatchError):
        overwrite_table(df, target)
    assert [tuple(r) for r in spark.table(target).collect()] == STALE


def test_failing_job_keeps_rows(spark, scratch):
    from pyspark.sql import functions as F

    target = make_table(spark, scratch, WAREHOUSE, STALE)
    df = spark.createDataFrame([tuple("x" * 8)], WAREHOUSE.schema).withColumn(
        "OS", F.raise_error(F.lit("boom")).cast("string")
    )
    with pytest.raises(Exception):
        overwrite_table(df, target)
    assert [tuple(r) for r in spark.table(target).collect()] == STALE


def test_first_join_table_never_swaps_ids(spark, scratch):
    folder = golden_folder(scratch)
    target = make_table(spark, scratch, IMPRESSION_ADS, [tuple("s" * 6)])
    assert refresh_impression_ads(spark, folder, target) == 7
    ids = {(r["AdUnitID"], r["UserID"]) for r in spark.table(target).collect()}
    assert ("a1", "u1") in ids and ("", "u1") in ids


def test_staging_then_refresh_equals_direct(spark, scratch):
    folder = golden_folder(scratch)
    staging = {
        "ads": make_table(spark, scratch, ADS, [("s", "s", "s")]),
        "users": make_table(spark, scratch, USERS),
        "impressions": make_table(spark, scratch, IMPRESSIONS),
    }
    assert stage_feeds(spark, folder, staging) == {"ads": 5, "users": 4, "impressions": 8}
    target = make_table(spark, scratch, WAREHOUSE, STALE)
    refresh_warehouse_via_staging(spark, folder, staging, target)
    assert lines_of(spark, target) == Counter(GOLDEN_WAREHOUSE_LINES)


def test_staging_fails_before_any_write(spark, scratch):
    folder = golden_folder(scratch, impressions=["a1,u1,k1"])
    staging = {
        "ads": make_table(spark, scratch, ADS, [("s", "s", "s")]),
        "users": make_table(spark, scratch, USERS),
        "impressions": make_table(spark, scratch, IMPRESSIONS),
    }
    with pytest.raises(ShortLineError):
        stage_feeds(spark, folder, staging)
    assert spark.table(staging["ads"]).count() == 1


def test_single_file_export_and_rejects(spark, scratch):
    rows = spark.createDataFrame(
        [tuple(f"{c}1" for c in WAREHOUSE.columns), ("u2", "a%2", "k", "t", "c", "p", "o", "z"), ("u3", "a3", "k\nx", "t", "c", "p", "o", "")],
        WAREHOUSE.schema,
    ).repartition(3)
    lines_dir, rejects_dir = export_rows(rows, f"{scratch}/out", single_file=True)
    parts = glob.glob(os.path.join(lines_dir, "part-*"))
    assert len(parts) == 1
    assert [r["value"] for r in read_lines(spark, lines_dir).collect()] == ["%".join(f"{c}1" for c in WAREHOUSE.columns)]
    assert spark.read.json(rejects_dir).count() == 2


def test_single_file_task_does_not_sort_its_lines(spark, scratch, monkeypatch):
    plans, by_folder = [], DataFrameWriter.partitionBy

    def recorded(writer, *columns):  # such a write sorts the rows of each task
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        return by_folder(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", recorded)
    rows = spark.range(0, 40, 1, 4).select(*[F.concat(F.lit(c), "id").alias(c) for c in WAREHOUSE.columns])
    lines_dir, _ = export_rows(rows, f"{scratch}/out", single_file=True)
    assert len(glob.glob(f"{lines_dir}/part-*")) == 1 and read_lines(spark, lines_dir).count() == 40
    assert not [p for p in plans if "SinglePartition" in p]


def test_export_import_round_trip(spark, scratch):
    rows = spark.createDataFrame(
        [("u1", "a1", "", "t", "null", "Zürich", "iOS", "01234-5678"), ("u2", "a2", "k", "t", "c", "p", "o", "")],
        WAREHOUSE.schema,
    )
    lines_dir, _ = export_rows(rows, f"{scratch}/rt", extra_reject=rows["PostalCode"] == "")
    back = [tuple(r) for r in read_extract(spark, lines_dir, WAREHOUSE).collect()]
    assert back == [("u1", "a1", "", "t", "null", "Zürich", "iOS", "01234-5678")]
