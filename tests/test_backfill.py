"""Multi-day backfill: day partitions, damaged days, resume without duplicates."""

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from adwarehouse.plans import backfill
from adwarehouse.plans.backfill import backfill_warehouse, read_backfilled
from tests.helpers import bag


def day_lines(spark, by_day):
    return spark.createDataFrame([(d, v) for d, lines in by_day.items() for v in lines], "feed_day string, value string")


def feeds(spark):
    return {
        "ads": day_lines(spark, {"d1": ["a1,c1,p1", "a1,c2,p2"], "d2": ["a1,c9,p9"], "d3": ["a1,c1,p1"]}),
        "users": day_lines(spark, {"d1": ["u1,iOS,1"], "d2": ["u1,Linux,2", "u1,iOS,3"], "d3": ["u1,iOS"]}),
        "impressions": day_lines(
            spark, {"d1": ["a1,u1,k1,t1", "a1,u1,k1,t1"], "d2": ["a1,u1,k2,t2", "a2,u1,k3,t3"], "d3": ["a1,u1,k,t"]}
        ),
    }


EXPECTED = Counter(
    {
        ("d1", "u1", "a1", "k1", "t1", "c1", "p1", "iOS", "1"): 2,
        ("d1", "u1", "a1", "k1", "t1", "c2", "p2", "iOS", "1"): 2,
        ("d2", "u1", "a1", "k2", "t2", "c9", "p9", "Linux", "2"): 1,
        ("d2", "u1", "a1", "k2", "t2", "c9", "p9", "iOS", "3"): 1,
    }
)


def test_backfill_skips_damaged_day(spark, scratch):
    target = f"{scratch}/wh"
    report = backfill_warehouse(spark, feeds(spark), target)
    assert report.loaded == ["d1", "d2"] and report.failed == {"d3": 1}
    df = read_backfilled(spark, target)
    assert df.columns[0] == "feed_day" and dict(df.dtypes)["feed_day"] == "string"
    assert bag(df.collect()) == EXPECTED


def test_backfill_writes_rows_where_they_were_joined(spark, scratch, monkeypatch):
    plans, parquet = [], DataFrameWriter.parquet

    def recorded(writer, *args, **options):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        return parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", recorded)
    assert backfill_warehouse(spark, feeds(spark), f"{scratch}/wh").loaded == ["d1", "d2"]
    assert len(plans) == 4 and not [p for p in plans if "Rebalance" in p]


def test_backfill_resumes_without_duplicates(spark, scratch):
    target = f"{scratch}/wh"
    first = backfill_warehouse(spark, feeds(spark), target, days=["d1"])
    assert first.loaded == ["d1"]
    second = backfill_warehouse(spark, feeds(spark), target)
    assert second.loaded == ["d2"] and second.already_loaded == ["d1"]
    third = backfill_warehouse(spark, feeds(spark), target)
    assert third.loaded == [] and third.already_loaded == ["d1", "d2"]
    assert bag(read_backfilled(spark, target).collect()) == EXPECTED


def test_backfill_reloads_a_day_left_half_written(spark, scratch):
    target = f"{scratch}/wh"
    # A stop after files of d2 were written but before the load was recorded.
    spark.createDataFrame(
        [("junk",) * 8], "UserID string, AdUnitID string, ClientID string, GfpActivityAdEventTIme string, "
        "ContentID string, Publisher string, OS string, PostalCode string"
    ).write.parquet(f"{target}/feed_day=d2")
    backfill_warehouse(spark, feeds(spark), target)
    assert bag(read_backfilled(spark, target).collect()) == EXPECTED


def test_backfill_keeps_the_days_before_a_stop(spark, scratch, monkeypatch):
    target, day_rows = f"{scratch}/wh", backfill._day_rows

    def stop_at_second(lines, day, *rest):
        if day == "d2":
            raise RuntimeError("stopped")
        return day_rows(lines, day, *rest)

    monkeypatch.setattr(backfill, "_day_rows", stop_at_second)
    with pytest.raises(RuntimeError, match="stopped"):
        backfill_warehouse(spark, feeds(spark), target)
    monkeypatch.undo()
    report = backfill_warehouse(spark, feeds(spark), target)
    assert report.already_loaded == ["d1"] and report.loaded == ["d2"]
    assert bag(read_backfilled(spark, target).collect()) == EXPECTED


def test_backfill_clears_a_stale_day_without_rows_and_reports_all_damaged_days(spark, scratch):
    lines = feeds(spark) | {"ads": day_lines(spark, {"d1": ["a7,c,p"], "d2": ["a7,c,p"]})}
    spark.createDataFrame([("junk",)], "UserID string").write.parquet(f"{scratch}/wh/feed_day=d1")
    backfill_warehouse(spark, lines, f"{scratch}/wh", days=["d1"])
    assert read_backfilled(spark, f"{scratch}/wh").count() == 0
    report = backfill_warehouse(spark, feeds(spark), f"{scratch}/none", days=["d3"])
    assert report.failed == {"d3": 1} and read_backfilled(spark, f"{scratch}/none").count() == 0
