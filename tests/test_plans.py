"""Plan shape: pushed-down day filter, no Python, broadcast only under the limit."""

import os

from adwarehouse.plans import daily


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_star_join_plan_when_small(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    text = plan(daily.join_star(spark, folder))
    assert "BroadcastHashJoin" in text
    assert "PushedFilters: [IsNotNull(feed_day), EqualTo(feed_day," in text
    for slow in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "collect_list"):
        assert slow not in text


def test_star_join_shuffles_beyond_the_limit(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = daily.join_star(spark, folder)
        text = plan(df)
        assert "SortMergeJoin" in text and "BroadcastHashJoin" not in text
        assert df.count() > 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_scan_reads_only_needed_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    text = plan(daily.join_fanout_by_key(spark, folder))
    assert "ReadSchema: struct<feed_day:string,value:string>" in text
