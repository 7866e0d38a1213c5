"""Hot-key splitting leaves join results unchanged and spreads the hot key."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adwarehouse.operators.skew import pieces_for, split_join
from tests.helpers import bag


def test_pieces_for():
    assert pieces_for({"hot": 0.10, "warm": 0.03, "cold": 0.001, None: 0.5}, 64) == {"hot": 7, "warm": 2}


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    left=st.lists(st.tuples(st.sampled_from(["h", "h", "h", "c", "", None]), st.integers(0, 3)), max_size=25),
    right=st.lists(st.tuples(st.sampled_from(["h", "c", "x", None]), st.integers(0, 2)), max_size=6),
)
def test_split_join_equals_plain_join(spark, left, right):
    ldf = spark.createDataFrame(left, "k string, a int")
    rdf = spark.createDataFrame(right, "k string, b int")
    for how in ("inner", "left", "left_semi", "left_anti"):
        plain = bag(ldf.join(rdf, ["k"], how).collect())
        split = bag(split_join(ldf, rdf, ["k"], "k", {"h": 3, "c": 2}, how).collect())
        assert plain == split, how


def test_full_join_cannot_be_split(spark):
    df = spark.createDataFrame([("h", 1)], "k string, a int")
    with pytest.raises(ValueError):
        split_join(df, df, ["k"], "k", {"h": 2}, "full")


def test_hot_ad_unit_is_split_when_joins_shuffle(spark, data_dir):
    import os

    from adwarehouse.plans import daily
    from adwarehouse.plans.day import load_day

    folder = os.path.join(data_dir, "sf0.01")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        assert load_day(spark, folder).pieces("AdUnitID")
        df = daily.join_star(spark, folder)
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "_piece" in plan and "SortMergeJoin" in plan
        broadcast_free = bag(df.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert broadcast_free == bag(daily.join_star(spark, folder).collect())
