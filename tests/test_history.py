"""Jobs over the feeds' history against SQL, and against plain Python on rows made up for the tests."""

import glob
import os
import random
import re
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from adwarehouse.operators import audience, sessions, versions
from adwarehouse.plans import expected_history_sql as sql
from adwarehouse.plans import history
from adwarehouse.schemas import IMPRESSIONS
from tests.helpers import bag

CASES = {
    "audience": (history.publisher_audience, sql.PUBLISHER_AUDIENCE),
    "audience overlap": (history.publisher_audience_overlap, sql.PUBLISHER_AUDIENCE_OVERLAP),
    "user history": (history.user_dimension_history, sql.USER_DIMENSION_HISTORY),
    "event time": (history.warehouse_at_event_time, sql.WAREHOUSE_AT_EVENT_TIME),
    "sessions": (history.user_sessions, sql.USER_SESSIONS),
    "differences": (history.warehouse_reconcile, sql.WAREHOUSE_DIFFERENCES),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_job_matches_sql(spark, data_dir, case):
    folder, con = os.path.join(data_dir, "sf0.001"), duckdb.connect()
    for path in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(path)[: -len('.parquet')]} AS SELECT * FROM read_parquet('{path}')")
    job, statement = CASES[case]
    df, expected = job(spark, folder), con.sql(statement)
    assert df.columns == expected.columns and bag(df.collect()) == bag(expected.fetchall())


def test_reconciling_deals_out_joined_rows_once(spark, data_dir):
    folder, con = os.path.join(data_dir, "sf0.001"), duckdb.connect()
    for path in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(path)[: -len('.parquet')]} AS SELECT * FROM read_parquet('{path}')")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with users too many to broadcast
    try:
        df = history.warehouse_reconcile(spark, folder)
        assert not re.search(r"hashpartitioning\([^)]*PostalCode", df._jdf.queryExecution().executedPlan().toString())
        assert bag(df.collect()) == bag(con.sql(sql.WAREHOUSE_DIFFERENCES).fetchall())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def day_lines(spark, by_day):
    return spark.createDataFrame([(d, v) for d, lines in by_day.items() for v in lines], "feed_day string, value string")


def test_publishers_share_users_over_several_days(spark):
    rows = [("P", "u"), ("P", "u"), ("Q", "u"), ("", "u"), ("P", "v"), ("Q", "v"), ("é", "w"), ("p", ""), ("P", "")]
    found = audience.shared_users(spark.createDataFrame(rows, "Publisher string, UserID string"))
    assert bag(found.collect()) == bag([("", "P", 1, 3, 1), ("", "Q", 1, 2, 1), ("P", "Q", 3, 2, 2), ("P", "p", 3, 1, 1)])
    assert audience.shared_users(spark.createDataFrame([], "Publisher string, UserID string")).count() == 0


def test_a_line_counts_once_per_publisher_and_system(spark):
    columns = "feed_day string, AdUnitID string, UserID string"
    impressions = spark.createDataFrame([("1", "a", "u"), ("1", "a", "u"), ("1", "b", "u"), ("2", "a", "u"), ("2", "a", "v")], columns)
    ads = spark.createDataFrame([("1", "a", "P"), ("1", "a", "P"), ("1", "a", "Q"), ("1", "b", "P"), ("2", "a", "P")], "feed_day string, AdUnitID string, Publisher string")
    users = spark.createDataFrame([("1", "u", "x"), ("1", "u", "x"), ("1", "u", ""), ("2", "u", "x"), ("2", "v", "x")], "feed_day string, UserID string, OS string")
    for split in (None, {"a": 3}):  # a hot ad unit changes nothing
        found = audience.audience(audience.publisher_users(impressions, ads, split_ads=split), users)
        assert {tuple(r) for r in found.collect()} == {
            ("1", "P", "x", 3, 1), ("1", "P", "", 3, 1), ("1", "Q", "x", 2, 1), ("1", "Q", "", 2, 1), ("2", "P", "x", 2, 2),
            (None, "P", "x", 5, 2), (None, "P", "", 3, 1), (None, "Q", "x", 2, 1), (None, "Q", "", 2, 1),
        }


def test_runs_spread_over_their_days_give_back_each_days_rows(spark):
    draw = random.Random(5)
    days = [f"2026030{d}" for d in (1, 2, 4, 5, 7, 8)]
    rows = [(draw.choice(days), f"u{draw.randrange(6)}", draw.choice(["", "x"])) for _ in range(60)]
    rows += [rows[0], ("20260303", "u1", "x")]  # a repeat, and a day that is left out
    runs = versions.unbroken_runs(spark.createDataFrame(rows, "feed_day string, u string, os string"), days, ("u", "os")).collect()
    spread = [(d, r["u"], r["os"]) for r in runs for d in days if r["first_day"] <= d <= r["last_day"]]
    assert len(spread) == len(set(spread)) and set(spread) == {r for r in rows if r[0] in days}
    ends = {(r["u"], r["os"], days.index(r["last_day"]) + 1) for r in runs}
    assert not ends & {(r["u"], r["os"], days.index(r["first_day"])) for r in runs}  # no run goes on in another


def test_versions_are_those_of_the_latest_file_at_the_event(spark):
    times = ["2026-03-02 10:00:00", "2026-03-03T10:00:00.000Z", "2026-03-09 00:00:00", "2026-03-01 23:59:59", "soon"]
    rows = [("20260304", "a", "u", "c", t) for t in times]
    impressions = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ("feed_day", *IMPRESSIONS.columns)))
    ads = spark.createDataFrame([("20260301", "a", "old", "p"), ("20260303", "a", "new", "p"), ("20260303", "a", "new", "p")], "feed_day string, AdUnitID string, ContentID string, Publisher string")
    users = spark.createDataFrame([("20260302", "u", "x", "1"), ("20260302", "u", "y", "1"), ("20260304", "u", "z", "1")], "feed_day string, UserID string, OS string, PostalCode string")
    args = (impressions, ads, users, ["20260301", "20260303"], ["20260302", "20260304"])
    found = sorted((r["event_day"], r["ContentID"], r["OS"]) for r in versions.join_at_event_time(*args).collect())
    assert found == [("20260302", "old", "x"), ("20260302", "old", "y"), ("20260303", "new", "x"), ("20260303", "new", "y"), ("20260309", "new", "z")]
    assert versions.join_at_event_time(*args[:3], [], args[4]).count() == 0


def test_sessions_equal_a_sorted_scan(spark):
    draw, pause = random.Random(3), 1_800_000
    hour = sessions.SLICE_MS
    events = [(f"u{draw.randrange(4)}", f"a{draw.randrange(3)}", draw.randrange(60) * 600_000 + draw.randrange(2)) for _ in range(150)]
    events += events[:9] + [("edge", "a", hour - 1), ("edge", "b", hour - 1 + pause), ("edge", "a", hour + 2 * pause), ("edge", "a", None)]
    expected, by_user = [], defaultdict(list)
    for user, ad, ms in events:
        if ms is not None:
            by_user[user].append((ms, ad))
    for user, seen in by_user.items():
        group = []
        for ms, ad in sorted(seen):
            if group and ms - group[-1][0] > pause:
                expected.append((user, group))
                group = []
            group = [*group, (ms, ad)]
        expected.append((user, group))
    found = sessions.user_sessions(spark.createDataFrame(events, "UserID string, AdUnitID string, ms long"), pause)
    found = found.select("UserID", F.unix_millis("started_at"), F.unix_millis("ended_at"), "impressions", "ad_units")
    assert bag(found.collect()) == bag([(u, g[0][0], g[-1][0], len(g), len({a for _, a in g})) for u, g in expected])


def test_sessions_read_and_deal_out_the_events_once(spark):
    events = spark.range(10).selectExpr("string(id) UserID", "'a' AdUnitID", "id ms")
    plan = sessions.user_sessions(events, 1000)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Range (") == 1
    plan = sessions.user_sessions(events, 1000)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_audience_of_all_days_counts_users_without_lists(spark):
    served = spark.createDataFrame([("1", "P", "u", 2), ("2", "P", "u", 3), ("2", "P", "v", 1)], "feed_day string, Publisher string, UserID string, n long")
    systems = spark.createDataFrame([("1", "u", "x"), ("2", "u", "x"), ("2", "v", "x")], "feed_day string, UserID string, OS string")
    found = audience.audience(served, systems)
    assert bag(found.collect()) == bag([("1", "P", "x", 2, 1), ("2", "P", "x", 4, 2), (None, "P", "x", 6, 2)])
    assert "collect_list" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("hashed", [True, False])
def test_reached_users_are_joined_without_sorting_impressions(spark, hashed):
    # u1 on a1 is a hot pair; u3 and a3 are unknown, and u2 is known on the second day only
    seen = [("1", "a1", "u1")] * 40 + [("1", "a1", "u2"), ("2", "a1", "u2"), ("2", "A1", "u2"), ("1", "a2", ""), ("1", "a3", "u1"), ("1", "a1", "u3")]
    impressions = spark.createDataFrame(seen, "feed_day string, AdUnitID string, UserID string")
    ads = spark.createDataFrame(
        [("1", "a1", "P"), ("1", "a1", "P"), ("1", "a1", "Q"), ("2", "a1", "P"), ("1", "a2", "")], "feed_day string, AdUnitID string, Publisher string"
    )
    users = spark.createDataFrame([("1", "u1"), ("1", "u1"), ("1", ""), ("2", "u2")], "feed_day string, UserID string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with sides too large to broadcast
    try:
        found = audience.reached_users(
            impressions, ads, users, split_ads={"a1": 3}, split_users={"u1": 4}, hash_ads=hashed, hash_users=hashed
        )
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert ("SortMergeJoin" in plan) != hashed
        expected = [("1", "P", "u1")] * 40 + [("1", "Q", "u1")] * 40 + [("2", "P", "u2"), ("1", "", "")]
        assert bag(found.collect()) == bag(expected)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_reach_is_merged_from_stored_days(spark, scratch):
    def feeds(days):
        people = {"1": range(0, 3000), "2": range(2000, 5000), "3": range(100)}
        return {
            "impressions": day_lines(spark, {d: [f"a,u{i},c,t" for i in people[d]] for d in days}),
            "ads": day_lines(spark, {d: ["a,c,P"] for d in days if d != "3"} | {"3": ["a,c,Q"]}),
            "users": day_lines(spark, {d: [f"u{i},x,1" for i in people[d] if i != 7] for d in days}),
        }

    assert history.store_reach_summaries(spark, feeds("12"), scratch) == ["1", "2"]
    first = set(glob.glob(f"{scratch}/feed_day=*/*"))
    assert history.store_reach_summaries(spark, feeds("123"), scratch) == ["3"]
    assert history.store_reach_summaries(spark, feeds("123"), scratch) == []
    assert first < set(glob.glob(f"{scratch}/feed_day=*/*"))
    found = {(r["first_day"], r["last_day"], r["Publisher"]): r["users"] for r in history.read_reach(spark, scratch).collect()}
    exact = {("1", "1", "P"): 2999, ("1", "2", "P"): 4999, ("2", "2", "P"): 3000, ("1", "3", "P"): 4999, ("2", "3", "P"): 3000}
    exact |= {(d, "3", "Q"): 99 for d in "123"}
    assert set(found) == set(exact) and all(abs(found[k] / n - 1) < 0.05 for k, n in exact.items())
