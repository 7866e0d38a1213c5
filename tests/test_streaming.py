"""Streaming ingest and enrichment: batching independence and restart."""

import os

import pytest

from adwarehouse.schemas import ADS, IMPRESSIONS, USERS, WAREHOUSE
from adwarehouse.streaming import read_sink, start_distinct_stream, start_enrich_stream, start_ingest_stream
from adwarehouse.streaming.feeds import day_of_path
from tests.helpers import bag, write_text

LINES = {
    "20260302": ["a1,u1,k1,t1", "a1,u1,k1,t1", "a2,u2,k2,t2", "a1,u1", "", "a9,u1,k3,t3,extra"],
    "20260303": ["a1,u2,k4,t4", "a1,u2,,", ",u1,k5,t5"],
}


def land(root, n_files):
    """Land each day's lines split over ``n_files`` files; returns the files in arrival order."""
    files = []
    for day, lines in LINES.items():
        os.makedirs(f"{root}/{day}", exist_ok=True)
        for i in range(n_files):
            files.append(write_text(f"{root}/{day}/part-{i}.txt", lines[i::n_files]))
    return files


def expected_ingest():
    rows, rejects = [], []
    for day, lines in LINES.items():
        for line in lines:
            f = line.rstrip(",").split(",") if line.rstrip(",") else []
            if len(f) >= 4:
                rows.append((day, *f[:4]))
            else:
                rejects.append((day, line))
    return bag(rows), bag(rejects)


def test_ingest_is_independent_of_batching(spark, scratch):
    rows, rejects = expected_ingest()
    for n_files, per_trigger in [(1, None), (3, 1)]:
        root = f"{scratch}/{n_files}"
        land(f"{root}/landing", n_files)
        q = start_ingest_stream(
            spark, f"{root}/landing", f"{root}/sink", f"{root}/ck", max_files_per_trigger=per_trigger
        )
        q.awaitTermination()
        got = read_sink(spark, f"{root}/sink").select("feed_day", *IMPRESSIONS.columns)
        assert bag(got.collect()) == rows
        assert bag(read_sink(spark, f"{root}/sink", "rejects").select("feed_day", "value").collect()) == rejects


def test_ingest_restart_neither_loses_nor_duplicates(spark, scratch):
    rows, _ = expected_ingest()
    landing = f"{scratch}/landing"
    files = land(landing, 2)
    # Hold back the second day's files outside the landing folder, then stop.
    held = [f for f in files if "20260303" in f]
    os.makedirs(f"{scratch}/held", exist_ok=True)
    for i, f in enumerate(held):
        os.rename(f, f"{scratch}/held/{i}")
    q = start_ingest_stream(spark, landing, f"{scratch}/sink", f"{scratch}/ck", max_files_per_trigger=1)
    q.awaitTermination()
    first = read_sink(spark, f"{scratch}/sink").count()
    for i, f in enumerate(held):
        os.rename(f"{scratch}/held/{i}", f)
    # Restart from the same checkpoint: only the new files are read.
    q = start_ingest_stream(spark, landing, f"{scratch}/sink", f"{scratch}/ck", max_files_per_trigger=1)
    q.awaitTermination()
    got = read_sink(spark, f"{scratch}/sink").select("feed_day", *IMPRESSIONS.columns)
    assert first == 4 and bag(got.collect()) == rows
    # A third run with nothing new adds nothing.
    q = start_ingest_stream(spark, landing, f"{scratch}/sink", f"{scratch}/ck")
    q.awaitTermination()
    assert bag(read_sink(spark, f"{scratch}/sink").select("feed_day", *IMPRESSIONS.columns).collect()) == rows


@pytest.mark.parametrize("split", [None, {"a1": 3}])
def test_enrich_stream_equals_batch_join(spark, scratch, split):
    land(f"{scratch}/landing", 2)
    ads = spark.createDataFrame([("a1", "c1", "p1"), ("a1", "c2", "p2"), ("", "c0", "p0")], ADS.schema)
    users = spark.createDataFrame([("u1", "iOS", "1"), ("u2", "Linux", "2"), ("u2", "iOS", "3")], USERS.schema)
    q = start_enrich_stream(
        spark,
        f"{scratch}/landing",
        ads,
        users,
        f"{scratch}/sink",
        f"{scratch}/ck",
        max_files_per_trigger=1,
        split_ads=split,
        split_users={"u2": 2} if split else None,
    )
    q.awaitTermination()
    expected = []
    for lines in LINES.values():
        for line in lines:
            f = line.rstrip(",").split(",") if line.rstrip(",") else []
            if len(f) < 4:
                continue
            for a, c, p in ads.collect():
                for u, o, z in users.collect():
                    if a == f[0] and u == f[1]:
                        expected.append((f[1], f[0], f[2], f[3], c, p, o, z))
    got = read_sink(spark, f"{scratch}/sink").select(*WAREHOUSE.columns)
    assert bag(got.collect()) == bag(expected)
    rejects = read_sink(spark, f"{scratch}/sink", "rejects").select("value").collect()
    assert sorted(r["value"] for r in rejects) == ["", "a1,u1", "a1,u2,,"]


def test_day_is_cut_from_the_path_without_a_regular_expression(spark):
    folders = {"20260302": "20260302", "feed_day=20260303": "20260303", "feed_day=a=b": "a=b", "x-feed_day=1": "x-feed_day=1"}
    paths = spark.createDataFrame([(f"file:///feed_day=1/{f}/part-0.txt", day) for f, day in folders.items()], "path string, day string")
    found = paths.select("day", day_of_path("path").alias("found"))
    assert all(r["day"] == r["found"] for r in found.collect())
    assert "regexp" not in found._jdf.queryExecution().executedPlan().toString()


def test_enrich_restart_reads_only_new_files(spark, scratch):
    ads = spark.createDataFrame([("a1", "c1", "p1"), ("a1", "c2", "p2")], ADS.schema)
    users = spark.createDataFrame([("u1", "iOS", "1")], USERS.schema)
    expected = []
    for nth, folder in enumerate(["20260302", "feed_day=20260303"]):
        os.makedirs(f"{scratch}/landing/{folder}")
        write_text(f"{scratch}/landing/{folder}/part.txt", [f"a1,u1,k{nth},t", "a1,u1"])
        expected += [(folder[-8:], "u1", "a1", f"k{nth}", "t", c, p, "iOS", "1") for c, p in [("c1", "p1"), ("c2", "p2")]]
        start_enrich_stream(
            spark, f"{scratch}/landing", ads, users, f"{scratch}/sink", f"{scratch}/ck", split_ads={"a1": 2}
        ).awaitTermination()
        assert bag(read_sink(spark, f"{scratch}/sink").select("feed_day", *WAREHOUSE.columns).collect()) == bag(expected)
        assert read_sink(spark, f"{scratch}/sink", "rejects").count() == nth + 1


def test_repeats_land_once_over_batches_and_restarts(spark, scratch):
    days = {
        "20260302": [["a,u,k,t", "b,u,k,t", "a,u"], ["a,u,k,t,extra", "c,u,k,t", "a,u"], ["b,u,k,t"]],
        "20260303": [["a,u,k,t"], ["a,u,k,t", "A,u,k,t"]],
        "20260306": [["a,u,k,t", "a,u,k,t"], ["a,u,k,t"]],
        "20260307": [["d,u,k,t"]],
    }
    remembered = []
    for day, files in days.items():  # the stream stops and restarts after each day
        os.makedirs(f"{scratch}/landing/{day}")
        for i, lines in enumerate(files):
            path = write_text(f"{scratch}/landing/{day}/part-{i}.txt", lines)
            os.utime(path, (1_700_000_000 + int(day) % 100 * 10 + i,) * 2)
        query = start_distinct_stream(spark, f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ck", max_files_per_trigger=1)
        query.awaitTermination()
        remembered.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
    got = read_sink(spark, f"{scratch}/sink").select("feed_day", "AdUnitID").collect()
    assert sorted(map(tuple, got)) == sorted(
        [("20260302", a) for a in "abc"] + [("20260303", a) for a in "aA"] + [("20260306", "a"), ("20260307", "d")]
    )
    assert [tuple(r) for r in read_sink(spark, f"{scratch}/sink", "rejects").select("feed_day", "value").collect()] == [("20260302", "a,u")]
    assert remembered[-1] <= 2  # rows of days that are over are forgotten
