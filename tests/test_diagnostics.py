"""Diagnostics checked against brute-force counts on hand-built feeds."""

from collections import Counter

from adwarehouse.operators import diagnostics
from adwarehouse.operators.heavy_hitters import heavy_hitters
from adwarehouse.schemas import ADS, IMPRESSIONS, USERS
from tests.helpers import bag

IMPS = [("a1", "u1"), ("a1", "u1"), ("a1", "u2"), ("a2", "u1"), ("a3", "u3"), ("", "u2"), ("A1", "u1")]
ADS_ROWS = [("a1", "c1"), ("a1", "c1"), ("a1", "c2"), ("a2", "c3"), ("a9", "c9"), ("", "c0")]
USERS_ROWS = [("u1", "iOS"), ("u1", "Linux"), ("u2", "iOS"), ("u7", "iOS")]


def frames(spark):
    imp = spark.createDataFrame([(a, u, "k", "t") for a, u in IMPS], IMPRESSIONS.schema)
    ads = spark.createDataFrame([(a, c, "p") for a, c in ADS_ROWS], ADS.schema)
    users = spark.createDataFrame([(u, o, "z") for u, o in USERS_ROWS], USERS.schema)
    return imp, ads, users


def brute_rows_per_unit():
    out = Counter()
    for a, u in IMPS:
        for a2, _ in ADS_ROWS:
            for u2, _ in USERS_ROWS:
                if a == a2 and u == u2:
                    out[a] += 1
    return out


def test_unmatched(spark):
    imp, ads, users = frames(spark)
    got = bag(diagnostics.unmatched_impressions(imp, ads, users).select("AdUnitID", "UserID", "reason").collect())
    assert got == bag([("a3", "u3", "no_ad"), ("A1", "u1", "no_ad")])
    got_b = bag(diagnostics.unmatched_impressions(imp, ads, users, True, True).select("AdUnitID", "reason").collect())
    assert got_b == bag([("a3", "no_ad"), ("A1", "no_ad")])
    split = diagnostics.unmatched_impressions(imp, ads, users, split_ads={"a1": 3}, split_users={"u1": 2})
    assert bag(split.select("AdUnitID", "UserID", "reason").collect()) == got


def test_fanout_law(spark):
    imp, ads, users = frames(spark)
    rows = {r["AdUnitID"]: (r["n_impressions"], r["n_ads"], r["n_rows"]) for r in diagnostics.join_fanout(imp, ads).collect()}
    assert rows == {"a1": (3, 3, 9), "a2": (1, 1, 1), "": (1, 1, 1)}


def test_duplicate_and_unused_keys(spark):
    imp, ads, users = frames(spark)
    dup = {(r["feed"], r["key"]): (r["n_rows"], r["n_distinct"]) for r in diagnostics.duplicate_keys({"ads": (ads, ADS), "users": (users, USERS)}).collect()}
    assert dup == {("ads", "a1"): (3, 2), ("users", "u1"): (2, 2)}
    unused = {(r["feed"], r["key"]): r["n_rows"] for r in diagnostics.unused_keys(imp, ads, users).collect()}
    assert unused == {("ads", "a9"): 1, ("users", "u7"): 1}


def test_top_keys_match_brute_force(spark):
    imp, ads, users = frames(spark)
    per_unit = brute_rows_per_unit()
    total = sum(per_unit.values())
    ranked = sorted(per_unit.items(), key=lambda kv: (-kv[1], kv[0]))
    got = [(r["rank"], r["AdUnitID"], r["rows"], r["share"]) for r in diagnostics.top_join_keys(imp, ads, users, 2).collect()]
    assert got == [(i + 1, k, n, n / total) for i, (k, n) in enumerate(ranked[:2])]


def test_coverage_by_day(spark):
    def lines(rows):
        return spark.createDataFrame(rows, "feed_day string, value string")

    imp = lines([("d1", "a1,u1,k,t"), ("d1", "a1,u2,k,t"), ("d1", "a2,u1,k,t"), ("d2", "a1,u1,k,t"), ("d2", "a1,u1")])
    ads = lines([("d1", "a1,c,p"), ("d1", "a1,c2,p"), ("d2", "a1,c,p"), ("d3", "a1,c,p")])
    users = lines([("d1", "u1,o,z"), ("d1", "u1,o2,z"), ("d2", "u1,o,z")])
    got = {r["feed_day"]: tuple(r)[1:] for r in diagnostics.coverage_by_day(imp, ads, users).collect()}
    assert got == {"d1": (3, 0, 2, 1, 4), "d2": (2, 1, None, None, None)}


def test_heavy_hitters_guarantees(spark):
    # 40 000 rows: three hot keys and 30 000 keys seen once or twice.
    rows = ["hot"] * 8000 + ["warm"] * 1200 + ["mild"] * 500 + [f"k{i % 30000}" for i in range(30300)]
    df = spark.createDataFrame([(r,) for r in rows], "k string").repartition(8)
    total = len(rows)
    exact = Counter(rows)
    got = {r["key"]: r["share"] for r in heavy_hitters(df, "k", tracked=2000).collect()}
    for key, n in exact.items():
        share = n / total
        if share >= 0.01:
            assert key in got and abs(got[key] - share) / share <= 0.1
        if share < 0.005:
            assert key not in got
