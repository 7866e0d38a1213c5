"""The warehouse joins, nested joins and co-grouping on hand-built feeds."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adwarehouse.operators import (
    cogroup,
    enrich_impressions,
    flatten_matches,
    keep_matched,
    key_by,
    nest_join,
    with_ads,
    with_users,
)
from adwarehouse.plans.day import load_folder
from adwarehouse.schemas import ADS, IMPRESSION_ADS, IMPRESSIONS, USERS, WAREHOUSE
from adwarehouse.sinks.text import to_lines
from tests.helpers import GOLDEN_WAREHOUSE_LINES, bag, golden_folder


def golden(spark, scratch):
    return load_folder(spark, golden_folder(scratch))


def test_golden_star_join(spark, scratch):
    d = golden(spark, scratch)
    rows = enrich_impressions(d.impressions, d.ads, d.users)
    assert rows.columns == list(WAREHOUSE.columns)
    got = Counter(r["value"] for r in to_lines(rows, WAREHOUSE.columns, "%").collect())
    assert got == Counter(GOLDEN_WAREHOUSE_LINES)


def test_golden_star_join_shuffled_equals_broadcast(spark, scratch):
    d = golden(spark, scratch)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = bag(enrich_impressions(d.impressions, d.ads, d.users).collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    broadcast = bag(enrich_impressions(d.impressions, d.ads, d.users, True, True).collect())
    assert shuffled == broadcast and sum(shuffled.values()) == 8


def test_golden_first_join(spark, scratch):
    d = golden(spark, scratch)
    rows = with_ads(d.impressions, d.ads)
    assert rows.columns == list(IMPRESSION_ADS.columns)
    assert rows.count() == 7
    assert rows.where("AdUnitID = 'a1'").count() == 4  # AdUnitID holds the ad id, never the user id


def test_nested_join_keeps_every_left_row(spark, scratch):
    d = golden(spark, scratch)
    nested = nest_join(d.impressions, d.ads, "AdUnitID", "ads")
    assert nested.count() == len(d.impressions.collect())
    by_time = {r["GfpActivityAdEventTIme"]: sorted(tuple(x) for x in r["ads"]) for r in nested.collect()}
    assert by_time["t2"] == [("c2", "pubB"), ("c3", "pubC")]
    assert by_time["t3"] == [] and by_time["t6"] == []
    assert nested.schema["ads"].dataType.elementType.names == ["ContentID", "Publisher"]


def test_keep_matched_is_a_semi_join(spark, scratch):
    d = golden(spark, scratch)
    kept = keep_matched(d.impressions, d.ads, "AdUnitID")
    assert kept.columns == list(IMPRESSIONS.columns)
    assert sorted(r["GfpActivityAdEventTIme"] for r in kept.collect()) == ["t1", "t1", "t2", "t4", "t5", "t7"]


def test_cogroup_bags(spark, scratch):
    d = golden(spark, scratch)
    rows = {r["AdUnitID"]: r for r in cogroup(d.impressions, d.ads, "AdUnitID", "i", "a", "ni", "na").collect()}
    assert set(rows) == {"a1", "a2", "a3", "a9", "", "A1"}
    assert (rows["a1"]["ni"], rows["a1"]["na"]) == (4, 1)
    assert (rows["a9"]["ni"], rows["a9"]["na"]) == (0, 1) and rows["a9"]["i"] == []
    assert (rows["a3"]["ni"], rows["a3"]["na"]) == (1, 0) and rows["a3"]["a"] == []


def test_cogroup_parts_hold_every_row_once(spark):
    imp = spark.createDataFrame([("a1", f"u{i}", "k", "t") for i in range(200)] + [("a2", "u", "k", "t")] * 2, IMPRESSIONS.schema)
    ads = spark.createDataFrame([("a1", "c1", "p1"), ("a9", "c9", "p9")], ADS.schema)
    parts = cogroup(imp, ads, "AdUnitID", "i", "a", "ni", "na", split={"a1": 4})
    rows = parts.collect()
    assert parts.columns == ["AdUnitID", "part", "i", "a", "ni", "na"]
    assert sorted((r["AdUnitID"], r["part"]) for r in rows) == [("a1", 0), ("a1", 1), ("a1", 2), ("a1", 3), ("a2", 0), ("a9", 0)]
    assert max(r["ni"] for r in rows) < 100
    assert bag((r["AdUnitID"], *x) for r in rows for x in r["i"]) == bag(map(tuple, imp.collect()))
    assert bag((r["AdUnitID"], *x) for r in rows for x in r["a"]) == bag(map(tuple, ads.collect()))


def test_key_by(spark, scratch):
    d = golden(spark, scratch)
    keyed = key_by(with_ads(d.impressions, d.ads), "UserID")
    assert keyed.columns == ["UserID", "payload"]
    assert keyed.schema["payload"].dataType.names == [c for c in IMPRESSION_ADS.columns if c != "UserID"]


def test_null_keys_never_match(spark):
    imp = spark.createDataFrame([(None, "u1", "k", "t"), ("a1", None, "k", "t")], IMPRESSIONS.schema)
    ads = spark.createDataFrame([(None, "c", "p"), ("a1", "c1", None)], ADS.schema)
    users = spark.createDataFrame([(None, "o", "p"), ("u1", None, "z")], USERS.schema)
    assert with_ads(imp, ads).count() == 1
    assert enrich_impressions(imp, ads, users).count() == 0
    # A null payload value stays null.
    assert with_ads(imp, ads).first()["Publisher"] is None


keys = st.sampled_from(["a", "b", "c", "", "A", " a"])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    imps=st.lists(st.tuples(keys, st.sampled_from(["u1", "u2", "u3"])), max_size=12),
    ads=st.lists(st.tuples(keys, st.sampled_from(["c1", "c2"])), max_size=6),
    users=st.lists(st.tuples(st.sampled_from(["u1", "u2", "u4"]), st.sampled_from(["iOS", "Linux"])), max_size=6),
)
def test_join_laws(spark, imps, ads, users):
    imp_df = spark.createDataFrame([(a, u, "k", "t") for a, u in imps], IMPRESSIONS.schema)
    ad_df = spark.createDataFrame([(a, c, "p") for a, c in ads], ADS.schema)
    user_df = spark.createDataFrame([(u, o, "z") for u, o in users], USERS.schema)
    first = with_ads(imp_df, ad_df)
    # Size is the sum over keys of m x n.
    ia, aa = Counter(a for a, _ in imps), Counter(a for a, _ in ads)
    assert first.count() == sum(ia[k] * aa[k] for k in ia)
    # Nesting then flattening gives the inner join back.
    assert bag(flatten_matches(nest_join(imp_df, ad_df, "AdUnitID", "ads"), "ads").collect()) == bag(first.collect())
    # The star join equals the second join applied to the first.
    expected = [
        (u, a, "k", "t", c, "p", o, "z") for a, u in imps for a2, c in ads if a2 == a for u2, o in users if u2 == u
    ]
    assert bag(enrich_impressions(imp_df, ad_df, user_df).collect()) == bag(expected)
    assert bag(with_users(first, user_df).collect()) == bag(expected)
