"""Line parsing: comma splitting, trailing empty fields, short lines, extracts."""

import pytest

from adwarehouse.functions.fields import field_at, field_count, join_fields, line_key
from adwarehouse.schemas import ADS, IMPRESSIONS, USERS, WAREHOUSE
from adwarehouse.sources import ShortLineError, read_ads, read_delimited, read_impressions, read_table, read_users
from adwarehouse.sources.feeds import check_feeds, parse_lines
from tests.helpers import write_text


def lines_df(spark, lines):
    return spark.createDataFrame([(v,) for v in lines], "value string")


def test_field_count(spark):
    cases = {"a,b,c": 3, "a,b,": 2, "a,,c": 3, ",b,c": 3, "": 0, ",,,": 0, "a": 1, "a,b,c,,": 3, " ,": 1}
    df = lines_df(spark, list(cases)).select("value", field_count("value", ",").alias("n"))
    assert {r["value"]: r["n"] for r in df.collect()} == cases


def test_ads_keep_values_exactly(spark, scratch):
    path = write_text(
        f"{scratch}/ads.csv",
        [
            "a1,c1,pubA",
            'a2,c2,"Foo, Inc"',  # a quoted comma still splits
            "AdUnitID,ContentID,Publisher",  # header lines are data
            "a3,50%off,pub]A",
            "a4,c4,,x",  # empty publisher kept as '' before an extra field
            " a5,c[5,Zürich & Co",
            ",c0,pubE",
        ],
    )
    rows = [tuple(r) for r in read_ads(spark, path).collect()]
    assert sorted(rows) == sorted(
        [
            ("a1", "c1", "pubA"),
            ("a2", "c2", '"Foo'),
            ("AdUnitID", "ContentID", "Publisher"),
            ("a3", "50%off", "pub]A"),
            ("a4", "c4", ""),
            (" a5", "c[5", "Zürich & Co"),
            ("", "c0", "pubE"),
        ]
    )


@pytest.mark.parametrize("bad", ["a1,c1", "a1,c1,", "", ",,,"])
def test_short_ad_line_fails(spark, scratch, bad):
    path = write_text(f"{scratch}/ads.csv", ["a1,c1,pubA", bad])
    with pytest.raises(ShortLineError):
        read_ads(spark, path)


def test_non_strict_drops_short_lines(spark, scratch):
    path = write_text(f"{scratch}/users.csv", ["u1,iOS,02139", "u2,Android", "", "u3,,01234-5678"])
    rows = sorted(tuple(r) for r in read_users(spark, path, strict=False).collect())
    assert rows == [("u1", "iOS", "02139"), ("u3", "", "01234-5678")]


def test_impressions_extra_fields_and_empty_interior(spark, scratch):
    path = write_text(f"{scratch}/imp.csv", ["a1,u1,,t7,extra", "a1,u1,k1,2026-03-02T01:02:03.000Z"])
    rows = sorted(tuple(r) for r in read_impressions(spark, path).collect())
    assert rows == [("a1", "u1", "", "t7"), ("a1", "u1", "k1", "2026-03-02T01:02:03.000Z")]


def test_check_feeds_measures_each_feed(spark):
    stats = check_feeds(
        {"ads": (lines_df(spark, ["a,b,c", "d,e,f"]), ADS), "users": (lines_df(spark, ["u,o,p"]), USERS)}
    )
    assert stats["ads"].lines == 2 and stats["ads"].value_bytes == 10 and stats["users"].lines == 1
    assert stats["ads"].short == 0


def test_check_feeds_reports_every_short_feed(spark):
    with pytest.raises(ShortLineError, match="ads: 1.*users: 2"):
        check_feeds(
            {
                "ads": (lines_df(spark, ["a,b"]), ADS),
                "users": (lines_df(spark, ["u", "", "u,o,p"]), USERS),
                "impressions": (lines_df(spark, ["a,u,c,t"]), IMPRESSIONS),
            }
        )


def test_extract_keeps_null_text_and_ignores_extra_fields(spark):
    lines = lines_df(spark, ["u1%a1%k1%t1%50%off%pubA%iOS%02139", "u2%a2%null%t2%c2%p2%null%1"])
    rows = sorted(tuple(r) for r in read_delimited(lines, WAREHOUSE).collect())
    assert rows == [
        ("u1", "a1", "k1", "t1", "50", "off", "pubA", "iOS"),
        ("u2", "a2", "null", "t2", "c2", "p2", "null", "1"),
    ]


def test_extract_short_line_fails(spark):
    with pytest.raises(ShortLineError):
        read_delimited(lines_df(spark, ["u1%a1%k1%t1%c1%pubA%iOS%"]), WAREHOUSE)


def test_join_fields_writes_null_as_empty(spark):
    df = spark.createDataFrame([("a", None, "c")], "x string, y string, z string")
    assert df.select(join_fields(["x", "y", "z"], "%").alias("v")).first()["v"] == "a%%c"


def test_field_at_reads_single_fields_of_whole_lines(spark):
    df = lines_df(spark, ["a1,u1,,t1", ",u1,k,t,extra", "a,,k,t,,"]).select(*[field_at("value", ",", i) for i in range(4)])
    assert [tuple(r) for r in df.collect()] == [("a1", "u1", "", "t1"), ("", "u1", "k", "t"), ("a", "", "k", "t")]


def test_line_key(spark):
    df = lines_df(spark, ["a1,u1", "", ",x", "solo"]).select(line_key("value", ",").alias("k"))
    assert [r["k"] for r in df.collect()] == ["a1", "", "", "solo"]


def test_read_table_fixed_columns_and_nulls(spark, scratch):
    path = f"{scratch}/staged_users"
    spark.createDataFrame(
        [("x", "u1", None, "1"), ("y", None, "iOS", None)], "extra string, UserID string, OS string, PostalCode string"
    ).write.parquet(path)
    df = read_table(spark, path, USERS)
    assert df.columns == ["UserID", "OS", "PostalCode"]
    assert sorted(map(tuple, df.collect()), key=str) == sorted([("u1", None, "1"), (None, "iOS", None)], key=str)
    spark.createDataFrame([("u1",)], "UserID string").write.parquet(f"{scratch}/narrow")
    with pytest.raises(Exception):
        read_table(spark, f"{scratch}/narrow", USERS).collect()


def test_parse_lines_keeps_carried_columns(spark):
    df = spark.createDataFrame([("20260302", "a,b,c")], "feed_day string, value string")
    assert parse_lines(df, ADS, keep=("feed_day",)).columns == ["feed_day", *ADS.columns]
