"""The per-day and all-day jobs against their DuckDB statements on the landed tables."""

import glob
import os

import duckdb
import pytest

from adwarehouse.plans import backfill, daily, exports, expected_sql as sql, feeds
from tests.helpers import bag

CASES = {
    "first join": (daily.join_impressions_ads, sql.FIRST_JOIN_ROWS),
    "second join": (daily.join_users, sql.WAREHOUSE_ROWS),
    "star join": (daily.join_star, sql.WAREHOUSE_ROWS),
    "nested ads": (daily.join_nested, sql.IMPRESSIONS_WITH_AD_LISTS),
    "nested users": (daily.join_nested_users, sql.FIRST_JOIN_ROWS_WITH_USER_LISTS),
    "flattened": (daily.explode_matches, sql.FIRST_JOIN_ROWS),
    "semi ads": (daily.filter_matched, sql.IMPRESSIONS_WITH_AD),
    "semi users": (daily.filter_matched_users, sql.FIRST_JOIN_ROWS_WITH_USER),
    "cogroup ads": (daily.cogroup_by_key, sql.AD_UNIT_COGROUPS),
    "cogroup users": (daily.cogroup_by_user, sql.USER_COGROUPS),
    "keyed payload": (daily.project_key_payload, sql.FIRST_JOIN_KEYED_BY_USER),
    "lines": (daily.export_delimited, sql.WAREHOUSE_LINES),
    "unmatched": (daily.unmatched_impressions, sql.UNMATCHED_IMPRESSIONS),
    "fanout": (daily.join_fanout_by_key, sql.AD_UNIT_FANOUT),
    "duplicates": (daily.dimension_duplicate_keys, sql.DUPLICATE_DIMENSION_KEYS),
    "unused": (daily.unused_dimension_keys, sql.UNUSED_DIMENSION_KEYS),
    "top keys": (daily.hot_join_keys, sql.TOP_AD_UNITS_BY_WAREHOUSE_ROWS),
    "short lines": (feeds.feed_validation, sql.SHORT_FEED_LINES),
    "coverage": (feeds.join_coverage_by_day, sql.COVERAGE_BY_DAY),
    "first join extract": (feeds.ingest_impression_ads_export, sql.FIRST_JOIN_EXTRACT_ROWS),
    "warehouse extract": (feeds.ingest_warehouse_export, sql.WAREHOUSE_EXTRACT_ROWS),
    "staged users": (feeds.scan_table, sql.STAGED_USERS),
    "extract finish": (feeds.warehouse_from_first_join_extract, sql.WAREHOUSE_FROM_FIRST_JOIN_EXTRACT),
    "backfill": (backfill.warehouse_backfill, sql.BACKFILLED_WAREHOUSE),
    "single file": (exports.sink_single_text_file, sql.WRITABLE_WAREHOUSE_LINES),
    "round trip": (exports.export_import_roundtrip, sql.ROUND_TRIPPABLE_WAREHOUSE_ROWS),
}


@pytest.fixture(scope="module")
def tables(data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    con = duckdb.connect()
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return folder, con


@pytest.mark.parametrize("case", sorted(CASES))
def test_job_matches_sql(spark, tables, case):
    folder, con = tables
    job, statement = CASES[case]
    df = job(spark, folder)
    rel = con.sql(statement)
    assert list(df.columns) == list(rel.columns)
    assert bag(df.collect()) == bag(rel.fetchall())


def test_short_day_fails(spark, tables):
    from adwarehouse.sources import ShortLineError

    folder, _ = tables
    with pytest.raises(ShortLineError):
        daily.join_star(spark, folder, "20260305")
