"""Joins, nesting and co-grouping, and join diagnostics over DataFrames."""

from adwarehouse.operators.joins import enrich_impressions, with_ads, with_users
from adwarehouse.operators.nested import cogroup, flatten_matches, keep_matched, key_by, nest_join

__all__ = [
    "cogroup",
    "enrich_impressions",
    "flatten_matches",
    "keep_matched",
    "key_by",
    "nest_join",
    "with_ads",
    "with_users",
]
