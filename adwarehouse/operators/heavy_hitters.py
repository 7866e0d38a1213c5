"""Approximate heavy hitters, for planning joins around hot keys.

One aggregation pass builds a mergeable frequent-items sketch per task
(``approx_top_k``) and merges the sketches, so the shuffle carries a few
kilobytes per task whatever the number of distinct keys.  The sketch's
estimates are within ``total / tracked`` of the true count; keys are reported
when their estimated share reaches ``report_share``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sketch_size(top: int) -> int:
    """Counters with which a sketch estimates the ``top`` heaviest keys well."""
    return min(1_000_000, max(10_000, 10 * top))


def key_shares(df: DataFrame, keys: tuple[str, ...], top: int) -> dict[str, dict[str, float]]:
    """Per column in ``keys`` its ``top`` heaviest values and their estimated share of the rows, in one pass."""
    sketches = [F.expr(f"approx_top_k(`{k}`, {top}, {sketch_size(top)})").alias(k) for k in keys]
    row = df.agg(F.count(F.lit(1)).alias("_n"), *sketches).first()
    return {k: {e["item"]: e["count"] / row["_n"] for e in row[k] or [] if e["item"] is not None} for k in keys}


def heavy_hitters(
    df: DataFrame,
    key: Column | str,
    report_share: float = 0.0075,
    tracked: int = 20000,
    name: str = "key",
) -> DataFrame:
    """Keys whose estimated share of rows is at least ``report_share``.

    Returns ``<name>, share``.  With ``tracked`` counters the absolute error of
    an estimated share is about ``1 / tracked``.
    """
    k = max(1, int(1.0 / report_share) + 1)
    key_col = F.col(key) if isinstance(key, str) else key
    summary = df.select(key_col.alias("_k")).agg(
        F.expr(f"approx_top_k(_k, {k}, {tracked})").alias("_top"), F.count(F.lit(1)).alias("_n")
    )
    return (
        summary.select(F.explode("_top").alias("_e"), "_n")
        .select(F.col("_e.item").alias(name), (F.col("_e.count") / F.col("_n")).alias("share"))
        .where(F.col("share") >= report_share)
    )
