"""Keyed payloads, nested joins, flattening and co-grouping.

These keep a key's matches together as an array.  A key's array is built in
one task, so it is bounded by the key's group size; the flat joins in
:mod:`adwarehouse.operators.joins` never go through these operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adwarehouse.operators.skew import piece_count, split_join


def _others(df: DataFrame, key: str) -> list[str]:
    return [c for c in df.columns if c != key]


def _payload_type(df: DataFrame, cols: list[str]) -> T.StructType:
    fields = {f.name: f for f in df.schema.fields}
    return T.StructType([T.StructField(c, fields[c].dataType, True) for c in cols])


def key_by(df: DataFrame, key: str, payload: str = "payload") -> DataFrame:
    """Reshape rows into the key and one record of the other columns."""
    return df.select(key, F.struct(*_others(df, key)).alias(payload))


def nest_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    into: str,
    broadcast_right: bool = False,
    split: dict[str, int] | None = None,
) -> DataFrame:
    """Each left row with the list, possibly empty, of its right matches.

    The right side is grouped by key first (one list per key), then left-joined,
    so the left row count is unchanged and a key's list is built once however
    many left rows share it.  Elements are records of the right's non-key
    columns, one per matching right row, repeats kept, in any order.
    ``split`` spreads hot left keys over several tasks.
    """
    cols = _others(right, key)
    elem = _payload_type(right, cols)
    bags = right.groupBy(key).agg(F.collect_list(F.struct(*cols)).alias(into))
    if broadcast_right:
        joined = left.join(F.broadcast(bags), key, "left")
    else:
        joined = split_join(left, bags, [key], key, split or {}, "left")
    empty = F.array().cast(T.ArrayType(elem, True))
    return joined.select(
        *left.columns, F.coalesce(F.col(into), empty).alias(into)
    )


def flatten_matches(df: DataFrame, col: str) -> DataFrame:
    """One row per element of the list column ``col``; empty lists give no row."""
    others = [c for c in df.columns if c != col]
    return df.select(*others, F.inline(col))


def keep_matched(
    left: DataFrame,
    right: DataFrame,
    key: str,
    broadcast_right: bool = False,
    split: dict[str, int] | None = None,
) -> DataFrame:
    """Left rows with at least one right row on ``key``, each kept once."""
    keys = right.select(key)
    if broadcast_right:
        return left.join(F.broadcast(keys), key, "left_semi").select(*left.columns)
    return split_join(left, keys.distinct(), [key], key, split or {}, "left_semi").select(*left.columns)


def cogroup(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_name: str,
    right_name: str,
    left_count: str,
    right_count: str,
    split: dict[str, int] | None = None,
) -> DataFrame:
    """One row per key of either side with both sides' bags of rows.

    With ``split``, the bags of a hot key are spread over that many rows, which a
    ``part`` column after the key numbers; other keys have part 0 alone.  Each row
    of either side is in one part, and the counts are those of the part.

    Both sides are tagged and grouped in a single shuffle; ``collect_list``
    skips the other side's nulls, so a side without the key has an empty list.
    Lists are bags, in any order.
    """
    lcols, rcols = _others(left, key), _others(right, key)
    ltype, rtype = _payload_type(left, lcols), _payload_type(right, rcols)
    tagged = left.select(
        key, F.struct(*lcols).alias("_l"), F.lit(None).cast(rtype).alias("_r")
    ).unionByName(
        right.select(key, F.lit(None).cast(ltype).alias("_l"), F.struct(*rcols).alias("_r"))
    )
    keys = [key]
    if split is not None:
        tagged = tagged.withColumn("part", F.pmod(F.xxhash64("_l", "_r"), piece_count(key, split)))
        keys.append("part")
    grouped = tagged.groupBy(*keys).agg(
        F.collect_list("_l").alias(left_name),
        F.collect_list("_r").alias(right_name),
    )
    return grouped.select(
        *keys,
        left_name,
        right_name,
        F.size(left_name).cast("bigint").alias(left_count),
        F.size(right_name).cast("bigint").alias(right_count),
    )
