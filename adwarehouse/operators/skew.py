"""Splitting hot keys across tasks in shuffle joins.

When one key holds a large share of a join's left side, a plain shuffle join
sends all of it to one task.  Here each hot key is split into ``n`` pieces:
a left row goes to piece ``hash(row) mod n`` (a deterministic choice, so a
retried task sends every row to the same place), and each right row of the key
is repeated once per piece.  The join then matches on (key, piece).  Every
left row still meets every right row of its key exactly once, so results are
unchanged; only the work is spread.

The hot keys and their piece counts come from a bounded list (at most one key
per target partition), measured by a sketch over the input.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adwarehouse.operators.heavy_hitters import key_shares

PIECE = "_piece"


def target_partitions(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def pieces_for(shares: dict[str, float], partitions: int) -> dict[str, int]:
    """Pieces per hot key so that each piece is about one partition's share.

    Keys whose share fits in one partition are left whole.
    """
    out = {}
    for key, share in shares.items():
        n = math.ceil(share * partitions)
        if key is not None and n >= 2:
            out[key] = n
    return out


def piece_count(key: str, pieces: dict[str, int]) -> Column:
    """The number of pieces of each row's key, 1 for keys that are not split."""
    if not pieces:
        return F.lit(1).cast("long")
    table = F.create_map(*[x for k, n in pieces.items() for x in (F.lit(k), F.lit(n))])
    return F.coalesce(F.try_element_at(table, F.col(key)), F.lit(1)).cast("long")


def measured_pieces(spark: SparkSession, df: DataFrame, keys: tuple[str, ...]) -> dict[str, dict[str, int]]:
    """Per column in ``keys`` its hot values and their pieces, from one pass over ``df``."""
    partitions = target_partitions(spark)
    return {k: pieces_for(shares, partitions) for k, shares in key_shares(df, keys, max(16, partitions)).items()}


def split_join(left: DataFrame, right: DataFrame, on: list[str], key: str, pieces: dict[str, int], how: str = "inner") -> DataFrame:
    """``left.join(right, on, how)`` with the hot values of ``key`` split into pieces.

    ``how`` is one that keeps at most the left rows' own matches (inner,
    left, left_semi, left_anti), since right rows are repeated per piece.
    """
    if not pieces:
        return left.join(right, on, how)
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"cannot split hot keys of a {how} join")
    count = piece_count(key, pieces)
    salted_left = left.withColumn(PIECE, F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), count))
    salted_right = right.withColumn(PIECE, F.explode(F.sequence(F.lit(0).cast("long"), count - 1)))
    joined = salted_left.join(salted_right, [*on, PIECE], how)
    return joined.drop(PIECE)
