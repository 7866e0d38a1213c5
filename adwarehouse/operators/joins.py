"""The two inner equi-joins that build warehouse rows.

Keys match by exact string equality (case and spaces count, the empty string
matches itself, null matches nothing) and both joins are many-to-many: m left
and n right rows on a key give m x n rows.

A caller that has *measured* a dimension side (see
:func:`adwarehouse.sources.feeds.check_feeds`) may ask for a broadcast; with
the side small enough the impressions never shuffle for that join.  Otherwise
both sides shuffle on the key, and the hot keys the caller measured (one ad
unit can carry a tenth of all impressions) are split into pieces across tasks
by :func:`adwarehouse.operators.skew.split_join`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adwarehouse.operators.skew import split_join
from adwarehouse.schemas import IMPRESSION_ADS, WAREHOUSE


def equi_join(left: DataFrame, right: DataFrame, on: list[str], key: str, broadcast: bool, split: dict | None) -> DataFrame:
    """Inner join that broadcasts ``right``, or else splits the hot values of ``key``."""
    if broadcast:
        return left.join(F.broadcast(right), on, "inner")
    return split_join(left, right, on, key, split or {}, "inner")


def with_ads(
    impressions: DataFrame,
    ads: DataFrame,
    broadcast_ads: bool = False,
    by: tuple[str, ...] = (),
    carry: tuple[str, ...] = (),
    split: dict[str, int] | None = None,
) -> DataFrame:
    """Impressions inner-joined to ads on ``AdUnitID``: the first join.

    Columns in ``by`` (such as ``feed_day``) must be equal too; they and the
    left-only columns in ``carry`` are kept in front of the first-join columns.
    ``split`` maps hot ad units to the pieces a shuffle join splits them into.
    """
    right = ads.select(*by, "AdUnitID", "ContentID", "Publisher")
    joined = equi_join(impressions, right, [*by, "AdUnitID"], "AdUnitID", broadcast_ads, split)
    return joined.select(*by, *carry, *IMPRESSION_ADS.columns)


def with_users(
    impression_ads: DataFrame,
    users: DataFrame,
    broadcast_users: bool = False,
    by: tuple[str, ...] = (),
    carry: tuple[str, ...] = (),
    split: dict[str, int] | None = None,
) -> DataFrame:
    """First-join rows inner-joined to users on ``UserID``, in warehouse order.

    ``split`` maps hot users to the pieces a shuffle join splits them into.
    """
    right = users.select(*by, "UserID", "OS", "PostalCode")
    joined = equi_join(impression_ads, right, [*by, "UserID"], "UserID", broadcast_users, split)
    return joined.select(*by, *carry, *WAREHOUSE.columns)


def enrich_impressions(
    impressions: DataFrame,
    ads: DataFrame,
    users: DataFrame,
    broadcast_ads: bool = False,
    broadcast_users: bool = False,
    by: tuple[str, ...] = (),
    split_ads: dict[str, int] | None = None,
    split_users: dict[str, int] | None = None,
) -> DataFrame:
    """The warehouse rows: impressions joined to ads, then to users."""
    first = with_ads(impressions, ads, broadcast_ads, by, split=split_ads)
    return with_users(first, users, broadcast_users, by, split=split_users)
