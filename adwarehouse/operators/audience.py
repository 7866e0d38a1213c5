"""Whom publishers reach: exact counts, common users, and estimates from stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adwarehouse.operators.joins import equi_join
from adwarehouse.operators.skew import split_join

#: Log2 of the registers in a stored summary: 16 KB each, with a standard error of 0.8 %.
SUMMARY_SIZE = 14


def publisher_users(
    impressions: DataFrame, ads: DataFrame, broadcast_ads: bool = False, split_ads: dict[str, int] | None = None
) -> DataFrame:
    """``feed_day, Publisher, UserID, n``: impression lines of a user that a publisher served on a day.

    A line counts once for a publisher, however many ad lines match.  Lines are
    added up per ad unit and user before the join, so that repeats and a hot
    pair of both travel as one row.
    """
    seen = impressions.groupBy("feed_day", "AdUnitID", "UserID").agg(F.count(F.lit(1)).alias("n"))
    publishers = ads.select("feed_day", "AdUnitID", "Publisher").distinct()
    joined = equi_join(seen, publishers, ["feed_day", "AdUnitID"], "AdUnitID", broadcast_ads, split_ads)
    return joined.groupBy("feed_day", "Publisher", "UserID").agg(F.sum("n").alias("n"))


def audience(served: DataFrame, users: DataFrame, broadcast_users: bool = False) -> DataFrame:
    """``feed_day, Publisher, OS, impressions, users`` per day, and with a null day over all days.

    ``served`` comes from :func:`publisher_users`.  A user with several systems
    counts for each of them.  Users are brought together before they are counted,
    so that a hot publisher is spread over its users.  Over all days together a user
    counts on the first day that it is seen.
    """
    systems = users.select("feed_day", "UserID", "OS").distinct()
    daily = equi_join(served, systems, ["feed_day", "UserID"], "UserID", broadcast_users, None)
    by_user = Window.partitionBy("UserID", "Publisher", "OS").orderBy("feed_day")
    marked = daily.withColumn("is_new", F.row_number().over(by_user) == 1)
    per_day = marked.groupBy("feed_day", "Publisher", "OS").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("users"), F.count_if("is_new").alias("new_users")
    )
    all_days = F.struct(F.lit(None).cast("string").alias("feed_day"), F.col("new_users").alias("users"))
    counted = per_day.select("Publisher", "OS", "n", F.explode(F.array(F.struct("feed_day", "users"), all_days)).alias("day"))
    return counted.groupBy("day.feed_day", "Publisher", "OS").agg(F.sum("n").alias("impressions"), F.sum("day.users").alias("users"))


def with_known_user(served: DataFrame, users: DataFrame, broadcast_users: bool = False) -> DataFrame:
    """The rows of ``served`` whose user has a line in the day's user file."""
    known = users.select("feed_day", "UserID").distinct()
    return served.join(F.broadcast(known) if broadcast_users else known, ["feed_day", "UserID"], "left_semi")


def reached_users(
    impressions: DataFrame,
    ads: DataFrame,
    users: DataFrame,
    broadcast_ads: bool = False,
    broadcast_users: bool = False,
    split_ads: dict[str, int] | None = None,
    split_users: dict[str, int] | None = None,
    hash_ads: bool = False,
    hash_users: bool = False,
) -> DataFrame:
    """``feed_day, Publisher, UserID``: users of the day's user file that a publisher served on a day.

    Rows repeat as the impressions do.  These are numbered, so that even those of
    one hot pair of user and ad unit are dealt out to all pieces of a split key.
    ``hash_ads`` and ``hash_users`` say that a task can hold its share of that side
    in memory; the many impressions are then not sorted.
    """
    seen = impressions.select("UserID", "AdUnitID", "feed_day", F.monotonically_increasing_id().alias("_line"))
    known = users.select("UserID", "feed_day").distinct()
    publishers = ads.select("AdUnitID", "feed_day", "Publisher").distinct()
    if hash_users:
        known = known.hint("shuffle_hash")
    if hash_ads:
        publishers = publishers.hint("shuffle_hash")
    # Sorts begin with the key of many values, as comparing by day first would leave most rows tied.
    if broadcast_users:
        seen = seen.join(F.broadcast(known), ["UserID", "feed_day"], "left_semi")
    else:
        seen = split_join(seen, known, ["UserID", "feed_day"], "UserID", split_users or {}, "left_semi")
    joined = equi_join(seen, publishers, ["AdUnitID", "feed_day"], "AdUnitID", broadcast_ads, split_ads)
    return joined.select("feed_day", "Publisher", "UserID")


def shared_users(served: DataFrame) -> DataFrame:
    """``publisher_a, publisher_b, users_a, users_b, shared_users`` per pair of publishers with a common user.

    ``served`` has a ``Publisher`` and a ``UserID``; repeats don't matter, and
    ``publisher_a`` sorts before ``publisher_b``.  Users who saw the same
    publishers are counted first, so that pairs are formed once per combination
    of publishers instead of once per user.
    """
    seen = served.groupBy("UserID").agg(F.array_sort(F.collect_set("Publisher")).alias("publishers"))
    combinations = seen.groupBy("publishers").agg(F.count(F.lit(1)).alias("n"))
    sizes = combinations.select(F.explode("publishers").alias("Publisher"), "n").groupBy("Publisher").agg(F.sum("n").alias("users"))
    first = combinations.where(F.size("publishers") > 1).select("publishers", "n", F.posexplode("publishers").alias("_at", "publisher_a"))
    later = F.slice("publishers", F.col("_at") + 2, F.size("publishers"))
    pairs = first.select("publisher_a", F.explode(later).alias("publisher_b"), "n").groupBy("publisher_a", "publisher_b").agg(F.sum("n").alias("shared_users"))
    for side in "ab":
        pairs = pairs.join(sizes.select(F.col("Publisher").alias(f"publisher_{side}"), F.col("users").alias(f"users_{side}")), f"publisher_{side}")
    return pairs.select("publisher_a", "publisher_b", "users_a", "users_b", "shared_users")


def summarize_users(served: DataFrame) -> DataFrame:
    """``feed_day, Publisher, summary``: a mergeable summary of bounded size of each publisher's users."""
    summaries = served.groupBy("Publisher", "feed_day").agg(F.hll_sketch_agg("UserID", F.lit(SUMMARY_SIZE)).alias("summary"))
    return summaries.select("feed_day", "Publisher", "summary")


def reach_by_range(summaries: DataFrame, days: list[str]) -> DataFrame:
    """``first_day, last_day, Publisher, users``: estimated users over every range of ``days``.

    Each summary goes to all ranges that hold its day and is merged there.
    """
    every = F.array(*[F.lit(d) for d in sorted(days)]) if days else F.array().cast("array<string>")
    from_day = summaries.withColumn("first_day", F.explode(F.filter(every, lambda d: d <= F.col("feed_day"))))
    ranged = from_day.withColumn("last_day", F.explode(F.filter(every, lambda d: d >= F.col("feed_day"))))
    merged = ranged.groupBy("first_day", "last_day", "Publisher").agg(F.hll_union_agg("summary").alias("summary"))
    return merged.select("first_day", "last_day", "Publisher", F.hll_sketch_estimate("summary").cast("double").alias("users"))
