"""Sessions: a user's impressions without a long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A user's impressions are put in order within slices of this length.
SLICE_MS = 6 * 60 * 60 * 1000


def user_sessions(events: DataFrame, pause_ms: int) -> DataFrame:
    """``UserID, started_at, ended_at, impressions, ad_units`` per session.

    ``events`` has ``UserID, AdUnitID`` and ``ms``, the event time in milliseconds;
    rows without a user or a time are left out.  An event belongs to the session
    before it if it follows by ``pause_ms`` or less.

    Events are cut into pieces within slices of time, so that a busy user's are
    spread over tasks.  A piece away from its slice's edges is a whole session and
    travels on as one row.  Of the others, which may go on in the next slice, only
    a row per ad unit does.
    """
    ms = F.when(F.col("UserID").isNotNull(), F.col("ms")).alias("ms")
    sliced = events.select("UserID", "AdUnitID", ms).withColumn("slice", F.floor(F.col("ms") / SLICE_MS))
    in_slice = Window.partitionBy("UserID", "slice").orderBy("ms")
    whole_slice = in_slice.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.lag("ms").over(in_slice)
    begins = F.when(before.isNull() | (F.col("ms") - before > pause_ms), F.col("ms"))
    # Events at the same time begin a piece together, as the maximum covers all of them.
    pieces = sliced.withColumn("_begins", begins).select(
        "UserID", "slice", "AdUnitID", "ms", F.max("_begins").over(in_slice).alias("piece"),
        F.max("_begins").over(whole_slice).alias("_final"), F.max("ms").over(whole_slice).alias("_latest"),
    )
    # Rows without a time have no piece.  Left out earlier, they would have their time read twice.
    pieces = pieces.where(F.col("piece").isNotNull())
    slice_start = F.col("slice") * SLICE_MS
    at_edge = (F.col("piece") - slice_start <= pause_ms) | (
        (F.col("piece") == F.col("_final")) & (slice_start + SLICE_MS - F.col("_latest") <= pause_ms)
    )
    per_unit = pieces.groupBy("UserID", "slice", "piece", at_edge.alias("at_edge"), "AdUnitID").agg(F.max("ms").alias("last"), F.count(F.lit(1)).alias("n"))
    unit = F.when(F.col("at_edge"), F.col("AdUnitID")).alias("unit")
    parts = per_unit.groupBy("UserID", "slice", "piece", "at_edge", unit).agg(
        F.max("last").alias("last"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("units")
    )

    in_order = Window.partitionBy("UserID").orderBy("piece")
    gap = F.col("piece") - F.max("last").over(in_order.rangeBetween(Window.unboundedPreceding, -1))
    starts = parts.withColumn("_starts", F.when(gap.isNull() | (gap > pause_ms), F.col("piece")))
    session = starts.withColumn("started", F.max("_starts").over(in_order))
    # A unit that several pieces share counts once; a whole session is a single row with all its units.
    units = session.groupBy("UserID", "started", "unit").agg(F.max("last").alias("last"), F.sum("n").alias("n"), F.max("units").alias("units"))
    return units.groupBy("UserID", "started").agg(
        F.max("last").alias("last"), F.sum("n").alias("impressions"), F.sum("units").alias("ad_units")
    ).select(
        "UserID", F.timestamp_millis("started").alias("started_at"), F.timestamp_millis("last").alias("ended_at"), "impressions", "ad_units"
    )
