"""Event times of impressions, which are written in three forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 24 * 60 * 60 * 1000


def event_millis(time: Column) -> Column:
    """Milliseconds since 1970 of an event time in UTC; null if it is unreadable.

    Times are written ``YYYY-MM-DD HH:MM:SS``, ``YYYY-MM-DDTHH:MM:SS.mmmZ`` or as
    ten digits of epoch seconds.
    """
    plain = time.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    iso = time.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z")
    written = F.when(plain, F.concat(time, F.lit("Z"))).when(iso, time)
    epoch = F.when(time.rlike(r"^[0-9]{10}\z"), time.try_cast("long") * 1000)
    return F.coalesce(F.unix_millis(written.try_cast("timestamp")), epoch)


def day_of(millis: Column) -> Column:
    """The UTC date of a time in milliseconds, written like a feed day (``YYYYMMDD``)."""
    return F.date_format(F.date_from_unix_date(F.floor(millis / DAY_MS).cast("int")), "yyyyMMdd")
