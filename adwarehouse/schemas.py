"""Record layouts of the feeds, the first join and the warehouse.

Every column is text.  Layouts are positional: the n-th field of a line is the
n-th column of its layout.  The capital ``I`` in ``GfpActivityAdEventTIme`` is
part of the real column name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Layout:
    """A named, ordered list of string columns and the key it joins on."""

    name: str
    columns: tuple[str, ...]
    key: str

    def __len__(self) -> int:
        return len(self.columns)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, T.StringType(), True) for c in self.columns])

    @property
    def payload(self) -> tuple[str, ...]:
        """All columns but the key, in layout order."""
        return tuple(c for c in self.columns if c != self.key)

    def payload_type(self) -> T.StructType:
        return T.StructType([T.StructField(c, T.StringType(), True) for c in self.payload])


# Field order of each feed line, as the feeds are produced.
ADS = Layout("ads", ("AdUnitID", "ContentID", "Publisher"), "AdUnitID")
USERS = Layout("users", ("UserID", "OS", "PostalCode"), "UserID")
IMPRESSIONS = Layout(
    "impressions", ("AdUnitID", "UserID", "ClientID", "GfpActivityAdEventTIme"), "AdUnitID"
)

# Impressions joined to ads; keyed by user for the second join.
IMPRESSION_ADS = Layout(
    "impression_ads",
    ("AdUnitID", "UserID", "ClientID", "GfpActivityAdEventTIme", "ContentID", "Publisher"),
    "UserID",
)

# The warehouse table: the first join joined to users.
WAREHOUSE = Layout(
    "warehouse",
    (
        "UserID",
        "AdUnitID",
        "ClientID",
        "GfpActivityAdEventTIme",
        "ContentID",
        "Publisher",
        "OS",
        "PostalCode",
    ),
    "UserID",
)

FEEDS: dict[str, Layout] = {"ads": ADS, "users": USERS, "impressions": IMPRESSIONS}

# Separators: feeds are comma-separated, extracts percent-separated.  Neither
# format quotes or escapes.
FEED_SEP = ","
EXTRACT_SEP = "%"

# Raw feed lines as landed in a table: one row per line of a dated file.
LINES_SCHEMA = T.StructType(
    [T.StructField("feed_day", T.StringType(), True), T.StructField("value", T.StringType(), True)]
)
