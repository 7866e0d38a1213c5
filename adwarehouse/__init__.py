"""Ad-impression warehouse loading on Spark.

Three daily comma-separated feeds -- ad units, users and ad impressions -- are
parsed, joined into one denormalized warehouse table and loaded into an
existing catalog table.  The package also offers the supporting steps as
DataFrame operators (co-grouping, nested joins, staging tables, delimited
import and export) and diagnostics that explain join fan-out and skew.

Sub-packages:

* ``functions`` -- column expressions for splitting and rendering lines.
* ``sources``   -- text, feed, extract and table readers.
* ``operators`` -- joins, nesting/co-grouping and diagnostics.
* ``sinks``     -- guarded table overwrite and delimited text output.
* ``plans``     -- end-to-end jobs over a folder of feed tables.
* ``streaming`` -- the same parsing and enrichment as Structured Streaming jobs.
"""

from adwarehouse.schemas import (
    ADS,
    IMPRESSION_ADS,
    IMPRESSIONS,
    USERS,
    WAREHOUSE,
    Layout,
)

__all__ = ["ADS", "USERS", "IMPRESSIONS", "IMPRESSION_ADS", "WAREHOUSE", "Layout"]
