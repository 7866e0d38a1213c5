"""The jobs' results stated as SQL, for checking them against DuckDB.

Each constant is a complete DuckDB query over the landed tables, registered
as views under their own names (``impression_feed_lines``, ``ad_feed_lines``,
``user_feed_lines``, the extracts and the staged tables).  The day is the
earliest impression feed day, as in the per-day jobs.  Lists are compared as
sorted lists; the jobs sort each list they build.
"""

from __future__ import annotations

# The day's feeds parsed (comma split, trailing empty fields dropped) and both joins.
DAY_FEEDS = """
WITH day AS (SELECT min(feed_day) AS d FROM impression_feed_lines),
ad_parts AS (
  SELECT string_split(rtrim(value, ','), ',') AS p FROM ad_feed_lines WHERE feed_day = (SELECT d FROM day)
),
ads AS (SELECT p[1] AS AdUnitID, p[2] AS ContentID, p[3] AS Publisher FROM ad_parts),
user_parts AS (
  SELECT string_split(rtrim(value, ','), ',') AS p FROM user_feed_lines WHERE feed_day = (SELECT d FROM day)
),
users AS (SELECT p[1] AS UserID, p[2] AS OS, p[3] AS PostalCode FROM user_parts),
impression_parts AS (
  SELECT string_split(rtrim(value, ','), ',') AS p FROM impression_feed_lines
  WHERE feed_day = (SELECT d FROM day)
),
impressions AS (
  SELECT p[1] AS AdUnitID, p[2] AS UserID, p[3] AS ClientID, p[4] AS GfpActivityAdEventTIme
  FROM impression_parts
),
impression_ads AS (
  SELECT i.AdUnitID, i.UserID, i.ClientID, i.GfpActivityAdEventTIme, a.ContentID, a.Publisher
  FROM impressions i JOIN ads a ON a.AdUnitID = i.AdUnitID
),
warehouse AS (
  SELECT j.UserID, j.AdUnitID, j.ClientID, j.GfpActivityAdEventTIme, j.ContentID, j.Publisher,
         u.OS, u.PostalCode
  FROM impression_ads j JOIN users u ON u.UserID = j.UserID
)
"""

FIRST_JOIN_ROWS = DAY_FEEDS + "SELECT * FROM impression_ads"

WAREHOUSE_ROWS = DAY_FEEDS + "SELECT * FROM warehouse"

DAY_ADS = DAY_FEEDS + "SELECT * FROM ads"
DAY_USERS = DAY_FEEDS + "SELECT * FROM users"
DAY_IMPRESSIONS = DAY_FEEDS + "SELECT * FROM impressions"

IMPRESSIONS_WITH_AD = DAY_FEEDS + "SELECT * FROM impressions WHERE AdUnitID IN (SELECT AdUnitID FROM ads)"

FIRST_JOIN_ROWS_WITH_USER = DAY_FEEDS + "SELECT * FROM impression_ads WHERE UserID IN (SELECT UserID FROM users)"

IMPRESSIONS_WITH_AD_LISTS = (
    DAY_FEEDS
    + """
, bags AS (
  SELECT AdUnitID, list({'ContentID': ContentID, 'Publisher': Publisher} ORDER BY ContentID, Publisher) AS ads
  FROM ads GROUP BY AdUnitID
)
SELECT i.AdUnitID, i.UserID, i.ClientID, i.GfpActivityAdEventTIme,
       coalesce(b.ads, []::STRUCT(ContentID VARCHAR, Publisher VARCHAR)[]) AS ads
FROM impressions i LEFT JOIN bags b ON b.AdUnitID = i.AdUnitID
"""
)

FIRST_JOIN_ROWS_WITH_USER_LISTS = (
    DAY_FEEDS
    + """
, bags AS (
  SELECT UserID, list({'OS': OS, 'PostalCode': PostalCode} ORDER BY OS, PostalCode) AS users
  FROM users GROUP BY UserID
)
SELECT j.*, coalesce(b.users, []::STRUCT(OS VARCHAR, PostalCode VARCHAR)[]) AS users
FROM impression_ads j LEFT JOIN bags b ON b.UserID = j.UserID
"""
)

AD_UNIT_COGROUPS = (
    DAY_FEEDS
    + """
, keys AS (SELECT AdUnitID FROM impressions UNION SELECT AdUnitID FROM ads),
li AS (
  SELECT AdUnitID,
         list({'UserID': UserID, 'ClientID': ClientID, 'GfpActivityAdEventTIme': GfpActivityAdEventTIme}
              ORDER BY UserID, ClientID, GfpActivityAdEventTIme) AS l
  FROM impressions GROUP BY AdUnitID
),
la AS (
  SELECT AdUnitID, list({'ContentID': ContentID, 'Publisher': Publisher} ORDER BY ContentID, Publisher) AS l
  FROM ads GROUP BY AdUnitID
)
SELECT k.AdUnitID,
       coalesce(li.l, []::STRUCT(UserID VARCHAR, ClientID VARCHAR, GfpActivityAdEventTIme VARCHAR)[]) AS impressions,
       coalesce(la.l, []::STRUCT(ContentID VARCHAR, Publisher VARCHAR)[]) AS ads,
       CAST(coalesce(len(li.l), 0) AS BIGINT) AS n_impressions,
       CAST(coalesce(len(la.l), 0) AS BIGINT) AS n_ads
FROM keys k LEFT JOIN li ON li.AdUnitID = k.AdUnitID LEFT JOIN la ON la.AdUnitID = k.AdUnitID
"""
)

USER_COGROUPS = (
    DAY_FEEDS
    + """
, keys AS (SELECT UserID FROM impression_ads UNION SELECT UserID FROM users),
lr AS (
  SELECT UserID,
         list({'AdUnitID': AdUnitID, 'ClientID': ClientID, 'GfpActivityAdEventTIme': GfpActivityAdEventTIme,
               'ContentID': ContentID, 'Publisher': Publisher}
              ORDER BY AdUnitID, ClientID, GfpActivityAdEventTIme, ContentID, Publisher) AS l
  FROM impression_ads GROUP BY UserID
),
lu AS (
  SELECT UserID, list({'OS': OS, 'PostalCode': PostalCode} ORDER BY OS, PostalCode) AS l
  FROM users GROUP BY UserID
)
SELECT k.UserID,
       coalesce(lr.l, []::STRUCT(AdUnitID VARCHAR, ClientID VARCHAR, GfpActivityAdEventTIme VARCHAR,
                                 ContentID VARCHAR, Publisher VARCHAR)[]) AS "rows",
       coalesce(lu.l, []::STRUCT(OS VARCHAR, PostalCode VARCHAR)[]) AS users,
       CAST(coalesce(len(lr.l), 0) AS BIGINT) AS n_rows,
       CAST(coalesce(len(lu.l), 0) AS BIGINT) AS n_users
FROM keys k LEFT JOIN lr ON lr.UserID = k.UserID LEFT JOIN lu ON lu.UserID = k.UserID
"""
)

FIRST_JOIN_KEYED_BY_USER = (
    DAY_FEEDS
    + """
SELECT UserID,
       {'AdUnitID': AdUnitID, 'ClientID': ClientID, 'GfpActivityAdEventTIme': GfpActivityAdEventTIme,
        'ContentID': ContentID, 'Publisher': Publisher} AS payload
FROM impression_ads
"""
)

WAREHOUSE_LINES = (
    DAY_FEEDS
    + """
SELECT concat_ws('%', coalesce(UserID, ''), coalesce(AdUnitID, ''), coalesce(ClientID, ''),
                 coalesce(GfpActivityAdEventTIme, ''), coalesce(ContentID, ''), coalesce(Publisher, ''),
                 coalesce(OS, ''), coalesce(PostalCode, '')) AS value
FROM warehouse
"""
)

# Warehouse rows with no value holding '%' or a line break, as lines.
WRITABLE_WAREHOUSE_LINES = (
    DAY_FEEDS
    + """
SELECT concat_ws('%', UserID, AdUnitID, ClientID, GfpActivityAdEventTIme, ContentID, Publisher, OS,
                 PostalCode) AS value
FROM warehouse
WHERE NOT regexp_matches(concat(UserID, AdUnitID, ClientID, GfpActivityAdEventTIme, ContentID, Publisher, OS,
                                PostalCode), '[%\\r\\n]')
"""
)

# Warehouse rows that survive an export and re-import unchanged.
ROUND_TRIPPABLE_WAREHOUSE_ROWS = (
    DAY_FEEDS
    + """
SELECT * FROM warehouse
WHERE NOT regexp_matches(concat(UserID, AdUnitID, ClientID, GfpActivityAdEventTIme, ContentID, Publisher, OS,
                                PostalCode), '[%\\r\\n]')
  AND PostalCode <> ''
"""
)

UNMATCHED_IMPRESSIONS = (
    DAY_FEEDS
    + """
SELECT i.*,
       CASE WHEN i.AdUnitID IN (SELECT AdUnitID FROM ads) THEN 'no_user' ELSE 'no_ad' END AS reason
FROM impressions i
WHERE NOT (i.AdUnitID IN (SELECT AdUnitID FROM ads) AND i.UserID IN (SELECT UserID FROM users))
"""
)

AD_UNIT_FANOUT = (
    DAY_FEEDS
    + """
, ci AS (SELECT AdUnitID, count(*) AS n FROM impressions GROUP BY AdUnitID),
ca AS (SELECT AdUnitID, count(*) AS n FROM ads GROUP BY AdUnitID)
SELECT ci.AdUnitID, CAST(ci.n AS BIGINT) AS n_impressions, CAST(ca.n AS BIGINT) AS n_ads,
       CAST(ci.n * ca.n AS BIGINT) AS n_rows
FROM ci JOIN ca ON ca.AdUnitID = ci.AdUnitID
"""
)

DUPLICATE_DIMENSION_KEYS = (
    DAY_FEEDS
    + """
SELECT 'ads' AS feed, AdUnitID AS key, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (AdUnitID, ContentID, Publisher)) AS BIGINT) AS n_distinct
FROM ads GROUP BY AdUnitID HAVING count(*) >= 2
UNION ALL
SELECT 'users', UserID, CAST(count(*) AS BIGINT), CAST(count(DISTINCT (UserID, OS, PostalCode)) AS BIGINT)
FROM users GROUP BY UserID HAVING count(*) >= 2
"""
)

UNUSED_DIMENSION_KEYS = (
    DAY_FEEDS
    + """
SELECT 'ads' AS feed, AdUnitID AS key, CAST(count(*) AS BIGINT) AS n_rows
FROM ads WHERE AdUnitID NOT IN (SELECT AdUnitID FROM impressions) GROUP BY AdUnitID
UNION ALL
SELECT 'users', UserID, CAST(count(*) AS BIGINT)
FROM users WHERE UserID NOT IN (SELECT UserID FROM impressions) GROUP BY UserID
"""
)

TOP_AD_UNITS_BY_WAREHOUSE_ROWS = (
    DAY_FEEDS
    + """
, per_unit AS (SELECT AdUnitID, count(*) AS n FROM warehouse GROUP BY AdUnitID),
total AS (SELECT sum(n) AS t FROM per_unit)
SELECT CAST(row_number() OVER (ORDER BY n DESC, AdUnitID) AS INTEGER) AS rank, AdUnitID,
       CAST(n AS BIGINT) AS "rows", CAST(n AS DOUBLE) / (SELECT t FROM total) AS share
FROM per_unit ORDER BY n DESC, AdUnitID LIMIT 10
"""
)

# Every line of every feed with fewer fields than its layout.
SHORT_FEED_LINES = """
WITH lines AS (
  SELECT 'ads' AS feed, feed_day, value, 3 AS need FROM ad_feed_lines
  UNION ALL SELECT 'users', feed_day, value, 3 FROM user_feed_lines
  UNION ALL SELECT 'impressions', feed_day, value, 4 FROM impression_feed_lines
), counted AS (
  SELECT feed, feed_day, value, need,
         CASE WHEN rtrim(value, ',') = '' THEN 0 ELSE len(string_split(rtrim(value, ','), ',')) END AS fields
  FROM lines
)
SELECT feed, feed_day, value, CAST(fields AS INTEGER) AS fields FROM counted WHERE fields < need
"""

# Every day's feeds parsed, carrying the day; days with a short line are flagged.
ALL_DAYS_FEEDS = """
WITH counted AS (
  SELECT 'ads' AS feed, feed_day, string_split(rtrim(value, ','), ',') AS p,
         CASE WHEN rtrim(value, ',') = '' THEN 0 ELSE len(string_split(rtrim(value, ','), ',')) END < 3 AS short
  FROM ad_feed_lines
  UNION ALL
  SELECT 'users', feed_day, string_split(rtrim(value, ','), ','),
         CASE WHEN rtrim(value, ',') = '' THEN 0 ELSE len(string_split(rtrim(value, ','), ',')) END < 3
  FROM user_feed_lines
  UNION ALL
  SELECT 'impressions', feed_day, string_split(rtrim(value, ','), ','),
         CASE WHEN rtrim(value, ',') = '' THEN 0 ELSE len(string_split(rtrim(value, ','), ',')) END < 4
  FROM impression_feed_lines
),
per_day AS (
  SELECT feed_day,
         count(*) FILTER (WHERE feed = 'impressions') AS impression_lines,
         count(*) FILTER (WHERE short) AS short_lines
  FROM counted GROUP BY feed_day
),
ads AS (SELECT feed_day, p[1] AS AdUnitID, p[2] AS ContentID, p[3] AS Publisher
        FROM counted WHERE feed = 'ads' AND NOT short),
users AS (SELECT feed_day, p[1] AS UserID, p[2] AS OS, p[3] AS PostalCode
          FROM counted WHERE feed = 'users' AND NOT short),
impressions AS (SELECT feed_day, p[1] AS AdUnitID, p[2] AS UserID, p[3] AS ClientID,
                       p[4] AS GfpActivityAdEventTIme
                FROM counted WHERE feed = 'impressions' AND NOT short),
warehouse AS (
  SELECT i.feed_day, i.UserID, i.AdUnitID, i.ClientID, i.GfpActivityAdEventTIme, a.ContentID, a.Publisher,
         u.OS, u.PostalCode
  FROM impressions i
  JOIN ads a ON a.feed_day = i.feed_day AND a.AdUnitID = i.AdUnitID
  JOIN users u ON u.feed_day = i.feed_day AND u.UserID = i.UserID
)
"""

COVERAGE_BY_DAY = (
    ALL_DAYS_FEEDS
    + """
, with_ad AS (
  SELECT feed_day, count(*) AS n FROM impressions i
  WHERE EXISTS (SELECT 1 FROM ads a WHERE a.feed_day = i.feed_day AND a.AdUnitID = i.AdUnitID)
  GROUP BY feed_day
), with_both AS (
  SELECT feed_day, count(*) AS n FROM impressions i
  WHERE EXISTS (SELECT 1 FROM ads a WHERE a.feed_day = i.feed_day AND a.AdUnitID = i.AdUnitID)
    AND EXISTS (SELECT 1 FROM users u WHERE u.feed_day = i.feed_day AND u.UserID = i.UserID)
  GROUP BY feed_day
), rows AS (SELECT feed_day, count(*) AS n FROM warehouse GROUP BY feed_day)
SELECT d.feed_day, CAST(d.impression_lines AS BIGINT) AS impression_lines,
       CAST(d.short_lines AS BIGINT) AS short_lines,
       CAST(CASE WHEN d.short_lines = 0 THEN coalesce(wa.n, 0) END AS BIGINT) AS with_ad,
       CAST(CASE WHEN d.short_lines = 0 THEN coalesce(wb.n, 0) END AS BIGINT) AS with_ad_and_user,
       CAST(CASE WHEN d.short_lines = 0 THEN coalesce(r.n, 0) END AS BIGINT) AS warehouse_rows
FROM per_day d
LEFT JOIN with_ad wa ON wa.feed_day = d.feed_day
LEFT JOIN with_both wb ON wb.feed_day = d.feed_day
LEFT JOIN rows r ON r.feed_day = d.feed_day
WHERE d.impression_lines > 0
"""
)

BACKFILLED_WAREHOUSE = (
    ALL_DAYS_FEEDS
    + """
SELECT w.* FROM warehouse w JOIN per_day d ON d.feed_day = w.feed_day WHERE d.short_lines = 0
"""
)

FIRST_JOIN_EXTRACT_ROWS = """
SELECT p[1] AS AdUnitID, p[2] AS UserID, p[3] AS ClientID, p[4] AS GfpActivityAdEventTIme,
       p[5] AS ContentID, p[6] AS Publisher
FROM (SELECT string_split(rtrim(value, '%'), '%') AS p FROM impression_ads_extract)
"""

WAREHOUSE_EXTRACT_ROWS = """
SELECT p[1] AS UserID, p[2] AS AdUnitID, p[3] AS ClientID, p[4] AS GfpActivityAdEventTIme,
       p[5] AS ContentID, p[6] AS Publisher, p[7] AS OS, p[8] AS PostalCode
FROM (SELECT string_split(rtrim(value, '%'), '%') AS p FROM warehouse_extract)
"""

STAGED_USERS = "SELECT UserID, OS, PostalCode FROM staged_users"

WAREHOUSE_FROM_FIRST_JOIN_EXTRACT = (
    """
WITH day AS (SELECT min(feed_day) AS d FROM user_feed_lines),
extract AS ("""
    + FIRST_JOIN_EXTRACT_ROWS
    + """),
users AS (
  SELECT p[1] AS UserID, p[2] AS OS, p[3] AS PostalCode
  FROM (SELECT string_split(rtrim(value, ','), ',') AS p FROM user_feed_lines
        WHERE feed_day = (SELECT d FROM day))
)
SELECT e.UserID, e.AdUnitID, e.ClientID, e.GfpActivityAdEventTIme, e.ContentID, e.Publisher, u.OS, u.PostalCode
FROM extract e JOIN users u ON u.UserID = e.UserID
"""
)
