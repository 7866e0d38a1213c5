"""What the jobs over the feeds' history return, stated as SQL for DuckDB."""

from __future__ import annotations

from adwarehouse.plans.expected_sql import ALL_DAYS_FEEDS, BACKFILLED_WAREHOUSE

PUBLISHER_AUDIENCE = (
    ALL_DAYS_FEEDS
    + """
, numbered AS (SELECT row_number() OVER () AS line, * FROM impressions),
reached AS (
  SELECT DISTINCT i.line, i.feed_day, a.Publisher, u.OS, i.UserID
  FROM numbered i
  JOIN per_day d ON d.feed_day = i.feed_day AND d.short_lines = 0
  JOIN ads a ON a.feed_day = i.feed_day AND a.AdUnitID = i.AdUnitID
  JOIN users u ON u.feed_day = i.feed_day AND u.UserID = i.UserID
)
SELECT feed_day, Publisher, OS, count(*) AS impressions, count(DISTINCT UserID) AS users
FROM reached GROUP BY GROUPING SETS ((feed_day, Publisher, OS), (Publisher, OS))
"""
)

PUBLISHER_AUDIENCE_OVERLAP = (
    "WITH reached AS (SELECT DISTINCT Publisher, UserID FROM ("
    + BACKFILLED_WAREHOUSE
    + """)),
sizes AS (SELECT Publisher, count(*) AS users FROM reached GROUP BY Publisher)
SELECT a.Publisher AS publisher_a, b.Publisher AS publisher_b, any_value(sa.users) AS users_a, any_value(sb.users) AS users_b,
       count(*) AS shared_users
FROM reached a JOIN reached b ON a.UserID = b.UserID AND a.Publisher < b.Publisher
JOIN sizes sa ON sa.Publisher = a.Publisher JOIN sizes sb ON sb.Publisher = b.Publisher
GROUP BY a.Publisher, b.Publisher
"""
)

USER_DIMENSION_HISTORY = """
WITH parsed AS (SELECT feed_day, string_split(rtrim(value, ','), ',') AS p FROM user_feed_lines),
days AS (
  SELECT feed_day, row_number() OVER (ORDER BY feed_day) AS nth
  FROM parsed GROUP BY feed_day HAVING min(len(p)) >= 3
),
held AS (SELECT DISTINCT p[1] AS UserID, p[2] AS OS, p[3] AS PostalCode, feed_day, nth FROM parsed JOIN days USING (feed_day)),
runs AS (SELECT *, nth - row_number() OVER (PARTITION BY UserID, OS, PostalCode ORDER BY nth) AS run FROM held)
SELECT UserID, OS, PostalCode, min(feed_day) AS first_day, max(feed_day) AS last_day
FROM runs GROUP BY UserID, OS, PostalCode, run
"""

# Impressions of complete lines with their event time; null where it cannot be read.
TIMED_IMPRESSIONS = """
WITH parsed AS (SELECT feed_day, string_split(rtrim(value, ','), ',') AS p FROM impression_feed_lines),
damaged AS (SELECT feed_day FROM parsed GROUP BY feed_day HAVING min(len(p)) < 4),
timed AS (
  SELECT feed_day, p[1] AS AdUnitID, p[2] AS UserID, p[3] AS ClientID, p[4] AS GfpActivityAdEventTIme,
    CASE WHEN regexp_full_match(p[4], '[0-9]{10}') THEN make_timestamp(TRY_CAST(p[4] AS BIGINT) * 1000000)
         WHEN regexp_full_match(p[4], '[0-9-]{10} [0-9:]{8}') THEN TRY_CAST(p[4] AS TIMESTAMP)
         WHEN regexp_full_match(p[4], '[0-9-]{10}T[0-9:]{8}[.][0-9]{3}Z') THEN TRY_CAST(rtrim(p[4], 'Z') AS TIMESTAMP) END AS event_time
  FROM parsed WHERE len(p) >= 4
)
"""

WAREHOUSE_AT_EVENT_TIME = (
    TIMED_IMPRESSIONS
    + """
, ad_parts AS (SELECT feed_day, string_split(rtrim(value, ','), ',') AS p FROM ad_feed_lines),
user_parts AS (SELECT feed_day, string_split(rtrim(value, ','), ',') AS p FROM user_feed_lines),
ad_days AS (SELECT feed_day FROM ad_parts GROUP BY feed_day HAVING min(len(p)) >= 3),
user_days AS (SELECT feed_day FROM user_parts GROUP BY feed_day HAVING min(len(p)) >= 3),
dated AS (
  SELECT *, strftime(event_time, '%Y%m%d') AS event_day,
    (SELECT max(d.feed_day) FROM ad_days d WHERE d.feed_day <= strftime(event_time, '%Y%m%d')) AS ad_day,
    (SELECT max(d.feed_day) FROM user_days d WHERE d.feed_day <= strftime(event_time, '%Y%m%d')) AS user_day
  FROM timed WHERE event_time IS NOT NULL AND feed_day NOT IN (SELECT feed_day FROM damaged)
)
SELECT i.feed_day, i.event_day, i.UserID, i.AdUnitID, i.ClientID, i.GfpActivityAdEventTIme,
       a.ContentID, a.Publisher, u.OS, u.PostalCode
FROM dated i
JOIN (SELECT DISTINCT feed_day, p[1] AS AdUnitID, p[2] AS ContentID, p[3] AS Publisher FROM ad_parts) a
  ON a.feed_day = i.ad_day AND a.AdUnitID = i.AdUnitID
JOIN (SELECT DISTINCT feed_day, p[1] AS UserID, p[2] AS OS, p[3] AS PostalCode FROM user_parts) u
  ON u.feed_day = i.user_day AND u.UserID = i.UserID
"""
)

USER_SESSIONS = (
    TIMED_IMPRESSIONS
    + """
, marked AS (
  SELECT UserID, AdUnitID, event_time,
    CASE WHEN event_time - lag(event_time) OVER by_time <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM timed WHERE event_time IS NOT NULL WINDOW by_time AS (PARTITION BY UserID ORDER BY event_time)
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY UserID ORDER BY event_time) AS session FROM marked)
SELECT UserID, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS impressions, count(DISTINCT AdUnitID) AS ad_units
FROM numbered GROUP BY UserID, session
"""
)

WAREHOUSE_DIFFERENCES = (
    "WITH expected AS ("
    + BACKFILLED_WAREHOUSE
    + """), damaged AS (
  SELECT feed_day FROM impression_feed_lines WHERE len(string_split(rtrim(value, ','), ',')) < 4
  UNION SELECT feed_day FROM ad_feed_lines WHERE len(string_split(rtrim(value, ','), ',')) < 3
  UNION SELECT feed_day FROM user_feed_lines WHERE len(string_split(rtrim(value, ','), ',')) < 3
), both_sides AS (
  SELECT *, 1 AS e, 0 AS s FROM expected
  UNION ALL BY NAME
  SELECT *, 0 AS e, 1 AS s FROM warehouse_daily_prior
  WHERE feed_day IN (SELECT feed_day FROM impression_feed_lines) AND feed_day NOT IN (SELECT feed_day FROM damaged)
)
SELECT feed_day, UserID, AdUnitID, ClientID, GfpActivityAdEventTIme, ContentID, Publisher, OS, PostalCode,
       CAST(sum(e) AS BIGINT) AS expected_rows, CAST(sum(s) AS BIGINT) AS stored_rows
FROM both_sides GROUP BY ALL HAVING sum(e) <> sum(s)
"""
)
