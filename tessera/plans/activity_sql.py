"""Reference SQL (DuckDB dialect) for the activity and catalog jobs, used by the tests."""

from tessera.plans.matches_sql import profile_sql

ACTIVITY_DAY_PATHS = """
SELECT drop_date AS load_date, strftime(drop_date, '%Y') AS year, strftime(drop_date, '%m') AS month,
       strftime(drop_date, '%d') AS day,
       '/raw/logs/' || strftime(drop_date, '%Y/%m/%d') AS logs_path,
       '/raw/metadata/' || strftime(drop_date, '%Y/%m/%d') AS metadata_path
FROM (SELECT DISTINCT drop_date FROM activity_log)
"""

ACTIVITY_MISSING_CONTENT = """
SELECT content_id, count(*) AS log_rows, count(DISTINCT user_id) AS users
FROM activity_log
WHERE content_id NOT IN (SELECT content_id FROM content_catalog)
GROUP BY content_id
"""

CONTENT_LATEST_SNAPSHOT = """
SELECT content_id, title, category, length, artist, snapshot_date FROM content_catalog
QUALIFY row_number() OVER (PARTITION BY content_id ORDER BY snapshot_date DESC) = 1
"""

ACTIVITY_PROFILE = profile_sql(
    "(SELECT * EXCLUDE (drop_date), strftime(drop_date, '%Y-%m-%d') AS drop_date FROM activity_log)",
    ["user_id", "content_id"],
    ["action", "timestamp", "device", "region", "session_id", "drop_date"],
    ("count", "unique", "top", "freq", "mean", "std", "min", "p25", "p50", "p75", "max"),
)

CONTENT_ENGAGEMENT_DAILY = r"""
WITH a AS (
  SELECT content_id, user_id, lower(trim(action)) AS act,
         CAST(CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS DATE) AS event_date
  FROM activity_log
),
counts AS (
  SELECT content_id, event_date, count(*) AS events,
    count(*) FILTER (WHERE act = 'play') AS plays,
    count(*) FILTER (WHERE act = 'pause') AS pauses,
    count(*) FILTER (WHERE act = 'skip') AS skips,
    count(*) FILTER (WHERE act = 'forward') AS forwards,
    count(*) FILTER (WHERE act NOT IN ('play', 'pause', 'skip', 'forward')) AS others,
    count(DISTINCT user_id) AS users
  FROM a GROUP BY content_id, event_date
)
SELECT c.*, s.title, s.category FROM counts c LEFT JOIN (""" + CONTENT_LATEST_SNAPSHOT + """) s USING (content_id)
"""

ACTIVITY_SESSIONS = r"""
WITH a AS (
  SELECT user_id, session_id, content_id, device, lower(trim(action)) AS act,
         CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS t
  FROM activity_log WHERE session_id IS NOT NULL
)
SELECT user_id, session_id, min(t) AS started_at, max(t) AS ended_at, count(*) AS events,
  count(*) FILTER (WHERE act = 'play') AS plays,
  count(*) FILTER (WHERE act = 'pause') AS pauses,
  count(*) FILTER (WHERE act = 'skip') AS skips,
  count(*) FILTER (WHERE act = 'forward') AS forwards,
  count(DISTINCT content_id) AS contents, count(DISTINCT device) AS devices
FROM a GROUP BY user_id, session_id
"""
