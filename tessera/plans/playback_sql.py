"""Reference SQL (DuckDB dialect) for the playback tables, used by the tests."""

PLAYBACK_FACT_BUILD = r"""
WITH events AS (
  SELECT user_id, content_id, action, "timestamp", device, region, session_id, min(drop_date) AS drop_date
  FROM activity_log GROUP BY ALL
),
timed AS (
  SELECT * FROM (
    SELECT *, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS event_time FROM events
  ) WHERE event_time IS NOT NULL
),
cat AS (SELECT DISTINCT ON (content_id, snapshot_date) * FROM content_catalog)
SELECT t.user_id, t.content_id, t.event_time, lower(trim(t.action)) AS action, t.device, t.region, t.session_id, t.drop_date,
       c.title, c.category, c.snapshot_date
FROM timed t LEFT JOIN cat c ON c.content_id = t.content_id AND c.snapshot_date = coalesce(
  (SELECT max(b.snapshot_date) FROM cat b WHERE b.content_id = t.content_id AND b.snapshot_date <= CAST(t.event_time AS DATE)),
  (SELECT min(b.snapshot_date) FROM cat b WHERE b.content_id = t.content_id))
"""

CONTENT_HISTORY = """
WITH days AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS day FROM (SELECT DISTINCT snapshot_date FROM content_catalog)),
listed AS (SELECT DISTINCT c.*, d.day FROM content_catalog c JOIN days d USING (snapshot_date)),
runs AS (
  SELECT *, day - row_number() OVER (PARTITION BY content_id, title, category, length, artist ORDER BY day) AS run FROM listed
),
spans AS (
  SELECT content_id, title, category, length, artist, min(snapshot_date) AS valid_from, max(day) AS last
  FROM runs GROUP BY content_id, title, category, length, artist, run
)
SELECT content_id, CAST(row_number() OVER (PARTITION BY content_id ORDER BY valid_from) AS INTEGER) AS version,
       title, category, length, artist, valid_from, d.snapshot_date AS valid_to
FROM spans LEFT JOIN days d ON d.day = last + 1
"""

CONTENT_ALSO_PLAYED = """
WITH played AS (SELECT DISTINCT user_id, content_id FROM activity_log WHERE lower(trim(action)) = 'play')
SELECT a.content_id, b.content_id AS other_id, count(*) AS common_users,
       row_number() OVER (PARTITION BY a.content_id ORDER BY count(*) DESC, b.content_id) AS rank
FROM played a JOIN played b ON a.user_id = b.user_id AND a.content_id <> b.content_id
GROUP BY a.content_id, b.content_id QUALIFY rank <= 10
"""
