"""Reference SQL (DuckDB dialect) for the post jobs, used by the tests."""

from tessera.plans.matches_sql import profile_sql

# Unicode white space (RE2 has no Unicode mode for \s).
_WS = r"[\s\p{Z}\x{85}\x{0B}]"

POST_NORMALIZE = rf"""
SELECT post_id, title, regexp_replace(selftext, '^{_WS}+|{_WS}+$', '', 'g') AS post_text,
       url AS submission_url, coalesce(author, 'None') AS author,
       strftime(make_timestamp(CAST(floor(created_utc) AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S')
         AS date_posted,
       score AS upvotes, forum.display_name AS subreddit_name
FROM forum_posts
"""

POST_STRIP_URLS = rf"""
SELECT post_id, regexp_replace(selftext, 'http[^\s\p{{Z}}\x{{85}}\x{{0B}}]+|www[^\s\p{{Z}}\x{{85}}\x{{0B}}]+', '', 'g')
       AS clean_text
FROM forum_posts WHERE selftext IS NOT NULL
"""

POST_KEYWORD_MATCHES = """
SELECT DISTINCT t.term_id, t.keyword, p.post_id
FROM search_terms t JOIN forum_posts p
  ON contains(lower(p.title), lower(t.keyword)) OR contains(lower(p.selftext), lower(t.keyword))
"""

TOP_POSTS_PER_KEYWORD = f"""
WITH m AS ({POST_KEYWORD_MATCHES}),
best AS (SELECT post_id, max(score) AS score FROM forum_posts GROUP BY post_id),
ranked AS (
  SELECT m.term_id, m.keyword, m.post_id, b.score, t.post_limit,
         row_number() OVER (PARTITION BY m.term_id ORDER BY b.score DESC, m.post_id) AS post_rank
  FROM m JOIN best b USING (post_id) JOIN search_terms t USING (term_id)
)
SELECT term_id, keyword, CAST(post_rank AS INTEGER) AS post_rank, post_id, score
FROM ranked WHERE post_rank <= post_limit
"""

POST_TERM_COUNTS = rf"""
WITH texts AS (
  SELECT row_number() OVER () AS rid,
         regexp_replace(regexp_replace(selftext, '^{_WS}+|{_WS}+$', '', 'g'),
                        'http[^\s\p{{Z}}\x{{85}}\x{{0B}}]+|www[^\s\p{{Z}}\x{{85}}\x{{0B}}]+', '', 'g') AS text
  FROM forum_posts WHERE selftext IS NOT NULL
),
raw AS (
  SELECT rid, unnest(regexp_extract_all(text, '[\p{{L}}\p{{M}}\p{{Nd}}_][\p{{L}}\p{{M}}\p{{Nd}}_'']*')) AS tok
  FROM texts
),
toks AS (
  SELECT rid, regexp_replace(lower(tok), '''s$', '') AS term FROM raw
)
SELECT term, count(*) AS occurrences, count(DISTINCT rid) AS texts
FROM toks WHERE NOT regexp_full_match(term, '\p{{Nd}}+') AND length(term) > 0
GROUP BY term
"""

POST_PROFILE = profile_sql(
    f"""(SELECT title AS "Title", post_text AS "Post Text", submission_url AS "Submission URL",
        author AS "Author", date_posted AS "Date Posted", upvotes AS "Upvotes",
        subreddit_name AS "Subreddit Name" FROM ({POST_NORMALIZE}))""",
    ["Upvotes"],
    ["Title", "Post Text", "Submission URL", "Author", "Date Posted", "Subreddit Name"],
    ("count", "unique", "top", "freq", "mean", "std", "min", "p25", "p50", "p75", "max"),
)

POST_KEYWORD_COLLECT = rf"""
WITH top AS ({TOP_POSTS_PER_KEYWORD}),
norm AS ({POST_NORMALIZE}),
best AS (
  SELECT * FROM norm QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY upvotes DESC) = 1
)
SELECT t.term_id, t.keyword, t.post_rank, t.post_id, b.title, b.post_text, b.submission_url, b.author,
       b.date_posted, b.upvotes, b.subreddit_name
FROM top t JOIN best b USING (post_id)
"""

KEYWORD_TREND_MONTHLY = f"""
WITH dated AS (
  SELECT post_id, CAST(date_trunc('month', make_timestamp(CAST(floor(min(created_utc)) AS BIGINT) * 1000000)) AS DATE) AS month, max(score) AS score
  FROM forum_posts GROUP BY post_id
)
SELECT m.term_id, d.month, m.keyword, count(*) AS posts, sum(d.score) AS upvotes,
       count(*) / (SELECT count(*) FROM dated a WHERE a.month = d.month) AS share
FROM ({POST_KEYWORD_MATCHES}) m JOIN dated d USING (post_id) GROUP BY m.term_id, d.month, m.keyword
"""
