"""Reference SQL (DuckDB dialect) for the match jobs, used by the tests."""

MATCH_PAIR_FILTER = """
SELECT * FROM match_info
WHERE (team1 = 'Northvale' AND team2 = 'Eastmoor') OR (team1 = 'Eastmoor' AND team2 = 'Northvale')
"""

MATCH_PAIR_IDS = f"SELECT DISTINCT id FROM ({MATCH_PAIR_FILTER})"

DELIVERY_PAIR_SEMIJOIN = f"SELECT * FROM deliveries WHERE match_id IN ({MATCH_PAIR_IDS})"

MATCH_PREVIEW = "SELECT * FROM match_info ORDER BY id LIMIT 5"


def _numeric(table: str, column: str) -> str:
    v = f'CAST("{column}" AS DOUBLE)'
    return f"""
SELECT '{column}' AS column_name, count({v}) AS count, avg({v}) AS mean, stddev_samp({v}) AS std,
       min({v}) AS min, quantile_cont({v}, 0.25) AS p25, quantile_cont({v}, 0.5) AS p50,
       quantile_cont({v}, 0.75) AS p75, max({v}) AS max
FROM {table}"""


def _text(table: str, column: str) -> str:
    v = f'CAST("{column}" AS VARCHAR)'
    return f"""
SELECT '{column}' AS column_name,
       (SELECT count({v}) FROM {table}) AS count,
       (SELECT count(DISTINCT {v}) FROM {table}) AS "unique",
       (SELECT {v} FROM {table} WHERE {v} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 ASC LIMIT 1) AS top,
       (SELECT count(*) FROM {table} WHERE {v} IS NOT NULL GROUP BY {v} ORDER BY 1 DESC LIMIT 1) AS freq"""


def profile_sql(table: str, numeric: list[str], text: list[str], stats: tuple[str, ...]) -> str:
    """Union of one statistics row per column; unused statistics are null."""
    parts = []
    for c in numeric:
        parts.append(f"SELECT column_name, count, NULL::BIGINT AS \"unique\", NULL::VARCHAR AS top, NULL::BIGINT AS freq,"
                     f" mean, std, min, p25, p50, p75, max FROM ({_numeric(table, c)})")
    for c in text:
        parts.append(f"SELECT column_name, count, \"unique\", top, freq, NULL::DOUBLE AS mean, NULL::DOUBLE AS std,"
                     f" NULL::DOUBLE AS min, NULL::DOUBLE AS p25, NULL::DOUBLE AS p50, NULL::DOUBLE AS p75,"
                     f" NULL::DOUBLE AS max FROM ({_text(table, c)})")
    cols = ", ".join(f'"{s}"' for s in ("column_name",) + stats)
    return f"SELECT {cols} FROM (" + " UNION ALL ".join(parts) + ")"


_NUMERIC = ["id", "dl_applied", "win_by_runs", "win_by_wickets"]
_TEXT = ["season", "city", "date", "team1", "team2", "toss_winner", "toss_decision", "result", "winner",
         "player_of_match", "venue", "umpire1", "umpire2", "umpire3"]
_ALL_STATS = ("count", "unique", "top", "freq", "mean", "std", "min", "p25", "p50", "p75", "max")

MATCH_PROFILE = profile_sql("match_info", _NUMERIC, _TEXT, _ALL_STATS)
MATCH_NUMERIC_PROFILE = profile_sql("match_info", _NUMERIC, [],
                                    ("count", "mean", "std", "min", "p25", "p50", "p75", "max"))
MATCH_CATEGORICAL_PROFILE = profile_sql("match_info", [], _TEXT, ("count", "unique", "top", "freq"))

PLAYER_CAREER_STATS = """
WITH batting AS (
  SELECT striker AS player, batting_team AS team, sum(runs_off_bat) AS runs, count(*) AS balls_faced FROM deliveries GROUP BY ALL
),
outs AS (
  SELECT player_dismissed AS player, batting_team AS team, count(*) AS dismissals FROM deliveries
  WHERE player_dismissed IS NOT NULL GROUP BY ALL
),
bowling AS (
  SELECT bowler AS player, bowling_team AS team, count(*) AS balls_bowled, sum(runs_off_bat + extras) AS runs_conceded,
         count(*) FILTER (wicket_type IN ('caught', 'caught and bowled', 'bowled', 'lbw', 'stumped', 'hit wicket')) AS wickets
  FROM deliveries GROUP BY ALL
)
SELECT player, team, coalesce(runs, 0) AS runs, coalesce(balls_faced, 0) AS balls_faced, coalesce(dismissals, 0) AS dismissals,
       runs / dismissals AS batting_average, 100 * runs / balls_faced AS strike_rate,
       coalesce(balls_bowled, 0) AS balls_bowled, coalesce(runs_conceded, 0) AS runs_conceded, coalesce(wickets, 0) AS wickets,
       6 * runs_conceded / balls_bowled AS economy
FROM batting FULL JOIN outs USING (player, team) FULL JOIN bowling USING (player, team)
"""

MATCH_SCORECARDS = """
WITH cards AS (
  SELECT match_id, innings, batting_team, sum(runs_off_bat + extras) AS runs, count(player_dismissed) AS wickets, count(*) AS balls
  FROM deliveries GROUP BY ALL
),
best AS (
  SELECT match_id, innings, batting_team, striker AS top_scorer, sum(runs_off_bat) AS top_score FROM deliveries
  GROUP BY match_id, innings, batting_team, striker
  QUALIFY row_number() OVER (PARTITION BY match_id, innings, batting_team ORDER BY sum(runs_off_bat) DESC, striker) = 1
),
totals AS (SELECT match_id, batting_team, sum(runs) AS total FROM cards GROUP BY ALL)
SELECT c.match_id, CAST(c.innings AS INTEGER) AS innings, c.batting_team, c.runs, c.wickets, c.balls, b.top_scorer, b.top_score, m.winner,
       CASE WHEN m.result = 'normal' AND m.dl_applied = 0 AND m.winner IS NOT NULL THEN
         EXISTS (FROM totals t WHERE t.match_id = c.match_id AND t.batting_team = m.winner)
         AND NOT EXISTS (FROM totals t JOIN totals w ON w.match_id = t.match_id AND w.batting_team = m.winner
                         WHERE t.match_id = c.match_id AND t.batting_team <> m.winner AND t.total >= w.total)
       END AS winner_agrees
FROM cards c JOIN best b USING (match_id, innings, batting_team) LEFT JOIN match_info m ON m.id = c.match_id
"""
