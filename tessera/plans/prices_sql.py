"""Reference SQL (DuckDB dialect) for the price jobs, used by the tests."""

SECTOR_TOP_FUNDS = """
SELECT sector, fund_rank, ticker, fund_name FROM fund_rankings
WHERE sector IN ('consumer-cyclical', 'technology') AND fund_rank <= 10
"""

WATCHLIST_MERGE = f"""
WITH funds AS (
  SELECT ticker, fund_name AS description, 'fund' AS source FROM ({SECTOR_TOP_FUNDS})
  QUALIFY row_number() OVER (PARTITION BY ticker
    ORDER BY CASE sector WHEN 'consumer-cyclical' THEN 1 ELSE 2 END, fund_rank) = 1
),
sponsors AS (SELECT ticker, description, 'sponsor' AS source FROM sponsor_tickers)
SELECT * FROM sponsors
UNION ALL
SELECT * FROM funds WHERE ticker NOT IN (SELECT ticker FROM sponsors)
"""

PRICE_TRAILING_TWO_YEARS = """
SELECT * FROM price_history
WHERE trade_date > DATE '2022-02-28' AND trade_date <= DATE '2024-02-29'
"""

PRICE_ENRICH = f"""
SELECT p.ticker, p.trade_date, p.open, p.high, p.low, p.close, p.volume, p.dividends, p.stock_splits,
       p.capital_gains, coalesce(i.sector, 'N/A') AS sector, w.description
FROM ({PRICE_TRAILING_TWO_YEARS}) p
JOIN ({WATCHLIST_MERGE}) w ON p.ticker = w.ticker
LEFT JOIN ticker_info i ON p.ticker = i.ticker
"""

WATCHLIST_MISSING_HISTORY = f"""
SELECT * FROM ({WATCHLIST_MERGE}) w
WHERE NOT EXISTS (SELECT 1 FROM ({PRICE_TRAILING_TWO_YEARS}) p WHERE p.ticker = w.ticker)
"""

TICKER_HISTORY_COLLECT = f"""
SELECT open, high, low, close, volume, dividends, stock_splits, capital_gains, ticker,
       trade_date AS date, sector, description
FROM ({PRICE_ENRICH})
"""

_COLUMNS = ["open", "high", "low", "close", "volume", "dividends", "stock_splits", "capital_gains"]

_LONG = " UNION ALL ".join(
    f"SELECT ticker, '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM price_history" for c in _COLUMNS
)

TICKER_DESCRIBE = f"""
SELECT ticker, column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM ({_LONG}) GROUP BY ticker, column_name
"""

TICKER_PROFILE = f"""
SELECT ticker, column_name, avg(value) AS mean, min(value) AS min, max(value) AS max,
       stddev_samp(value) AS std
FROM ({_LONG}) GROUP BY ticker, column_name
"""

WATCHLIST_PERFORMANCE = f"""
WITH closes AS (SELECT DISTINCT ticker, description, sector, trade_date, close FROM ({PRICE_ENRICH}) WHERE close > 0 AND isfinite(close)),
steps AS (
  SELECT *, close / lag(close) OVER w - 1 AS gain, 1 - close / max(close) OVER w AS fall FROM closes
  WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
)
SELECT ticker, description, sector, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS days,
       arg_max(close, trade_date) / arg_min(close, trade_date) - 1 AS total_return, stddev_samp(gain) AS volatility, max(fall) AS max_drawdown
FROM steps GROUP BY ticker, description, sector
"""

MATCH_PRICE_REACTION = r"""
WITH closes AS (
  SELECT DISTINCT ticker, trade_date, close FROM price_history
  WHERE close > 0 AND isfinite(close) AND ticker IN (SELECT ticker FROM sponsor_tickers)
),
gains AS (
  SELECT * FROM (
    SELECT ticker, trade_date, lag(trade_date) OVER w AS since, close / lag(close) OVER w - 1 AS gain
    FROM closes WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
  ) WHERE since IS NOT NULL
),
played AS (
  SELECT DISTINCT least(team1, team2) AS team_a, greatest(team1, team2) AS team_b, CAST(try_strptime(date, '%Y/%m/%d') AS DATE) AS day
  FROM match_info WHERE regexp_full_match(date, '\d{4}/\d{2}/\d{2}')
),
flagged AS (
  SELECT g.ticker, p.team_a, p.team_b, g.gain, bool_or(p.day > g.since AND p.day <= g.trade_date) AS hit
  FROM gains g CROSS JOIN played p GROUP BY g.ticker, p.team_a, p.team_b, g.trade_date, g.gain
)
SELECT ticker, team_a, team_b, count(*) FILTER (hit) AS match_returns, avg(gain) FILTER (hit) AS match_mean, avg(gain) FILTER (NOT hit) AS other_mean
FROM flagged GROUP BY ticker, team_a, team_b HAVING bool_or(hit)
"""
