"""Daily price history for a watchlist of sector funds and sponsor tickers.

The watchlist merges the leading funds of chosen sectors with a sponsor list
(the sponsor entry wins on a shared ticker); prices are cut to a trailing
two-year period, tagged with description and sector, profiled per ticker and
exported as CSV.  Tickers without history are reported, not fatal.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.profile import numeric_profile
from tessera.operators.relational import merge_override, missing_keys
from tessera.session import read_table, scratch_path
from tessera.sources.csv import write_csv

SECTORS = ("consumer-cyclical", "technology")
TOP_N = 10
AS_OF = dt.date(2024, 2, 29)
PERIOD_MONTHS = 24

PRICE_COLUMNS = ("open", "high", "low", "close", "volume", "dividends", "stock_splits", "capital_gains")

# Display headers of the exported price CSV.
EXPORT_HEADERS = {
    "open": "Open", "high": "High", "low": "Low", "close": "Close", "volume": "Volume",
    "dividends": "Dividends", "stock_splits": "Stock Splits", "capital_gains": "Capital Gains",
    "ticker": "Ticker", "date": "Date", "sector": "Sector", "description": "Description",
}


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def top_funds(rankings: DataFrame, sectors=SECTORS, n: int = TOP_N) -> DataFrame:
    """Leading ``n`` funds of every chosen sector; no sector overrides another."""
    return rankings.where(F.col("sector").isin(list(sectors)) & (F.col("fund_rank") <= n)).select(
        "sector", "fund_rank", "ticker", "fund_name"
    )


def watchlist(rankings: DataFrame, sponsors: DataFrame, sectors=SECTORS, n: int = TOP_N) -> DataFrame:
    """One row per ticker: funds (first chosen sector wins) merged with sponsors."""
    funds = top_funds(rankings, sectors, n)
    sector_pos = F.array_position(F.array(*[F.lit(s) for s in sectors]), F.col("sector"))
    funds = (
        funds.groupBy("ticker")
        .agg(F.min_by("fund_name", F.struct(sector_pos, F.col("fund_rank"))).alias("description"))
        .withColumn("source", F.lit("fund"))
    )
    sponsor_rows = sponsors.select("ticker", "description", F.lit("sponsor").alias("source"))
    return merge_override(funds, sponsor_rows, "ticker", ["description", "source"])


def trailing_period(prices: DataFrame, as_of: dt.date = AS_OF, months: int = PERIOD_MONTHS) -> DataFrame:
    """Rows with ``as_of - months < trade_date <= as_of`` (month ends clamp)."""
    end = F.lit(as_of)
    return prices.where((F.col("trade_date") > F.add_months(end, -months)) & (F.col("trade_date") <= end))


def enrich(period_prices: DataFrame, wl: DataFrame, info: DataFrame) -> DataFrame:
    """Prices of watchlist tickers with description and sector ('N/A' when missing)."""
    tagged = period_prices.join(wl.select("ticker", "description"), "ticker", "inner")
    sectors = info.select("ticker", F.col("sector").alias("_sector"))
    out = tagged.join(sectors, "ticker", "left")
    return out.select(
        "ticker", "trade_date", *PRICE_COLUMNS,
        F.coalesce(F.col("_sector"), F.lit("N/A")).alias("sector"), "description",
    )


def sector_top_funds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leading funds of the chosen sectors, all sectors together."""
    return top_funds(_t(spark, base_dir, "fund_rankings"))


def watchlist_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sector funds and sponsor tickers merged into one watchlist."""
    return watchlist(_t(spark, base_dir, "fund_rankings"), _t(spark, base_dir, "sponsor_tickers"))


def price_trailing_two_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last two years of daily prices before the as-of date."""
    return trailing_period(_t(spark, base_dir, "price_history"))


def price_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Watchlist prices in the period with description and sector."""
    wl = watchlist_merge(spark, base_dir)
    return enrich(price_trailing_two_years(spark, base_dir), wl, _t(spark, base_dir, "ticker_info"))


def watchlist_missing_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Watchlist tickers with no price rows in the period."""
    return missing_keys(watchlist_merge(spark, base_dir), price_trailing_two_years(spark, base_dir), "ticker")


def collect_history(spark: SparkSession, base_dir: str, out_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Build the watchlist, load and tag its prices, report missing tickers and
    (when ``out_path`` is given) write one CSV; nothing is written when no
    ticker has history.  Returns the exported rows and the missing tickers."""
    rows = price_enrich(spark, base_dir).select(
        *PRICE_COLUMNS, "ticker", F.col("trade_date").alias("date"), "sector", "description"
    )
    missing = watchlist_missing_history(spark, base_dir)
    if out_path is not None and not rows.isEmpty():
        write_csv(rows, out_path, headers=EXPORT_HEADERS, single_file=True)
    return rows, missing


def ticker_history_collect(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exported watchlist price rows; the CSV and, beside it, the tickers without history are written
    under the shared scratch folder."""
    folder = scratch_path(spark, "ticker-history")
    rows, missing = collect_history(spark, base_dir, f"{folder}/prices")
    write_csv(missing, f"{folder}/missing", single_file=True)
    return rows


def _long_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return _t(spark, base_dir, "price_history")


def ticker_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ticker and price column: count, mean, std, min, quartiles, max."""
    return numeric_profile(_long_prices(spark, base_dir), list(PRICE_COLUMNS), groups=["ticker"])


def ticker_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ticker and price column: mean, min, max and standard deviation."""
    p = _long_prices(spark, base_dir)
    long = p.select("ticker", *[F.col(c).cast("double").alias(c) for c in PRICE_COLUMNS]).unpivot(
        ["ticker"], list(PRICE_COLUMNS), "column_name", "value"
    )
    v = F.col("value")
    return long.groupBy("ticker", "column_name").agg(
        F.avg(v).alias("mean"), F.min(v).alias("min"), F.max(v).alias("max"), F.stddev_samp(v).alias("std")
    )


def ticker_profile_approx(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per ticker: exact count, min and max of close; approximate quartiles."""
    p = _long_prices(spark, base_dir).where(F.col("close").isNotNull())
    c = F.col("close")
    q = F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy)
    return p.groupBy("ticker").agg(
        F.count(c).alias("n"), F.min(c).alias("min"), q.alias("_q"), F.max(c).alias("max")
    ).select("ticker", "n", "min", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
             F.col("_q")[2].alias("p75"), "max")


def daily_returns(prices: DataFrame) -> DataFrame:
    """One row per ticker and day with a usable close, with the close before it (``since``, null for the first) and ``gain``."""
    closes = prices.where((F.col("close") > 0) & (F.col("close") < float("inf"))).dropDuplicates(["ticker", "trade_date"])
    order = Window.partitionBy("ticker").orderBy("trade_date")
    return closes.withColumn("since", F.lag("trade_date").over(order)).withColumn("gain", F.col("close") / F.lag("close").over(order) - 1)


def performance(prices: DataFrame) -> DataFrame:
    """Total return, volatility of daily returns and deepest fall from a peak of each ticker in enriched ``prices``."""
    so_far = Window.partitionBy("ticker").orderBy("trade_date")
    rows = daily_returns(prices).withColumn("fall", 1 - F.col("close") / F.max("close").over(so_far))
    return rows.groupBy("ticker", "description", "sector").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
        (F.max_by("close", "trade_date") / F.min_by("close", "trade_date") - 1).alias("total_return"),
        F.stddev_samp("gain").alias("volatility"),
        F.max("fall").alias("max_drawdown"),
    )


def watchlist_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """How every watchlist ticker did over the two collected years."""
    return performance(price_enrich(spark, base_dir))


def match_reaction(prices: DataFrame, tickers: DataFrame, matches: DataFrame) -> DataFrame:
    """Mean return of each ticker over the matches of each team pairing, and over all its other returns.

    A return covers the days after the close before it. Matches meet returns on the day, not by a range.
    """
    day = F.when(F.col("date").rlike(r"^\d{4}/\d{2}/\d{2}\z"), F.to_date(F.try_to_timestamp("date", F.lit("yyyy/MM/dd"))))
    played = matches.select(day.alias("day"), F.least("team1", "team2").alias("team_a"), F.greatest("team1", "team2").alias("team_b")).where("day IS NOT NULL").distinct()
    gains = daily_returns(prices.join(tickers.select("ticker").distinct(), "ticker", "left_semi")).where("since IS NOT NULL")
    totals = gains.groupBy("ticker").agg(F.count(F.lit(1)).alias("all_returns"), F.sum("gain").alias("all_gain"))
    days = gains.select("ticker", "trade_date", "gain", F.explode(F.sequence(F.date_add("since", 1), "trade_date")).alias("day"))
    hits = days.join(played, "day").select("ticker", "team_a", "team_b", "trade_date", "gain").distinct()
    found = hits.groupBy("ticker", "team_a", "team_b").agg(F.count(F.lit(1)).alias("match_returns"), F.sum("gain").alias("gain")).join(totals, "ticker")
    others = F.col("all_returns") - F.col("match_returns")
    return found.select(
        "ticker", "team_a", "team_b", "match_returns", (F.col("gain") / F.col("match_returns")).alias("match_mean"),
        F.when(others > 0, (F.col("all_gain") - F.col("gain")) / others).alias("other_mean"),
    )


def match_price_reaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """How sponsors' share prices move when two teams meet."""
    return match_reaction(*(_t(spark, base_dir, name) for name in ("price_history", "sponsor_tickers", "match_info")))
