"""One-day cricket matches: head-to-head subsets, previews and profiles.

The head-to-head extract keeps the matches two teams played against each
other (in either listing order) and the deliveries of exactly those matches,
read from zipped CSV exports and written back as CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.profile import describe_columns, numeric_profile, text_profile
from tessera.operators.relational import distinct_keys, first_rows, semi_join, unordered_pair
from tessera.session import read_table
from tessera.sources.archives import read_zip_member
from tessera.sources.csv import write_csv

TEAMS = ("Northvale", "Eastmoor")

MATCH_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in ("season", "city", "date", "team1", "team2", "toss_winner",
                                                  "toss_decision", "result")]
    + [T.StructField("dl_applied", T.LongType()), T.StructField("winner", T.StringType()),
       T.StructField("win_by_runs", T.LongType()), T.StructField("win_by_wickets", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in ("player_of_match", "venue", "umpire1", "umpire2", "umpire3")]
)

DELIVERY_SCHEMA = T.StructType(
    [T.StructField("match_id", T.LongType())]
    + [T.StructField(c, T.IntegerType()) for c in ("innings", "over_number", "ball")]
    + [T.StructField(c, T.StringType()) for c in ("batting_team", "bowling_team", "striker", "non_striker", "bowler")]
    + [T.StructField(c, T.IntegerType()) for c in ("runs_off_bat", "extras")]
    + [T.StructField(c, T.StringType()) for c in ("wicket_type", "player_dismissed")]
)

NUMERIC_COLUMNS = ("id", "dl_applied", "win_by_runs", "win_by_wickets")


def matches(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "match_info")


def deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "deliveries")


def pair_matches(match_df: DataFrame, teams: tuple[str, str] = TEAMS) -> DataFrame:
    """Matches between the two teams, in either order; pushed into the scan."""
    return match_df.where(unordered_pair("team1", "team2", *teams))


def pair_ids(match_df: DataFrame, teams: tuple[str, str] = TEAMS) -> DataFrame:
    return distinct_keys(pair_matches(match_df, teams), "id")


def pair_deliveries(delivery_df: DataFrame, match_df: DataFrame, teams: tuple[str, str] = TEAMS) -> DataFrame:
    return semi_join(delivery_df, pair_matches(match_df, teams), "match_id", "id")


def match_pair_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches played between the two teams, listed in either order."""
    return pair_matches(matches(spark, base_dir))


def match_pair_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct ids of the head-to-head matches."""
    return pair_ids(matches(spark, base_dir))


def delivery_pair_semijoin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliveries of the head-to-head matches, each exactly once."""
    return pair_deliveries(deliveries(spark, base_dir), matches(spark, base_dir))


def match_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first five matches by id."""
    return first_rows(matches(spark, base_dir), ["id"], 5)


def match_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """All eleven summary statistics of every match column."""
    return describe_columns(matches(spark, base_dir))


def match_numeric_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric statistics of the integer match columns."""
    return numeric_profile(matches(spark, base_dir), list(NUMERIC_COLUMNS))


def match_categorical_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct counts and most frequent values of the text match columns."""
    m = matches(spark, base_dir)
    return text_profile(m, [c for c in m.columns if c not in NUMERIC_COLUMNS])


# ------------------------------------------------------------ zipped exports


def read_match_archives(spark: SparkSession, archives: str) -> tuple[DataFrame, DataFrame]:
    """Matches and deliveries from the ``matches.csv`` and ``deliveries.csv``
    members of every zip archive matched by ``archives``."""
    return (
        read_zip_member(spark, archives, "matches.csv", MATCH_SCHEMA),
        read_zip_member(spark, archives, "deliveries.csv", DELIVERY_SCHEMA),
    )


def head_to_head_extract(
    spark: SparkSession, archives: str, out_dir: str, teams: tuple[str, str] = TEAMS
) -> tuple[DataFrame, DataFrame]:
    """Read the zipped export, keep the two teams' matches and their
    deliveries, and overwrite ``out_dir/matches`` and ``out_dir/deliveries``
    with CSV (header, no index column).  Returns both subsets."""
    match_df, delivery_df = read_match_archives(spark, archives)
    pair = pair_matches(match_df, teams)
    pair_balls = semi_join(delivery_df, pair, "match_id", "id")
    write_csv(pair, f"{out_dir}/matches")
    write_csv(pair_balls, f"{out_dir}/deliveries")
    return pair, pair_balls


# Dismissals that count for the bowler.
BOWLER_WICKETS = ("caught", "caught and bowled", "bowled", "lbw", "stumped", "hit wicket")


def career_stats(balls: DataFrame) -> DataFrame:
    """Batting and bowling figures per player and team, in one pass over the balls."""
    no, one = F.lit(0), F.lit(1)

    def part(player: str, team: str, **figures: F.Column) -> F.Column:
        names = ("runs", "balls_faced", "dismissals", "balls_bowled", "runs_conceded", "wickets")
        return F.struct(F.col(player).alias("player"), F.col(team).alias("team"), *[figures.get(n, no).cast("long").alias(n) for n in names])

    wicket = F.coalesce(F.col("wicket_type").isin(*BOWLER_WICKETS), F.lit(False)).cast("int")
    parts = F.array(
        part("striker", "batting_team", runs=F.col("runs_off_bat"), balls_faced=one),
        part("player_dismissed", "batting_team", dismissals=one),
        part("bowler", "bowling_team", balls_bowled=one, runs_conceded=F.col("runs_off_bat") + F.col("extras"), wickets=wicket),
    )
    sums = balls.select(F.explode(parts).alias("p")).select("p.*").where("player IS NOT NULL").groupBy("player", "team").agg(
        *[F.sum(n).alias(n) for n in ("runs", "balls_faced", "dismissals", "balls_bowled", "runs_conceded", "wickets")]
    )
    return sums.select(
        "player", "team", "runs", "balls_faced", "dismissals",
        F.try_divide("runs", "dismissals").alias("batting_average"),
        F.try_divide(100 * F.col("runs"), "balls_faced").alias("strike_rate"),
        "balls_bowled", "runs_conceded", "wickets",
        F.try_divide(6 * F.col("runs_conceded"), "balls_bowled").alias("economy"),
    )


def player_career_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Career figures of every player from the ball-by-ball records."""
    return career_stats(deliveries(spark, base_dir))


def scorecards(balls: DataFrame, matches_: DataFrame) -> DataFrame:
    """Runs, wickets, balls and top scorer of each team's innings, with the recorded winner.

    ``winner_agrees`` tells whether the winner's runs over all its innings exceed every other team's; it is null for matches
    without a winner, without a normal result or with a revised target.
    """
    innings = ["match_id", "innings", "batting_team"]
    batters = balls.groupBy(*innings, "striker").agg(
        F.sum("runs_off_bat").alias("score"),
        F.sum(F.col("runs_off_bat") + F.col("extras")).alias("runs"),
        F.count("player_dismissed").alias("wickets"),
        F.count("*").alias("balls"),
    )
    top = F.min(F.struct((-F.col("score")).alias("behind"), "striker"))
    cards = batters.groupBy(*innings).agg(*[F.sum(c).alias(c) for c in ("runs", "wickets", "balls")], top.alias("top"))
    results = matches_.select(F.col("id").alias("match_id"), "winner", "result", "dl_applied")
    cards = cards.join(results, "match_id", "left")

    cards = cards.withColumn("total", F.sum("runs").over(Window.partitionBy("match_id", "batting_team")))
    best = lambda who: F.max(F.when(who, F.col("total"))).over(Window.partitionBy("match_id"))
    own, other = best(F.col("batting_team") == F.col("winner")), best(F.col("batting_team") != F.col("winner"))
    plain = (F.col("result") == "normal") & (F.col("dl_applied") == 0) & F.col("winner").isNotNull()
    agrees = F.when(plain, own.isNotNull() & (other.isNull() | F.coalesce(own > other, F.lit(False))))
    return cards.select(
        "match_id", F.col("innings").cast("int").alias("innings"), "batting_team", "runs", "wickets", "balls",
        F.col("top.striker").alias("top_scorer"), (-F.col("top.behind")).alias("top_score"), "winner", agrees.alias("winner_agrees"),
    )


def match_scorecards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Innings scorecards of all matches, checked against the recorded winners."""
    return scorecards(deliveries(spark, base_dir), matches(spark, base_dir))
