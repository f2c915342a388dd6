"""The profiling report: posts, post words, prices per ticker and the
head-to-head matches, as one long table with a ``section`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.profile import ALL_STATS, describe_columns
from tessera.operators.relational import union_all_by_name
from tessera.plans import matches, posts, prices


def dataset_profile_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post profile, post word-cloud weights, per-ticker price statistics
    (mean, min, max, std) and the head-to-head match profile."""
    post_part = posts.post_profile(spark, base_dir).withColumn("section", F.lit("posts"))
    words = posts.post_word_weights(spark, base_dir).select(
        F.lit("post_words").alias("section"),
        F.col("term").alias("column_name"),
        F.col("count"),
        F.col("weight"),
    )
    ticker_part = prices.ticker_profile(spark, base_dir).withColumn("section", F.lit("prices"))
    pair = matches.pair_matches(matches.matches(spark, base_dir))
    match_part = describe_columns(pair).withColumn("section", F.lit("head_to_head_matches"))
    out = union_all_by_name([post_part, words, ticker_part, match_part])
    return out.select("section", "ticker", "column_name", *ALL_STATS, "weight")
