"""Forum posts: keyword collection, normalisation, profiles and word statistics.

Posts are found per search keyword (case-insensitive substring of title or
body), ranked by score, normalised to seven display columns and exported as
CSV; bodies are stripped of URLs and tokenised for term counts, collocations
and word-cloud weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.scalars import default_if_missing, format_epoch, strip_whitespace
from tessera.functions.text import strip_urls, word_tokens
from tessera.operators.keywords import keyword_matches, top_k_per_group
from tessera.operators.profile import describe_columns
from tessera.operators.terms import collocations, term_counts, word_weights
from tessera.session import read_table, scratch_path, spread
from tessera.sources.csv import NULL_TOKENS, read_csv, write_csv

# Display headers of the seven normalised post columns.
DISPLAY_NAMES = {
    "title": "Title",
    "post_text": "Post Text",
    "submission_url": "Submission URL",
    "author": "Author",
    "date_posted": "Date Posted",
    "upvotes": "Upvotes",
    "subreddit_name": "Subreddit Name",
}

NORMALIZED_SCHEMA = T.StructType(
    [T.StructField("post_id", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in ("title", "post_text", "submission_url", "author", "date_posted")]
    + [T.StructField("upvotes", T.LongType()), T.StructField("subreddit_name", T.StringType())]
)


def posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw posts; a file that arrives as one split is spread over the cores,
    since tokenising long bodies is the heavy per-row work."""
    return spread(read_table(spark, base_dir, "forum_posts"), spark, "post_id")


def terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "search_terms")


def normalize(raw: DataFrame) -> DataFrame:
    """Seven named columns per post, plus ``post_id``."""
    return raw.select(
        "post_id",
        "title",
        strip_whitespace("selftext").alias("post_text"),
        F.col("url").alias("submission_url"),
        default_if_missing("author", "None").alias("author"),
        format_epoch("created_utc").alias("date_posted"),
        F.col("score").alias("upvotes"),
        F.col("forum.display_name").alias("subreddit_name"),
    )


def post_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every post mapped to the seven output columns."""
    return normalize(posts(spark, base_dir))


def matches(raw: DataFrame, search: DataFrame) -> DataFrame:
    """(term_id, keyword, post_id) for every search row and post it matches."""
    hits = keyword_matches(raw.select("post_id", "title", "selftext"), search, ["title", "selftext"])
    return hits.select("term_id", "keyword", "post_id").distinct()


def post_keyword_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts matching each keyword; a post repeats for every keyword it matches."""
    return matches(posts(spark, base_dir), terms(spark, base_dir))


def top_posts(raw: DataFrame, search: DataFrame) -> DataFrame:
    """Each keyword's best posts by score (ties by post id), up to its limit."""
    best_score = raw.groupBy("post_id").agg(F.max("score").alias("score"))
    m = matches(raw, search).join(best_score, "post_id")
    m = m.join(search.select("term_id", "post_limit"), "term_id")
    max_limit = int(search.agg(F.max("post_limit")).first()[0] or 0)
    ranked = top_k_per_group(
        m, ["term_id"], [F.col("score").desc(), F.col("post_id").asc()], "post_limit", max_limit, "post_rank"
    )
    return ranked.select("term_id", "keyword", F.col("post_rank").cast("int"), "post_id", "score")


def top_posts_per_keyword(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each keyword's top-scoring matching posts, as many as its post limit."""
    return top_posts(posts(spark, base_dir), terms(spark, base_dir))


def collect(raw: DataFrame, search: DataFrame) -> DataFrame:
    """Top posts per keyword, normalised; a repeated post uses a best-score row."""
    top = top_posts(raw, search).drop("score")
    order = F.struct(F.col("score"), F.col("upvotes"))
    norm = normalize(raw).withColumn("score", F.col("upvotes"))
    one_per_post = norm.groupBy("post_id").agg(
        F.max_by(F.struct(*[c for c in DISPLAY_NAMES]), order).alias("_p")
    ).select("post_id", "_p.*")
    return top.join(one_per_post, "post_id").select(
        "term_id", "keyword", "post_rank", "post_id", *DISPLAY_NAMES
    )


def post_keyword_collect(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Top posts per keyword in seven columns, written as one CSV to ``out_path`` or else under the shared
    scratch folder."""
    rows = collect(posts(spark, base_dir), terms(spark, base_dir))
    write_csv(rows.drop("term_id", "post_rank", "post_id", "keyword"), out_path or scratch_path(spark, "keyword-posts"),
              headers=DISPLAY_NAMES, single_file=True)
    return rows


def post_strip_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post bodies with URLs deleted."""
    raw = posts(spark, base_dir).where(F.col("selftext").isNotNull())
    return raw.select("post_id", strip_urls("selftext").alias("clean_text"))


def clean_bodies(raw: DataFrame) -> DataFrame:
    """Trimmed, URL-free bodies of every post row with a body."""
    norm = normalize(raw).where(F.col("post_text").isNotNull())
    return norm.select(strip_urls("post_text").alias("text"))


def post_term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences and number of bodies of every lower-cased word."""
    return term_counts(clean_bodies(posts(spark, base_dir)).select(word_tokens("text").alias("tokens")))


def post_collocations(spark: SparkSession, base_dir: str, stop_words: DataFrame | None = None) -> DataFrame:
    """Adjacent word pairs strongly associated enough to count as terms."""
    return collocations(spark, clean_bodies(posts(spark, base_dir)), stop_words)


def post_word_weights(spark: SparkSession, base_dir: str, stop_words: DataFrame | None = None) -> DataFrame:
    """Word-cloud weights of all post bodies: top 200 terms scaled by the largest."""
    return word_weights(spark, clean_bodies(posts(spark, base_dir)), stop_words)


def post_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary statistics of the seven normalised columns, under display names."""
    norm = normalize(posts(spark, base_dir)).drop("post_id")
    shown = norm.select(*[F.col(c).alias(name) for c, name in DISPLAY_NAMES.items()])
    return describe_columns(shown, materialize=True)


def reload_posts(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write normalised posts as CSV and read them back with the null tokens."""
    headers = {"post_id": "post_id", **DISPLAY_NAMES}
    write_csv(rows.select(*[f.name for f in NORMALIZED_SCHEMA.fields]), path, headers=headers)
    return read_csv(spark, path, NORMALIZED_SCHEMA, null_tokens=("",) + NULL_TOKENS, headers=headers)


def keyword_trend(raw: DataFrame, search: DataFrame) -> DataFrame:
    """Per search row and month: matching posts, their upvotes and their share of all posts of the month."""
    month = F.to_date(F.date_trunc("month", F.timestamp_seconds(F.min("created_utc"))))
    dated = raw.groupBy("post_id").agg(month.alias("month"), F.max("score").alias("score"))
    totals = dated.groupBy("month").agg(F.count(F.lit(1)).alias("all_posts"))
    found = matches(raw, search).join(dated, "post_id").groupBy("term_id", "month", "keyword").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("score").alias("upvotes")
    )
    return found.join(totals, "month").select("term_id", "month", "keyword", "posts", "upvotes", (F.col("posts") / F.col("all_posts")).alias("share"))


def keyword_trend_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly interest in each search keyword."""
    return keyword_trend(posts(spark, base_dir), terms(spark, base_dir))
