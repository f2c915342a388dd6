"""Playback activity logs and the content catalog.

Daily log and metadata files are landed by ``tessera.sources.landing``; the
jobs here profile the log, find content the catalog never lists, resolve the
current catalog from its daily snapshots and build the dated folder paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalars import DISPLAY_TIME_FORMAT, DISPLAY_TIME_SHAPE, parse_event_time
from tessera.operators.profile import describe_columns
from tessera.operators.relational import missing_keys
from tessera.session import read_table
from tessera.sources.landing import day_paths

CATALOG_COLUMNS = ("content_id", "title", "category", "length", "artist", "snapshot_date")


def activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "activity_log")


def catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "content_catalog")


def activity_day_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per load date: year, month and day as text and the landing folders."""
    dates = activity(spark, base_dir).select("drop_date").distinct()
    return day_paths(dates, "drop_date")


def activity_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column profile of the activity log (the load date profiled as text)."""
    log = activity(spark, base_dir)
    cols = [F.col(c) for c in log.columns if c != "drop_date"]
    shown = log.select(*cols, F.date_format("drop_date", "yyyy-MM-dd").alias("drop_date"))
    return describe_columns(shown)


def missing_content(log: DataFrame, cat: DataFrame) -> DataFrame:
    """Content ids in the log that no catalog snapshot lists, with usage."""
    unknown = missing_keys(log, cat.select("content_id").distinct(), "content_id")
    return unknown.groupBy("content_id").agg(
        F.count(F.lit(1)).alias("log_rows"), F.countDistinct("user_id").alias("users")
    )


def activity_missing_content(spark: SparkSession, base_dir: str) -> DataFrame:
    """Content named in the activity log but never in the catalog."""
    return missing_content(activity(spark, base_dir), catalog(spark, base_dir))


def latest_snapshot(cat: DataFrame) -> DataFrame:
    """Per content id, its row from the most recent snapshot (an aggregate,
    so a long-listed item never concentrates in one task)."""
    payload = F.struct(*[F.col(c) for c in CATALOG_COLUMNS if c != "content_id"])
    return cat.groupBy("content_id").agg(F.max_by(payload, F.col("snapshot_date")).alias("_r")).select(
        "content_id", "_r.*"
    )


def content_latest_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current content metadata, later snapshots overriding earlier ones."""
    return latest_snapshot(catalog(spark, base_dir))


# Playback actions as logged once case and surrounding spaces are ignored.
ACTIONS = ("play", "pause", "skip", "forward")


def content_engagement(log: DataFrame, cat: DataFrame) -> DataFrame:
    """Per content item and event date: events by action (case and edge spaces
    ignored, anything else counted as ``other``), distinct users, and the
    item's current title and category (null when the catalog never lists it).

    Rows whose timestamp does not parse fall under a null date.  The catalog
    side is one row per content id, joined after the log is aggregated, so the
    heavy side is reduced map-side before any shuffle.
    """
    action = F.lower(F.trim(F.col("action")))
    event = parse_event_time(F.col("timestamp"), DISPLAY_TIME_FORMAT, DISPLAY_TIME_SHAPE)
    daily = log.select("content_id", "user_id", action.alias("_action"), F.to_date(event).alias("event_date"))
    counts = daily.groupBy("content_id", "event_date").agg(
        F.count(F.lit(1)).alias("events"),
        *[F.count(F.when(F.col("_action") == a, 1)).alias(f"{a}s") for a in ACTIONS],
        F.count(F.when(~F.col("_action").isin(list(ACTIONS)), 1)).alias("others"),
        F.countDistinct("user_id").alias("users"),
    )
    current = latest_snapshot(cat).select("content_id", "title", "category")
    return counts.join(current, "content_id", "left")


def content_engagement_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily engagement per content item with its current catalog entry."""
    return content_engagement(activity(spark, base_dir), catalog(spark, base_dir))


def sessions(log: DataFrame) -> DataFrame:
    """One row per user and playback session id: first and last parsed event
    time, events by action, distinct content items and devices.  Rows without a
    session id are left out; unparseable timestamps count as events but not as
    times."""
    action = F.lower(F.trim(F.col("action")))
    event = parse_event_time(F.col("timestamp"), DISPLAY_TIME_FORMAT, DISPLAY_TIME_SHAPE)
    rows = log.where(F.col("session_id").isNotNull()).select(
        "user_id", "session_id", "content_id", "device", action.alias("_action"), event.alias("_t")
    )
    return rows.groupBy("user_id", "session_id").agg(
        F.min("_t").alias("started_at"),
        F.max("_t").alias("ended_at"),
        F.count(F.lit(1)).alias("events"),
        *[F.count(F.when(F.col("_action") == a, 1)).alias(f"{a}s") for a in ACTIONS],
        F.countDistinct("content_id").alias("contents"),
        F.countDistinct("device").alias("devices"),
    )


def activity_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Playback sessions per user from the activity log."""
    return sessions(activity(spark, base_dir))
