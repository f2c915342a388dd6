"""Tables built from playback logs and catalog snapshots: clean events, item versions and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.scalars import DISPLAY_TIME_FORMAT, DISPLAY_TIME_SHAPE, parse_event_time, strip_whitespace
from tessera.plans.activity import activity, catalog
from tessera.session import scratch_path

FACT_COLUMNS = ("user_id", "content_id", "event_time", "action", "device", "region", "session_id", "drop_date", "title", "category", "snapshot_date")
VERSION_COLUMNS = ("title", "category", "length", "artist")
SUGGESTIONS = 10


def _action() -> F.Column:
    return F.lower(strip_whitespace("action"))


def distinct_events(log: DataFrame) -> DataFrame:
    """Each event once, with the earliest file date that brought it, and its parsed ``event_time``."""
    keys = [c for c in log.columns if c != "drop_date"]
    events = log.groupBy(*keys).agg(F.min("drop_date").alias("drop_date"))
    return events.withColumn("event_time", parse_event_time("timestamp", DISPLAY_TIME_FORMAT, DISPLAY_TIME_SHAPE))


def with_metadata(events: DataFrame, cat: DataFrame) -> DataFrame:
    """Events with the title and category in force on their day; days before an item's first snapshot take that one."""
    order = Window.partitionBy("content_id").orderBy("snapshot_date")
    listed = cat.dropDuplicates(["content_id", "snapshot_date"]).select(
        F.col("content_id").alias("item"), "title", "category", "snapshot_date",
        F.when(F.row_number().over(order) > 1, F.col("snapshot_date")).alias("since"),
        F.lead("snapshot_date").over(order).alias("until"),
    )
    day = F.to_date("event_time")
    in_force = (F.col("since").isNull() | (F.col("since") <= day)) & (F.col("until").isNull() | (day < F.col("until")))
    return events.join(listed, (F.col("content_id") == F.col("item")) & in_force, "left")


def build_facts(log: DataFrame, cat: DataFrame, facts: str, quarantine: str) -> None:
    """Writes timed events with their metadata to ``facts``, by event date, and all others unchanged to ``quarantine``."""
    events = distinct_events(log)
    events.where("event_time IS NULL").select(*log.columns).write.parquet(quarantine)
    timed = with_metadata(events.where("event_time IS NOT NULL").withColumn("action", _action()), cat)
    timed.select(*FACT_COLUMNS, F.to_date("event_time").alias("event_date")).write.partitionBy("event_date").parquet(facts)


def playback_fact_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean playback event table, written with its quarantine table under the shared scratch folder."""
    folder = scratch_path(spark, "playback")
    build_facts(activity(spark, base_dir), catalog(spark, base_dir), f"{folder}/events", f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/events").select(*FACT_COLUMNS)


def versions(cat: DataFrame) -> DataFrame:
    """Each item's versions: runs of successive snapshot days that list it with the same values."""
    by_day = Window.orderBy("snapshot_date")  # one row per snapshot day
    days = cat.select("snapshot_date").distinct().select(
        "snapshot_date", F.row_number().over(by_day).alias("day"), F.lead("snapshot_date").over(by_day).alias("next_day")
    )
    rows = cat.dropDuplicates(["content_id", "snapshot_date"]).join(days, "snapshot_date")
    order = Window.partitionBy("content_id").orderBy("day")
    values = F.struct(*VERSION_COLUMNS)
    goes_on = (F.lag("day").over(order) == F.col("day") - 1) & F.lag(values).over(order).eqNullSafe(values)
    numbered = rows.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("version", F.sum("starts").over(order).cast("int"))
    return numbered.groupBy("content_id", "version", *VERSION_COLUMNS).agg(
        F.min("snapshot_date").alias("valid_from"), F.max_by("next_day", "day").alias("valid_to")
    )


def content_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each catalog item with the days it was valid."""
    return versions(catalog(spark, base_dir))


def also_played(log: DataFrame, n: int = SUGGESTIONS) -> DataFrame:
    """For each played item, the ``n`` others that most of its players also played, ties by id.

    Pairs are counted once for both directions, and added up in each task before they are shuffled.
    """
    played = log.where(_action() == "play").select("user_id", "content_id").distinct()
    other = played.withColumnRenamed("content_id", "other_id")
    pairs = played.join(other, "user_id").where(F.col("content_id") < F.col("other_id"))
    common = pairs.groupBy("content_id", "other_id").agg(F.count(F.lit(1)).alias("common_users"))
    sides = F.array(F.struct("content_id", "other_id"), F.struct(F.col("other_id").alias("content_id"), F.col("content_id").alias("other_id")))
    both = common.select(F.explode(sides).alias("p"), "common_users").select("p.*", "common_users")
    best = Window.partitionBy("content_id").orderBy(F.desc("common_users"), "other_id")
    return both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select("content_id", "rank", "other_id", "common_users")


def content_also_played(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten recommendations per content item, from what its players also played."""
    return also_played(activity(spark, base_dir))
