"""Reports on road sensors over longer stretches: silences, congestion episodes and forecasts.

They start from the clean readings of ``tessera.plans.traffic``. A sensor's readings are reduced to one row per time slot
before anything looks at them in order, so a busy sensor costs no more than its number of slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.scalars import tumbling_start
from tessera.plans import traffic

GAP_MINUTES = 10
EPISODE_MINUTES = 5


def gaps(clean: DataFrame, end: F.Column, minutes: int = GAP_MINUTES) -> DataFrame:
    """Stretches of arrival time longer than ``minutes`` without a reading of a sensor, up to ``end``.

    Two readings of one slot of that length are never that far apart, so a gap lies between the last reading
    of a slot and the first of the sensor's next slot.
    """
    slot = F.floor(F.unix_micros("broker_time") / (minutes * 60_000_000))
    slots = clean.groupBy("sensor_id", slot.alias("slot")).agg(F.min("broker_time").alias("first"), F.max("broker_time").alias("gap_start"))
    following = F.lead("first").over(Window.partitionBy("sensor_id").orderBy("slot"))
    found = slots.select("sensor_id", "gap_start", F.coalesce(following, end).alias("gap_end"), following.isNull().alias("still_silent"))
    micros = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return found.where(micros > minutes * 60_000_000).select("sensor_id", "gap_start", "gap_end", (micros / 1e6).alias("gap_seconds"), "still_silent")


def sensor_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silences of over ten minutes per sensor; the last may reach up to the newest message of all."""
    raw = traffic.messages(spark, base_dir)
    newest = raw.agg(F.max(F.unix_micros("broker_time"))).first()[0]
    return gaps(traffic.clean_readings(raw), F.timestamp_micros(F.lit(newest).cast("long")))


def episodes(timed: DataFrame, minutes: int = EPISODE_MINUTES) -> DataFrame:
    """Runs of adjacent windows in which a sensor reports heavy congestion."""
    high = timed.where(F.col("congestion_level") == "HIGH").groupBy("sensor_id", tumbling_start("event_time", minutes).alias("start")).agg(
        F.count(F.lit(1)).alias("events"), F.sum("vehicle_count").alias("vehicles"), F.min(F.col("average_speed").cast("double")).alias("speed")
    )
    number = F.floor(F.unix_seconds("start") / (minutes * 60))
    # Adjacent windows keep the same distance to their rank.
    run = number - F.row_number().over(Window.partitionBy("sensor_id").orderBy("start"))
    return high.withColumn("run", run).groupBy("sensor_id", "run").agg(
        F.min("start").alias("episode_start"),
        (F.max("start") + F.expr(f"INTERVAL {minutes} MINUTES")).alias("episode_end"),
        F.count(F.lit(1)).alias("windows"),
        F.sum("events").alias("high_events"),
        F.sum("vehicles").alias("high_count"),
        F.min("speed").alias("min_speed"),
    ).drop("run")


def congestion_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Congestion episodes per sensor, made of five-minute windows; late readings count."""
    return episodes(traffic.timed_readings(traffic.readings(spark, base_dir)))


def forecast(volumes: DataFrame) -> DataFrame:
    """The latest day's ``volumes`` (``sensor_id``, ``window_start``, ``value``) beside a forecast from the days before.

    The forecast is the sensor's mean so far, times how the time of day usually compares with a sensor's mean.
    A sensor without a past takes the mean of all.
    """
    day, time = F.to_date("window_start"), F.date_format("window_start", "HH:mm")
    latest = volumes.agg(F.max(day)).first()[0]
    rows = volumes.withColumn("time", time)
    past, today = rows.where(day < F.lit(latest)), rows.where(day == F.lit(latest))
    levels = past.groupBy("sensor_id").agg(F.avg("value").alias("level"))
    shape = past.join(levels, "sensor_id").where("level > 0").groupBy("time").agg(F.percentile_approx(F.col("value") / F.col("level"), 0.5, 1000).alias("share"))
    overall = past.agg(F.avg("value")).first()[0]
    if overall is None:  # no day before the latest
        today = today.limit(0)
    expected = F.coalesce("level", F.lit(overall).cast("double")) * F.coalesce("share", F.lit(1.0))
    return today.join(levels, "sensor_id", "left").join(shape, "time", "left").select(
        "sensor_id", "window_start", F.col("value").alias("actual"), expected.alias("forecast")
    )


def traffic_volume_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Half-hourly vehicles of each sensor on the latest day, as forecast and as counted."""
    timed = traffic.timed_readings(traffic.readings(spark, base_dir))
    volumes = timed.groupBy("sensor_id", tumbling_start("event_time", 30).alias("window_start")).agg(F.sum("vehicle_count").cast("double").alias("value"))
    traffic.checkpoint_root(spark)
    return forecast(volumes.checkpoint())
