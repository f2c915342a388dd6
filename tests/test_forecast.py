"""The traffic forecast beats the sensor's plain mean and doesn't see the day it forecasts."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.plans import sensors


def volumes(spark, factor=1.0):
    """Two sensors, made up, busy by day and quiet by night; the last day is scaled by ``factor``."""
    rows = spark.range(3 * 48 * 2).select(
        F.concat(F.lit("S"), F.col("id") % 2).alias("sensor_id"),
        F.timestamp_seconds(F.lit(1_709_510_400) + F.floor(F.col("id") / 2) * 1800).alias("window_start"),
    )
    busy = F.when(F.hour("window_start").between(8, 19), 90.0).otherwise(10.0) * (1 + F.substring("sensor_id", 2, 1).cast("int"))
    return rows.withColumn("value", busy * F.when(F.to_date("window_start") == "2024-03-06", factor).otherwise(1.0))


def test_forecast_follows_the_time_of_day(spark):
    rows = sensors.forecast(volumes(spark)).collect()
    assert len(rows) == 96
    assert all(abs(r.forecast - r.actual) < 1e-6 * r.actual for r in rows)


def test_forecast_ignores_the_latest_day(spark):
    one, two = ({(r.sensor_id, r.window_start): r.forecast for r in sensors.forecast(volumes(spark, f)).collect()} for f in (1.0, 7.0))
    assert one == two


def test_without_a_past_there_is_no_forecast(spark):
    assert sensors.forecast(volumes(spark).where("window_start < '2024-03-05'")).count() == 0
    assert sensors.forecast(volumes(spark).limit(0)).count() == 0


def test_forecast_beats_the_plain_mean(spark, sf0001):
    from tessera.plans import traffic

    found = sensors.traffic_volume_forecast(spark, sf0001)
    past = traffic.window_metrics_backfill(spark, sf0001).where("metric = 'busiest_30m' AND window_start < '2024-03-10'")
    plain = found.join(past.groupBy("sensor_id").agg(F.avg("value").alias("mean")), "sensor_id")
    ours, theirs = plain.agg(F.avg(F.abs(F.col("forecast") - F.col("actual"))), F.avg(F.abs(F.col("mean") - F.col("actual")))).first()
    assert ours < 0.95 * theirs
