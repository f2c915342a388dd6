"""Road-sensor traffic monitoring, in batch.

Raw messages (one JSON object per message, as landed from the sensor topic)
are decoded, validated and deduplicated, then five tumbling-window metrics are
kept per sensor.  The streaming job in ``tessera.streaming.monitor`` applies
the same rules incrementally; the functions here reproduce its results over a
whole table, judging lateness exactly as a stream that receives one message
per trigger would, so a backfill or an audit gives the numbers the live job
published.

Stream order is ascending ``broker_time``, ties by ``msg_id``.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.scalars import (
    EVENT_TIME_FORMAT,
    parse_event_time,
    relative_drop,
    threshold_or_zero,
    tumbling_start_by,
)
from tessera.operators.ordered import exclusive_running_max, first_per_key, latest_per_key
from tessera.operators.profile import describe_columns
from tessera.session import checkpoint_root, exists, read_table, scratch_path, spread, use_utc
from tessera.sources.messages import write_messages

# The five fields of a sensor message.
MESSAGE_SCHEMA = (
    T.StructType()
    .add("sensor_id", T.StringType())
    .add("timestamp", T.StringType())
    .add("vehicle_count", T.IntegerType())
    .add("average_speed", T.FloatType())
    .add("congestion_level", T.StringType())
)

# Sensor id that no message has; it proves that a payload ended where it should.
END_MARK = "end of payload 7f3a1c9e52d84b06"

# Folder beside the landed messages for their clean readings, written once for all metrics.
CLEAN_TABLE = "clean_readings"

STREAM_ORDER = ("broker_time", "msg_id")
LATENESS_MINUTES = 10
WINDOW_LENGTHS = (2, 5, 10, 30)
DROP_THRESHOLD = 0.5
SAMPLE_SECONDS = 15
# Every metric's window lies inside one span of this length.
SPAN_MINUTES = 30
# A task that sorts these, their gauge updates or the samples of these keeps them in memory.
READINGS_PER_TASK = 250_000

# Metric name, window minutes, and whether only HIGH-congestion readings count.
METRICS = (
    ("volume_5m", 5, False),
    ("avg_speed_10m", 10, False),
    ("congestion_5m", 5, True),
    ("speed_drop_alert", 2, False),
    ("busiest_30m", 30, False),
)

def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed messages; only the columns the jobs use are read."""
    raw = read_table(spark, base_dir, "traffic_messages").select("msg_id", "broker_time", "value")
    return spread(raw, spark, "msg_id")


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the metrics start from: the table of clean readings if ``base_dir``
    holds one, else the landed messages."""
    table = os.path.join(base_dir, CLEAN_TABLE)
    if not exists(spark, table):
        return messages(spark, base_dir)
    use_utc(spark)
    return spark.read.parquet(table).drop("event_date", "batch_id")


# ---------------------------------------------------------------- cleaning


def decode(raw: DataFrame) -> DataFrame:
    """Decode each message's bytes into the five fields and a parsed event time.

    Bytes that are not valid UTF-8, or text that is not one JSON object, give
    null fields; a number of the wrong JSON type, or an infinite one, is null on its own.
    """
    text = F.col("value").cast("string")
    # Parsed as a list with one more message at its end, a payload that isn't exactly one object loses that end or its place.
    ended = F.concat(F.lit("["), text, F.lit(f',{{"sensor_id":"{END_MARK}"}}]'))
    raw = raw.select("msg_id", "broker_time", F.when(F.is_valid_utf8(text), ended).alias("_ended"))
    parsed = F.from_json("_ended", T.ArrayType(MESSAGE_SCHEMA), {"allowSingleQuotes": "false"})
    whole = lambda found: (F.size(found) == 2) & (found[1]["sensor_id"] == END_MARK)
    data = F.transform(F.array(parsed), lambda found: F.when(whole(found), found[0]))
    # Exploding a one-element array makes the parsed struct a generator output:
    # filters on its fields then stay above it instead of being inlined as one
    # JSON parse per referenced field, so each payload is parsed exactly once.
    parsed = raw.select("msg_id", "broker_time", F.explode(data).alias("_m"))
    return parsed.select(
        "msg_id",
        "broker_time",
        "_m.sensor_id",
        "_m.timestamp",
        "_m.vehicle_count",
        F.when(~F.col("_m.average_speed").isin(float("inf"), float("-inf")), F.col("_m.average_speed")).alias("average_speed"),
        "_m.congestion_level",
        parse_event_time(F.col("_m.timestamp"), EVENT_TIME_FORMAT).alias("event_time"),
    )


def validity() -> F.Column:
    """The job's validation rule; null counts or speeds fail, NaN fails."""
    return (
        F.col("sensor_id").isNotNull()
        & F.col("timestamp").isNotNull()
        & (F.col("vehicle_count") >= 0)
        & (F.col("average_speed") > 0)
        & ~F.isnan("average_speed")
    )


def validate(decoded: DataFrame) -> DataFrame:
    return decoded.where(validity())


def deduplicate(valid: DataFrame) -> DataFrame:
    """One reading per (sensor_id, timestamp text): the first in stream order."""
    return first_per_key(valid, ["sensor_id", "timestamp"], STREAM_ORDER)


def clean_readings(raw: DataFrame) -> DataFrame:
    """Decoded, validated, deduplicated readings (event time may be null)."""
    return deduplicate(validate(decode(raw)))


def timed_readings(raw: DataFrame) -> DataFrame:
    """Clean readings with a parsed event time; the input of every metric.
    Rows of the table of clean readings are that already."""
    if "value" not in raw.columns:
        return raw
    return clean_readings(raw).where(F.col("event_time").isNotNull())


def traffic_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message decoded into its five fields and event time."""
    return decode(messages(spark, base_dir))


def traffic_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded readings that pass validation."""
    return validate(decode(messages(spark, base_dir)))


def traffic_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One valid reading per sensor and timestamp text, the first to arrive."""
    return clean_readings(messages(spark, base_dir))


# ---------------------------------------------------------------- lateness


def with_watermark(raw: DataFrame) -> DataFrame:
    """Timed readings with ``watermark``: the greatest event time among earlier ones
    in stream order, minus the allowed lateness (null for the first reading).

    The running maximum reads its input three times (rows, per-second and
    per-hour summaries), so readings that come from messages are first written
    once to the shared checkpoint folder instead of being decoded three times.
    """
    timed = timed_readings(raw)
    if timed is not raw:
        checkpoint_root(raw.sparkSession)
        timed = timed.drop("timestamp").checkpoint(eager=True)
    d = exclusive_running_max(timed, "event_time", "broker_time", "msg_id", "_max_seen")
    return d.withColumn(
        "watermark", F.col("_max_seen") - F.expr(f"INTERVAL {LATENESS_MINUTES} MINUTES")
    ).drop("_max_seen")


def _window_cols(minutes_col: str) -> list[F.Column]:
    start = tumbling_start_by(F.col("event_time"), F.col(minutes_col))
    return [
        start.alias("window_start"),
        F.timestamp_seconds(F.unix_seconds(start) + F.col(minutes_col).cast("long") * 60).alias("window_end"),
    ]


def window_assignments(watermarked: DataFrame, minutes: tuple[int, ...] = WINDOW_LENGTHS) -> DataFrame:
    """One row per reading and window length, with its window and whether the
    window was still open when the reading arrived (``counted``)."""
    lengths = F.array(*[F.lit(m) for m in minutes])
    d = watermarked.withColumn("window_minutes", F.explode(lengths))
    d = d.select("*", *_window_cols("window_minutes"))
    counted = F.col("watermark").isNull() | (F.col("window_end") > F.col("watermark"))
    return d.withColumn("counted", counted)


def task_count(written: DataFrame) -> int:
    """How many tasks to deal the rows of a written table to, so that none has to spill what it sorts.

    Shuffled readings are small, but take many times that room once they are sorted and
    written out per metric or sample, so the tasks follow from rows and not from bytes shuffled.
    """
    return max(written.sparkSession.sparkContext.defaultParallelism, written.count() // READINGS_PER_TASK + 1)


def by_span(readings: DataFrame, tasks: int | None = None) -> DataFrame:
    """Readings with their ``span``, and each sensor's readings of a span in one of ``tasks`` tasks.

    All metrics of these readings can then be computed where they are, so what is
    shuffled is one row per reading and not one per reading and metric.
    """
    d = readings.withColumn("span", F.floor(F.unix_seconds("event_time") / (60 * SPAN_MINUTES)))
    return d.repartition(tasks, "sensor_id", "span") if tasks else d.repartition("sensor_id", "span")


def closings(timed: DataFrame) -> DataFrame:
    """Where in stream order windows close: per ``window_end`` the ``broker_time`` and
    ``msg_id`` of the first reading from that end plus the allowed lateness or later.

    Windows end at whole minutes, so the first reading of each minute of event time
    is enough. The one task that orders these has a few rows per minute, however many readings.
    """
    place = F.expr("unix_micros(broker_time) * 20000000000000000000BD + msg_id")  # stream order as one number
    firsts = timed.groupBy(F.floor(F.unix_seconds("event_time") / 60).alias("minute")).agg(
        F.min("broker_time").alias("broker_time"), F.min_by("msg_id", place).alias("msg_id")
    )
    end = lambda length: (F.floor(F.col("minute") / length) + 1) * length
    point = lambda minute, first, end: F.struct(minute.alias("minute"), first.alias("first"), end.alias("end"))
    none = F.lit(None)
    points = [point(F.col("minute"), F.struct(*STREAM_ORDER), none.cast("long"))]
    points += [point(end(m) + LATENESS_MINUTES, none, end(m)) for m in WINDOW_LENGTHS]
    later = Window.orderBy(F.desc("minute")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = firsts.select(F.inline(F.array(*points))).select("end", F.min("first").over(later).alias("first"))
    found = found.where("end IS NOT NULL AND first IS NOT NULL").dropDuplicates(["end"])
    return found.select(F.timestamp_seconds(F.col("end") * 60).alias("window_end"), "first.*")


def on_time(assigned: DataFrame, closed: DataFrame) -> DataFrame:
    """The rows of ``assigned`` whose window was still open when their reading arrived; ``closed`` is from ``closings``."""
    a, c = assigned.alias("a"), F.broadcast(closed.alias("c"))  # a few rows per hour of event time
    after = F.expr("a.broker_time > c.broker_time OR a.broker_time = c.broker_time AND a.msg_id > c.msg_id")
    return a.join(c, (F.col("a.window_end") == F.col("c.window_end")) & after, "left_anti")


def metric_assignments(readings: DataFrame, metric: str | None = None) -> DataFrame:
    """One row per reading and metric it feeds, with the metric's window; of ``metric`` only, if it's given."""
    specs = [spec for spec in METRICS if metric in (None, spec[0])]
    names = ("metric", "window_minutes", "high_only")
    if metric:  # as literals, what other metrics need is never computed
        d = readings.select("*", *[F.lit(v).alias(k) for k, v in zip(names, specs[0])])
    else:
        specs = [F.struct(*[F.lit(v).alias(k) for k, v in zip(names, spec)]) for spec in specs]
        d = readings.select("*", F.inline(F.array(*specs)))
    d = d.where(~F.col("high_only") | (F.col("congestion_level") == F.lit("HIGH"))).drop("high_only")
    return d.select("*", *_window_cols("window_minutes"))


def counted(raw: DataFrame, assign: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``assign`` gives for timed readings with their window, as far as the stream counts them.

    Valid readings that come from messages are written once to the shared checkpoint
    folder, by column, as lateness and metrics both read them. Copies of a reading share its span
    and never come before it, so they are found after the shuffle that the metrics
    need, and don't matter for when a window closes.
    """
    if "value" not in raw.columns:
        return on_time(assign(by_span(raw, task_count(raw))), closings(raw))
    path = scratch_path(raw.sparkSession, "readings")
    # The event time stands for the text that it was parsed from.
    validate(decode(raw)).drop("timestamp").where(F.col("event_time").isNotNull()).write.parquet(path)
    valid = raw.sparkSession.read.parquet(path)
    first = first_per_key(by_span(valid, task_count(valid)), ["sensor_id", "span", "event_time"], STREAM_ORDER)
    return on_time(assign(first), closings(valid))


def counted_assignments(raw: DataFrame, metric: str | None = None) -> DataFrame:
    """``metric_assignments`` of the readings that the stream counts, dealt ``by_span``."""
    return counted(raw, lambda d: metric_assignments(d, metric))


def late_rows(raw: DataFrame) -> DataFrame:
    """Readings the 10-minute watermark excludes, per window length."""
    a = window_assignments(with_watermark(raw))
    return a.where(~F.col("counted")).select(
        "msg_id",
        F.col("window_minutes").cast("int").alias("window_minutes"),
        "sensor_id",
        "event_time",
        "window_end",
        "watermark",
    )


def traffic_late_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean readings excluded as late, per window length."""
    return late_rows(readings(spark, base_dir))


def counted_rows(raw: DataFrame, minutes: int) -> DataFrame:
    """Readings counted for window length ``minutes``, with their window."""
    return counted(raw, lambda d: d.withColumn("window_minutes", F.lit(minutes)).select("*", *_window_cols("window_minutes")))


# ---------------------------------------------------------------- window metrics

_KEY = ("sensor_id", "window_start", "window_end")


def _speed() -> F.Column:
    return F.col("average_speed").cast("double")


def volume(counted: DataFrame) -> DataFrame:
    return counted.groupBy(*_KEY).agg(F.sum("vehicle_count").cast("long").alias("total_count"))


def avg_speed(counted: DataFrame) -> DataFrame:
    return counted.groupBy(*_KEY).agg(F.avg(_speed()).alias("avg_speed"))


def congestion(counted: DataFrame) -> DataFrame:
    high = counted.where(F.col("congestion_level") == F.lit("HIGH"))
    return high.groupBy(*_KEY).agg(
        F.sum("vehicle_count").cast("long").alias("high_count"),
        F.count(F.lit(1)).alias("high_events"),
    )


def speed_range(counted: DataFrame) -> DataFrame:
    return counted.groupBy(*_KEY).agg(
        F.max(_speed()).alias("max_speed"), F.min(_speed()).alias("min_speed")
    )


def speed_drop(ranges: DataFrame) -> DataFrame:
    ratio = relative_drop("max_speed", "min_speed")
    return ranges.select(*_KEY, threshold_or_zero(ratio, DROP_THRESHOLD).alias("drop_ratio"))


def volume_5m(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total vehicles per sensor in each five-minute tumbling window."""
    return volume(counted_rows(readings(spark, base_dir), 5))


def avg_speed_10m(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean reported speed per sensor in each ten-minute window."""
    return avg_speed(counted_rows(readings(spark, base_dir), 10))


def congestion_5m(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicles on HIGH readings per sensor and five-minute window, and how many."""
    return congestion(counted_rows(readings(spark, base_dir), 5))


def speed_range_2m(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest and lowest speed per sensor in each two-minute window."""
    return speed_range(counted_rows(readings(spark, base_dir), 2))


def speed_drop_alert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-minute windows whose speed spread reaches half the top speed."""
    return speed_drop(speed_range(counted_rows(readings(spark, base_dir), 2)))


def busiest_30m(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total vehicles per sensor in each thirty-minute window."""
    return volume(counted_rows(readings(spark, base_dir), 30))


def _metric_value(metric_rows: DataFrame) -> DataFrame:
    """Aggregate metric assignments, dealt ``by_span``, to one value per metric, sensor and window."""
    speed = _speed()
    agg = metric_rows.groupBy("span", "metric", *_KEY).agg(
        F.sum("vehicle_count").cast("double").alias("_sum"),
        F.avg(speed).alias("_avg"),
        F.max(speed).alias("_max"),
        F.min(speed).alias("_min"),
        F.count(F.lit(1)).alias("events"),
    )
    return agg.select("metric", *_KEY, metric_value().alias("value"), "events")


def metric_value() -> F.Column:
    """The value of the row's ``metric`` from its sum, mean, maximum and minimum."""
    drop = threshold_or_zero(relative_drop("_max", "_min"), DROP_THRESHOLD)
    return (
        F.when(F.col("metric") == "avg_speed_10m", F.col("_avg"))
        .when(F.col("metric") == "speed_drop_alert", drop)
        .otherwise(F.col("_sum"))
    )


def window_metrics_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """All five metrics over the full history, every timed reading counted."""
    rows = metric_assignments(by_span(timed_readings(readings(spark, base_dir))))
    return _metric_value(rows)


def window_metric_results(raw: DataFrame) -> DataFrame:
    """All five metrics over the readings the stream counts, long format."""
    rows = counted_assignments(raw)
    return _metric_value(rows)


def sensor_latest_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per metric and sensor, the value of the window with the greatest end."""
    results = window_metric_results(readings(spark, base_dir))
    return latest_per_key(
        results, ["metric", "sensor_id"], "window_end", ["window_start", "window_end", "value"]
    )


# ---------------------------------------------------------------- gauges


def sample_slot(instant: str, step: int = SAMPLE_SECONDS) -> F.Column:
    """The first sampling instant at or after ``instant``."""
    return F.timestamp_seconds(F.ceil(F.unix_micros(instant) / F.lit(step * 1_000_000)) * step)


def change_log(raw: DataFrame, step: int | None = None, metric: str | None = None) -> DataFrame:
    """One gauge update per counted reading and metric it feeds.

    The value is the metric of the reading's window over the counted readings
    up to and including it, i.e. what the live gauge showed after the trigger
    that carried the reading.

    With ``step``, updates that a sample every ``step`` seconds can't see are left
    out: those followed by another one of their window before the next sample.
    With ``metric``, only that gauge's updates are computed.
    """
    rows = counted_assignments(raw, metric)
    order = Window.partitionBy("span", "metric", "sensor_id", "window_start").orderBy(*STREAM_ORDER)
    w = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    speed = _speed()
    running = rows.select(
        "msg_id",
        "metric",
        "sensor_id",
        "window_start",
        "window_end",
        F.col("broker_time").alias("updated_at"),
        F.sum("vehicle_count").over(w).cast("double").alias("_sum"),
        F.avg(speed).over(w).alias("_avg"),
        F.max(speed).over(w).alias("_max"),
        F.min(speed).over(w).alias("_min"),
        F.lead("broker_time").over(order).alias("_next"),
    )
    if step:
        running = running.where(F.col("_next").isNull() | (sample_slot("_next", step) > sample_slot("updated_at", step)))
    return running.select(
        "msg_id", "metric", "sensor_id", "window_start", "window_end",
        metric_value().alias("value"), "updated_at",
    )


def gauge_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log of gauge updates that the monitor writes as it reads the landed topic, one entry per update."""
    from tessera.streaming.monitor import landed_change_log

    return landed_change_log(spark, os.path.join(base_dir, "traffic_messages.parque[t]")).drop("batch_id").select(
        "msg_id", "metric", "sensor_id", "window_start", "window_end", "value", "updated_at"
    )


def gauge_state(raw: DataFrame) -> DataFrame:
    """Current gauge per metric and sensor: the value set by the sensor's last
    counted reading for that metric, with that reading's window.

    That reading is the last one of its window for the sensor, so its value is
    the window's final metric: take the window of the last reading per gauge
    (an aggregate, no ranking window over a whole gauge) and join the metric.
    """
    rows = counted_assignments(raw)
    order = F.struct(*[F.col(c) for c in STREAM_ORDER])
    last = rows.groupBy("metric", "sensor_id").agg(
        F.max_by(F.col("window_start"), order).alias("window_start")
    )
    values = _metric_value(rows).drop("events")
    return values.join(last, ["metric", "sensor_id", "window_start"], "left_semi").select(
        "metric", "sensor_id", "window_start", "window_end", "value"
    )


def sensor_gauge_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sensor's current value of the five gauges, from the monitor's log."""
    return traffic_monitor_stream(spark, base_dir)


def traffic_monitor_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final gauge state of the monitoring job, run as a stream over the landed topic."""
    from tessera.streaming.monitor import landed_gauge_state

    return landed_gauge_state(spark, os.path.join(base_dir, "traffic_messages.parque[t]"))


def last_sample_second(raw: DataFrame, step: int = SAMPLE_SECONDS) -> int:
    """Epoch second of the last sampling instant at or before the newest arrival.

    One scalar aggregate; the only value brought to the driver.
    """
    micros = F.max(F.unix_micros("broker_time"))
    return int(raw.agg(F.floor(micros / F.lit(step * 1_000_000)) * step).first()[0] or 0)  # 0 without messages


def sample_runs(log: DataFrame, last_second: int, step: int = SAMPLE_SECONDS) -> DataFrame:
    """Every gauge sampled every ``step`` seconds up to ``last_second``, as runs of equal samples.

    A run holds the samples from ``sample_time`` to ``stop``, between two updates.
    """
    gauge = Window.partitionBy("metric", "sensor_id").orderBy("updated_at", "msg_id")
    last = F.timestamp_seconds(F.lit(last_second))
    before_next = F.lead(sample_slot("updated_at", step)).over(gauge) - F.expr(f"INTERVAL {step} SECONDS")
    runs = log.select(
        "metric",
        "sensor_id",
        sample_slot("updated_at", step).alias("sample_time"),
        F.least(F.coalesce(before_next, last), last).alias("stop"),
        "value",
    )
    return runs.where(F.col("sample_time") <= F.col("stop"))


def scrape_samples(log: DataFrame, last_second: int, step: int = SAMPLE_SECONDS) -> DataFrame:
    """Sample every gauge every ``step`` seconds, carrying its last value forward.

    Each update lives until the gauge's next one and is expanded onto the
    sampling grid up to ``last_second``.
    """
    instants = F.sequence("sample_time", "stop", F.expr(f"INTERVAL {step} SECONDS"))
    return sample_runs(log, last_second, step).select("metric", "sensor_id", F.explode(instants).alias("sample_time"), "value")


def _seen_log(spark: SparkSession, base_dir: str, metric: str | None = None) -> tuple[DataFrame, int]:
    """The gauge updates that samples see, and the second of the last sample."""
    landed = read_table(spark, base_dir, "traffic_messages")
    log = change_log(readings(spark, base_dir), SAMPLE_SECONDS, metric)
    gauge = ["sensor_id"] if metric else ["metric", "sensor_id"]
    return log.repartition(task_count(landed), *gauge), last_sample_second(landed)


def gauge_scrape_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every gauge sampled every 15 seconds of arrival time."""
    return scrape_samples(*_seen_log(spark, base_dir))


# ---------------------------------------------------------------- dashboard


def trailing(series: DataFrame, seconds: int, how: str, step: int = SAMPLE_SECONDS) -> DataFrame:
    """Per gauge, ``how`` ('sum' or 'avg') of its samples in ``(t - seconds, t]``.

    ``series`` has samples, or with a column ``stop`` runs of equal ones. Gauges
    have a sample at every ``step`` from their first instant on, without gaps, so
    the window is the last ``n = seconds // step`` samples.

    Series are cut into blocks of ``n``; a window is the end of one block and the
    start of the next. While neither the newest sample's run nor that of the sample
    which left last changes, the sum follows from these two runs and the sums
    between them. So only runs are shuffled and sorted, samples are written out at
    the end, and an extreme value touches only the windows that hold it.
    """
    n = seconds // step
    keys = [c for c in ("metric", "sensor_id") if c in series.columns]
    place = lambda instant: F.floor(F.unix_seconds(instant) / step)
    first, last = place("sample_time"), place("stop" if "stop" in series.columns else "sample_time")
    runs = series.select(*keys, "value", first.alias("first"), last.alias("last"))
    runs = runs.withColumn("block", F.explode(F.sequence(F.floor(F.col("first") / n), F.floor(F.col("last") / n))))
    start, end = F.greatest("first", F.col("block") * n), F.least("last", F.col("block") * n + n - 1)
    # A run enters the window in its own block; ``past`` says that it leaves, n samples later.
    turns = [
        F.struct((F.col("block") + k).alias("block"), (start + k * n).alias("at"), (end + k * n).alias("until"), F.lit(bool(k)).alias("past"))
        for k in (0, 1)
    ]
    turns = runs.select(*keys, "value", F.explode(F.array(*turns)).alias("_t")).select(*keys, "value", "_t.*")

    order = Window.partitionBy(*keys, "block").orderBy("at")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.col("value") * (F.col("until") - F.col("at") + 1)
    turns = turns.select(
        "*",
        F.sum(F.when(~F.col("past"), total)).over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("entered"),
        F.sum(F.when(F.col("past"), total)).over(order.rowsBetween(1, Window.unboundedFollowing)).alias("staying"),
        F.min(F.when(F.col("past"), F.col("at") - n).otherwise(F.col("at"))).over(whole).alias("oldest"),
        F.lead("at").over(order).alias("next"),
    )
    newest = F.when(~F.col("past"), F.struct("at", "until", "value", "entered"))
    leaving = F.when(F.col("past"), F.struct("until", "value"))
    turns = turns.select(
        *keys, "at", "next", "oldest", "staying",
        F.last(newest, True).over(so_far).alias("new"), F.last(leaving, True).over(so_far).alias("old"),
    )
    until = F.least(F.col("next") - 1, F.col("new.until"))
    spans = turns.where(F.col("new").isNotNull() & (F.col("at") <= until)).withColumn("t", F.explode(F.sequence("at", until)))
    t, none = F.col("t"), F.lit(0.0)
    value = F.coalesce("new.entered", none) + F.col("new.value") * (t - F.col("new.at") + 1)
    value = value + F.coalesce("staying", none) + F.coalesce(F.col("old.value") * (F.col("old.until") - t), none)
    if how == "avg":
        value = value / F.least(t - F.col("oldest") + 1, F.lit(n))
    return spans.select(*keys, F.timestamp_seconds(t * step).alias("sample_time"), value.alias("value"))


def _panel(runs: DataFrame, metric: str, seconds: int, how: str) -> DataFrame:
    return trailing(runs.where(F.col("metric") == metric), seconds, how).drop("metric")


def _runs(spark: SparkSession, base_dir: str, metric: str | None = None) -> DataFrame:
    return sample_runs(*_seen_log(spark, base_dir, metric))


def dashboard_volume_5m(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume panel: trailing five-minute sum of the sampled volume gauge."""
    return _panel(_runs(spark, base_dir, "volume_5m"), "volume_5m", 300, "sum")


def dashboard_congestion_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heatmap panel: trailing five-minute sum of the sampled congestion gauge."""
    return _panel(_runs(spark, base_dir, "congestion_5m"), "congestion_5m", 300, "sum")


def dashboard_speed_10m(spark: SparkSession, base_dir: str) -> DataFrame:
    """Speed panel: trailing ten-minute mean of the sampled speed gauge."""
    return _panel(_runs(spark, base_dir, "avg_speed_10m"), "avg_speed_10m", 600, "avg")


def top_per_instant(scores: DataFrame, k: int = 3) -> DataFrame:
    """At each instant, the ``k`` sensors with the greatest score, ties by id."""
    w = Window.partitionBy("sample_time").orderBy(F.col("score").desc(), F.col("sensor_id").asc())
    ranked = scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("sample_time", F.col("rank").cast("int"), "sensor_id", "score")


def dashboard_busiest_top3(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leaderboard panel: the three busiest sensors at every sample instant."""
    sums = _panel(_runs(spark, base_dir, "busiest_30m"), "busiest_30m", 1800, "sum").withColumnRenamed("value", "score")
    return top_per_instant(sums, 3)


def busiest_leaderboard(spark: SparkSession, base_dir: str, instant_second: int | None = None) -> DataFrame:
    """The leaderboard table at one instant, by default the last sample instant.

    A gauge is sampled at every instant from its first one on, so the sensors
    shown are those with a sample in the 30 minutes before the instant, and only
    these samples are summed.
    """
    if instant_second is None:
        instant_second = last_sample_second(read_table(spark, base_dir, "traffic_messages"))
    log = change_log(readings(spark, base_dir), SAMPLE_SECONDS, "busiest_30m")
    log = log.where(F.col("updated_at") <= F.timestamp_seconds(F.lit(instant_second)))
    recent = scrape_samples(log, instant_second).where(F.col("sample_time") > F.timestamp_seconds(F.lit(instant_second - 1800)))
    sums = recent.groupBy("sensor_id").agg(F.sum("value").alias("vehicle_count"))
    top = sums.orderBy(F.desc("vehicle_count"), "sensor_id").limit(3)
    return top.select(F.col("sensor_id").alias("sensor_name"), "vehicle_count")


def traffic_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """All four panels in one long table: panel, sensor, instant, rank, value."""
    # The four panels share the clean readings, which are written once, and Spark reuses what it has shuffled.
    runs = _runs(spark, base_dir)
    volume_panel = _panel(runs, "volume_5m", 300, "sum")
    heat_panel = _panel(runs, "congestion_5m", 300, "sum")
    speed_panel = _panel(runs, "avg_speed_10m", 600, "avg")
    busy = _panel(runs, "busiest_30m", 1800, "sum")
    top = top_per_instant(busy.withColumnRenamed("value", "score"), 3)

    def panel(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("panel"), "sensor_id", "sample_time",
                         F.lit(None).cast("int").alias("rank"), "value")

    return (
        panel(volume_panel, "volume")
        .unionByName(panel(heat_panel, "congestion_heatmap"))
        .unionByName(panel(speed_panel, "mean_speed"))
        .unionByName(top.select(F.lit("busiest").alias("panel"), "sensor_id", "sample_time", "rank",
                                F.col("score").alias("value")))
    )


# ---------------------------------------------------------------- data quality


# What becomes of a message: not UTF-8 JSON with any known field, failed validation, a later copy of a clean
# reading, an event time that doesn't parse, dropped by the watermark for five-minute windows, or counted there.
OUTCOMES = ("undecodable", "invalid", "duplicate", "untimed", "late_5m", "counted_5m")


def _tally(rows: DataFrame, **amounts: F.Column) -> DataFrame:
    """Per arrival date and sensor the sums of ``amounts``; the other numbers are zero."""
    sums = [F.sum(amounts.get(k, F.lit(0)).cast("long")).alias(k) for k in ("messages", *OUTCOMES)]
    return rows.groupBy(F.to_date("broker_time").alias("arrival_date"), "sensor_id").agg(*sums)


def outcome_counts(decoded: DataFrame) -> DataFrame:
    """Per arrival date and sensor the messages and how many had each outcome.

    ``decoded`` and the clean readings are each read more than once, so both should be written tables. Numbers are added
    up per sensor and never joined by message: copies are the valid messages that are no clean reading.
    """
    valid = F.coalesce(validity(), F.lit(False))
    fields = [F.col(f).isNull() for f in MESSAGE_SCHEMA.fieldNames()]
    empty = reduce(lambda a, b: a & b, fields)
    clean = deduplicate(validate(decoded)).checkpoint()
    windows = window_assignments(with_watermark(clean.where(F.col("event_time").isNotNull())), (5,))
    parts = _tally(decoded, messages=F.lit(1), undecodable=empty, invalid=~empty & ~valid, duplicate=valid)
    parts = parts.union(_tally(clean, duplicate=F.lit(-1), untimed=F.col("event_time").isNull()))
    parts = parts.union(_tally(windows, late_5m=~F.col("counted"), counted_5m=F.col("counted")))
    return parts.groupBy("arrival_date", "sensor_id").agg(*[F.sum(k).alias(k) for k in ("messages", *OUTCOMES)])


def sensor_data_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival date and decoded sensor id: messages and what became of
    them, so a feed's rejects, copies and lateness show day by day."""
    checkpoint_root(spark)
    return outcome_counts(decode(messages(spark, base_dir)).checkpoint())


# ---------------------------------------------------------------- outputs


def traffic_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column profile of the clean readings."""
    clean = clean_readings(messages(spark, base_dir)).select(
        "sensor_id",
        "vehicle_count",
        F.col("average_speed").cast("double").alias("average_speed"),
        "congestion_level",
    )
    return describe_columns(clean, materialize=True)


def sensor_speed_profile_approx(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per sensor: exact count, mean, min and max; approximate speed quartiles."""
    clean = clean_readings(messages(spark, base_dir))
    s = F.col("average_speed").cast("double")
    q = F.percentile_approx(s, [0.25, 0.5, 0.75], accuracy)
    return clean.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(s).alias("mean"),
        F.min(s).alias("min"),
        q.alias("_q"),
        F.max(s).alias("max"),
    ).select("sensor_id", "n", "mean", "min", F.col("_q")[0].alias("p25"),
             F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"), "max")


def publish_json(readings: DataFrame) -> DataFrame:
    """One keyless UTF-8 JSON message per reading, event time to the second."""
    body = F.struct(
        "sensor_id",
        F.date_format("event_time", EVENT_TIME_FORMAT).alias("timestamp"),
        "vehicle_count",
        "average_speed",
        "congestion_level",
    )
    return readings.select("msg_id", F.lit(None).cast("binary").alias("key"), F.to_json(body).alias("value"))


def traffic_publish_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean readings as JSON messages, published to a text folder under the shared scratch folder."""
    found = publish_json(timed_readings(readings(spark, base_dir)))
    write_messages(found, scratch_path(spark, "published"))
    return found.select("msg_id", "value")


# What a log line says about a gauge's value.
LOG_TEXTS = {
    "volume_5m": "%s vehicles in 5 minutes",
    "avg_speed_10m": "mean speed %s over 10 minutes",
    "congestion_5m": "%s vehicles in heavy traffic within 5 minutes",
    "speed_drop_alert": "speeds differ by %s percent within 2 minutes",
    "busiest_30m": "%s vehicles in 30 minutes",
}


def log_lines(log: DataFrame) -> DataFrame:
    """One readable line per gauge update; alerts only when the value isn't zero."""
    metric, value = F.col("metric"), F.col("value")
    shown = F.when(metric == "avg_speed_10m", value.cast("string")).when(
        metric == "speed_drop_alert", F.format_string("%.1f", value * 100)
    ).otherwise(value.cast("long").cast("string"))
    text = F.lit(None).cast("string")
    for name, words in LOG_TEXTS.items():
        text = F.when(metric == name, F.format_string(words, shown)).otherwise(text)
    return log.where((metric != "speed_drop_alert") | (value != 0)).select(
        "msg_id", "metric", "sensor_id", "updated_at", F.concat_ws(": ", "sensor_id", text).alias("line")
    )


def metric_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The job's console lines for every gauge update."""
    return log_lines(change_log(readings(spark, base_dir)))
