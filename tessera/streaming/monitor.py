"""The live traffic monitor as Structured Streaming queries.

``message_stream`` subscribes to the sensor topic (or replays landed message
files); ``start_monitor`` keeps the five window metrics in one query, so a
message is decoded and deduplicated once.  Every reading that a
metric counts is one gauge update in a change log, however many messages a
trigger carries.  The log has one Parquet partition per (metric, batch id),
written with dynamic partition overwrite, so a retried batch replaces its own
entries and never duplicates them.  The current gauge state and the sampled
series are derived from that log.

Rules, in order: decode, validate, keep the first reading per (sensor_id,
timestamp text) with unbounded state (a late first copy still suppresses later
copies), then judge lateness reading by reading: against the greatest event
time of all clean readings before it, not only HIGH ones, minus 10 minutes.
Between triggers the monitor keeps that event time and the running values of
open windows.  The keys of first readings are kept in RocksDB state stores, on
disk, so their number isn't bound by an executor's memory.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.ordered import latest_per_key
from tessera.plans.traffic import (
    LATENESS_MINUTES,
    SPAN_MINUTES,
    STREAM_ORDER,
    by_span,
    closings,
    decode,
    metric_assignments,
    metric_value,
    on_time,
    validity,
)
from tessera.session import scratch_path, use_utc

# Columns of landed sensor messages.
MESSAGE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("broker_time", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

LOG_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("metric", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

# What a metric keeps between triggers: a row per open window, and one without a sensor for the greatest event time.
STATE_SCHEMA = (
    "metric string, sensor_id string, window_start timestamp, window_end timestamp, vehicles long, readings long, speeds double, "
    "top double, low double, seen long, batch_id long, slot int"
)
_WINDOW = ("metric", "sensor_id", "window_start", "window_end")

# Where the keys of first readings are kept. All stores of an executor share one bounded memory; without a count of
# rows, which nothing here reads, a key is written without being looked up once more.
STATE_STORE = {
    "streaming__stateStore__providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "streaming__stateStore__rocksdb__boundedMemoryUsage": "true",
    "streaming__stateStore__rocksdb__trackTotalNumberOfRows": "false",
}


@contextmanager
def _settings(spark: SparkSession, **values: str) -> Iterator[None]:
    """Spark SQL settings that hold inside the block; ``__`` in a name stands for a dot."""
    names = {f"spark.sql.{k.replace('__', '.')}": v for k, v in values.items()}
    before = {name: spark.conf.get(name, None) for name in names}
    try:
        for name, value in names.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def message_stream(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    kafka_options: dict[str, str] | None = None,
) -> DataFrame:
    """Streaming messages with ``msg_id``, ``broker_time`` and ``value``.

    ``fmt='kafka'`` subscribes to topic ``source`` from the latest offsets,
    tolerating lost offsets; ``msg_id`` is then derived from partition and
    offset.  Otherwise ``source`` is a folder of landed message files.
    """
    if fmt == "kafka":
        opts = {"subscribe": source, "startingOffsets": "latest", "failOnDataLoss": "false"}
        opts.update(kafka_options or {})
        raw = spark.readStream.format("kafka").options(**opts).load()
        return raw.select(
            (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("msg_id"),
            F.col("timestamp").alias("broker_time"),
            "value",
        )
    reader = spark.readStream.schema(MESSAGE_TABLE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.format(fmt).load(source).select("msg_id", "broker_time", "value")


def first_readings(messages: DataFrame, bounded_state: bool = False) -> DataFrame:
    """Clean readings with an event time, each in the trigger that brings its key first.

    Of copies in one trigger the first in stream order stays.  By default the
    state holds every key ever seen; ``bounded_state=True`` evicts keys behind
    the watermark, but drops readings that are older than it.
    """
    readings = decode(messages).where(validity() & F.col("event_time").isNotNull())
    if bounded_state:
        readings = readings.withWatermark("event_time", f"{LATENESS_MINUTES} minutes")
    # The event time follows from the text; as part of the key it lets the watermark evict.
    keys = ["sensor_id", "timestamp", "event_time"]
    first = F.min(F.struct(*STREAM_ORDER, "vehicle_count", "average_speed", "congestion_level"))
    # The timestamp is one value per trigger, also when it is retried.
    found = readings.withColumn("_trigger", F.current_timestamp()).groupBy(*keys).agg(
        first.alias("_first"), F.min("_trigger").alias("_from"), F.max("_trigger").alias("_to")
    )
    return found.where(F.col("_from") == F.col("_to")).select(*keys, "_first.*")


def _running(rows: DataFrame) -> DataFrame:
    """The gauge update of each reading in ``rows``; rows without ``msg_id`` are what earlier triggers add to a window."""
    so_far = Window.partitionBy("span", *_WINDOW).orderBy("updated_at", "msg_id").rowsBetween(Window.unboundedPreceding, 0)
    running = rows.select(
        "msg_id", *_WINDOW, "updated_at",
        F.sum("vehicles").over(so_far).cast("double").alias("_sum"),
        (F.sum("speeds").over(so_far) / F.sum("readings").over(so_far)).alias("_avg"),
        F.max("top").over(so_far).alias("_max"),
        F.min("low").over(so_far).alias("_min"),
    )
    return running.where(F.col("msg_id").isNotNull()).select(
        "msg_id", *_WINDOW, metric_value().alias("value"), "updated_at"
    )


def _measures(rows: DataFrame) -> DataFrame:
    """What each row of ``metric_assignments`` adds to its window."""
    speed = F.col("average_speed").cast("double")
    return rows.select(
        "msg_id", "span", *_WINDOW, F.col("broker_time").alias("updated_at"),
        F.col("vehicle_count").cast("long").alias("vehicles"), F.lit(1).cast("long").alias("readings"),
        speed.alias("speeds"), speed.alias("top"), speed.alias("low"),
    )


def log_writer(root: str, partitions: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink: each counted reading becomes a gauge update in ``root/log``.

    The state for the next trigger goes to ``root/state``, in two slots taken in
    turn: a retried batch finds the state it started from untouched.  Shuffles
    have up to ``partitions`` partitions, however few state stores the stream has.
    """
    log_root, state_root = os.path.join(root, "log"), os.path.join(root, "state")

    def append(rows: DataFrame, path: str, *parts: str) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)

    def write(batch: DataFrame, batch_id: int) -> None:
        # Held on disk, so that the state stores are read and written once; a trigger that loses a part of it is retried.
        batch = batch.localCheckpoint(storageLevel=StorageLevel.DISK_ONLY)
        with _settings(batch.sparkSession, shuffle__partitions=partitions, adaptive__enabled="true"):
            log(batch, batch_id)

    def log(batch: DataFrame, batch_id: int) -> None:
        spark, seen, carried = batch.sparkSession, None, None
        if batch_id:
            before = spark.read.schema(STATE_SCHEMA).parquet(state_root)
            before = before.where((F.col("slot") == (batch_id - 1) % 2) & (F.col("batch_id") < batch_id)).drop("slot", "batch_id")
            seen = before.agg(F.max("seen")).first()[0]
            span = F.floor(F.unix_seconds("window_start") / (60 * SPAN_MINUTES))
            carried = before.where(F.col("sensor_id").isNotNull()).drop("seen").withColumn("span", span)
        with_carried = lambda rows: rows.unionByName(carried, allowMissingColumns=True) if batch_id else rows
        newest = batch.agg(F.greatest(F.max(F.unix_micros("event_time")), F.lit(seen).cast("long"))).first()[0]
        lateness = F.expr(f"INTERVAL {LATENESS_MINUTES} MINUTES")
        instant = lambda micros: F.timestamp_micros(F.lit(micros).cast("long"))

        rows = metric_assignments(by_span(batch))
        if seen is not None:
            rows = rows.where(F.col("window_end") > instant(seen) - lateness)
        counted = with_carried(_measures(on_time(rows, closings(batch))))
        append(_running(counted).withColumn("batch_id", F.lit(batch_id).cast("long")), log_root, "metric", "batch_id")

        # No reading of a window that is still open was late.
        is_open = F.col("window_end") > instant(newest) - lateness
        recent = batch.where(F.col("event_time") > instant(newest) - lateness - F.expr(f"INTERVAL {SPAN_MINUTES} MINUTES"))
        rows = with_carried(_measures(metric_assignments(recent.withColumn("span", F.lit(None).cast("long"))))).where(is_open)
        sums = [F.sum(c).alias(c) for c in ("vehicles", "readings", "speeds")]
        windows = rows.groupBy(*_WINDOW).agg(*sums, F.max("top").alias("top"), F.min("low").alias("low"))
        state = windows.unionByName(spark.createDataFrame([(newest,)], "seen long"), allowMissingColumns=True)
        state = state.withColumn("batch_id", F.lit(batch_id).cast("long")).withColumn("slot", F.lit(batch_id % 2))
        append(state.coalesce(1), state_root, "slot")

    return write


def start_monitor(
    spark: SparkSession,
    messages: DataFrame,
    root: str,
    trigger: dict | None = None,
    bounded_state: bool = False,
    stores: int | None = None,
) -> StreamingQuery:
    """Start the monitor; the change log of all five metrics goes to ``root/log``.

    One query decodes and deduplicates each message once for all of them.  A
    first start deals its state to ``stores`` state stores, by default one per
    shuffle partition.
    """
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    writer = (
        first_readings(messages, bounded_state).writeStream.outputMode("update")
        .queryName("traffic_gauges")
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
        .foreachBatch(log_writer(root, partitions))
    )
    if trigger:
        writer = writer.trigger(**trigger)
    with _settings(spark, **STATE_STORE, shuffle__partitions=str(stores or partitions)):
        return writer.start()


def read_change_log(spark: SparkSession, root: str) -> DataFrame:
    """All gauge updates written so far."""
    return spark.read.schema(LOG_SCHEMA).parquet(os.path.join(root, "log"))


def gauge_state_from_log(log: DataFrame) -> DataFrame:
    """Current gauge per metric and sensor: the last update in stream order of the last trigger.

    The time of each gauge's last update is found first, so that whole updates are compared only among those of that time.
    """
    gauge = ["metric", "sensor_id"]
    times = log.groupBy(*gauge, "batch_id").agg(F.max("updated_at").alias("updated_at"))
    last = latest_per_key(times.withColumn("_order", F.struct("batch_id", "updated_at")), gauge, "_order", ["batch_id", "updated_at"])
    log = log.join(F.broadcast(last), [*gauge, "batch_id", "updated_at"], "left_semi")  # one row per gauge
    ordered = log.withColumn("_order", F.struct("batch_id", "updated_at", "msg_id"))
    return latest_per_key(ordered, ["metric", "sensor_id"], "_order", ["window_start", "window_end", "value"])


def landed_change_log(spark: SparkSession, source: str) -> DataFrame:
    """The change log that the monitor writes, to a folder under the shared checkpoint directory, when it has read the
    landed messages at ``source`` as a stream."""
    use_utc(spark)
    root = scratch_path(spark, "traffic-monitor")
    # Each state store commits files of its own, so one pass takes as many as run at once.
    stores = spark.sparkContext.defaultParallelism
    query = start_monitor(spark, message_stream(spark, source), root, trigger={"availableNow": True}, stores=stores)
    query.awaitTermination()
    return read_change_log(spark, root)


def landed_gauge_state(spark: SparkSession, source: str) -> DataFrame:
    """Gauge state after the monitor has read the landed messages at ``source``."""
    return gauge_state_from_log(landed_change_log(spark, source))
