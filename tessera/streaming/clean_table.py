"""Write clean readings once, as a day-partitioned table all metrics can read.

A restartable stream over the message source.  Each micro-batch keeps, per
(sensor_id, timestamp), the first message in stream order within the batch,
drops keys already written by earlier batches (only the event dates the batch
touches are read, by partition pruning), and writes its rows under
``event_date=/batch_id=`` with dynamic partition overwrite.  A batch retried
after a failure rewrites exactly its own partitions and ignores its own
earlier partial output, so the table holds every clean reading exactly once
whatever stops and restarts happen.

Written beside the landed messages, as ``clean_readings``, the table is what the
traffic metrics read instead of the messages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.ordered import first_per_key
from tessera.session import exists, scratch_path, spread, use_utc
from tessera.plans.traffic import CLEAN_TABLE, STREAM_ORDER, decode, validity
from tessera.streaming.monitor import message_stream

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("broker_time", T.TimestampType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("vehicle_count", T.IntegerType()),
        T.StructField("average_speed", T.FloatType()),
        T.StructField("congestion_level", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

COLUMNS = ("msg_id", "sensor_id", "event_time", "vehicle_count", "average_speed", "congestion_level", "event_date")


def _writer(spark: SparkSession, table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        readings = decode(spread(batch, spark, "msg_id")).where(validity() & F.col("event_time").isNotNull())
        first = first_per_key(readings, ["sensor_id", "timestamp"], STREAM_ORDER)
        first = first.withColumn("event_date", F.to_date("event_time")).persist()
        try:
            dates = [r[0] for r in first.select("event_date").distinct().collect()]
            if not dates:
                return
            fresh = first
            if exists(spark, table):
                seen = (
                    spark.read.schema(CLEAN_SCHEMA)
                    .parquet(table)
                    .where(F.col("event_date").isin(dates) & (F.col("batch_id") < batch_id))
                    .select("sensor_id", "event_time")
                )
                fresh = first.join(seen, ["sensor_id", "event_time"], "left_anti")
            (
                fresh.select("broker_time", *COLUMNS, F.lit(batch_id).cast("long").alias("batch_id"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("event_date", "batch_id")
                .parquet(table)
            )
        finally:
            first.unpersist()

    return write


def start_clean_table(
    spark: SparkSession,
    messages: DataFrame,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the stream writing clean readings to ``table``."""
    writer = (
        messages.writeStream.queryName("clean_readings")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_writer(spark, table))
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def read_clean_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(CLEAN_SCHEMA).parquet(table).select(*COLUMNS)


def write_clean_table(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the clean-table stream over the landed messages at ``source`` until
    all available input is processed, and return the table."""
    table = os.path.join(root, CLEAN_TABLE)
    query = start_clean_table(
        spark,
        message_stream(spark, source, max_files_per_trigger=max_files_per_trigger),
        table,
        os.path.join(root, "checkpoints", "clean_readings"),
    )
    query.awaitTermination()
    return read_clean_table(spark, table)


def traffic_clean_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean readings of the landed topic, written once by the restartable
    stream into a folder under the shared checkpoint directory."""
    use_utc(spark)
    source = os.path.join(base_dir, "traffic_messages.parque[t]")
    return write_clean_table(spark, source, scratch_path(spark, "clean-readings"))
