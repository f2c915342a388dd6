"""Streaming jobs replayed from message files equal their batch definitions.

The sensor messages are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import io
import json
import os
import shutil
import tempfile
from contextlib import redirect_stdout

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.plans import traffic
from tessera.streaming import clean_table, monitor

BASE = dt.datetime(2024, 3, 4, 0, 0, 0, tzinfo=dt.timezone.utc)


def _payload(sensor, minute, second, count, speed, level="LOW"):
    ts = (BASE + dt.timedelta(minutes=minute, seconds=second)).strftime("%Y-%m-%dT%H:%M:%S")
    return json.dumps({"sensor_id": sensor, "timestamp": ts, "vehicle_count": count,
                       "average_speed": speed, "congestion_level": level}).encode()


def _sequence():
    """Arrival second and payload; includes a late reading, a copy and a junk message."""
    items = []
    for i in range(14):
        items.append((60 * i + 5, _payload("S1" if i % 3 else "S2", i, 0, i + 1, 30.0 + 5 * (i % 4),
                                           "HIGH" if i % 4 == 0 else "LOW")))
    items.append((60 * 14 + 6, _payload("S1", 1, 30, 7, 80.0, "HIGH")))   # late for short windows
    items.append((60 * 14 + 7, _payload("S1", 1, 0, 99, 10.0)))           # same key as an earlier reading
    items.append((60 * 14 + 8, b"{broken"))
    items.append((60 * 14 + 9, _payload("S2", 13, 40, 3, 15.0, "HIGH")))
    return items


def _write_files(folder, items, start=0):
    os.makedirs(folder, exist_ok=True)
    for k, (sec, body) in enumerate(items, start=start):
        table = pa.table({
            "msg_id": pa.array([k], pa.int64()),
            "topic": pa.array(["road_sensors"]),
            "kafka_partition": pa.array([0], pa.int32()),
            "kafka_offset": pa.array([k], pa.int64()),
            "broker_time": pa.array([BASE + dt.timedelta(seconds=sec)], pa.timestamp("us", tz="UTC")),
            "value": pa.array([body], pa.binary()),
        })
        path = os.path.join(folder, f"part-{k:05d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))


def plan_of(rows):
    with redirect_stdout(io.StringIO()) as plan:
        rows.explain()
    return plan.getvalue()


def _batch_messages(spark, items):
    rows = [(k, BASE + dt.timedelta(seconds=s), b) for k, (s, b) in enumerate(items)]
    return spark.createDataFrame(rows, "msg_id long, broker_time timestamp, value binary")


def test_monitor_one_message_per_trigger_equals_batch_state(spark):
    items = _sequence()
    root = tempfile.mkdtemp(prefix="run-monitor-")
    src = os.path.join(root, "messages")
    _write_files(src, items)
    stream = monitor.message_stream(spark, src, max_files_per_trigger=1)
    monitor.start_monitor(spark, stream, os.path.join(root, "job"), trigger={"availableNow": True}).awaitTermination()
    log = monitor.read_change_log(spark, os.path.join(root, "job"))
    state = {(r.metric, r.sensor_id): (r.window_start, r.value)
             for r in monitor.gauge_state_from_log(log).collect()}
    raw = _batch_messages(spark, items)
    expected = {(r.metric, r.sensor_id): (r.window_start, r.value) for r in traffic.gauge_state(raw).collect()}
    assert state == expected
    got_log = sorted((r.msg_id, r.metric, round(r.value, 9)) for r in log.collect())
    want_log = sorted((r.msg_id, r.metric, round(r.value, 9)) for r in traffic.change_log(raw).collect())
    assert got_log == want_log


@pytest.mark.parametrize("per_trigger", [7, None])
def test_monitor_logs_every_update_whatever_a_trigger_carries(spark, per_trigger):
    items = _sequence()
    items.insert(5, (items[4][0] + 1, _payload("S1", 4, 0, 50, 90.0, "HIGH")))  # a copy right after its first reading
    root = tempfile.mkdtemp(prefix="run-busy-")
    src, job = os.path.join(root, "messages"), os.path.join(root, "job")
    for start, stop in ((0, 10), (10, len(items))):
        _write_files(src, items[start:stop], start=start)
        stream = monitor.message_stream(spark, src, max_files_per_trigger=per_trigger)
        monitor.start_monitor(spark, stream, job, trigger={"availableNow": True}).awaitTermination()
    log, raw = monitor.read_change_log(spark, job), _batch_messages(spark, items)
    entries = lambda rows: sorted((r.metric, r.msg_id, r.sensor_id, r.window_start, round(r.value, 9)) for r in rows.collect())
    assert entries(log) == entries(traffic.change_log(raw))
    gauges = lambda rows: sorted((r.metric, r.sensor_id, r.window_start, round(r.value, 9)) for r in rows.collect())
    assert gauges(monitor.gauge_state_from_log(log)) == gauges(traffic.gauge_state(raw))


def test_metrics_read_the_clean_table_where_there_is_one(spark, sf0001, tmp_path):
    base = str(tmp_path)
    shutil.copy(os.path.join(sf0001, "traffic_messages.parquet"), base)
    jobs = [traffic.volume_5m, traffic.traffic_late_rows, traffic.sensor_latest_window, traffic.busiest_leaderboard]
    results = lambda: [sorted(map(str, job(spark, base).collect())) for job in jobs]
    assert "from_json" in plan_of(traffic.timed_readings(traffic.readings(spark, base)))
    before = results()
    clean_table.write_clean_table(spark, os.path.join(base, "traffic_messages.parque[t]"), base)
    assert "from_json" not in plan_of(traffic.timed_readings(traffic.readings(spark, base)))
    assert results() == before


def test_clean_table_survives_restart_and_batch_retry(spark):
    items = _sequence()
    root = tempfile.mkdtemp(prefix="run-clean-")
    src = os.path.join(root, "messages")
    _write_files(src, items[:9])
    first = clean_table.write_clean_table(spark, src, os.path.join(root, "job"), max_files_per_trigger=4)
    assert first.count() > 0
    _write_files(src, items[9:], start=9)
    table = clean_table.write_clean_table(spark, src, os.path.join(root, "job"), max_files_per_trigger=4)
    expected = traffic.timed_readings(_batch_messages(spark, items))
    got = sorted(r.msg_id for r in table.collect())
    assert got == sorted(r.msg_id for r in expected.collect())

    # Replaying an already written batch changes nothing.
    writer = clean_table._writer(spark, os.path.join(root, "job", "clean_readings"))
    replay = spark.read.parquet(os.path.join(src, "part-0000[0-3].parquet"))
    writer(replay, 0)
    again = clean_table.read_clean_table(spark, os.path.join(root, "job", "clean_readings"))
    assert sorted(r.msg_id for r in again.collect()) == got
    assert again.groupBy("msg_id").count().where(F.col("count") > 1).count() == 0


def test_monitor_resumes_from_checkpoints_after_a_stop(spark):
    items = _sequence()[:10]
    root = tempfile.mkdtemp(prefix="run-restart-")
    src = os.path.join(root, "messages")
    job = os.path.join(root, "job")
    _write_files(src, items[:6])
    monitor.start_monitor(spark, monitor.message_stream(spark, src, max_files_per_trigger=1), job,
                                   trigger={"availableNow": True}).awaitTermination()
    _write_files(src, items[6:], start=6)
    monitor.start_monitor(spark, monitor.message_stream(spark, src, max_files_per_trigger=1), job,
                                   trigger={"availableNow": True}).awaitTermination()
    log = monitor.read_change_log(spark, job)
    raw = _batch_messages(spark, items)
    got = sorted((r.msg_id, r.metric, round(r.value, 9)) for r in log.collect())
    want = sorted((r.msg_id, r.metric, round(r.value, 9)) for r in traffic.change_log(raw).collect())
    assert got == want


def test_monitor_keeps_its_keys_on_disk(spark, tmp_path):
    src, job = str(tmp_path / "messages"), str(tmp_path / "job")
    _write_files(src, _sequence()[:2])
    monitor.start_monitor(spark, monitor.message_stream(spark, src), job, trigger={"availableNow": True}).awaitTermination()
    with open(os.path.join(job, "checkpoint", "offsets", "0")) as offsets:
        assert "RocksDBStateStoreProvider" in offsets.read()


def test_state_stores_of_the_monitor_share_one_bounded_memory(spark, tmp_path, monkeypatch):
    found = []

    def look(batch, batch_id):
        found.append((batch.count(), batch.sparkSession.conf.get("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage", None)))

    monkeypatch.setattr(monitor, "log_writer", lambda *args: look)
    _write_files(str(tmp_path / "messages"), _sequence()[:2])
    stream = monitor.message_stream(spark, str(tmp_path / "messages"))
    monitor.start_monitor(spark, stream, str(tmp_path / "job"), trigger={"availableNow": True}).awaitTermination()
    assert found == [(2, "true")]


def test_monitor_does_not_deal_readings_by_arrival(spark, tmp_path, monkeypatch):
    plans = []
    keep = monitor._running
    monkeypatch.setattr(monitor, "_running", lambda rows: plans.append(plan_of(rows)) or keep(rows))
    _write_files(str(tmp_path / "messages"), _sequence()[:4])
    stream = monitor.message_stream(spark, str(tmp_path / "messages"))
    monitor.start_monitor(spark, stream, str(tmp_path / "job"), trigger={"availableNow": True}).awaitTermination()
    assert len(plans) == 1 and "_fine_bucket" not in plans[0]
