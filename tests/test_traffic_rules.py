"""Small hand-made message sequences for the traffic rules.

All sensor messages below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.ordered import exclusive_running_max
from tessera.plans import traffic

BASE = dt.datetime(2024, 3, 4, 0, 0, 0)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("broker_time", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)


def payload(sensor="S1", ts="2024-03-04T00:01:00", count=5, speed=50.0, level="LOW", **extra) -> bytes:
    body = {"sensor_id": sensor, "timestamp": ts, "vehicle_count": count, "average_speed": speed,
            "congestion_level": level}
    body.update(extra)
    return json.dumps(body).encode("utf-8")


def messages(spark, items):
    """items: (arrival second offset, payload bytes); msg_id is the position."""
    rows = [(i, BASE + dt.timedelta(seconds=s), p) for i, (s, p) in enumerate(items)]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def at(minute, second=0):
    return (BASE + dt.timedelta(minutes=minute, seconds=second)).strftime("%Y-%m-%dT%H:%M:%S")


def test_late_readings_follow_the_per_trigger_watermark(spark):
    items = [
        (60, payload(ts=at(1), count=1)),
        (1500, payload(ts=at(25), count=2)),
        (1560, payload(ts=at(26), count=4)),
        (1561, payload(ts=at(2), count=8)),
        (1562, payload(ts=at(1), count=1)),  # exact copy of the first reading
        (1563, payload(ts=at(19), count=16)),
    ]
    raw = messages(spark, items)
    five = {r.window_start.minute: r.total_count for r in traffic.volume(traffic.counted_rows(raw, 5)).collect()}
    assert five == {0: 1, 25: 6, 15: 16}
    thirty = traffic.volume(traffic.counted_rows(raw, 30)).collect()
    assert [(r.window_start.minute, r.total_count) for r in thirty] == [(0, 31)]
    late = traffic.late_rows(raw).where("window_minutes = 5").collect()
    assert [(r.msg_id, r.watermark) for r in late] == [(3, BASE + dt.timedelta(minutes=16))]


def test_congestion_sums_vehicles_and_counts_readings(spark):
    raw = messages(spark, [(1, payload(ts=at(1), count=10, level="HIGH")),
                           (2, payload(ts=at(2), count=20, level="HIGH")),
                           (3, payload(ts=at(3), count=99, level="High ")),
                           (4, payload(ts=at(4), count=7, level="high"))])
    rows = traffic.congestion(traffic.counted_rows(raw, 5)).collect()
    assert [(r.high_count, r.high_events) for r in rows] == [(30, 2)]


def test_invalid_copy_never_displaces_a_valid_reading(spark):
    raw = messages(spark, [(1, payload(ts=at(1), count=-1)), (2, payload(ts=at(1), count=3))])
    clean = traffic.clean_readings(raw).collect()
    assert [(r.msg_id, r.vehicle_count) for r in clean] == [(1, 3)]


def test_first_arrival_wins_even_with_other_numbers(spark):
    raw = messages(spark, [(5, payload(ts=at(1), count=4)), (1, payload(ts=at(1), count=9)),
                           (1, payload(ts=at(1), count=2))])
    clean = traffic.clean_readings(raw).collect()
    assert [(r.msg_id, r.vehicle_count) for r in clean] == [(1, 9)]


@pytest.mark.parametrize(
    "speeds,expected",
    [((60.0, 30.0), 0.5), ((30.0, 60.0), 0.5), ((60.0, 31.0), 0.0), ((60.0,), 0.0)],
)
def test_speed_drop_ignores_direction_and_fires_at_half(spark, speeds, expected):
    raw = messages(spark, [(i + 1, payload(ts=at(0, 10 + i), speed=s)) for i, s in enumerate(speeds)])
    rows = traffic.speed_drop(traffic.speed_range(traffic.counted_rows(raw, 2))).collect()
    assert [r.drop_ratio for r in rows] == [expected]


def test_bad_payloads_are_dropped_without_error(spark):
    items = [
        (1, b'{"sensor_id": "S1", "timestamp": "2024-03-04T00:01'),
        (2, payload(ts=at(1, 1), count="3")),
        (3, payload(ts=at(1, 2), count=-1)),
        (4, payload(ts=at(1, 3), speed=0)),
        (5, b'{"sensor_id": "S1", "timestamp": "2024-03-04T00:01:04", "vehicle_count": 1, "average_speed": NaN}'),
        (6, payload(ts="yesterday", count=1)),
        (7, payload(ts=at(1, 6), count=0)),
        (8, b'\xff\xfe\x00junk'),
        (9, payload(ts=at(1, 8) + "Z")),
        (10, payload(ts=at(1, 9), count=1.5)),
        (11, payload(ts=at(1, 10), count=2, unknown="x" * 3000)),
    ]
    raw = messages(spark, items)
    decoded = {r.msg_id: r for r in traffic.decode(raw).collect()}
    assert decoded[0].sensor_id is None and decoded[7].sensor_id is None
    assert decoded[1].vehicle_count is None and decoded[1].sensor_id == "S1"
    assert decoded[5].event_time is None and decoded[8].event_time is None
    valid = sorted(r.msg_id for r in traffic.validate(traffic.decode(raw)).collect())
    assert valid == [5, 6, 8, 10]
    timed = sorted(r.msg_id for r in traffic.timed_readings(raw).collect())
    assert timed == [6, 10]


def test_speed_widens_from_32_bits(spark):
    raw = messages(spark, [(1, payload(speed=33.33))])
    row = traffic.avg_speed(traffic.counted_rows(raw, 10)).first()
    assert row.avg_speed == pytest.approx(33.33000183105469, abs=1e-12)


def test_reading_on_a_boundary_opens_the_next_window(spark):
    raw = messages(spark, [(1, payload(ts=at(5)))])
    row = traffic.volume(traffic.counted_rows(raw, 5)).first()
    assert row.window_start == BASE + dt.timedelta(minutes=5)


def test_gauge_state_can_move_back_to_an_older_window(spark):
    items = [
        (1, payload(ts=at(1), count=1)),
        (2, payload(ts=at(6), count=2)),
        (3, payload(ts=at(2), count=3)),
    ]
    state = {r.metric: r for r in traffic.gauge_state(messages(spark, items)).collect()}
    assert state["volume_5m"].window_start == BASE and state["volume_5m"].value == 4.0
    log = traffic.change_log(messages(spark, items)).where("metric = 'volume_5m'").orderBy("msg_id").collect()
    assert [r.value for r in log] == [1.0, 2.0, 4.0]


def test_fixed_gauge_trailing_sum_settles_at_twenty_samples(spark):
    log = spark.createDataFrame(
        [(0, "volume_5m", "S1", BASE, BASE, 10.0, BASE)],
        "msg_id long, metric string, sensor_id string, window_start timestamp, window_end timestamp, "
        "value double, updated_at timestamp",
    )
    last = int(pd.Timestamp(BASE + dt.timedelta(minutes=10)).tz_localize("UTC").timestamp())
    samples = traffic.scrape_samples(log, last)
    assert samples.count() == 41
    trailing = traffic.trailing(samples.drop("metric"), 300, "sum").orderBy("sample_time").collect()
    assert trailing[-1].value == 200.0 and trailing[0].value == 10.0


def test_samples_carry_the_last_update_forward(spark):
    t0 = BASE + dt.timedelta(seconds=7)
    log = spark.createDataFrame(
        [(0, "m", "S1", BASE, BASE, 1.0, t0), (1, "m", "S1", BASE, BASE, 2.0, t0),
         (2, "m", "S1", BASE, BASE, 3.0, t0 + dt.timedelta(seconds=20))],
        "msg_id long, metric string, sensor_id string, window_start timestamp, window_end timestamp, "
        "value double, updated_at timestamp",
    )
    last = int(pd.Timestamp(BASE + dt.timedelta(seconds=60)).tz_localize("UTC").timestamp())
    got = [(r.sample_time.second, r.value) for r in traffic.scrape_samples(log, last).orderBy("sample_time").collect()]
    assert got == [(15, 2.0), (30, 3.0), (45, 3.0), (0, 3.0)]


def test_exclusive_running_max_equals_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        t = BASE + dt.timedelta(seconds=rnd.randint(0, 7200), microseconds=rnd.choice([0, 0, 500]))
        rows.append((i, t, rnd.randint(0, 10_000) if rnd.random() > 0.1 else None))
    df = spark.createDataFrame(rows, "id long, t timestamp, v long")
    got = {r.id: r.prev for r in exclusive_running_max(df, "v", "t", "id", "prev").collect()}
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    best = None
    for i, _, v in ordered:
        assert got[i] == best
        if v is not None:
            best = v if best is None else max(best, v)


def test_published_json_reads_back(spark):
    raw = messages(spark, [(1, payload(speed=33.33, level=None, ts=at(3)))])
    row = traffic.publish_json(traffic.timed_readings(raw)).first()
    body = json.loads(row.value)
    assert row.key is None
    assert body["timestamp"] == at(3) and "congestion_level" not in body
    back = spark.createDataFrame([(row.value,)], "v string").select(
        F.from_json("v", traffic.MESSAGE_SCHEMA).alias("m")).first().m
    assert back.average_speed == pytest.approx(33.33, rel=1e-7)
