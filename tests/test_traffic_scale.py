"""What the traffic jobs shuffle grows with the messages, not with samples or metrics."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest

from tessera.plans import traffic


def above_shuffles(rows) -> str:
    """The part of the physical plan that runs after the last shuffle."""
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return re.split(r"\bExchange\b", plan)[0]


@pytest.mark.parametrize("panel", [
    traffic.traffic_dashboard,
    traffic.dashboard_speed_10m,
    traffic.dashboard_volume_5m,
    traffic.dashboard_congestion_heatmap,
])
def test_panels_write_samples_out_after_the_last_shuffle(spark, sf0001, panel):
    assert "explode(sequence(at" in above_shuffles(panel(spark, sf0001))


@pytest.mark.parametrize("job", [
    traffic.gauge_scrape_samples,
    traffic.sensor_latest_window,
    traffic.dashboard_busiest_top3,
])
def test_windows_are_computed_without_a_shuffle_per_metric(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(sensor_id" in plan
    assert not re.search(r"hashpartitioning\(metric#\d+, sensor_id#\d+, window_start", plan)


@pytest.mark.parametrize("job", [
    traffic.dashboard_speed_10m,
    traffic.dashboard_busiest_top3,
    traffic.gauge_scrape_samples,
    traffic.dashboard_volume_5m,
    traffic.sensor_latest_window,
    traffic.dashboard_congestion_heatmap,
])
def test_readings_are_shuffled_once_for_copies_lateness_and_metrics(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(_(fine|coarse)_bucket", plan)
    above = plan[: plan.rindex("Exchange hashpartitioning(sensor_id")]
    assert "min_by(struct" in above  # copies are found after that shuffle


@pytest.mark.parametrize("job, shuffles", [
    (traffic.dashboard_speed_10m, 2),
    (traffic.dashboard_busiest_top3, 2),
    (traffic.gauge_scrape_samples, 2),
    (traffic.dashboard_volume_5m, 2),
    (traffic.sensor_latest_window, 1),
    (traffic.dashboard_congestion_heatmap, 2),
])
def test_tasks_follow_from_the_number_of_readings(spark, sf0001, monkeypatch, job, shuffles):
    monkeypatch.setattr(traffic, "READINGS_PER_TASK", 100)
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    tasks = re.findall(r"Exchange hashpartitioning\([^()]*sensor_id#[^()]*, (\d+)\), REPARTITION_BY_NUM", plan)
    assert len(tasks) == shuffles and min(map(int, tasks)) > 30
    assert not re.search(r"hashpartitioning\(sensor_id#\d+, \d+\), ENSURE_REQUIREMENTS", plan)  # gauges aren't dealt twice


def test_windows_close_where_the_watermark_passes_them(spark):
    # Made-up readings: many arrive at one instant, and some have times far ahead or behind.
    rng, start = random.Random(3), dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    rows = []
    for k in range(3000):
        arrival = rng.randrange(0, 7200, 5)
        ahead = rng.choice([0] * 20 + [-700, -1500, -4000, -2000, 300, 601])
        rows.append((k, start + dt.timedelta(seconds=arrival), f"S{k % 5}", start + dt.timedelta(seconds=arrival + ahead)))
    timed = spark.createDataFrame(rows, "msg_id long, broker_time timestamp, sensor_id string, event_time timestamp")
    assigned = traffic.window_assignments(traffic.with_watermark(timed))
    want = {(r.msg_id, r.window_minutes) for r in assigned.where("counted").collect()}
    found = traffic.on_time(assigned.drop("watermark", "counted"), traffic.closings(timed))
    got = [(r.msg_id, r.window_minutes) for r in found.collect()]
    assert sorted(got) == sorted(want)
    assert len(want) < 4 * len(rows)
