"""Reference SQL (DuckDB dialect) for the sensor reports, used by the tests."""

from tessera.plans.traffic_sql import TRAFFIC_DEDUP

SENSOR_GAP_REPORT = f"""
SELECT sensor_id, broker_time AS gap_start, stop AS gap_end, epoch_us(stop - broker_time) / 1e6 AS gap_seconds, last AS still_silent
FROM (
  SELECT sensor_id, broker_time, lead(broker_time) OVER w IS NULL AS last,
         coalesce(lead(broker_time) OVER w, (SELECT max(CAST(broker_time AS TIMESTAMP)) FROM traffic_messages)) AS stop
  FROM ({TRAFFIC_DEDUP}) WINDOW w AS (PARTITION BY sensor_id ORDER BY broker_time, msg_id)
) WHERE stop - broker_time > INTERVAL 10 MINUTE
"""

CONGESTION_EPISODES = f"""
WITH high AS (
  SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) AS start FROM ({TRAFFIC_DEDUP})
  WHERE event_time IS NOT NULL AND congestion_level = 'HIGH'
),
marked AS (
  SELECT *, CASE WHEN start <= lag(start) OVER (PARTITION BY sensor_id ORDER BY start) + INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS fresh
  FROM high
),
runs AS (SELECT *, sum(fresh) OVER (PARTITION BY sensor_id ORDER BY start RANGE UNBOUNDED PRECEDING) AS run FROM marked)
SELECT sensor_id, min(start) AS episode_start, max(start) + INTERVAL 5 MINUTE AS episode_end, count(DISTINCT start) AS windows,
       count(*) AS high_events, sum(vehicle_count) AS high_count, min(average_speed::DOUBLE) AS min_speed
FROM runs GROUP BY sensor_id, run
"""
