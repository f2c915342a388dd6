"""Reference SQL (DuckDB dialect) for the traffic jobs, used by the tests.

Each constant states what one job returns over the raw ``traffic_messages``
table, written independently of the Spark plan: a single-node window over the
whole stream order instead of the bucketed running maximum, DuckDB's JSON
functions instead of Spark's parser.  Timestamps are naive UTC.
"""

from tessera.plans.matches_sql import profile_sql

# Decoded messages: JSON fields checked by type, event time parsed strictly.
_DECODED = r"""
raw AS (
  SELECT msg_id, CAST(broker_time AS TIMESTAMP) AS broker_time,
         regexp_replace(try(decode(value)), ':\s*NaN', ':"NaN"', 'g') AS s
  FROM traffic_messages
),
parsed AS (
  SELECT msg_id, broker_time,
         CASE WHEN s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS j
  FROM raw
),
decoded AS (
  SELECT msg_id, broker_time,
    CASE WHEN json_type(j, '$.sensor_id') = 'VARCHAR' THEN j ->> '$.sensor_id' END AS sensor_id,
    CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN j ->> '$.timestamp' END AS "timestamp",
    CASE WHEN json_type(j, '$.vehicle_count') IN ('BIGINT', 'UBIGINT')
              AND TRY_CAST(j ->> '$.vehicle_count' AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(j ->> '$.vehicle_count' AS INTEGER) END AS vehicle_count,
    CASE WHEN json_type(j, '$.average_speed') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(j ->> '$.average_speed' AS FLOAT)
         WHEN json_type(j, '$.average_speed') = 'VARCHAR' AND (j ->> '$.average_speed') = 'NaN'
         THEN CAST('NaN' AS FLOAT) END AS average_speed,
    CASE WHEN json_type(j, '$.congestion_level') = 'VARCHAR' THEN j ->> '$.congestion_level' END
      AS congestion_level
  FROM parsed
),
decoded_t AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
                 THEN try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S') END AS event_time
  FROM decoded
),
valid AS (
  SELECT * FROM decoded_t
  WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL AND vehicle_count >= 0
    AND average_speed > 0 AND NOT isnan(average_speed)
),
clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, "timestamp" ORDER BY broker_time, msg_id) AS rn
    FROM valid) WHERE rn = 1
),
timed AS (
  SELECT *, max(event_time) OVER (ORDER BY broker_time, msg_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 10 MINUTE AS watermark
  FROM clean WHERE event_time IS NOT NULL
),
lengths AS (SELECT unnest([2, 5, 10, 30]) AS window_minutes),
assigned AS (
  SELECT t.*, l.window_minutes,
         make_timestamp(CAST(floor(epoch(t.event_time) / (60 * l.window_minutes))
                             * 60 * l.window_minutes AS BIGINT) * 1000000) AS window_start
  FROM timed t CROSS JOIN lengths l
),
counted_all AS (
  SELECT *, window_start + to_minutes(window_minutes) AS window_end,
         (watermark IS NULL OR window_start + to_minutes(window_minutes) > watermark) AS counted
  FROM assigned
)
"""

_PREFIX = "WITH " + _DECODED

TRAFFIC_DECODE = _PREFIX + """
SELECT msg_id, broker_time, sensor_id, "timestamp", vehicle_count, average_speed, congestion_level,
       event_time FROM decoded_t
"""

TRAFFIC_VALIDATE = _PREFIX + "SELECT * FROM valid"

TRAFFIC_DEDUP = _PREFIX + "SELECT * FROM clean"

TRAFFIC_CLEAN_TABLE = _PREFIX + """
SELECT msg_id, sensor_id, event_time, vehicle_count, average_speed, congestion_level,
       CAST(event_time AS DATE) AS event_date
FROM clean WHERE event_time IS NOT NULL
"""

TRAFFIC_LATE_ROWS = _PREFIX + """
SELECT msg_id, window_minutes, sensor_id, event_time, window_end, watermark
FROM counted_all WHERE NOT counted
"""

VOLUME_5M = _PREFIX + """
SELECT sensor_id, window_start, window_end, CAST(sum(vehicle_count) AS BIGINT) AS total_count
FROM counted_all WHERE counted AND window_minutes = 5 GROUP BY ALL
"""

AVG_SPEED_10M = _PREFIX + """
SELECT sensor_id, window_start, window_end, avg(CAST(average_speed AS DOUBLE)) AS avg_speed
FROM counted_all WHERE counted AND window_minutes = 10 GROUP BY ALL
"""

CONGESTION_5M = _PREFIX + """
SELECT sensor_id, window_start, window_end, CAST(sum(vehicle_count) AS BIGINT) AS high_count,
       count(*) AS high_events
FROM counted_all WHERE counted AND window_minutes = 5 AND congestion_level = 'HIGH' GROUP BY ALL
"""

SPEED_RANGE_2M = _PREFIX + """
SELECT sensor_id, window_start, window_end, max(CAST(average_speed AS DOUBLE)) AS max_speed,
       min(CAST(average_speed AS DOUBLE)) AS min_speed
FROM counted_all WHERE counted AND window_minutes = 2 GROUP BY ALL
"""

SPEED_DROP_ALERT = _PREFIX + """
SELECT sensor_id, window_start, window_end,
       CASE WHEN r >= 0.5 THEN r ELSE 0.0 END AS drop_ratio
FROM (
  SELECT sensor_id, window_start, window_end,
         CASE WHEN max(CAST(average_speed AS DOUBLE)) > 0
              THEN (max(CAST(average_speed AS DOUBLE)) - min(CAST(average_speed AS DOUBLE)))
                   / max(CAST(average_speed AS DOUBLE))
              ELSE 0.0 END AS r
  FROM counted_all WHERE counted AND window_minutes = 2 GROUP BY ALL)
"""

BUSIEST_30M = _PREFIX + """
SELECT sensor_id, window_start, window_end, CAST(sum(vehicle_count) AS BIGINT) AS total_count
FROM counted_all WHERE counted AND window_minutes = 30 GROUP BY ALL
"""

# Per metric: the rows it takes (window length, HIGH only) and its value.
_METRIC_ROWS = """
metric_rows AS (
  SELECT 'volume_5m' AS metric, * FROM counted_all WHERE window_minutes = 5
  UNION ALL SELECT 'congestion_5m', * FROM counted_all
    WHERE window_minutes = 5 AND congestion_level = 'HIGH'
  UNION ALL SELECT 'avg_speed_10m', * FROM counted_all WHERE window_minutes = 10
  UNION ALL SELECT 'speed_drop_alert', * FROM counted_all WHERE window_minutes = 2
  UNION ALL SELECT 'busiest_30m', * FROM counted_all WHERE window_minutes = 30
),
metric_values AS (
  SELECT metric, sensor_id, window_start, window_end,
    CASE metric
      WHEN 'avg_speed_10m' THEN avg(CAST(average_speed AS DOUBLE))
      WHEN 'speed_drop_alert' THEN
        CASE WHEN (max(CAST(average_speed AS DOUBLE)) - min(CAST(average_speed AS DOUBLE)))
                  / max(CAST(average_speed AS DOUBLE)) >= 0.5
             THEN (max(CAST(average_speed AS DOUBLE)) - min(CAST(average_speed AS DOUBLE)))
                  / max(CAST(average_speed AS DOUBLE))
             ELSE 0.0 END
      ELSE CAST(sum(vehicle_count) AS DOUBLE) END AS value,
    count(*) AS events
  FROM metric_rows WHERE {where} GROUP BY metric, sensor_id, window_start, window_end
)
"""

WINDOW_METRICS_BACKFILL = (
    _PREFIX + "," + _METRIC_ROWS.format(where="TRUE") + "SELECT * FROM metric_values"
)

SENSOR_LATEST_WINDOW = (
    _PREFIX
    + ","
    + _METRIC_ROWS.format(where="counted")
    + """
SELECT metric, sensor_id, arg_max(window_start, window_end) AS window_start,
       max(window_end) AS window_end, arg_max(value, window_end) AS value
FROM metric_values GROUP BY metric, sensor_id
"""
)

_LOG = (
    _PREFIX
    + ","
    + _METRIC_ROWS.format(where="counted")
    + """,
running AS (
  SELECT msg_id, metric, sensor_id, window_start, window_end, broker_time AS updated_at,
    sum(vehicle_count) OVER w AS s, avg(CAST(average_speed AS DOUBLE)) OVER w AS a,
    max(CAST(average_speed AS DOUBLE)) OVER w AS hi, min(CAST(average_speed AS DOUBLE)) OVER w AS lo
  FROM metric_rows WHERE counted
  WINDOW w AS (PARTITION BY metric, sensor_id, window_start ORDER BY broker_time, msg_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
log AS (
  SELECT msg_id, metric, sensor_id, window_start, window_end,
    CASE metric WHEN 'avg_speed_10m' THEN a
      WHEN 'speed_drop_alert' THEN CASE WHEN (hi - lo) / hi >= 0.5 THEN (hi - lo) / hi ELSE 0.0 END
      ELSE CAST(s AS DOUBLE) END AS value,
    updated_at
  FROM running
)
"""
)

GAUGE_CHANGE_LOG = _LOG + "SELECT * FROM log"

SENSOR_GAUGE_STATE = _LOG + """
SELECT metric, sensor_id, window_start, window_end, value FROM log
QUALIFY row_number() OVER (PARTITION BY metric, sensor_id ORDER BY updated_at DESC, msg_id DESC) = 1
"""

TRAFFIC_MONITOR_STREAM = SENSOR_GAUGE_STATE

# Gauges sampled every 15 s: an as-of join of a per-gauge time grid to the
# last update at or before each instant.
_SAMPLES = _LOG + """,
last_per_instant AS (
  SELECT metric, sensor_id, updated_at, arg_max(value, msg_id) AS value FROM log
  GROUP BY metric, sensor_id, updated_at
),
bounds AS (
  SELECT CAST(floor(epoch_us(max(broker_time)) / 15000000) AS BIGINT) * 15 AS last_s FROM traffic_messages
),
gauges AS (
  SELECT metric, sensor_id, CAST(ceil(epoch_us(min(updated_at)) / 15000000) AS BIGINT) * 15 AS first_s
  FROM log GROUP BY metric, sensor_id
),
grid AS (
  SELECT metric, sensor_id, make_timestamp(unnest(generate_series(first_s, last_s, 15)) * 1000000) AS sample_time
  FROM gauges CROSS JOIN bounds
),
samples AS (
  SELECT g.metric, g.sensor_id, g.sample_time, l.value
  FROM grid g ASOF JOIN last_per_instant l
    ON g.metric = l.metric AND g.sensor_id = l.sensor_id AND g.sample_time >= l.updated_at
)
"""

GAUGE_SCRAPE_SAMPLES = _SAMPLES + "SELECT metric, sensor_id, sample_time, value FROM samples"


def _trailing(metric: str, fn: str, seconds: int) -> str:
    return f"""
SELECT sensor_id, sample_time,
       {fn}(value) OVER (PARTITION BY sensor_id ORDER BY sample_time
                         RANGE BETWEEN INTERVAL {seconds - 1} SECONDS PRECEDING AND CURRENT ROW) AS value
FROM samples WHERE metric = '{metric}'
"""


DASHBOARD_VOLUME_5M = _SAMPLES + _trailing("volume_5m", "sum", 300)
DASHBOARD_CONGESTION_HEATMAP = _SAMPLES + _trailing("congestion_5m", "sum", 300)
DASHBOARD_SPEED_10M = _SAMPLES + _trailing("avg_speed_10m", "avg", 600)

_TOP3 = (
    _SAMPLES
    + ", busiest AS ("
    + _trailing("busiest_30m", "sum", 1800)
    + """),
top3 AS (
  SELECT sample_time, CAST(row_number() OVER (PARTITION BY sample_time ORDER BY value DESC, sensor_id) AS INTEGER)
           AS rank, sensor_id, value AS score
  FROM busiest
  QUALIFY rank <= 3
)
"""
)

DASHBOARD_BUSIEST_TOP3 = _TOP3 + "SELECT * FROM top3"

BUSIEST_LEADERBOARD = _TOP3 + """
SELECT sensor_id AS sensor_name, score AS vehicle_count FROM top3
WHERE sample_time = (SELECT make_timestamp(last_s * 1000000) FROM bounds)
"""

SENSOR_DATA_QUALITY = _PREFIX + """,
outcomes AS (
  SELECT d.msg_id, d.broker_time, d.sensor_id,
    CASE
      WHEN d.sensor_id IS NULL AND d."timestamp" IS NULL AND d.vehicle_count IS NULL
           AND d.average_speed IS NULL AND d.congestion_level IS NULL THEN 'undecodable'
      WHEN NOT coalesce(d.sensor_id IS NOT NULL AND d."timestamp" IS NOT NULL AND d.vehicle_count >= 0
           AND d.average_speed > 0 AND NOT isnan(d.average_speed), FALSE) THEN 'invalid'
      WHEN c.msg_id IS NULL THEN 'duplicate'
      WHEN d.event_time IS NULL THEN 'untimed'
      WHEN a.counted THEN 'counted_5m'
      ELSE 'late_5m' END AS outcome
  FROM decoded_t d
  LEFT JOIN clean c ON c.msg_id = d.msg_id
  LEFT JOIN (SELECT msg_id, counted FROM counted_all WHERE window_minutes = 5) a ON a.msg_id = d.msg_id
)
SELECT CAST(broker_time AS DATE) AS arrival_date, sensor_id, count(*) AS messages,
  count(*) FILTER (WHERE outcome = 'undecodable') AS undecodable,
  count(*) FILTER (WHERE outcome = 'invalid') AS invalid,
  count(*) FILTER (WHERE outcome = 'duplicate') AS duplicate,
  count(*) FILTER (WHERE outcome = 'untimed') AS untimed,
  count(*) FILTER (WHERE outcome = 'late_5m') AS late_5m,
  count(*) FILTER (WHERE outcome = 'counted_5m') AS counted_5m
FROM outcomes GROUP BY ALL
"""

_CLEAN_PROFILED = (
    "("
    + _PREFIX
    + 'SELECT sensor_id, vehicle_count, CAST(average_speed AS DOUBLE) AS average_speed, congestion_level FROM clean)'
)

TRAFFIC_PROFILE = profile_sql(
    _CLEAN_PROFILED,
    ["vehicle_count", "average_speed"],
    ["sensor_id", "congestion_level"],
    ("count", "unique", "top", "freq", "mean", "std", "min", "p25", "p50", "p75", "max"),
)
