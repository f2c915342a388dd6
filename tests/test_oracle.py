"""Every job with reference SQL agrees with it, on the small odd-row tables
(nulls, repeated rows, repeated keys) and on the smallest scale."""

from __future__ import annotations

import os

import pytest

from oracle import assert_matches_sql
from tessera.plans import activity, activity_sql, matches, matches_sql, posts, posts_sql, prices, prices_sql
from tessera.plans import playback, playback_sql, sensors, sensors_sql, traffic, traffic_sql

CASES = [
    (traffic, traffic_sql, n)
    for n in (
        "traffic_decode", "traffic_validate", "traffic_dedup", "traffic_late_rows", "volume_5m",
        "avg_speed_10m", "congestion_5m", "speed_range_2m", "speed_drop_alert", "busiest_30m",
        "window_metrics_backfill", "sensor_latest_window", "gauge_change_log", "sensor_gauge_state",
        "traffic_monitor_stream", "sensor_data_quality", "traffic_profile",
    )
] + [
    (matches, matches_sql, n)
    for n in ("match_pair_filter", "match_pair_ids", "delivery_pair_semijoin", "match_preview", "match_profile",
              "match_numeric_profile", "match_categorical_profile", "player_career_stats", "match_scorecards")
] + [
    (prices, prices_sql, n)
    for n in ("sector_top_funds", "watchlist_merge", "price_trailing_two_years", "price_enrich",
              "watchlist_missing_history", "ticker_history_collect", "ticker_profile", "ticker_describe",
              "watchlist_performance", "match_price_reaction")
] + [
    (activity, activity_sql, n)
    for n in ("activity_day_paths", "activity_profile", "activity_missing_content", "content_latest_snapshot",
              "content_engagement_daily", "activity_sessions")
] + [
    (posts, posts_sql, n)
    for n in ("post_normalize", "post_keyword_matches", "top_posts_per_keyword", "post_strip_urls",
              "post_term_counts", "post_profile", "post_keyword_collect", "keyword_trend_monthly")
] + [
    (playback, playback_sql, n) for n in ("playback_fact_build", "content_history", "content_also_played")
] + [
    (sensors, sensors_sql, n) for n in ("sensor_gap_report", "congestion_episodes")
]


@pytest.mark.parametrize("module,sql,name", CASES, ids=[c[2] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, module, sql, name):
    rows = assert_matches_sql(getattr(module, name)(spark, odd), getattr(sql, name.upper()), odd)
    assert rows >= 0


@pytest.mark.parametrize("name", ["gauge_scrape_samples", "dashboard_volume_5m", "dashboard_busiest_top3",
                                  "busiest_leaderboard"])
def test_sampled_series_match_reference_sql(spark, sf0001, name):
    rows = assert_matches_sql(getattr(traffic, name)(spark, sf0001), getattr(traffic_sql, name.upper()), sf0001)
    assert rows > 0


def test_clean_table_stream_matches_reference_sql(spark, sf0001):
    from tessera.streaming.clean_table import traffic_clean_table

    rows = assert_matches_sql(traffic_clean_table(spark, sf0001), traffic_sql.TRAFFIC_CLEAN_TABLE, sf0001)
    assert rows > 0


def test_data_root_has_scales(data_root):
    assert all(os.path.isdir(os.path.join(data_root, d)) for d in ("sf0.001", "sf0.01", "odd"))


def test_published_messages_parse_back_to_clean_readings(spark, odd):
    from pyspark.sql import functions as F

    published = traffic.traffic_publish_json(spark, odd)
    parsed = published.select("msg_id", F.from_json("value", traffic.MESSAGE_SCHEMA).alias("m")).select(
        "msg_id", "m.sensor_id", "m.timestamp", "m.vehicle_count", "m.average_speed", "m.congestion_level"
    )
    sql = traffic_sql.TRAFFIC_DEDUP.replace(
        "SELECT * FROM clean",
        "SELECT msg_id, sensor_id, strftime(event_time, '%Y-%m-%dT%H:%M:%S') AS \"timestamp\", vehicle_count, "
        "average_speed, congestion_level FROM clean WHERE event_time IS NOT NULL",
    )
    assert assert_matches_sql(parsed, sql, odd) > 0


def test_every_message_has_exactly_one_outcome(spark, odd):
    from pyspark.sql import functions as F

    quality = traffic.sensor_data_quality(spark, odd)
    parts = sum(F.col(c) for c in traffic.OUTCOMES)
    assert quality.where(F.col("messages") != parts).count() == 0
    total = quality.agg(F.sum("messages")).first()[0]
    assert total == traffic.messages(spark, odd).count()
