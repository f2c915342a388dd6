"""Edge cases with hand-made input: reloads, keyword lists of any length, adjacent words, log lines."""

from __future__ import annotations

import datetime as dt
import io
import os
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from tessera.operators.keywords import keyword_matches
from tessera.operators.terms import collocations, word_weights
from tessera.plans import posts, traffic
from tessera.plans.traffic import log_lines

HEADER = "user_id,content_id,action,timestamp,device,region,session_id\n"


def _file(tmp_path, name, *times):
    path = tmp_path / name
    path.write_text(HEADER + "".join(f"{k},1,play,{t},mobile,US,a\n" for k, t in enumerate(times)))
    return str(path)


def test_long_keyword_list(spark):
    words = [f"k{k}x" for k in range(10_050)] + ["", "é", "AB", "a b"]
    texts = [(1, "K12x and k999X"), (2, None), (3, "É a b"), (4, "ab"), (4, "ab")]
    found = keyword_matches(
        spark.createDataFrame(texts, "post_id long, body string"), spark.createDataFrame([(w,) for w in words], "keyword string"), ["body"]
    )
    expected = sorted((i, w) for i, t in texts if t is not None for w in words if w.lower() in t.lower())
    assert sorted((r.post_id, r.keyword) for r in found.collect()) == expected


def test_texts_are_not_shuffled_per_keyword(spark, sf0001):
    """Without broadcasts, what meets the keywords is letter groups and ids."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        texts, terms = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("forum_posts", "search_terms"))
        found = keyword_matches(texts, terms, ["title", "selftext"]).select("term_id", "keyword", "post_id").distinct()
        with redirect_stdout(io.StringIO()) as plan:
            found.explain("formatted")
        rows = sorted(map(tuple, found.collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert rows == sorted(map(tuple, posts.post_keyword_matches(spark, sf0001).collect()))
    shuffles = [part for part in plan.getvalue().split("\n\n") if re.search(r"^\(\d+\) Exchange", part.strip())]
    assert shuffles and sum("selftext" in part for part in shuffles) == 1


def test_payloads_that_are_not_one_object_decode_to_null(spark):
    """Payloads made up to look whole at their start or end."""
    bad = ['{"sensor_id":"a"}} junk', '{"sensor_id":"a"},"x":1', 'null,"message":{"sensor_id":"c"}', '{"sensor_id":"a"}] x', '{"sensor_id":"a"}]',
           '{"sensor_id":"a"},{"sensor_id":"b"}', '{"sensor_id":"a"},', '[{"sensor_id":"a"}]', "", " ", "5", '"a"', "null", '{"sensor_id":"a"', "{'sensor_id':'a'}"]
    good = ['{"sensor_id":"a"}', ' {"sensor_id":"a","average_speed":NaN,"vehicle_count":"1","x":[1,{"y":2}]}\n', '{"vehicle_count":1.5,"sensor_id":"a"}']
    rows = spark.createDataFrame([(k, None, bytearray(t.encode())) for k, t in enumerate(bad + good)], "msg_id long, broker_time timestamp, value binary")
    found = {r.msg_id: r for r in traffic.decode(rows).collect()}
    assert [t for k, t in enumerate(bad) if any(x is not None for x in found[k][1:])] == []
    assert [found[len(bad) + k].sensor_id for k in range(len(good))] == ["a"] * len(good)
    with redirect_stdout(io.StringIO()) as plan:
        traffic.validate(traffic.decode(rows)).explain("extended")
    assert plan.getvalue().split("Physical Plan")[1].count("from_json") == 1


def test_only_adjacent_words_pair_up(spark):
    texts = spark.createDataFrame([("bat and ball",), ("red sky",)] * 40 + [(f"word{k} other{k}",) for k in range(40)], "text string")
    assert {r.term for r in collocations(spark, texts).collect()} & {"red sky", "bat ball"} == {"red sky"}
    alone = word_weights(spark, spark.createDataFrame([("echo echo",)], "text string")).collect()
    assert [r.weight for r in alone if r.term == "echo"] in ([], [1.0])


def test_log_lines(spark):
    now = dt.datetime(2024, 3, 4)
    log = [(1, "volume_5m", "S1", now, 7.0), (2, "speed_drop_alert", "S1", now, 0.0), (3, "speed_drop_alert", "S2", now, 0.625)]
    lines = log_lines(spark.createDataFrame(log, "msg_id long, metric string, sensor_id string, updated_at timestamp, value double"))
    assert [r.line for r in lines.orderBy("msg_id").collect()] == ["S1: 7 vehicles in 5 minutes", "S2: speeds differ by 62.5 percent within 2 minutes"]


def test_collected_rows_are_written(spark, sf0001):
    """The publishing and collecting jobs leave what they return in the shared scratch folder."""
    import glob

    from tessera.plans import posts, prices, traffic
    from tessera.session import checkpoint_root

    root = checkpoint_root(spark).removeprefix("file:")
    newest = lambda name: max(glob.glob(f"{root}/{name}-*"), key=os.path.getmtime)
    sent = traffic.traffic_publish_json(spark, sf0001)
    assert spark.read.text(newest("published")).count() == sent.count() > 0
    rows = prices.ticker_history_collect(spark, sf0001)
    folder = newest("ticker-history")
    assert spark.read.option("header", True).csv(f"{folder}/prices").count() == rows.count() > 0
    assert spark.read.option("header", True).csv(f"{folder}/missing").count() == prices.watchlist_missing_history(spark, sf0001).count()
    rows = posts.post_keyword_collect(spark, sf0001)
    assert spark.read.options(header=True, multiLine=True, escape='"').csv(newest("keyword-posts")).count() == rows.count()


def test_single_quotes_are_no_json(spark):
    from tessera.plans.traffic import decode

    raw = spark.sql("SELECT 1L msg_id, timestamp'2024-03-04' broker_time, cast(\"{'sensor_id': 'S1'}\" AS binary) value")
    assert decode(raw).first().sensor_id is None


def test_only_one_whole_json_object_is_decoded(spark):
    # Payloads made up for the test.
    payloads = {
        '{"sensor_id":"a","average_speed":NaN}': "a",
        ' {"sensor_id":"a"}\n': "a",
        '{"sensor_id":"a"}{"sensor_id":"b"}': None,
        '{"sensor_id":"a"},{"sensor_id":"b"}': None,
        '{"sensor_id":"a"} x': None,
        '{"sensor_id":"a"': None,
        "[]": None,
        "": None,
    }
    raw = spark.createDataFrame([(k, p.encode()) for k, p in enumerate(payloads)], "msg_id long, value binary").withColumn("broker_time", F.current_timestamp())
    found = {r.msg_id: r.sensor_id for r in traffic.decode(raw).collect()}
    assert found == dict(enumerate(payloads.values()))


def test_infinite_speeds_are_no_speeds(spark):
    payloads = ['{"average_speed":"Infinity"}', '{"average_speed":1e39}', '{"average_speed":-1e39}']
    raw = spark.createDataFrame([(k, p.encode()) for k, p in enumerate(payloads)], "msg_id long, value binary").withColumn("broker_time", F.current_timestamp())
    assert [r.average_speed for r in traffic.decode(raw).collect()] == [None] * 3


def test_extreme_samples_touch_only_their_own_windows(spark):
    values = [float(k % 7) for k in range(100)]
    values[33] = 1e300
    # The series starts within a block.
    series = spark.createDataFrame([("S", 1_709_510_400 + 15 * (k + 13), v) for k, v in enumerate(values)], "sensor_id string, t long, value double")
    series = series.select("sensor_id", F.timestamp_seconds("t").alias("sample_time"), "value")
    for how in ("sum", "avg"):
        found = [r.value for r in traffic.trailing(series, 300, how).orderBy("sample_time").collect()]
        frames = [values[max(0, k - 19) : k + 1] for k in range(100)]
        assert found == [sum(f) if how == "sum" else sum(f) / len(f) for f in frames]
