"""Small hand-made cases for profiles, text rules, CSV, landing and search.

Posts, names and files below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import types as T

from tessera.functions.scalars import format_epoch, strip_whitespace
from tessera.functions.text import strip_urls, word_tokens
from tessera.operators.keywords import keyword_matches
from tessera.operators.profile import describe_columns, numeric_profile, text_profile
from tessera.operators.relational import merge_override, union_all_by_name
from tessera.operators.terms import collocations, term_counts, word_weights
from tessera.plans import matches


def test_quartiles_are_exact_and_interpolated(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (10,)], "x long")
    r = numeric_profile(df, ["x"]).first()
    assert (r.p25, r.p50, r.p75) == (1.75, 3.0, 5.5)
    one = numeric_profile(spark.createDataFrame([(5,)], "x long"), ["x"]).first()
    assert one.std is None and one.p50 == 5.0


def test_most_frequent_ties_go_to_the_smallest_value(spark):
    df = spark.createDataFrame([(v,) for v in "bbaacc"], "s string")
    r = text_profile(df, ["s"]).first()
    assert (r.top, r.freq, r.unique, r["count"]) == ("a", 2, 3, 6)


def test_all_null_text_column_keeps_its_row(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "n long, s string")
    rows = {r.column_name: r for r in describe_columns(df).collect()}
    assert rows["s"]["count"] == 0 and rows["s"].unique == 0 and rows["s"].top is None
    assert rows["n"].mean == 1.5 and rows["n"].top is None


def test_grouped_profile_gives_text_columns_no_numeric_statistics(spark):
    df = spark.createDataFrame([("A", 1.0, "x"), ("A", 3.0, "y"), ("B", 2.0, None)], "g string, v double, s string")
    rows = {(r.g, r.column_name): r for r in describe_columns(df, ["v", "s"], groups=["g"]).collect()}
    assert rows[("A", "s")].mean is None and rows[("A", "s")].unique == 2
    assert rows[("B", "v")].std is None and rows[("A", "v")].p50 == 2.0


def test_url_rule_is_unanchored_and_case_sensitive(spark):
    df = spark.createDataFrame([("awww!!",), ("see HTTP://Y now",), ("go http://a.b next",)], "t string")
    got = [r.c for r in df.select(strip_urls("t").alias("c")).collect()]
    assert got == ["a", "see HTTP://Y now", "go  next"]


def test_unicode_trim_and_epoch_format(spark):
    df = spark.createDataFrame([(" \t hello there \n", 1668961660.7)], "t string, e double")
    r = df.select(strip_whitespace("t").alias("t"), format_epoch("e").alias("d")).first()
    assert r.t == "hello there" and r.d == "2022-11-20 16:27:40"


def test_tokens_lower_case_drop_possessive_and_numbers(spark):
    df = spark.createDataFrame([("Cricket's CRICKET 2024 über_x don't 12a",)], "text string")
    r = df.select(word_tokens("text").alias("w")).first()
    assert r.w == ["cricket", "cricket", "über_x", "don't", "12a"]
    counts = {x.term: (x.occurrences, x.texts) for x in term_counts(df.select(word_tokens("text").alias("tokens"))).collect()}
    assert counts["cricket"] == (2, 1)


def test_collocations_tolerate_texts_without_words(spark):
    texts = spark.createDataFrame([("",), ("!!! ???",), ("new york new york new york",)] * 20, "text string")
    pairs = collocations(spark, texts, stop_words=[])
    assert {r.term for r in pairs.collect()} <= {"new york", "york new"}
    weights = word_weights(spark, texts, stop_words=[]).collect()
    assert max(r.weight for r in weights) == 1.0


def test_keyword_search_repeats_posts_per_keyword(spark):
    posts = spark.createDataFrame([("p1", "Über cricket", None), ("p2", "tennis", "moreover")],
                                  "post_id string, title string, selftext string")
    terms = spark.createDataFrame([(1, "über"), (2, "CRICKET"), (3, "over")], "term_id long, keyword string")
    got = sorted((r.term_id, r.post_id) for r in keyword_matches(posts, terms, ["title", "selftext"]).collect())
    assert got == [(1, "p1"), (2, "p1"), (3, "p2")]


def test_union_by_name_and_override_merge(spark):
    a = spark.createDataFrame([("T1", 1.0, 5.0)], "ticker string, close double, capital_gains double")
    b = spark.createDataFrame([(2.0, "T2")], "close double, ticker string")
    rows = {r.ticker: r.capital_gains for r in union_all_by_name([a, b]).collect()}
    assert rows == {"T1": 5.0, "T2": None}
    base = spark.createDataFrame([("X", "fund x"), ("Y", "fund y")], "ticker string, description string")
    over = spark.createDataFrame([("Y", "sponsor y"), ("Z", "sponsor z")], "ticker string, description string")
    merged = {r.ticker: r.description for r in merge_override(base, over, "ticker", ["description"]).collect()}
    assert merged == {"X": "fund x", "Y": "sponsor y", "Z": "sponsor z"}


def test_filters_reach_the_parquet_scan(spark, sf0001):
    from tessera.plans import matches

    plan = matches.match_pair_filter(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "Northvale" in plan


def test_no_python_udfs_in_traffic_plans(spark, sf0001):
    from tessera.plans import traffic

    for fn in (traffic.volume_5m, traffic.gauge_change_log, traffic.gauge_scrape_samples):
        plan = fn(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_distributed_quartiles_equal_brute_force(spark, seed):
    import random

    import numpy as np

    from tessera.operators.profile import exact_quantiles

    rnd = random.Random(seed)
    rows = []
    for g in range(6):
        size = rnd.choice([1, 2, 3, 7, 50, 400])
        pool = [rnd.randint(-50, 50) * 0.5 for _ in range(rnd.choice([1, 3, 40]))]
        rows += [(f"g{g}", rnd.choice(pool)) for _ in range(size)]
    rows += [("g0", None), ("empty", None)]
    df = spark.createDataFrame(rows, "k string, value double")
    got = {r.k: (r.q0, r.q1, r.q2) for r in exact_quantiles(df, ["k"], partitions=5).collect()}
    for k in {r[0] for r in rows}:
        vals = [v for kk, v in rows if kk == k and v is not None]
        if not vals:
            assert k not in got or got[k] == (None, None, None)
            continue
        want = tuple(float(np.percentile(vals, q * 100, method="linear")) for q in (0.25, 0.5, 0.75))
        assert got[k] == pytest.approx(want, abs=1e-9), k


def test_scorecards_check_the_recorded_winner(spark):
    """Made-up balls: team a scores 5 in two innings, team b 4; only the recorded winners differ."""
    balls = [(1, "a", "x", 3, 0, None), (1, "a", "w", 1, 0, "x"), (2, "b", "y", 4, 0, None), (3, "a", "x", 0, 1, None)]
    rows = [(m, *ball) for m in range(1, 7) for ball in balls]
    frame = spark.createDataFrame(rows, "match_id long, innings int, batting_team string, striker string, runs_off_bat int, extras int, player_dismissed string")
    results = [(1, "a", "normal", 0), (2, "b", "normal", 0), (3, "c", "normal", 0), (4, "a", "normal", 1), (5, None, "tie", 0)]
    found = matches.scorecards(frame, spark.createDataFrame(results, "id long, winner string, result string, dl_applied long")).collect()
    assert {(r.match_id, r.winner_agrees) for r in found} == {(1, True), (2, False), (3, False), (4, None), (5, None), (6, None)}
    first = next(r for r in found if (r.match_id, r.innings) == (1, 1))
    assert (first.runs, first.wickets, first.balls, first.top_scorer, first.top_score) == (4, 1, 2, "x", 3)
