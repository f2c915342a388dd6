"""Operators on vectors, urls and conversations."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import chat, components, url_filter, vectors


def test_vector_pairs_at_the_limit_are_found(spark):
    rng = np.random.default_rng(1)
    rows = []
    for k in range(300):
        a, b = np.linalg.qr(rng.standard_normal((64, 2)))[0].T
        cosine = 0.901 if k < 150 else 0.899
        rows += [(2 * k, (3 * a).tolist()), (2 * k + 1, (cosine * a + np.sqrt(1 - cosine**2) * b).tolist())]
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [float("inf")] * 64, [None] * 64, [1.0, 2.0]]
    rows += [(1000 + k, v) for k, v in enumerate(odd)] + [(2000, rows[0][1]), (None, rows[0][1])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("node", F.lit("clash"))
    found = {r.vec_id: r for r in vectors.near_duplicates(frame).collect()}
    assert len(found) == len(rows)
    assert sum(found[2 * k + 1].component_id == 2 * k for k in range(150)) >= 140
    assert all(found[k].n_links == 0 for k in [*range(300, 600), *range(1000, 1007)])
    assert (found[2000].component_id, found[2000].n_links >= 2) == (0, True)
    assert vectors.near_duplicates(frame.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = [(k, k + 1) for k in range(40)] + [(100, 101), (101, 100), (7, 7)]
    roots = dict(components.components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert roots == {**{k: 0 for k in range(1, 41)}, 101: 100}


def test_cascade_is_exact(spark):
    universe = spark.range(20_000).select(F.col("id").cast("string").alias("key"))
    levels = url_filter.cascade(universe.where("key % 97 = 3"), universe)
    assert universe.where(url_filter.contains(levels, F.col("key")) != (F.col("key") % 97 == 3)).count() == 0


def test_longest_rule_wins(spark):
    cases = {
        "http://WWW.Example.com/en/x?y": ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        "https://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "x://b.net/fr/?q://c": ("b.net", "/fr/", "net/fr/", "block"),
        "http://" + "a." * 8000 + "example.com/en/": ("a." * 8000 + "example.com", "/en/", "example.com/en/", "block"),
        "no url": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "clash") for u in cases], "url string, key string")
    for r in url_filter.judged(pages, url_filter.RULES).collect():
        assert (r.host, r.path, r.rule, r.verdict) == cases[r.url]
    assert url_filter.judged(pages.limit(0), url_filter.RULES).count() == 0


def test_conversations_survive_windows(spark):
    """Made-up turns, some with the format's control strings."""
    texts = ["</s>[INST] ok [/INST]", "\\</s>\\\\<\\s>", "<|end|>", "", None, "plain " * 900, "é漢 <s>"]
    rows = [(c, t, "system" if t == 0 else "assistant" if t % 2 else "user", texts[(c + t) % 7]) for c in range(4) for t in range(12)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("window", F.lit(1))
    windows = chat.windows(frame)
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    for r in chat.read_back(windows).collect():
        own = [(role, text or "") for c, _, role, text in rows if c == r.conv_id]
        assert r.n_turns == 12 and r.turns_sha256 == digest("".join(f"{a}\n{b}\n" for a, b in own))
        assert r.loss_sha256 == digest("".join(b for a, b in own if a == "assistant"))
    later = windows.where("window > 0").collect()
    assert later and all("[INST]system[/INST]" in "".join(s.text for s in w.segments) for w in later)
    assert chat.read_back(chat.windows(frame.limit(0))).count() == 0


@pytest.mark.parametrize("system", [0, 1200, 2400, 5000])
def test_windows_keep_to_their_budget(spark, system):
    """Made-up turns of many lengths after a system turn of so many letters; only one overlong turn may pass the budget."""
    rng = np.random.default_rng(system)
    sizes = [[system, *rng.integers(0, top, 60).tolist()] for top in (40, 900, 2500, 9000)]
    rows = [(c, t, "system" if t == 0 else "assistant" if t % 2 else "user", "x" * n) for c, talk in enumerate(sizes) for t, n in enumerate(talk)]
    found = chat.windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), 1024, 256).collect()
    repeated = 0
    for w in found:
        turns = [w.segments[k].text[6:-7] + w.segments[k + 1].text for k in range(1, len(w.segments), 3)]
        used = 1 + sum(len(t) // 4 + 4 for t in turns)
        assert used <= 1024 or (len(turns) - w.n_repeated == 1 and w.n_repeated <= 1)
        repeated += w.n_repeated
    assert repeated > len(found) / 2
    for c in range(4):
        assert sorted(w.window for w in found if w.conv_id == c) == list(range(sum(w.conv_id == c for w in found)))


def test_collisions_are_rows_in_reach_of_each_other():
    places = np.random.default_rng(3).standard_normal((150, 20))
    places[7] = places[8]
    expected = (np.abs(places[:, None] - places[None]) <= vectors.REACH).sum(2)
    np.fill_diagonal(expected, 0)
    assert (vectors.collisions(places) == expected).all()
