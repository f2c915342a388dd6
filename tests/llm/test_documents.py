"""Operators on documents against plain Python."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import host_rules, packing, resharding, segmentation, simhash, substrings, toxicity


def texts(docs):
    return [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]


def known(value):
    return -1 if value is None else value


def test_near_duplicates_are_all_fingerprints_in_reach(docs, no_docs):
    rows = texts(docs)
    prints = [simhash.fingerprint_of(t, 4) for _, t in rows]
    root = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if bin((prints[i] ^ prints[j]) & (2**64 - 1)).count("1") <= 4:
                a, b = root[i], root[j]
                root = [b if r == a else r for r in root]
    least = defaultdict(lambda: 2**63)
    for r, (i, _) in zip(root, rows):
        least[r] = min(least[r], 2**63 if i is None else i)
    expected = Counter((known(i), p, least[r]) for (i, _), p, r in zip(rows, prints, root))
    found = simhash.near_duplicates(docs).collect()
    assert Counter((known(r.doc_id), r.node, r.component_id) for r in found) == expected
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in found if r.doc_id == r.component_id or r.doc_id is None}
    assert simhash.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("distance", [0, 2, 4, 7])
def test_parts_reach_every_pair(distance):
    rng = np.random.default_rng(distance)
    both = rng.random((64, 64)) * 300
    parts = simhash.plan((both + both.T) / 2 + np.diag(np.full(64, 400)), 1000, distance)
    found = [m & (2**64 - 1) for m in simhash.masks(parts)]
    for _ in range(500):
        differing = sum(1 << int(b) for b in rng.choice(64, distance, replace=False))
        assert any(not differing & m for m in found)


def test_repeated_passages(docs, no_docs):
    window, owner = 50, {}
    rows = [(2**63 if i is None else i, i, (t or "").split()) for i, t in texts(docs)]
    for place, _, words in rows:
        for k in range(len(words) - window + 1):
            key = tuple(words[k : k + window])
            owner[key] = min(owner.get(key, 2**64), place)
    expected = Counter()
    for place, i, words in rows:
        gone = [False] * len(words)
        for k in range(len(words) - window + 1):
            if owner[tuple(words[k : k + window])] < place:
                gone[k : k + window] = [True] * window
        expected[known(i), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)] += 1
    left = substrings.without_repeats(docs)
    assert left.columns == [*docs.columns, "n_removed"]
    assert Counter((known(r.doc_id), r.n_removed, " ".join((r.text or "").split())) for r in left.collect()) == expected
    assert substrings.without_repeats(no_docs).count() == 0


@pytest.mark.parametrize("letters", [1, 2, 3, 30])
def test_equal_windows_choose_equal_symbols(letters):
    """Whatever stands around a passage, with few different words and so many runs and chance repeats."""
    rng = np.random.default_rng(letters)
    for length in (50, 51, 90):
        passage = rng.integers(1, letters + 1, length)
        around = [[rng.integers(1, letters + 1, n) for n in rng.integers(0, 9, 2)] for _ in range(60)]
        names = [substrings.mixed(np.r_[a, passage, b].astype(np.uint64)) for a, b in around]
        found = [substrings.chosen_symbols(x, 50)[len(a) :][: length - 49].tolist() for x, (a, _) in zip(names, around)]
        assert all(f == found[0] for f in found)


def test_cut_keeps_white_space():
    assert substrings.without("a  b\n\nc d\te ", [1, 2], [1, 1]) == ("a  d\te ", 2)


def test_measures(docs, no_docs):
    found = {r.text: r for r in host_rules.measured(docs).collect()}
    for text, r in found.items():
        words = (text or "").split()
        triples = Counter(zip(words, words[1:], words[2:]))
        again = {k + d for k in range(len(words) - 2) if triples[tuple(words[k : k + 3])] > 1 for d in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        assert (r.n_words, r.n_repeat_words, r.word_chars) == (len(words), len(again), sum(map(len, words)))
        assert (r.n_dup_lines, r.n_symbols) == (len(lines) - len(set(lines)), sum((text or "").count(c) for c in "#*$%&|<>"))
    assert host_rules.passing(docs).columns == docs.columns
    assert host_rules.passing(no_docs).count() == 0


def test_bad_hosts_lose_all_documents_and_small_ones_lean_on_the_others(spark):
    rows = [("bad", k < 95) for k in range(100)] + [(f"h{h}", k < 5) for h in range(20) for k in range(100)] + [("tiny", True)]
    rows = spark.createDataFrame(rows, "source string, base_failed boolean")
    judged = host_rules.judged(rows, limits={"base_failed": 0.5}).where("NOT base_failed")
    kept = dict(judged.groupBy("source").agg(F.every("kept")).collect())
    assert not kept["bad"] and all(v for k, v in kept.items() if k != "bad")
    rates = {r.source: r.base_failed for r in host_rules.host_rates(rows, rules=["base_failed"]).collect()}
    assert rates["tiny"] < 1 and rates["bad"] > 0.8


def test_hosts_fail_by_rules_that_spare_single_documents(spark):
    """Made-up hosts: one full of symbols, one of repeated lines, and good ones with a few such documents."""
    plain = lambda k: " ".join(f"w{k}x{i}" for i in range(60))
    symbols, lines = (lambda k: plain(k) + " #" * 20), (lambda k: plain(k) + "\nmenu" * 9)
    rows = [("symbols", symbols(k) if k else plain(k)) for k in range(40)] + [("lines", lines(k)) for k in range(40)]
    rows += [(f"h{h}", (symbols, lines, plain)[min(k, 2)](k)) for h in range(9) for k in range(30)] + [(None, plain(0)), ("lone", lines(1))]
    docs = spark.createDataFrame(rows, "source string, text string")
    found = host_rules.judged(host_rules.measured(docs))
    assert found.where("base_failed").count() == 0
    assert {r.source for r in found.where("NOT kept").collect()} == {"symbols", "lines"}
    assert host_rules.passing(docs).count() == len(rows) - 80


def test_fewest_bytes_move():
    flow = resharding.transfers({0: 10, 1: 2, 2: 9}, {0: 6, 1: 6, 2: 5, 3: 4})
    assert sum(n for (a, b), n in flow.items() if a == b) == 6 + 2 + 5
    assert [sum(n for (_, b), n in flow.items() if b == k) for k in range(4)] == [6, 6, 5, 4]


def test_shards_hold_every_row_once(docs, no_docs, tmp_path):
    old = F.pmod(F.coalesce("doc_id", F.lit(0)), F.lit(2))
    found = resharding.reshard(docs, old, 4, str(tmp_path / "shards"), filed=False).collect()
    assert Counter((known(r.doc_id), r.text) for r in found) == Counter((known(i), t) for i, t in texts(docs))
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert resharding.reshard(no_docs, F.lit(0), 4, str(tmp_path / "none"), filed=False).count() == 0


def test_every_token_in_one_full_window(docs, no_docs):
    path = packing.default_tokenizer()
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    ids = lambda t: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
    rows = packing.packed(docs, path).collect()
    whole = defaultdict(bytes)
    for r in sorted(rows, key=lambda r: r.start):
        assert len(r.ids) == 4 * r.length
        whole[known(r.doc_id)] += bytes(r.ids)
    expected = defaultdict(int)
    for i, t in texts(docs):
        expected[known(i)] += len(ids(t))
        if known(i) != 5:  # three rows have this id
            assert whole[known(i)] == ids(t)
    assert {k: len(v) for k, v in whole.items()} == expected
    windows = defaultdict(list)
    for r in rows:
        windows[r.sequence_id].append((r.offset, r.length))
    for pieces in windows.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        size = sum(n for _, n in pieces)
        assert size <= 2048 and size & (size - 1) == 0
    assert packing.packed(no_docs, path).count() == 0


def test_segmentations_are_the_best_and_decode_to_the_text(docs):
    pieces = segmentation.pieces(segmentation.default_model())

    def every(unit):
        if not unit:
            return [(0.0, [])]
        ways = [(*pieces._spelled(unit[0]), 1)] if unit[0] not in pieces.pieces else []
        ways += [(s, [k], n) for n in range(1, len(unit) + 1) for s, k in [pieces.pieces.get(unit[:n], (None, 0))] if s is not None]
        return [(s + t, ids + more) for s, ids, n in ways for t, more in every(unit[n:])]

    for text in ("the cat", "Ünï  漢", "a.b, c"):
        expected = sorted((s for s, _ in every(" " + text)), reverse=True)[:5]
        ((_, found),) = pieces.encode([text], 5)
        assert [x["score"] for x in found] == pytest.approx(expected)
    rows = segmentation.encoded(docs, segmentation.default_model())
    read = rows.select("doc_id", segmentation.decoded(F.col("ids"), segmentation.default_model()).alias("text")).collect()
    assert Counter((known(r.doc_id), r.text) for r in read) == Counter((known(i), t or "") for i, t in texts(docs))


def test_long_runs_of_one_letter_are_cut_in_time():
    """Nearly all ways to cut such a run score the same as others."""
    edges = [[(k - n, -float(n % 3), n) for n in range(1, min(k, 12) + 1)] for k in range(100_001)]
    found = segmentation.n_best(edges, 4)
    assert [score for score, _ in found] == [-1.0] * 4  # 100,000 isn't a multiple of three
    assert len({tuple(items) for _, items in found}) == 4 and all(sum(items) == 100_000 for _, items in found)


def test_toxicity_learns_from_labels(spark, docs, no_docs):
    """Made-up insults mark the toxic texts."""
    plain = [(k, f"plain words number{k % 7} and more of them {'grumblo' * (k % 4 == 0)}", int(k % 4 == 0)) for k in range(400)]
    rows = spark.createDataFrame(plain, "doc_id long, text string, toxic int").withColumn("terms", F.lit("clash"))
    labels = rows.where(~toxicity.held_out(F.col("doc_id"))).select("doc_id", "toxic")
    scores = toxicity.with_scores(rows, labels, ["doc_id", "toxic"]).collect()
    assert len(scores) == 400 and all((r.score >= 0.5) == (r.row.toxic == 1) for r in scores)
    assert toxicity.passing(docs, labels.limit(0)).count() == docs.count()
    assert toxicity.passing(no_docs, labels).count() == 0


def test_toxicity_learns_where_labels_cover_many_other_documents(spark, monkeypatch):
    """Made-up insults mark the toxic texts."""
    monkeypatch.setattr(toxicity, "SAMPLE", 400)
    plain = [(k, f"plain words number{k % 7} {'grumblo' * (k % 4 == 0)}", int(k % 4 == 0)) for k in range(400)]
    rows = spark.createDataFrame(plain, "doc_id long, text string, toxic int")
    others = spark.range(1000, 400_000).select(F.col("id").alias("doc_id"), F.lit(0).alias("toxic"))
    scores = toxicity.with_scores(rows, rows.select("doc_id", "toxic").union(others), ["toxic"]).collect()
    assert len(scores) == 400 and all((r.score >= 0.5) == (r.row.toxic == 1) for r in scores)


def test_of_two_labels_the_toxic_one_counts(spark):
    """Made-up insults mark the toxic texts, whose ids have both labels."""
    rows = spark.createDataFrame([(k, f"plain words number{k % 7} {'grumblo' * (k % 4 == 0)}", int(k % 4 == 0)) for k in range(400)], "doc_id long, text string, toxic int")
    labels = rows.select("doc_id", "toxic").union(rows.where("toxic = 1").select("doc_id", F.lit(0)))
    assert all((r.score >= 0.5) == (r.row.toxic == 1) for r in toxicity.with_scores(rows, labels, ["toxic"]).collect())


def test_passage_stage_returns_the_columns_that_it_got(spark, docs, no_docs):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    rows = docs.drop("n_chars").withColumn("n_removed", F.lit("own"))
    found = corpus_pipeline.passages(spark, rows, "")
    assert found.columns == rows.columns
    assert found.count() == rows.count() == found.where("n_removed = 'own'").count()
    left = corpus_pipeline.passages(spark, docs, "").where("doc_id = 107").first()
    assert left.n_chars == len(left.text) < len(docs.where("doc_id = 107").first().text)
    assert corpus_pipeline.passages(spark, no_docs, "").count() == 0
