"""Phrases, best-two-fit sequences and centroid clusters against brute force, on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import best_fit, centroids, phrases
from tessera.llm.tokens import default_tokenizer, word_encoder


def collocations_by_hand(rows, least, top):
    lower = str.maketrans({chr(65 + k): chr(97 + k) for k in range(26)})
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = []
    for lang, n in counts.items():
        long = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        inside = {q[i : i + k] for q, a in long.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if n[q[i : i + k]] <= a}
        scored = []
        for p in long.keys() - inside:
            score, k = min((1000 * n[p] * total[lang] // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -n[p], " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, p.decode(), -a, l, r, total[lang], -score))
    return sorted(found)


def test_texts_of_phrases_leave_no_more_tasks_than_run_at_once(spark, docs):
    """Each task returns every frequent phrase that it meets, so their number mustn't grow with the texts."""
    counts = phrases.exact(docs.repartition(40), phrases.Bitmap(), phrases.Bitmap())
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert f"Coalesce {spark.sparkContext.defaultParallelism}\n" in plan


@pytest.mark.parametrize(("sample", "bits"), [(0.5, phrases.BITS), (1e-9, phrases.BITS), (0.3, 1 << 15)])
def test_collocations(spark, docs, no_docs, monkeypatch, sample, bits):
    """With next to no sample all frequent phrases are failures of the border; in a small bitmap many phrases share bits."""
    monkeypatch.setattr(phrases, "SAMPLE", sample)
    monkeypatch.setattr(phrases, "BITS", bits)
    rng = random.Random(2)
    word = lambda: rng.choice(["New", "new", "york", "tea", "a", "ü", "of", "le"])
    mark = lambda: rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ". "])
    rows = [(k, "".join(word() + mark() for _ in range(rng.randint(0, 30))), rng.choice(["en", "fr", None, "und"])) for k in range(150)]
    made = spark.createDataFrame(rows * 2 + [(None, None, "en"), (1, "", "en"), (2, " .,", "xx")], "doc_id long, text string, lang string")
    for table, least in ((made, 6), (docs, 9)):
        found = sorted(map(tuple, phrases.collocations(table, least, 40).collect()))
        assert found and found == collocations_by_hand([(r.lang, r.text) for r in table.collect()], least, 40)
    assert phrases.collocations(no_docs).count() == 0


def windows_by_hand(counts, size):
    """One window after the other."""
    left, found = Counter(counts), []
    longest = lambda room: max((n for n in left if left[n] and n <= room), default=0)
    while any(left.values()):
        own, gap = [], size
        while n := longest(gap):
            own.append(n)
            left[n] -= 1
            gap -= n
        if gap:
            least = min(own)
            pairs = [(a + b, a, b) for a in left if left[a] for b in left if b <= a and left[b] > (a == b) and a + b <= gap + least]
            if pairs and max(pairs)[0] > least:
                own.remove(least)
                left[least] += 1
                own += max(pairs)[1:]
                left.subtract(max(pairs)[1:])
        found.append(sorted(own, reverse=True))
    return sorted(found)


def test_counts_are_added_up_within_bounds(monkeypatch):
    monkeypatch.setattr(phrases, "ROWS", 1000)
    rng = np.random.default_rng(1)
    for many in (100, 5000):
        keys = [rng.integers(0, many, 200) for _ in range(50)]
        parts = [pa.RecordBatch.from_pydict({"phrase": list(map(str, k)), "n": np.ones(200, dtype=np.int64)}) for k in keys]
        rows = [r for b in phrases.summed(iter(parts)) for r in b.to_pylist()]
        total = Counter()
        for r in rows:
            total[r["phrase"]] += r["n"]
        assert total == Counter(map(str, np.concatenate(keys).tolist()))
        assert len(rows) == 100 if many == 100 else len(rows) < 10_000


def test_windows_planned_from_counts_are_those_filled_one_by_one():
    rng = random.Random(3)
    for _ in range(200):
        size = rng.randint(5, 40)
        counts = {n: rng.randint(1, 12) for n in rng.sample(range(1, size + 1), rng.randint(1, min(size, 12)))}
        planned = [[n for n, k in zip(w.lengths, w.copies) for _ in range(k)] for w in best_fit.plan(counts, size) for _ in range(w.times)]
        assert sorted(planned) == windows_by_hand(counts, size)


def test_best_fit_keeps_documents_whole(docs, no_docs):
    path = default_tokenizer()
    encode = word_encoder(path).tokenizer.encode
    size = 256
    rows = best_fit.packed(docs, path, size).collect()
    expected = Counter()
    for r in docs.collect():
        ids = np.array([*encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
        expected.update((r.doc_id, k, size * k, ids[size * k : size * (k + 1)].tobytes()) for k in range(math.ceil(len(ids) / size)))
    assert Counter((r.doc_id, r.piece, r.start, bytes(r.ids)) for r in rows) == expected
    assert all(len(r.ids) == 4 * r.length for r in rows)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) <= size
    assert len(sequences) == len(windows_by_hand(Counter(r.length for r in rows), size))
    assert best_fit.packed(no_docs, path).count() == 0


def clusters_by_hand(rows, count, size, rounds):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    points = np.array([v for _, v in kept], dtype=np.int64)
    first = sorted(range(len(kept)), key=lambda k: (hashlib.sha256(f"3:{kept[k][0]}".encode()).hexdigest(), kept[k][1]))
    centres = points[first[:count]]
    for step in range(rounds + 1):
        apart = ((points[:, None] - centres) ** 2).sum(2)
        own, distance = apart.argmin(1), apart.min(1)
        if step < rounds:
            centres = np.array([points[own == k].sum(0) // (own == k).sum() if (own == k).any() else c for k, c in enumerate(centres)])
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    return sorted((i, k, d, distance[own == k].sum(), distance.sum(), digest[k]) for (i, _), k, d in zip(kept, own.tolist(), distance.tolist()))


def test_clusters(spark):
    """Made-up vectors on a coarse grid, so that many distances tie."""
    rng = random.Random(5)
    centre = [[rng.randint(-3, 3) / 4 for _ in range(4)] for _ in range(12)]
    rows = [(k, [x + rng.randint(-1, 1) / 8 for x in rng.choice(centre)]) for k in range(600)]
    rows += rows[:40] + [(700, None), (701, []), (702, [1.0] * 3), (703, [1.0, None, 1.0, 1.0]), (704, [float("nan")] * 4)]
    rows += [(705, [float("inf")] + [0.0] * 3), (706, [0.0] * 4), (707, [-90000.0] * 4)]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<float>, point int, nearest int")
    for count, rounds in ((20, 6), (2, 3), (1, 1)):
        found = sorted(map(tuple, centroids.clusters(table, count, 4, rounds).collect()))
        assert found == clusters_by_hand(rows, count, 4, rounds)
    assert centroids.clusters(table, 8, 3, 2).count() == 1
    assert centroids.clusters(table.limit(0)).count() == 0


def test_words_are_encoded_as_whole_texts_are():
    """Made-up texts with marks, letters that come apart, and strings that look like special tokens."""
    texts = ["foo., bar", "A<|endoftext|>b", "<|EndOfText|>", "it's 'S !'s x.", "", None, "  ", "éte. क़ख़", "Abc. d 12ab.", "a.b. c!,d! .e", "İ K."]
    encode = word_encoder(default_tokenizer())
    import pyarrow as pa

    expected = [encode.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(x, "<u4").tolist() for x in encode(pa.array(texts))] == expected
    for text, ids in zip(texts, expected):
        assert np.frombuffer(encode(pa.array([text], pa.string()))[0], "<u4").tolist() == ids
