"""Toxic documents by weak supervision.

Terms that toxic documents of a labelled sample use far more than others form lexicons. Each lexicon, and some patterns of
writing, is a voter on every document. A generative model explains the votes of the whole corpus by a hidden class, each voter's accuracy and
the voters' correlations, and its posterior labels train a linear classifier on the terms, which then scores all documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import constant, for_python, held, written
from tessera.session import read_table

#: Labelled documents to draw terms from, and terms to keep, at most.
SAMPLE, TERMS = 20_000, 3000
#: A term is a word (0) or how a word starts, by the number of letters.
KINDS = (0, 4, 5, 6, 8)
#: Occurrences told apart; the last stands for more.
MOST = 3
#: A term's share of toxic documents against its share of others, at least; and what makes a term a strong one.
LIFT, STRONG = 8.0, 80.0
#: Toxic documents that a term is in, at least, as a number and as a share.
SUPPORT, SHARE = 3, 0.01
_WORD = re.compile(r"[^\W\d_]+")


def counted(tokens: Iterable[str]) -> Counter[tuple[int, str]]:
    """How often each term occurs, as kind and letters."""
    found: Counter[tuple[int, str]] = Counter()
    for word, n in Counter(tokens).items():
        found[0, word] += n
        for size in KINDS[1:]:
            if len(word) >= size:
                found[size, word[:size]] += n
    return found


def lexicon(sample: DataFrame) -> list[tuple[int, str, int, bool]]:
    """Terms, as kind, letters, occurrences and whether strong, that mark toxic documents of ``sample`` (``text``, ``toxic``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals: tuple[Counter, Counter] = (Counter(), Counter())
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                for (kind, letters), n in counted(_WORD.findall((text or "").lower())).items():
                    totals[toxic].update((kind, letters, k) for k in range(1, min(n, MOST) + 1))
            rows = [(*t, clean, toxic) for t in totals[0].keys() | totals[1].keys() for clean, toxic in [(totals[0][t], totals[1][t])]]
            for k in range(0, len(rows), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows[k : k + 100_000])], names=names)

    names = ["kind", "letters", "times", "clean", "toxic"]
    sizes = dict(sample.groupBy("toxic").count().collect())
    if not sizes.get(1):
        return []
    terms = sample.mapInArrow(count, "kind long, letters string, times long, clean long, toxic long")
    terms = terms.groupBy(*names[:3]).agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where(F.col("toxic") >= max(SUPPORT, SHARE * sizes[1]))
    lift = (F.col("toxic") + 0.5) / (sizes[1] + 1) / ((F.col("clean") + 0.5) / (sizes.get(0, 0) + 1))
    best = terms.withColumn("lift", lift).where(F.col("lift") >= LIFT).orderBy(F.desc(F.col("toxic") * F.log("lift")), *names[:3])
    return [tuple(r) for r in best.select(*names[:3], F.col("lift") >= STRONG).limit(TERMS).collect()]


def _pattern_votes(text: str) -> int:
    """Bits of the voters on patterns: mostly capitals, and runs of exclamation marks."""
    letters = np.frombuffer(text.encode(), np.uint8)
    capitals = np.count_nonzero((letters >= 65) & (letters <= 90))
    return (2 * capitals > len(letters)) | ("!!" in text) << 1


def featured(docs: DataFrame, terms: list[tuple[int, str, int, bool]]) -> DataFrame:
    """``docs`` with ``found``: ``terms``, the positions of the terms in ``text``, and ``votes``, one bit per voter.

    Each kind of term makes two voters, for strong terms and for others.
    """
    place = {t[:3]: (k, 1 << 2 * KINDS.index(t[0]) + t[3]) for k, t in enumerate(terms)}
    starts = {t[1][:4] for t in terms}

    def of(text: str) -> tuple[list[int], int]:
        hits, votes = [], _pattern_votes(text) << 2 * len(KINDS)
        for (kind, letters), n in counted(w for w in _WORD.findall(text.lower()) if w[:4] in starts).items():
            for k in range(1, min(n, MOST) + 1):
                if hit := place.get((kind, letters, k)):
                    hits.append(hit[0])
                    votes |= hit[1]
        return sorted(hits), votes

    @F.pandas_udf("terms array<int>, votes int")
    def find(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([of(t or "") for t in texts], columns=["terms", "votes"])

    return docs.withColumn("found", find("text"))


def posteriors(votes: np.ndarray, counts: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The chance of being toxic for each row of ``votes`` (0 or 1 per voter), by a generative model of all votes.

    ``counts`` says how many documents vote so, and ``known`` how many of these are labelled clean and toxic; they
    keep the hidden classes in place. Expectation maximisation estimates how often each voter votes in each class.
    Voters that agree beyond what the class explains count for less, each by its correlations with the others.
    """
    free = np.maximum(counts - known.sum(1), 0)
    chance = (known[:, 1] + 0.1) / (known.sum(1) + 1)
    for _ in range(100):
        weight = np.stack([free * (1 - chance) + known[:, 0], free * chance + known[:, 1]])
        share = (weight @ votes + 0.5) / (weight.sum(1, keepdims=True) + 1)
        rest = votes - share[:, None]
        spread = np.einsum("cr,cri,crj->ij", weight, rest, rest)
        size = np.sqrt(np.maximum(np.diag(spread), 1e-9))
        alike = np.maximum(spread / np.outer(size, size), 0)
        np.fill_diagonal(alike, 1)
        yes, no = np.log(share[1] / share[0]), np.log((1 - share[1]) / (1 - share[0]))
        odds = np.log((weight[1].sum() + 1) / (weight[0].sum() + 1)) + (votes * yes + (1 - votes) * no) @ (1 / alike.sum(1))
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - chance).max() < 1e-6:
            break
        chance = new
    return new


def classifier(rows: DataFrame, labels: DataFrame, terms: int) -> tuple[float, list[float]]:
    """Intercept and term weights of a logistic regression on the posterior labels of all ``rows``.

    ``rows`` has ``doc_id``, ``terms`` and ``votes``. Rows with the same terms and votes are trained on as one with their weight.
    """
    seen = dict(rows.groupBy("votes").count().collect())  # as many rows as voters can vote in different ways
    known = {k: (clean, toxic) for k, clean, toxic in rows.join(labels, "doc_id").groupBy("votes").agg(F.sum(1 - F.col("toxic")), F.sum("toxic")).collect()}
    ways = sorted(seen)
    votes = (np.array(ways)[:, None] >> np.arange(2 * len(KINDS) + 2) & 1).astype(float)
    chance = posteriors(votes, np.array([seen[k] for k in ways]), np.array([known.get(k, (0, 0)) for k in ways], dtype=float))

    spark = rows.sparkSession
    table = spark.createDataFrame([(int(k), float(p)) for k, p in zip(ways, chance)], "votes int, chance double")
    alike = rows.groupBy("terms", "votes").count().join(F.broadcast(table), "votes")
    sides = [alike.select("terms", F.lit(y).alias("label"), (F.col("count") * p).alias("weight")) for y, p in ((1.0, F.col("chance")), (0.0, 1 - F.col("chance")))]
    names = [str(k) for k in range(terms)]
    vectors = CountVectorizerModel.from_vocabulary(names, "terms", "features")
    data = written(sides[0].union(sides[1]).withColumn("terms", F.col("terms").cast("array<string>")), "posterior-labels")
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50).fit(vectors.transform(data))
    return model.intercept, model.coefficients.toArray().tolist()


def with_scores(docs: DataFrame, labels: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` as the struct ``row``, with ``score``, the chance that ``text`` is toxic.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0) of documents to learn from; null labels are left out, and
    a document with both labels counts as toxic. A null or empty text is
    scored like one without terms, repeated rows each get their score, and without a toxic label all scores are 0.
    """
    labels = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    # Labels may cover far more than these documents; the sample is drawn from those that have one here.
    here = labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    some = here.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    terms = lexicon(written(for_python(docs).select("doc_id", "text").join(F.broadcast(some), "doc_id").select("text", "toxic"), "labelled"))
    row = F.struct(*(docs[c] for c in keep)).alias("row")
    if not terms:
        return docs.select(row, F.lit(0.0).alias("score"))
    rows = held(featured(docs.select(row, "doc_id", "text"), terms).select("row", "doc_id", "found.*"))
    intercept, weights = classifier(rows.select("doc_id", "terms", "votes"), labels, len(terms))
    table = constant(weights, "double")
    total = F.aggregate("terms", F.lit(intercept), lambda t, k: t + F.get(table, k))
    return rows.select("row", (1 / (1 + F.exp(-total))).alias("score"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is left for measuring: one id in five."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def passing(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """The documents that score under ``limit``, with the columns they came with."""
    return with_scores(docs, labels.where(~held_out(F.col("doc_id"))), docs.columns).where(F.col("score") < limit).select("row.*")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from four fifths of the labels."""
    docs = read_table(spark, base_dir, "documents")
    labels = read_table(spark, base_dir, "labels").where(~held_out(F.col("doc_id")))
    scores = with_scores(docs, labels, ["doc_id"])
    return scores.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
