"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.cells import links_of
from tessera.llm.common import for_python, written
from tessera.llm.components import components
from tessera.session import read_table

BITS = 64
_LANES = np.uint64(0x0101010101010101)


def fingerprint_of(text: str | None, shingle: int) -> int:
    """The SimHash of a text, as a signed number; zero for a text without words.

    A-Z count as a-z. Each run of ``shingle`` words is hashed (a shorter text as a whole), and a bit is
    set if it is set in over half the hashes.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1)
    starts = [0, *ends[: max(0, len(tokens) - shingle)].tolist()]
    stops = (ends[shingle - 1 :] if len(tokens) >= shingle else ends[-1:]) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, stops.tolist())], dtype=np.uint64)
    blocks = np.arange(0, len(hashes), 255)  # so many ones fit a byte
    votes = np.empty((8, 8), dtype=np.int64)
    for bit in range(8):
        ones = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, blocks)
        votes[:, bit] = ones.astype("<u8").view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes.ravel() > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """``fingerprint_of`` as a column."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle) for t in texts], dtype="int64")

    return compute(text)


def bit_pairs(prints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and in how many each two bits are both set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS), dtype=np.int64)
        rows = 0
        for batch in batches:
            values = batch.column(0).to_numpy().astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total += (bits.T @ bits).astype(np.int64)
            rows += len(values)
        i, j = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[i, -1].astype(np.int32)), pa.array(np.r_[j, -1].astype(np.int32)), pa.array(np.r_[total.ravel(), rows])],
            names=["i", "j", "n"],
        )

    found = prints.select("node").mapInArrow(count, "i int, j int, n long").groupBy("i", "j").agg(F.sum("n")).collect()
    both = np.zeros((BITS, BITS))
    rows = 0
    for i, j, n in found:
        if i < 0:
            rows = n
        else:
            both[i, j] = n
    return rows, both


def correlated_parts(both: np.ndarray, rows: int, count: int) -> list[list[int]]:
    """The bits in ``count`` parts of near equal size, correlated bits together."""
    p = np.diag(both) / max(1, rows)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    near = np.abs(both / max(1, rows) - np.outer(p, p)) / np.outer(spread, spread)
    np.fill_diagonal(near, 0)
    free, parts = set(range(BITS)), []
    for k in range(count):
        part = [max(free, key=lambda b: (near[b, sorted(free)].max(), -b))]
        free.remove(part[0])
        while len(part) < BITS * (k + 1) // count - BITS * k // count:
            part.append(max(free, key=lambda b: (near[b, part].sum(), -b)))
            free.remove(part[-1])
        parts.append(sorted(part))
    return parts


def plan(both: np.ndarray, rows: int, distance: int) -> list[tuple[list[int], int]]:
    """Parts of the bits, each with the number of bits that may differ in it, at the least estimated work.

    By the generalised pigeonhole principle, fingerprints at most ``distance`` bits apart differ in
    at most ``t`` bits of some part, if the sum of ``t + 1`` over the parts is ``distance + 1``. Candidates
    are estimated from how often each bit differs between two fingerprints of the whole corpus, and
    dynamic programming gives each part its ``t``; a part may get none.
    """
    p = np.diag(both) / max(1, rows)
    differ = 2 * p * (1 - p)
    best: tuple[float, list[tuple[list[int], int]]] = (np.inf, [])
    for count in range(1, distance + 2):
        spent: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
        for part in correlated_parts(both, rows, count):
            chance = np.array([1.0])  # of each number of differing bits
            for bit in part:
                chance = np.convolve(chance, [1 - differ[bit], differ[bit]])
            new = dict(spent)
            for used, (cost, chosen) in spent.items():
                for t in range(min(distance + 1 - used, len(part))):
                    # A key to deal out costs about as much as 300 comparisons.
                    work = cost + comb(len(part), t) * rows * (300 + rows / 2 * chance[: t + 1].sum() / max(1, t + 1))
                    if work < new.get(used + t + 1, (np.inf,))[0]:
                        new[used + t + 1] = (work, [*chosen, (part, t)])
            spent = new
        if spent.get(distance + 1, best)[0] < best[0]:
            best = spent[distance + 1]
    return best[1]


def masks(parts: list[tuple[list[int], int]]) -> list[int]:
    """Bit masks such that fingerprints that a part makes candidates agree under one of its masks."""
    found = [sum(1 << b for b in set(part) - set(free)) for part, t in parts for free in combinations(part, t)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in found]


def groups(prints: DataFrame, distance: int) -> DataFrame:
    """``node`` and ``root`` of fingerprints linked, directly or not, by at most ``distance`` differing bits.

    ``prints`` has the bigint column ``node``, each fingerprint once. Every pair in reach is compared.
    """
    rows, both = bit_pairs(prints)
    if rows < 2:
        return prints.select("node", F.col("node").alias("root")).limit(0)
    keys = F.explode(F.array(*[F.lit(m).cast("long") for m in masks(plan(both, rows, distance))]))
    cells = prints.select("node", keys.alias("mask")).select(
        "node", F.xxhash64("mask", F.col("node").bitwiseAND(F.col("mask"))).alias("cell")
    )

    def near(unit: pa.Table, pairs: np.ndarray) -> np.ndarray:
        bits = unit["node"].to_numpy().view(np.uint64)
        return pairs & (np.bitwise_count(bits[:, None] ^ bits[None, :]) <= distance)

    return components(links_of(cells, near).where("a <> b").select("a", "b"))


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Each row's ``doc_id``, ``text_key`` (a hash of the text), fingerprint (``node``) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``distance`` bits; ``component_id``
    is the smallest id that links reach. Texts without words (null, empty, blank) have fingerprint zero and are
    linked like others. Repeated rows stay; rows without an id take part, and a group of such rows alone has a
    null ``component_id``.
    """
    key = F.xxhash64("text").alias("text_key")
    prints = written(for_python(docs).select("doc_id", key, fingerprints(F.col("text"), shingle).alias("node")), "fingerprints")
    distinct = written(prints.groupBy("node").agg(F.min("doc_id").alias("first")), "fingerprints")
    roots = distinct.join(groups(distinct, distance), "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = roots.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(roots.select("node", "root").join(least, "root"), "node").drop("root")


def one_per_group(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` without documents that have a near duplicate, directly or over others, with a smaller id.

    Repeated rows of a document that stays all stay, and so do rows without an id.
    """
    found = near_duplicates(docs, shingle, distance).where("doc_id > component_id")
    gone = found.select(F.col("doc_id").alias("gone_id"), F.col("text_key").alias("gone_key")).distinct()
    same = (docs["doc_id"] == gone["gone_id"]) & (F.xxhash64(docs["text"]) == gone["gone_key"])
    return docs.join(gone, same, "left_anti")


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"), "component_id")
