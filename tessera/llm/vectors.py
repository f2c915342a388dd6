"""Near-duplicate vectors by counting in how many one-dimensional projections two vectors lie close.

Vectors are projected on many random lines. Two vectors collide on a line if one lies in the window
centred on the other. Near vectors collide on nearly all lines, others on about half, so a pair that
reaches a count, set by the recall wanted at the similarity limit, is verified by its cosine. To avoid
counting for all pairs, further projections sort the vectors into cells, several times over, and only pairs
that share a cell are counted. Cells narrow as the corpus grows.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, erf, exp, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.cells import links_of
from tessera.llm.common import for_python, written
from tessera.llm.components import components
from tessera.session import read_table

#: Lines on which collisions are counted, and half the width of a window on them.
LINES, REACH = 32, 1.0
#: Width of a cell, in standard deviations of a projected unit vector.
WIDTH = 2.0
#: Vectors of a cell, other than near ones, to aim at.
STRANGERS = 64
#: Pairs whose cosines are computed at once.
VERIFIED = 1 << 16


def same_cell(cosine: float, width: float = WIDTH) -> float:
    """The chance that unit vectors with this cosine fall in one cell of a randomly shifted grid on a line."""
    s = sqrt(2 - 2 * cosine)
    z = width / s
    return erf(z / sqrt(2)) - 2 * s / width / sqrt(2 * pi) * (1 - exp(-z * z / 2))


def needed_collisions(cosine: float, recall: float) -> int:
    """The count that a pair with this cosine reaches with a chance of ``recall`` at least."""
    p = erf(REACH / sqrt(2 - 2 * cosine) / sqrt(2))
    chance = np.array([1.0])
    for _ in range(LINES):
        chance = np.convolve(chance, [1 - p, p])
    return int(np.flatnonzero(np.cumsum(chance[::-1])[::-1] >= recall)[-1])


def grid(count: int, cosine: float, recall: float) -> tuple[int, int]:
    """How many lines make up a cell, and how many times vectors are dealt out to cells."""
    lines = max(1, round(log(max(2.0, count / STRANGERS)) / -log(same_cell(0))))
    return lines, ceil(log(1 - recall) / log(1 - same_cell(cosine) ** lines))


class Projections:
    """Random lines for vectors of one length, the same on every executor."""

    def __init__(self, size: int, lines: int, tables: int) -> None:
        random = np.random.default_rng(size)
        self.counted = random.standard_normal((size, LINES))
        self.dealt = random.standard_normal((size, tables * lines))
        self.shift = random.random(tables * lines) * WIDTH
        self.weight = random.integers(1, 2**63, (tables, lines), dtype=np.uint64) | np.uint64(1)

    def cells(self, unit: np.ndarray) -> np.ndarray:
        """Each vector's cell in each table."""
        steps = np.floor((unit @ self.dealt + self.shift) / WIDTH).astype(np.int64).view(np.uint64)
        keys = (steps.reshape(len(unit), *self.weight.shape) * self.weight).sum(2, dtype=np.uint64)
        keys ^= keys >> np.uint64(31)
        return (keys * np.uint64(0x9E3779B97F4A7C15) + np.arange(len(self.weight), dtype=np.uint64)).view(np.int64)


def collisions(places: np.ndarray) -> np.ndarray:
    """On how many lines (columns) each two rows lie at most ``REACH`` apart, as a square table.

    Each line is sorted; the window centred on a row then is a stretch of the order.
    """
    count = len(places)
    found, ranks = np.zeros((count, count), dtype=np.uint8), np.arange(count, dtype=np.int32)
    for line in places.T:
        order = np.argsort(line)
        rank = np.empty_like(ranks)
        rank[order] = ranks
        first = np.searchsorted(line[order], line - REACH, "left").astype(np.int32)
        size = np.searchsorted(line[order], line + REACH, "right").astype(np.int32) - first
        found += (rank - first[:, None]).view(np.uint32) < size.view(np.uint32)[:, None]  # ranks before the window wrap around
    np.fill_diagonal(found, 0)
    return found


def _square(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of equal length as unit rows in double precision."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # so that squares of huge or tiny numbers stay finite
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def links(vectors: DataFrame, count: int, cosine: float, recall: float) -> DataFrame:
    """``a``, ``b``, ``n`` as ``cells.links_of`` gives them, for pairs with at least this cosine.

    ``vectors`` has ``node``, ``copies`` (rows that have this vector) and ``embedding``, finite and not zero.
    """
    lines, tables = grid(count, cosine, recall)
    least = needed_collisions(cosine, recall)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["embedding"].value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                cells = Projections(int(size), lines, tables).cells(_square(part["embedding"]))
                for table in range(tables):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(cells[:, table]), pa.array(np.full(len(cells), table, np.int32)), *(part[k] for k in ("node", "copies", "embedding"))],
                        names=["cell", "table", "node", "copies", "embedding"],
                    )

    def near(unit: pa.Table, pairs: np.ndarray) -> np.ndarray:
        sizes = unit["embedding"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
        if sizes.min() != sizes.max():
            raise ValueError("a cell mixes vectors of different length")
        rows = _square(unit["embedding"])
        lines_of = Projections(int(sizes[0]), lines, tables)
        # A pair that shared a cell in an earlier table is settled there.
        table, cells = unit["table"][0].as_py(), lines_of.cells(rows)
        for k in range(table):
            pairs &= cells[:, k, None] != cells[None, :, k]
        i, j = np.nonzero(pairs & (collisions(rows @ lines_of.counted) >= least))
        pairs[:] = False
        for k in range(0, len(i), VERIFIED):
            a, b = i[k : k + VERIFIED], j[k : k + VERIFIED]
            pairs[a, b] = np.einsum("ij,ij->i", rows[a], rows[b]) >= cosine
        return pairs

    schema = "cell long, table int, node long, copies long, embedding array<float>"
    return links_of(vectors.select("node", "copies", "embedding").mapInArrow(deal, schema), near)


def near_duplicates(rows: DataFrame, cosine: float = 0.9, recall: float = 0.99) -> DataFrame:
    """Per row ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for vectors linked by at least this cosine.

    ``n_links`` counts the other rows linked directly and ``component_id`` is the smallest ``vec_id`` that links reach.
    Vectors that are null, empty, zero or hold a null or non-finite component link with nothing, and neither do
    vectors of different length. Equal vectors are compared once and always linked. A pair at exactly the limit is found with a
    chance of about ``recall`` squared, closer pairs almost surely. Labels and other columns play no part.
    """
    good = F.coalesce(
        (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
        & F.exists("embedding", lambda x: x != 0),
        F.lit(False),
    )
    key = F.when(good, F.xxhash64("embedding"))
    rows = for_python(rows).select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"))
    members = written(rows.select("vec_id", key.alias("node")), "vectors")
    distinct = rows.select(key.alias("node"), "embedding", "vec_id").where("node IS NOT NULL").groupBy("node")
    distinct = distinct.agg(F.any_value("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("first"))
    distinct = written(distinct, "vectors")

    found = written(links(distinct, distinct.count(), cosine, recall), "vector-links")
    roots = components(found.where("a <> b").select("a", "b"))
    counts = found.where("a = b").groupBy("a").agg(F.sum("n").alias("near")).withColumnRenamed("a", "node")
    nodes = distinct.select("node", "copies", "first").join(roots, "node", "left").join(counts, "node", "left")
    nodes = nodes.withColumn("root", F.coalesce("root", "node"))
    least = nodes.groupBy("root").agg(F.min("first").alias("component_id"))
    nodes = nodes.join(least, "root").select("node", (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    alone = F.col("node").isNull()
    return members.join(nodes, "node", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(alone, F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.when(alone, True).otherwise(F.col("vec_id").eqNullSafe(F.col("component_id"))).alias("kept"),
    )


def embedding_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links, group and verdict of every vector of the corpus."""
    return near_duplicates(read_table(spark, base_dir, "embeddings"))
