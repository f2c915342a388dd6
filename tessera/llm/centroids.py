"""Clusters of vectors around centroids, with bounds that spare most distances.

Each vector remembers its nearest and second-nearest centroid, an upper bound on the distance to the first and a lower bound on
that to all others. Moves of the centroids loosen the bounds, and a vector whose bounds still hold keeps its cluster unseen.
For the rest the search starts at the closer of the two remembered centroids and takes the others in order of their distance from
there. It ends at the first that lies outside a ball whose radius shrinks with every closer centroid found. Vectors and
centroids are integers, and so are all distances that decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import for_python, written
from tessera.session import read_table

#: Steps of a unit, and the largest component in steps: with it, squared distances of up to 64 components fit 64 bits.
SCALE, LARGEST = 1024, 1 << 27
#: Bounds are kept as doubles, this much looser than they need to be.
SLACK = 1e-9

STATE = "vec_id long, point array<int>, nearest int, second int, distance long, upper double, lower double"


def squared(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances, row by row, in integers."""
    apart = points - centroids
    return np.einsum("ij,ij->i", apart, apart)


class Neighbours:
    """The centroids with their distances from each other, each one's neighbours by distance, and how far each has moved."""

    def __init__(self, centroids: np.ndarray, before: np.ndarray) -> None:
        self.centroids = centroids
        self.apart = np.sqrt(np.array([squared(centroids, c) for c in centroids]).astype(np.float64)) * (1 - SLACK)
        np.fill_diagonal(self.apart, -1.0)
        self.order = np.argsort(self.apart, axis=1, kind="stable")
        self.moved = np.sqrt(squared(centroids, before).astype(np.float64)) * (1 + SLACK)
        self.most = np.sort(np.r_[0.0, self.moved])[-2:]  # the two largest moves

    def loosened(self, nearest: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds that hold after the moves."""
        others = np.where(self.moved[nearest] >= self.most[1], self.most[0], self.most[1])
        return upper + self.moved[nearest], lower - others

    def search(self, points: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
        """Nearest and second-nearest centroid of each point, and both squared distances; ties go to smaller numbers."""
        near, far = squared(points, self.centroids[first]), squared(points, self.centroids[second])

        def swap(which: np.ndarray) -> None:
            first[which], second[which] = second[which], first[which]
            near[which], far[which] = far[which], near[which]

        first, second = first.copy(), second.copy()
        swap((far < near) | ((far == near) & (second < first)))
        start, reach = first.copy(), np.sqrt(near.astype(np.float64))
        rows = np.arange(len(points))  # points whose search goes on
        for step in range(1, len(self.centroids)):
            other = self.order[start[rows], step]
            # A centroid farther from the start than both distances together is farther from the point than the second.
            inside = self.apart[start[rows], other] <= (reach[rows] + np.sqrt(far[rows].astype(np.float64))) * (1 + SLACK)
            rows, other = rows[inside], other[inside]
            if not len(rows):
                break
            new = (other != first[rows]) & (other != second[rows])
            own, other = rows[new], other[new]
            found = squared(points[own], self.centroids[other])
            closer = (found < far[own]) | ((found == far[own]) & (other < second[own]))
            own = own[closer]
            second[own], far[own] = other[closer], found[closer]
            swap(own[(far[own] < near[own]) | ((far[own] == near[own]) & (second[own] < first[own]))])
        return first, second, near, far


def points(rows: DataFrame, size: int) -> DataFrame:
    """``vec_id`` and ``point``, the components in whole steps, of vectors with ``size`` finite components."""
    good = (F.size("embedding") == size) & F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)
    )
    held = lambda x: F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))
    return rows.where(good).select("vec_id", F.transform("embedding", lambda x: F.floor(held(x)).cast("int")).alias("point"))


def assigned(state: DataFrame, centroids: np.ndarray, before: np.ndarray, settle: bool) -> DataFrame:
    """``state`` with each vector's nearest centroid; ``distance`` is that to it if ``settle`` is set, else it may be old."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        around = Neighbours(centroids, before)
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = batch["point"].flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)
            nearest, second, distance, upper, lower = (
                batch[k].to_numpy(zero_copy_only=False).copy() for k in ("nearest", "second", "distance", "upper", "lower")
            )
            upper, lower = around.loosened(nearest, upper, lower)
            open_ = np.flatnonzero(upper >= lower)
            distance[open_] = squared(rows[open_], centroids[nearest[open_]])
            upper[open_] = np.sqrt(distance[open_].astype(np.float64)) * (1 + SLACK)
            open_ = open_[upper[open_] >= lower[open_]]
            first, other, near, far = around.search(rows[open_], nearest[open_], second[open_])
            nearest[open_], second[open_], distance[open_] = first, other, near
            upper[open_] = np.sqrt(near.astype(np.float64)) * (1 + SLACK)
            lower[open_] = np.sqrt(far.astype(np.float64)) * (1 - SLACK)
            if settle:
                distance = squared(rows, centroids[nearest])
            values = [nearest.astype(np.int32), second.astype(np.int32), distance, upper, lower]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["point"], *map(pa.array, values)], names=[c.split()[0] for c in STATE.split(", ")]
            )

    return for_python(state).mapInArrow(work, STATE)


def clustered(rows: DataFrame, first: list[list[int]], size: int, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """Each vector's ``vec_id``, ``nearest`` centroid and squared ``distance``, and the centroids.

    ``rows`` come from ``points``, as do the centroids in ``first``. A round assigns all vectors and moves each centroid to the
    floor of its vectors' mean; one without vectors stays. After the last round all are assigned once more. Ties go to
    the smaller number.
    """
    centroids = before = np.array(first, dtype=np.int64).reshape(-1, size)
    start = [F.lit(0).alias("nearest"), F.lit(min(1, len(centroids) - 1)).alias("second"), F.lit(0).cast("long").alias("distance")]
    state = rows.select("vec_id", "point", *start, F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower"))
    for _ in range(rounds):
        state = written(assigned(state, centroids, before, settle=False), "clusters")
        sums = [F.sum(F.col("point")[k].cast("long")).alias(f"s{k}") for k in range(size)]
        before, centroids = centroids, centroids.copy()
        for cluster, count, *total in state.groupBy("nearest").agg(F.count("*"), *sums).collect():  # one row per centroid
            centroids[cluster] = [t // count for t in total]
    return written(assigned(state, centroids, before, settle=True).select("vec_id", "nearest", "distance"), "clusters"), centroids


def clusters(rows: DataFrame, count: int = 8, size: int = 64, rounds: int = 10, seed: int = 3) -> DataFrame:
    """One row per vector of ``size`` finite components: ``vec_id``, ``cluster``, ``distance`` and what its cluster amounts to.

    Components count in whole steps of 1/1024, and those beyond 131,072 as that number. The first centroids are the ``count``
    vectors whose ids, after ``seed`` and a colon, have the smallest SHA-256; there are fewer for fewer vectors. ``distance`` is the
    squared distance to the centroid, ``cluster_inertia`` and ``inertia`` are its sums over the cluster and over all vectors, and
    ``centroid_sha256`` is the digest of the centroid's components. Vectors that are null, of another length, or hold a null or
    non-finite component are left out; repeated rows count each. Other columns play no part.
    """
    good = points(rows, size)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = [r["point"] for r in good.orderBy(digest, "point").limit(count).collect()]
    if not first:
        first = [[0] * size]
    found, centroids = clustered(good, first, size, rounds)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    sums = found.groupBy("nearest").agg(F.sum("distance").alias("cluster_inertia")).collect()  # one row per centroid
    inertia = {r["nearest"]: r["cluster_inertia"] for r in sums}
    by_cluster = lambda values, kind: F.array(*map(F.lit, values)).cast(f"array<{kind}>")[F.col("nearest")]
    return found.select(
        "vec_id",
        F.col("nearest").alias("cluster"),
        "distance",
        by_cluster([inertia.get(k, 0) for k in range(len(centroids))], "long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        by_cluster(digests, "string").alias("centroid_sha256"),
    )


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight clusters of all embeddings."""
    return clusters(read_table(spark, base_dir, "embeddings"))
