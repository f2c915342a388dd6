"""Links between rows that share a cell, found inside tasks without listing pairs as rows.

A cell is a group of rows that may be alike. Large cells are cut into blocks, and each pair of
blocks is a unit of work of its own, so one huge cell spreads over many tasks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a block; a unit of work holds two blocks at most.
BLOCK = 1024


def in_blocks(rows: DataFrame, block: int = BLOCK) -> DataFrame:
    """Deals ``rows`` (``cell``, ``node`` and what a comparison needs) out to units of work.

    Cells of one row are left out. Adds ``low`` and ``high``, the two blocks that a unit compares, and
    ``own``, the block of the row.
    """
    sizes = rows.groupBy("cell").agg(F.count("*").alias("size")).where("size > 1")
    count = F.ceil(F.col("size") / block).cast("int")
    own = F.pmod(F.xxhash64("node", F.lit(1)), count).cast("int")
    return (
        rows.join(sizes, "cell")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), count - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .drop("size", "other")
        .repartition("cell", "low", "high")
        .sortWithinPartitions("cell", "low", "high", "node")
    )


def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The units of work of a sorted partition, each whole."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table]).combine_chunks()
        if not table.num_rows:
            continue
        keys = np.stack([table[k].to_numpy().astype(np.int64) for k in ("cell", "low", "high")])
        starts = np.r_[0, 1 + np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0))]
        for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
            if end - start > 1:
                yield table.slice(start, end - start)
        rest = table.slice(int(starts[-1]))
    if rest is not None and rest.num_rows > 1:
        yield rest


def to_compare(unit: pa.Table) -> np.ndarray:
    """Which pairs a unit is to compare, as a square table: within one block, or across two."""
    own = unit["own"].to_numpy()
    pairs = np.triu(np.ones((len(own), len(own)), dtype=bool), 1)
    if unit["low"][0].as_py() != unit["high"][0].as_py():
        pairs &= own[:, None] != own[None, :]
    return pairs


def stars(count: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest position that each of ``count`` positions reaches over the links ``i``-``j``."""
    low = np.arange(count)
    while True:
        least = np.minimum(low[i], low[j])
        new = low.copy()
        np.minimum.at(new, i, least)
        np.minimum.at(new, j, least)
        new = new[new]
        if (new == low).all():
            return low
        low = new


def links_of(rows: DataFrame, compare: Callable[[pa.Table, np.ndarray], np.ndarray]) -> DataFrame:
    """Links between rows of a cell that ``compare`` confirms, as few as still join what is linked.

    ``compare(unit, pairs)`` narrows a square table of pairs. Returns ``a``, ``b`` and ``n``: rows with
    ``a = b`` carry in ``n`` how many confirmed pairs the node is in, the others are links.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in units(batches):
            i, j = np.nonzero(compare(unit, to_compare(unit)))
            if not len(i):
                continue
            node = unit["node"].to_numpy()
            weight = unit["copies"].to_numpy() if "copies" in unit.column_names else np.ones(len(node), dtype=np.int64)
            low = stars(len(node), i, j)
            linked = np.flatnonzero(low != np.arange(len(node)))
            n = np.bincount(i, weight[j], len(node)) + np.bincount(j, weight[i], len(node))
            some = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.r_[node[linked], node[some]]),
                    pa.array(np.r_[node[low[linked]], node[some]]),
                    pa.array(np.r_[np.zeros(len(linked)), n[some]].astype(np.int64)),
                ],
                names=["a", "b", "n"],
            )

    return in_blocks(rows).mapInArrow(work, "a long, b long, n long")
