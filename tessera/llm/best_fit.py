"""Token windows packed by best-two-fit: as few windows as the lengths allow, with documents left whole.

A window is filled greedily with the longest piece that still fits. If a gap stays, the window's shortest piece gives way to
two other pieces that fill its place and the gap more tightly. What such a choice looks at is only which lengths are left, so
windows are planned for the whole corpus from one count per length: a plan says which lengths a window takes and how often
that window is repeated. Pieces then find their windows by their rank among pieces of equal length. The plan's size depends on
the window's length alone, however many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import for_python, written
from tessera.llm.tokens import default_tokenizer, gathered, word_encoder
from tessera.session import read_table

SIZE = 2048
#: Token id that ends a document.
END = np.array([0], dtype="<u4").tobytes()

PIECES = "doc_id long, piece int, start long, length long, ids binary, part int, nth long"


class Windows(NamedTuple):
    """``times`` windows that hold ``lengths[k]`` tokens ``copies[k]`` times each."""

    times: int
    lengths: list[int]
    copies: list[int]


def _fill(left: np.ndarray, size: int) -> tuple[np.ndarray, int]:
    """How many pieces of each length the next window takes greedily, and the gap that stays."""
    taken, gap = np.zeros_like(left), size
    while gap:
        fits = np.flatnonzero(left[1 : gap + 1] > taken[1 : gap + 1])
        if not len(fits):
            break
        length = int(fits[-1]) + 1
        count = min(int(left[length] - taken[length]), gap // length)
        taken[length] += count
        gap -= count * length
    return taken, gap


def _best_two(left: np.ndarray, room: int) -> tuple[int, int]:
    """Lengths of the two pieces that fill ``room`` most tightly, or zeros."""
    lengths = np.arange(len(left))
    below = np.maximum.accumulate(np.where(left > 0, lengths, 0))  # the longest piece no longer than that
    longer = np.flatnonzero(left[:room])
    most = np.minimum(np.where(left[longer] > 1, longer, longer - 1), room - longer)
    shorter = below[most]
    total = np.where(shorter > 0, longer + shorter, 0)
    if not total.any():
        return 0, 0
    best = len(total) - 1 - int(np.argmax(total[::-1]))
    return int(longer[best]), int(shorter[best])


def plan(counts: dict[int, int], size: int = SIZE) -> Iterator[Windows]:
    """Windows of at most ``size`` tokens for ``counts[length]`` pieces of each length from 1 to ``size``."""
    left = np.zeros(size + 1, dtype=np.int64)
    left[list(counts)] = list(counts.values())
    while left.any():
        taken, gap = _fill(left, size)
        needed = taken.copy()  # what must be there for a window to be filled the same way
        if gap:
            least = int(np.flatnonzero(taken)[0])
            pair = _best_two(left - taken, gap + least)
            if sum(pair) > least:
                taken[least] -= 1
                np.add.at(taken, list(pair), 1)
                needed = np.maximum(needed, taken)
        used = np.flatnonzero(taken)
        times = 1 + int(((left[used] - needed[used]) // taken[used]).min())
        left[used] -= times * taken[used]
        yield Windows(times, used[::-1].tolist(), taken[used[::-1]].tolist())


class Places:
    """Where the piece of a given length and rank goes."""

    def __init__(self, windows: Iterator[Windows]) -> None:
        rows, ranks, sequence = [], {}, 0
        for times, lengths, copies in windows:
            offset = 0
            for length, count in zip(lengths, copies):
                first = ranks.get(length, 0)
                rows.append((length, first, sequence, offset, count))
                ranks[length] = first + times * count
                offset += length * count
            sequence += times
        self.length, self.first, self.sequence, self.offset, self.count = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5).T
        self.sequences = sequence

    def __call__(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset there."""
        sequence, offset = np.empty_like(length), np.empty_like(length)
        for size in np.unique(length):
            these = length == size
            start, end = np.searchsorted(self.length, [size, size + 1])
            run = start + np.searchsorted(self.first[start:end], rank[these], "right") - 1
            own = rank[these] - self.first[run]
            sequence[these] = self.sequence[run] + own // self.count[run]
            offset[these] = self.offset[run] + own % self.count[run] * size
        return sequence, offset


def pieces(docs: DataFrame, tokenizer: str, size: int = SIZE) -> DataFrame:
    """The documents' tokens, cut only where a document is longer than ``size``; ``part`` and ``nth`` number pieces of equal length."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, part = word_encoder(tokenizer), TaskContext.get().partitionId()
        seen = [0] * (size + 1)
        for table in gathered(batches, "text"):
            rows = []
            for doc, ids in zip(table["doc_id"].to_pylist(), encode(table["text"].combine_chunks())):
                ids += END
                for k, start in enumerate(range(0, len(ids) // 4, size)):
                    own = ids[4 * start : 4 * (start + size)]
                    rows.append((doc, k, start, len(own) // 4, own, part, seen[len(own) // 4]))
                    seen[len(own) // 4] += 1
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
            names = [c.split()[0] for c in PIECES.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return for_python(docs).select("doc_id", "text").mapInArrow(work, PIECES)


def packed(docs: DataFrame, tokenizer: str, size: int = SIZE) -> DataFrame:
    """Every token of every document in one piece of one sequence of at most ``size`` tokens.

    ``tokenizer`` is the path of a tokenizer file that all executors have. A document's tokens are the ids of its text (a null or
    empty text has none) and ``END``. Only documents longer than ``size`` are cut, into pieces of that length and a last one.
    Returns ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document before it), ``length``, ``ids`` (little-endian 32-bit
    numbers), ``sequence_id`` and ``offset`` (place in the sequence). Repeated rows are packed each; rows may lack an id; an
    empty table gives no rows. Other columns are ignored.
    """
    found = written(pieces(docs, tokenizer, size), "token-pieces")
    counts = written(found.groupBy("part", "length").agg(F.count("*").alias("n")), "piece-counts")
    total = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # ``size`` rows at most
    places = Places(plan(total, size))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = places(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = found.join(written(before, "piece-ranks"), ["part", "length"])
    own = ["doc_id", "piece", "start", "length", "ids"]
    return ranked.select(*own, place("length", F.col("before") + F.col("nth")).alias("_place")).select(*own, "_place.*")


def document_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pieces of all documents in as few sequences as possible, with a digest of each piece's ids."""
    found = packed(read_table(spark, base_dir, "documents"), default_tokenizer())
    return found.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
