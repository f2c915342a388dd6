"""Token windows of several lengths, each filled to the last token.

Documents are cut into full longest windows; what is left of each is routed to the shortest tier that holds it.
Each tier packs its own pieces first and fills gaps with the longest pieces of shorter tiers that fit; a last
gap takes the start of a longer piece. Windows are then dealt out to step groups of near equal length and attention work.
Each partition packs what it reads, in bounded chunks, so nothing is shuffled.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import for_python
from tessera.llm.tokens import default_tokenizer, gathered, word_encoder
from tessera.session import read_table

LONGEST = 2048
TIERS = (256, 512, 1024, LONGEST)
#: Token id that ends a document.
END = np.array([1], dtype="<u4").tobytes()
#: Tokens packed at once, and tokens of a step group.
CHUNK, STEP = 1 << 20, 1 << 16

SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, window int, step_group long"
)


class Piece(NamedTuple):
    """Tokens of a document; sorts by length."""

    length: int
    doc: int
    start: int


class Packer:
    """Packs documents that come in one after the other into full windows."""

    def __init__(self) -> None:
        self.pool: list[Piece] = []  # pieces shorter than the longest window, sorted
        self.tokens = 0

    def add(self, doc: int, length: int) -> Iterator[list[Piece]]:
        """Takes a document and gives the full longest windows that it fills alone."""
        for start in range(0, length - LONGEST + 1, LONGEST):
            yield [Piece(LONGEST, doc, start)]
        if rest := length % LONGEST:
            insort(self.pool, Piece(rest, doc, length - rest))
            self.tokens += rest

    def windows(self, last: bool) -> Iterator[list[Piece]]:
        """Full windows from the pool; unless this is the last call, less than a longest window stays."""
        while self.tokens and (last or self.tokens >= LONGEST):
            tier = next(t for t in TIERS if t >= self.pool[-1].length)
            # At the end, ever shorter windows take what is left without padding.
            size = tier if tier <= self.tokens else 1 << (self.tokens.bit_length() - 1)
            yield self._fill(size)

    def _fill(self, size: int) -> list[Piece]:
        found, gap = [], size
        while gap:
            fits = bisect_right(self.pool, gap, key=lambda p: p.length)
            piece = self.pool.pop(max(0, fits - 1))
            if piece.length > gap:
                insort(self.pool, Piece(piece.length - gap, piece.doc, piece.start + gap))
                piece = Piece(gap, piece.doc, piece.start)
            found.append(piece)
            gap -= piece.length
        self.tokens -= size
        return found


def step_groups(windows: list[list[Piece]]) -> list[int]:
    """A group for each window: groups have near equal tokens, and near equal attention work for them."""
    size = [sum(p.length for p in w) for w in windows]
    groups = [(0, 0, k) for k in range(max(1, round(sum(size) / STEP)))]
    work = [sum(p.length**2 for p in w) for w in windows]
    found = [0] * len(windows)
    for k in sorted(range(len(windows)), key=lambda k: (-size[k], -work[k])):
        tokens, spent, group = groups[0]
        heapq.heapreplace(groups, (tokens + size[k], spent + work[k], group))
        found[k] = group
    return found


def packed(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Every token of every document in exactly one piece of one window; see ``SCHEMA``.

    ``tokenizer`` is the path of a tokenizer file that all executors have. A document's tokens are the ids of its text (a null or
    empty text has none) and ``END``. ``ids`` are little-endian 32-bit numbers, ``start`` is the piece's place in its document,
    ``offset`` that in its window. Windows have the length of a tier, or at the end of a partition a smaller power of two, and none is padded.
    Repeated rows are packed each; rows may lack an id. Other columns are ignored.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = TaskContext.get().partitionId() << 33
        encode, packer = word_encoder(tokenizer), Packer()
        ids: dict[int, tuple[int | None, bytes]] = {}  # of documents with tokens in the pool
        ready: list[list[Piece]] = []
        taken = written = steps = seen = 0

        def emit() -> pa.RecordBatch:
            nonlocal written, steps
            rows = []
            groups = step_groups(ready)
            for window, group in zip(ready, groups):
                size, offset = sum(p.length for p in window), 0
                for length, doc, start in window:
                    key, data = ids[doc]
                    rows.append((key, start, length, data[4 * start : 4 * (start + length)], len(data) // 4, first + written, offset, size, first + steps + group))
                    offset += length
                written += 1
            steps += max(groups, default=-1) + 1
            kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3 + [pa.int32(), pa.int64()]
            names = [c.split()[0] for c in SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        for table in gathered(batches, "text"):
            for key, data in zip(table["doc_id"].to_pylist(), encode(table["text"].combine_chunks())):
                ids[seen] = key, data + END
                ready += packer.add(seen, len(data) // 4 + 1)
                taken += len(data) // 4 + 1
                seen += 1
                if taken >= CHUNK:
                    ready += packer.windows(last=False)
                    yield emit()
                    ids = {p.doc: ids[p.doc] for p in packer.pool}
                    ready, taken = [], 0
        ready += packer.windows(last=True)
        if ready:
            yield emit()

    return for_python(docs).select("doc_id", "text").mapInArrow(work, SCHEMA)


def document_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pieces of all documents in token windows, with a digest of each piece's ids."""
    found = packed(read_table(spark, base_dir, "documents"), default_tokenizer())
    return found.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window", "step_group"
    )
