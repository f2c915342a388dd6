"""The n best ways to cut a text into the pieces of a SentencePiece vocabulary, and back to text.

A text is cut into units, such as spaces and the letters after them, which no piece crosses. Within a unit the pieces
form a lattice: forward Viterbi gives the best score up to each position, and an A* search back from the end uses these scores as its
exact heuristic, so it takes up segmentations in the order of their score. The n best of a text differ from its best one only in the
units whose second-best is closest, and the same search joins these.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from math import inf, log
from struct import pack
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import for_python
from tessera.session import read_table

#: Spaces and then letters, or other characters; or spaces alone.
_UNIT = re.compile(r" *[^\W\d_]+| *(?:[^\w ]|[\d_])+| +")
#: Words whose best segmentation a worker keeps; others are searched again.
KNOWN_UNITS = 300_000
#: Units up to this length are searched many at once.
WIDEST = 48
BASE = np.uint64(0xC2B2AE3D27D4EB4F)
#: Score of a byte of a character that no piece has.
BYTE = -30.0

SCHEMA = "doc_id long, ids binary, nbest array<struct<score: double, edits: array<struct<at: int, drop: int, ids: array<int>>>>>"

#: An edge of a lattice: where it starts, its score and what it stands for.
Edge = tuple[int, float, object]


def n_best(edges: list[list[Edge]], n: int) -> list[tuple[float, list[object]]]:
    """The ``n`` best paths from position 0 to the last, best first.

    ``edges[k]`` holds the edges that end at position k. Of equal scores, the path found first wins, which depends on the edges alone.
    """
    ahead = [0.0]
    for into in edges[1:]:
        ahead.append(max((ahead[start] + score for start, score, _ in into), default=-inf))
    found: list[tuple[float, list[object]]] = []
    heap = [(-ahead[-1], 0, len(edges) - 1, 0.0, None)]
    count = 0
    passed = [0] * len(edges)  # paths that went on from a position; the n best need no more than n of them
    while heap and len(found) < n:
        total, _, at, behind, path = heapq.heappop(heap)
        if at == 0:
            items = []
            while path:
                items.append(path[0])
                path = path[1]
            found.append((-total, items))
            continue
        if passed[at] == n:
            continue
        passed[at] += 1
        for start, score, item in edges[at]:
            count += 1
            heapq.heappush(heap, (-(ahead[start] + score + behind), count, start, score + behind, (item, path)))
    return found


class Best(NamedTuple):
    """A unit's best segmentation: ids as bytes, score, and by how much the second-best is worse."""

    ids: bytes
    score: float
    gap: float


class Pieces:
    """A vocabulary. A piece scores by Zipf's law for its rank, so no corpus is needed."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.text = [b""] * size
        for b, k in enumerate(self.bytes):
            self.text[k] = bytes([b])
        own = [k for k in range(size) if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k) or model.is_unused(k))]
        total = log(sum(1 / (r + 1) for r in range(len(own))))
        self.pieces: dict[str, tuple[float, int]] = {}
        for rank, k in enumerate(sorted(own, key=lambda k: (-model.get_score(k), k))):
            text = model.id_to_piece(k).replace("▁", " ")
            self.text[k] = text.encode()
            if _UNIT.fullmatch(text):  # others would cross units
                self.pieces[text] = -log(rank + 1) - total, k
        self.longest = max(map(len, self.pieces))
        self.known: dict[str, Best] = {}
        keys = np.array([self._keys([t])[-1, 0] for t in self.pieces])
        order = np.argsort(keys)
        self.keys = keys[order]
        self.found = np.array(list(self.pieces.values()), dtype=[("score", float), ("id", int)])[order]
        self.ways = lru_cache(100_000)(self._ways)

    def _spelled(self, letter: str) -> tuple[float, list[int]]:
        data = letter.encode()
        return BYTE * len(data), [self.bytes[b] for b in data]

    @staticmethod
    def _keys(units: list[str]) -> np.ndarray:
        """A number for the start of each unit up to each position; units of a call are padded to one length."""
        width = max(map(len, units))
        letters = np.frombuffer("".join(u.ljust(width, "\0") for u in units).encode("utf-32-le"), "<u4").reshape(-1, width)
        keys = np.zeros((width + 1, len(units)), np.uint64)
        for k, letter in enumerate(letters.T.astype(np.uint64)):
            letter = (letter + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            keys[k + 1] = keys[k] * BASE + (letter ^ letter >> np.uint64(29))
        return keys

    def best_of(self, units: list[str]) -> dict[str, Best]:
        """``best`` for many units at once."""
        units = sorted(units, key=len)
        result = {u: self.best(u) for u in units if len(u) > WIDEST}
        units = units[: len(units) - len(result)]
        for k in range(0, len(units), 8192):
            result |= self._best_of(units[k : k + 8192])
        return result

    def _best_of(self, units: list[str]) -> dict[str, Best]:
        keys = self._keys(units)
        width, count = len(keys) - 1, len(units)
        first, second = np.full((2, width + 1, count), -inf)
        first[0] = 0
        begin, piece = np.zeros((2, width + 1, count), dtype=np.int64)
        powers = np.cumprod(np.full(self.longest + 1, BASE))
        unknown = {c: self._spelled(c)[0] for c in set("".join(units)) if c not in self.pieces}
        for end in range(1, width + 1):
            high, low = first[end], second[end]
            for start in range(max(0, end - self.longest), end):
                key = keys[end] - keys[start] * powers[end - start - 1]
                at = np.searchsorted(self.keys[:-1], key)
                score, item = np.where(self.keys[at] == key, self.found["score"][at], -inf), self.found["id"][at]
                if unknown and start == end - 1:
                    spelled = np.array([unknown.get(u[start:end], 0.0) for u in units])
                    score, item = np.where(spelled < 0, spelled, score), np.where(spelled < 0, -1, item)
                total = first[start] + score
                better = total > high
                low[:] = np.where(better, np.maximum(high, second[start] + score), np.maximum(low, total))
                for place, value in ((high, total), (begin[end], start), (piece[end], item)):
                    np.copyto(place, value, where=better)
        result = {}
        for k, (unit, starts, items) in enumerate(zip(units, begin.T.tolist(), piece.T.tolist())):
            at, ids = len(unit), []
            while at:
                ids += [items[at]] if items[at] >= 0 else self._spelled(unit[starts[at]])[1][::-1]
                at = starts[at]
            high = float(first[len(unit), k])
            result[unit] = Best(pack(f"<{len(ids)}I", *ids[::-1]), high, high - float(second[len(unit), k]))
        return result

    def best(self, unit: str) -> Best:
        """Forward Viterbi with the two best scores at each position."""
        pieces, longest = self.pieces.get, self.longest
        first, second, back = [0.0], [-inf], [(0, 0)]
        for end in range(1, len(unit) + 1):
            high, low, step = -inf, -inf, None
            for start in range(end - longest if end > longest else 0, end):
                if piece := pieces(unit[start:end]):
                    score = first[start] + piece[0]
                    if score > high:
                        high, low, step = score, max(high, second[start] + piece[0]), (start, piece[1])
                    elif score > low:
                        low = score
            if unit[end - 1] not in self.pieces:
                score = self._spelled(unit[end - 1])[0]
                if first[-1] + score > high:
                    high, low, step = first[-1] + score, max(high, second[-1] + score), (end - 1, -1)
            first.append(high)
            second.append(low)
            back.append(step)
        at, ids = len(unit), []
        while at:
            start, piece = back[at]
            ids += [piece] if piece >= 0 else self._spelled(unit[start])[1][::-1]
            at = start
        return Best(np.array(ids[::-1], "<u4").tobytes(), first[-1], first[-1] - second[-1])

    def _ways(self, unit: str, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best segmentations of a unit."""
        edges: list[list[Edge]] = [[]]
        for end in range(1, len(unit) + 1):
            found = ((start, self.pieces.get(unit[start:end])) for start in range(max(0, end - self.longest), end))
            edges.append([(start, piece[0], [piece[1]]) for start, piece in found if piece])
            if unit[end - 1] not in self.pieces:
                edges[-1].append((end - 1, *self._spelled(unit[end - 1])))
        return [(score, sum(path, [])) for score, path in n_best(edges, n)]

    def encode(self, texts: list[str], n: int) -> list[tuple[bytes, list[dict]]]:
        """For each text the ids of its best segmentation, and for the ``n`` best their score and how they differ from it."""
        split = [_UNIT.findall(" " + text) if text else [] for text in texts]
        new = self.best_of(list({u for units in split for u in units if u not in self.known}))
        result = [self._encode(units, new, n) for units in split]
        if len(self.known) < KNOWN_UNITS:
            self.known |= new
        return result

    def _encode(self, units: list[str], new: dict[str, Best], n: int) -> tuple[bytes, list[dict]]:
        known = self.known
        found = [known.get(u) or new[u] for u in units]
        total = sum(b.score for b in found)
        gaps = np.fromiter((b.gap for b in found), float, len(found))
        close = np.sort(np.argsort(gaps, kind="stable")[: n - 1]).tolist()
        places = np.cumsum([0, *(len(b.ids) // 4 for b in found)])
        edges: list[list[Edge]] = [[]]
        for k, u in enumerate(close):
            ways = self.ways(units[u], n)
            edit = {"at": int(places[u]), "drop": len(found[u].ids) // 4}
            own = list(np.frombuffer(found[u].ids, "<u4"))
            edges.append([(k, score - found[u].score, None if ids == own else edit | {"ids": ids}) for score, ids in ways])
        nbest = [{"score": total + score, "edits": [e for e in path if e]} for score, path in n_best(edges, n)]
        return b"".join([b.ids for b in found]), nbest

    def decode(self, ids: bytes) -> str:
        """The text of a segmentation, without the space that encoding puts first."""
        table = self.text
        return b"".join([table[k] for k in np.frombuffer(ids, "<u4").tolist()])[1:].decode(errors="replace")


@lru_cache(1)
def pieces(path: str) -> Pieces:
    """The vocabulary, read once by each worker."""
    return Pieces(path)


def encoded(docs: DataFrame, model: str, n: int = 4) -> DataFrame:
    """``doc_id``, the best segmentation's ``ids`` (little-endian 32-bit numbers) and ``nbest`` of each text.

    ``model`` is the path of a SentencePiece model that all executors have. ``nbest`` holds up to ``n`` segmentations, best first, each with its score and
    its edits of the best: from position ``at``, ``drop`` ids give way to others. A null or empty text has no ids and
    one segmentation with score 0. Repeated rows are encoded each; other columns are ignored.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pieces(model)
        kind = pa.list_(pa.struct([("score", pa.float64()), ("edits", pa.list_(pa.struct([("at", pa.int32()), ("drop", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))
        for batch in batches:
            ids, nbest = zip(*vocabulary.encode([t or "" for t in batch["text"].to_pylist()], n)) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.binary()), pa.array(nbest, kind)], names=["doc_id", "ids", "nbest"])

    return for_python(docs).select("doc_id", "text").mapInArrow(work, SCHEMA)


def decoded(ids: Column, model: str) -> Column:
    """The text of each segmentation."""

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        return rows.map(pieces(model).decode)

    return decode(ids)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_segmentations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, digest and decoded length of each document's best segmentation, and the scores of the four best."""
    found = encoded(read_table(spark, base_dir, "documents"), default_model())
    text = decoded(F.col("ids"), default_model())
    return found.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_ids"),
        F.crc32("ids").alias("ids_crc32"),
        F.crc32(text.cast("binary")).alias("decoded_crc32"),
        F.transform("nbest", lambda x: x["score"]).alias("scores"),
    )
