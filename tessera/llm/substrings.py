"""Removes long passages that an earlier document already has, by names that equal passages share.

Words get 64-bit names. A recompression round names short runs of one word, the next round names pairs, so that equal
passages consist of equal symbols but for a few at their ends. Symbols of the level above stand for several of these in a
row. Names are hashes of what they stand for, so all executors agree on them without a dictionary. Every window of words chooses
the high symbol with the least name among those inside it, hence equal windows choose alike: documents without a
common symbol share no window. Consecutive windows with the same symbol form a span,
named by all its words. Equal spans settle most windows at once; only where
spans of one symbol differ are single windows compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import for_python, words, written
from tessera.session import read_table

#: Symbols of the two rounds that a high symbol stands for; each has four words at most.
JOINED = 8
#: Where a symbol starts, ends and what its name is depends on so many words before it, and on so many after it.
BEFORE, AFTER = 3, 3
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
#: Rows without an id count as the last.
_LAST = 2**63 - 1


def mixed(x: np.ndarray) -> np.ndarray:
    """Each number scattered over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(32))


def named(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A name for each ordered pair of names."""
    return mixed(left * np.uint64(0xC2B2AE3D27D4EB4F) + mixed(right))


def word_names(tokens: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def window_names(names: np.ndarray, window: int) -> np.ndarray:
    """The name of each window of words."""
    have = 1
    while 2 * have <= window:
        names, have = named(names[:-have], names[have:]), 2 * have
    return named(names[: len(names) - window + have], names[window - have :])


def symbols(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the symbols of both rounds start, and their names."""
    # Runs: exactly two equal words are one symbol; in longer runs each word stays one.
    same = np.r_[False, names[1:] == names[:-1], False]  # same[i]: word i equals the one before it
    twice = same[1:-1] & ~same[:-2] & ~same[2:]
    starts = np.flatnonzero(~np.r_[False, twice])
    runs = np.where(np.r_[twice, False], named(names, names), names)[starts]
    # Pairs: a symbol of the left half of all names joins one of the right half after it.
    right = (mixed(runs) & np.uint64(1)).astype(bool)
    joins = ~right[:-1] & right[1:]
    pairs = np.where(np.r_[joins, False], named(runs, np.r_[runs[1:], runs[:1]]), runs)
    first = ~np.r_[False, joins]
    return starts[first], pairs[first]


def chosen_symbols(names: np.ndarray, window: int) -> np.ndarray:
    """For each window of words the least high symbol whose words and surroundings lie in the window too."""
    starts, least = symbols(names)
    least = window_names(least, JOINED)[:-1]  # the last one ends with the text, where no window can tell its end
    first = np.arange(len(names) - window + 1)
    low = np.searchsorted(starts[:-JOINED], first + BEFORE)
    high = np.searchsorted(starts[JOINED:], first + window - AFTER, "right")
    size, found, have = high - low, np.empty(len(first), np.uint64), 1
    while have <= size.max():  # least[i] is the least of so many symbols from i on
        some = np.flatnonzero((have <= size) & (size < 2 * have))
        found[some] = np.minimum(least[low[some]], least[high[some] - have])
        least, have = np.minimum(least[:-have], least[have:]), 2 * have
    return found


def spans_of(text: str | None, window: int) -> tuple[np.ndarray, ...]:
    """Symbol, name, first window and number of windows of each span of a text."""
    names = word_names((text or "").encode().split())
    if len(names) < window:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 2
    symbol, each = chosen_symbols(names, window), window_names(names, window)
    starts = np.r_[0, 1 + np.flatnonzero(symbol[1:] != symbol[:-1])]
    counts = np.diff(np.r_[starts, len(symbol)])
    place = np.arange(len(symbol)) - np.repeat(starts, counts)
    whole = np.add.reduceat(mixed(each + mixed(place.astype(np.uint64))), starts)
    return symbol[starts], whole, starts, counts


def _spans(rows: DataFrame, window: int) -> DataFrame:
    """The spans of all texts."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [spans_of(t, window) for t in batch["text"].to_pylist()]
            lengths = [len(x[0]) for x in found]
            if sum(lengths):
                symbol, whole, starts, counts = (np.concatenate(x) for x in zip(*found))
                columns = [np.repeat(batch[k].to_numpy(), lengths) for k in ("place", "text_key")]
                columns += [symbol.view(np.int64), whole.view(np.int64), starts.astype(np.int32), counts.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["place", "text_key", "symbol", "whole", "start", "count"])

    return rows.mapInArrow(work, "place long, text_key long, symbol long, whole long, start int, count int")


def _windows(rows: DataFrame, window: int) -> DataFrame:
    """The single windows of the spans that ``rows`` lists beside each text."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, key, text, spans in zip(*(batch[k].to_pylist() for k in ("place", "text_key", "text", "spans"))):
                each = window_names(word_names(text.encode().split()), window)
                counts = [s["count"] for s in spans]
                starts = np.concatenate([np.arange(s["start"], s["start"] + s["count"]) for s in spans])
                columns = [np.full(len(starts), place), np.full(len(starts), key), np.repeat([s["symbol"] for s in spans], counts)]
                columns += [each[starts].view(np.int64), starts.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["place", "text_key", "symbol", "whole", "start"])

    return rows.mapInArrow(work, "place long, text_key long, symbol long, whole long, start int")


def repeated_words(docs: DataFrame, window: int = 50) -> DataFrame:
    """Where documents repeat windows of words that also start in a document with a smaller id.

    ``window`` is 41 at least, so that a high symbol fits in. ``docs`` has ``place`` (the id), ``text_key`` (a hash of the text) and ``text``. Returns ``place``, ``text_key``,
    ``start`` and ``words``: stretches of words, which may overlap.
    """
    spans = written(_spans(docs, window), "spans")
    common = spans.groupBy("symbol").agg(F.min("place").alias("low"), F.max("place").alias("high")).where("low < high")
    spans = written(spans.join(common.select("symbol"), "symbol"), "shared-spans")

    # Written, so that Spark can split what a passage of very many documents brings to the join.
    owners = written(spans.groupBy("symbol", "whole").agg(F.min("place").alias("owner")), "owners")
    several = owners.groupBy("symbol").agg(F.count("*").alias("n")).where("n > 1").select("symbol")
    owned = spans.join(owners, ["symbol", "whole"])
    repeats = owned.where("place > owner").select("place", "text_key", "start", (F.col("count") + window - 1).alias("words"))

    open_spans = owned.where("place = owner").join(several, "symbol")
    by_text = open_spans.groupBy("place", "text_key").agg(F.collect_list(F.struct("symbol", "start", "count")).alias("spans"))
    single = written(_windows(docs.join(by_text, ["place", "text_key"]), window), "windows")
    first = single.groupBy("symbol", "whole").agg(F.min("place").alias("owner"))
    more = single.join(first, ["symbol", "whole"]).where("place > owner")
    return repeats.union(more.select("place", "text_key", "start", F.lit(window).alias("words")))


def without(text: str, starts: list[int], lengths: list[int]) -> tuple[str, int]:
    """A text without the given stretches of words, and how many words went; what stays keeps its white space."""
    data = text.encode()
    at = [m.start() for m in _WORD.finditer(data)]
    edge = np.zeros(len(at) + 1, dtype=np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, np.add(starts, lengths), -1)
    gone = np.cumsum(edge)[:-1] > 0
    turns = np.flatnonzero(np.diff(np.r_[False, gone, False]))
    at.append(len(data))
    cuts = [0, *(at[i] for i in turns.tolist()), len(data)]
    return b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2])).decode(), int(gone.sum())


def without_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` with each word cut from ``text`` that a repeated window covers; adds ``n_removed``, the words cut.

    A window is ``window`` consecutive words; it is repeated if its words also start in a document with a
    smaller ``doc_id``, both as given. Repeated rows of one id are no repeats of each other; rows without an id
    count as the last. A null text stays null, and a text shorter than a window stays as it is. Other columns pass;
    an earlier ``n_removed`` is replaced.
    """
    place, key = F.coalesce("doc_id", F.lit(_LAST)), F.coalesce(F.xxhash64("text"), F.lit(0))
    found = repeated_words(for_python(docs).select(place.alias("place"), key.alias("text_key"), "text"), window)
    cuts = found.groupBy("place", "text_key").agg(F.collect_list("start").alias("starts"), F.collect_list("words").alias("lengths"))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), place.alias("place"), key.alias("text_key"))
    joined = rows.join(cuts, ["place", "text_key"], "left")

    @F.pandas_udf("text string, n long")
    def cut(text: pd.Series, starts: pd.Series, lengths: pd.Series) -> pd.DataFrame:
        none = None, 0
        return pd.DataFrame([without(*x) if x[0] is not None else none for x in zip(text, starts, lengths)], columns=["text", "n"])

    some = F.col("starts").isNotNull()
    joined = joined.withColumn("cut", cut(F.when(some, F.col("row.text")), "starts", "lengths"))  # other texts stay in Spark
    text = F.when(some, F.col("cut.text")).otherwise(F.col("row.text"))
    old = [text.alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "n_removed"]
    return joined.select(*old, F.col("cut.n").alias("n_removed"))


def document_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document repeat passages of earlier ones, and a digest of the words that stay."""
    left = without_repeats(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    kept = left.select("doc_id", "n_removed", words(F.col("text")).alias("kept"))
    return kept.select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " ").cast("binary"), 256).alias("kept_sha256"),
    )
