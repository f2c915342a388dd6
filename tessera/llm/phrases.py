"""Phrases whose words keep together, mined from a sample first and then counted exactly.

A sample proposes phrases that may be frequent. One pass over all texts counts these and their negative border: phrases
that are not proposed, though everything inside them is. It counts hashes, which are smaller than texts. A second pass counts
the texts of what was frequent, which settles hashes that phrases share. Where a phrase of the border was frequent, longer phrases
around it were never counted; the second pass counts all of these too, of any length, so that nothing is left for a third.

What is proposed or known to be frequent reaches the tasks as a bitmap of hashes, whose size is fixed. Phrases that share
a bit by chance are counted without need, so a full bitmap costs time and never changes a count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import for_python, written
from tessera.llm.tokens import LOWER, cut, gathered, text_bytes
from tessera.session import read_table

#: Words of the longest phrase.
LONGEST = 5
#: Share of the documents in the sample, and how far below its expected count there a phrase is still proposed.
SAMPLE, CAUTION = 0.1, 2.0
#: Bits of a bitmap, a multiple of 32,768.
BITS = 1 << 26
#: Bytes of text that a task counts at once.
TOGETHER = 4 << 20
#: Rows and bytes of counts that a task may hold before they leave it.
ROWS, BYTES = 1_000_000, 32 << 20

#: What a byte is: part of a word, white space inside a piece of text, or the end of a piece.
WORD, SPACE, BREAK = range(3)
KIND = np.full(256, WORD, dtype=np.uint8)
KIND[list(b" \t")] = SPACE
KIND[list(b".,;:!?\n\x0b\x0c\r")] = BREAK

class Bitmap:
    """A set of phrases, of which only the places of their hashes are kept."""

    def __init__(self, keys: DataFrame | None = None) -> None:
        """``keys`` has a column ``key``, as ``hashed`` gives it."""
        self.bits = np.zeros(BITS // 8, dtype=np.uint8)
        if keys is not None:
            rows = keys.select((F.col("key") % BITS + 1).alias("slot"))
            rows = rows.selectExpr("bitmap_bucket_number(slot) AS k", "bitmap_bit_position(slot) AS place")
            for k, bits in rows.groupBy("k").agg(F.bitmap_construct_agg("place")).toLocalIterator():  # 4 KB each, for ``BITS`` in all
                self.bits[4096 * (k - 1) : 4096 * k] = np.frombuffer(bits, np.uint8)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        slots = keys % (8 * len(self.bits))
        return (self.bits[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 > 0


def _hashes(texts: pa.Array) -> np.ndarray:
    return pd.util.hash_array(texts.to_numpy(zero_copy_only=False), categorize=False)


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """The words of all texts in lower case, whether the next one follows in the same piece, and how many each text has."""
    data, ends = text_bytes(texts)
    if not len(data):
        return pa.array([], pa.string()).dictionary_encode(), np.zeros(0, dtype=bool), np.zeros(len(texts), dtype=np.int64)
    kind = KIND[data]
    keep = kind == WORD
    first = keep & np.r_[True, ~keep[:-1]]
    inside = ends[(ends > 0) & (ends < len(data))]
    first[inside] = keep[inside]
    starts = np.flatnonzero(first)
    if not len(starts):
        return pa.array([], pa.string()).dictionary_encode(), np.zeros(0, dtype=bool), np.zeros(len(texts), dtype=np.int64)
    stop = (kind == BREAK).view(np.uint8)
    stop[ends[ends > 0] - 1] = 1
    follows = np.add.reduceat(stop, starts, dtype=np.int64) == 0
    follows[-1] = False
    return cut(LOWER[data], keep, starts).cast(pa.string()).dictionary_encode(), follows, np.diff(np.searchsorted(starts, ends))


def _phrases(table: pa.Table, proposed: Bitmap, frequent: Bitmap | None, texts: bool) -> Iterator[pa.RecordBatch]:
    """The phrases in ``table`` that ``hashed`` or ``exact`` counts: their keys or their texts, each once with ``n``."""
    words, follows, sizes = _words(table["text"].combine_chunks())
    if not len(words):
        return
    langs = table["lang"].combine_chunks().dictionary_encode()
    lang = np.repeat(langs.indices.to_numpy(), sizes).astype(np.int64)
    word, many = words.indices.to_numpy().astype(np.int64), len(words.dictionary)
    hashes, value = _hashes(words.dictionary), _hashes(langs.dictionary)

    def batch(which: np.ndarray, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(which)), phrases, pa.array(n)], names=["lang", "phrase", "n"])

    if texts:
        total = np.bincount(lang)
        some = np.flatnonzero(total)
        yield batch(some, pa.array([""] * len(some)), total[some])

    at = np.arange(len(word))  # where phrases of this length start that are to be looked at
    code = lang  # which phrase of the length before starts there
    listed = np.ones(len(word) + 1, dtype=bool)  # whether that one was proposed, and so were its parts
    for length in range(1, LONGEST + 1):
        own, distinct = pd.factorize(code[at] * many + word[at + length - 1])
        first = np.empty(len(distinct), dtype=np.int64)
        first[own[::-1]] = at[::-1]
        value = value[code[first]]
        value = (value ^ (value >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[word[first + length - 1]]
        value ^= value >> np.uint64(32)
        key = (value >> np.uint64(16)).astype(np.int64)
        hit = proposed(key)
        # Words, and phrases of which all parts were proposed, are counted in the first pass over all texts.
        early = listed[first] & listed[first + 1] if length > 1 else np.ones(len(distinct), dtype=bool)
        may_be = hit if frequent is None else ~early | frequent(key)
        some = np.flatnonzero(early if frequent is None else may_be)
        n = np.bincount(own, minlength=len(distinct))[some]
        if texts and len(some):
            parts = [words.dictionary.take(pa.array(word[first[some] + k])) for k in range(length)]
            yield batch(lang[first[some]], pc.binary_join_element_wise(*parts, " ") if length > 1 else parts[0], n)
        elif len(some):
            yield pa.RecordBatch.from_arrays([pa.array(key[some]), pa.array(n)], names=["key", "n"])
        grows, listed = np.zeros(len(word) + 1, dtype=bool), np.zeros(len(word) + 1, dtype=bool)
        grows[at], listed[at] = may_be[own], (hit & early)[own]
        code = np.zeros(len(word), dtype=np.int64)
        code[at] = own
        at = at[grows[at] & grows[at + 1] & follows[at + length - 1]]
        if not len(at):
            return


def summed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``parts`` with ``n`` added up over rows that are equal in all other columns.

    They are added up whenever the rows have doubled. Only what passes ``ROWS`` or ``BYTES`` by then leaves early, and may come again.
    """
    held, rows, mark = [], 0, ROWS // 8
    for part in parts:
        held.append(part)
        rows += part.num_rows
        if rows >= mark:
            held = _added_up(held)
            rows = sum(b.num_rows for b in held)
            if rows > ROWS // 2 or sum(b.nbytes for b in held) > BYTES:
                yield from held
                held, rows = [], 0
            mark = max(2 * rows, ROWS // 8)
    if held:
        yield from _added_up(held)


def _added_up(parts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    table = pa.Table.from_batches(parts)
    keys = table.column_names[:-1]
    found = table.group_by(keys, use_threads=False).aggregate([("n", "sum")]).rename_columns([*keys, "n"])
    return found.combine_chunks().to_batches(max_chunksize=1 << 16)


def _counted(docs: DataFrame, schema: str, proposed: Bitmap, frequent: Bitmap | None, texts: bool) -> DataFrame:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (part for table in gathered(batches, "text", TOGETHER) for part in _phrases(table, proposed, frequent, texts))
        yield from summed(found) if texts else found  # most hashes come once, frequent phrases again and again

    if texts:  # each task returns every frequent phrase that it meets, so there are as many tasks as run at once, however many texts
        docs = docs.coalesce(docs.sparkSession.sparkContext.defaultParallelism)
    found = for_python(docs).select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(work, schema)
    return found.groupBy(found.columns[:-1]).agg(F.sum("n").alias("n"))


def hashed(docs: DataFrame, proposed: Bitmap, frequent: Bitmap | None = None) -> DataFrame:
    """``n`` per ``key``, a hash of 48 bits, of words, of proposed phrases and of those of which all parts are proposed.

    With ``frequent`` it is instead for the phrases that ``exact`` counts.
    """
    return _counted(docs, "key long, n long", proposed, frequent, False)


def exact(docs: DataFrame, proposed: Bitmap, frequent: Bitmap) -> DataFrame:
    """``n`` per ``lang`` and ``phrase`` of all phrases that may be frequent; the empty phrase counts all words.

    ``frequent`` holds those that ``hashed`` found so. Around the ones among them that weren't proposed it left longer phrases
    uncounted; these count here unless a part is known to be rare.
    """
    return _counted(docs, "lang string, phrase string, n long", proposed, frequent, True)


def frequent_phrases(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of all phrases of up to ``LONGEST`` words with ``n`` occurrences, ``least`` or more."""
    expected = least * SAMPLE
    enough = F.col("n") >= max(1, round(expected - CAUTION * expected**0.5))
    sample, nothing = docs.sample(fraction=SAMPLE, seed=1), Bitmap()
    words = Bitmap(hashed(sample, nothing).where(enough))
    proposed = Bitmap(hashed(sample, nothing, words).where(enough))
    frequent = Bitmap(hashed(docs, proposed).where(F.col("n") >= least))
    return exact(docs, proposed, frequent).where(F.col("n") >= least)


def _joined(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """Per language the ``top`` phrases of two to five words that keep together most.

    Texts are lower-cased in A-Z and split into pieces at ``.,;:!?`` and line ends, pieces into words at spaces and tabs. A phrase
    occurs ``a`` times, ``least`` or more, within pieces. Cut in two parts, which occur ``l`` and ``r`` times, it scores
    ``floor(1000 * a * n / (l * r))``, with ``n`` words in the language; its lowest-scoring cut counts, of equal ones
    that after fewer words. Phrases inside a longer one that occurs as often are left out. ``rank`` orders by score, ``a`` and
    phrase. Rows without a language count as ``und``; null and blank texts have no words; repeated rows count each. Other columns
    play no part.
    """
    known = written(frequent_phrases(docs, least), "phrases")
    words = F.split("phrase", " ")
    long = known.where("phrase LIKE '% %'").select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), F.size(words).alias("size"))

    ends = F.array(*[_joined(F.col("words"), F.lit(k), F.col("size") - 1) for k in (1, 2)])
    inside = long.where("size > 2").select("lang", F.explode(ends).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = long.join(inside, ["lang", "phrase"], "left").where("around IS NULL OR around < a").drop("around")

    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("first", _joined(F.col("words"), F.lit(1), F.col("k")))
    cuts = cuts.withColumn("rest", _joined(F.col("words"), F.col("k") + 1, F.col("size") - F.col("k"))).drop("words", "size")
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    cuts = cuts.join(F.broadcast(known.where("phrase = ''").select("lang", "n")), "lang")  # one row per language
    cuts = cuts.withColumn("score", F.expr("(1000BD * a * n) div (CAST(l AS DECIMAL(19, 0)) * r)"))
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (
        best.withColumn("rank", F.row_number().over(order).cast("long"))
        .where(F.col("rank") <= top)
        .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of all documents that keep together most, per language."""
    return collocations(read_table(spark, base_dir, "documents"))
