"""Word statistics over many texts: term counts, collocations, cloud weights.

Texts are tokenised per row (never concatenated), so every step is an
explode plus a grouped count that Spark combines map-side.  Word pairs are
formed only inside one text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import CLOUD_WORD_PATTERN, word_tokens
from tessera.session import checkpoint_root

COLLOCATION_THRESHOLD = 30.0
TOP_TERMS = 200


def english_stop_words() -> list[str]:
    """Spark's own English stop words."""
    return StopWordsRemover.loadDefaultStopWords("english")


def term_counts(tokenised: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Per distinct token: total occurrences and number of texts holding it."""
    every = F.transform(F.col(tokens), lambda t: F.struct(t.alias("term"), F.lit(1).alias("o"), F.lit(0).alias("x")))
    once = F.transform(
        F.array_distinct(F.col(tokens)), lambda t: F.struct(t.alias("term"), F.lit(0).alias("o"), F.lit(1).alias("x"))
    )
    e = tokenised.select(F.explode(F.concat(every, once)).alias("e")).select("e.*")
    return e.groupBy("term").agg(
        F.sum("o").cast("long").alias("occurrences"), F.sum("x").cast("long").alias("texts")
    )


def _cloud_words(texts: DataFrame, stop_words: Sequence[str] | None) -> DataFrame:
    """Each text's words in order, with null in the place of a stop word."""
    stops = list(stop_words if stop_words is not None else english_stop_words())
    # A long IN list is planned as a hash-set lookup.
    words = F.transform(word_tokens("text", CLOUD_WORD_PATTERN), lambda w: F.when(~w.isin(stops), w) if stops else w)
    return texts.select(words.alias("words")).where(F.size("words") > 0)


def _standard_forms(unigrams: DataFrame) -> DataFrame:
    """Map a plural to its singular when the singular also occurs ('cats' -> 'cat')."""
    plurals = unigrams.where(F.col("word").endswith("s") & ~F.col("word").endswith("ss")).select(
        F.col("word").alias("plural"), F.expr("substring(word, 1, length(word) - 1)").alias("singular")
    )
    return plurals.join(unigrams.select(F.col("word").alias("singular")), "singular", "left_semi")


def _standardise(df: DataFrame, col: str, forms: DataFrame) -> DataFrame:
    f = forms.select(F.col("plural").alias(col), F.col("singular").alias(f"_{col}_std"))
    return df.join(f, col, "left").withColumn(col, F.coalesce(F.col(f"_{col}_std"), F.col(col))).drop(f"_{col}_std")


def _llr(c12, c1, c2, n) -> F.Column:
    """Dunning's log-likelihood ratio for a word pair (binomial form)."""

    def ll(k, total, x):
        x = F.least(F.greatest(x, F.lit(1e-10)), F.lit(1 - 1e-10))
        return k * F.log(x) + (total - k) * F.log(1 - x)

    p = c2 / n
    p1 = c12 / c1
    p2 = (c2 - c12) / F.greatest(n - c1, F.lit(1.0))  # a corpus may hold one word only
    return -2 * (ll(c12, c1, p) + ll(c2 - c12, n - c1, p) - ll(c12, c1, p1) - ll(c2 - c12, n - c1, p2))


def _pair_stats(spark: SparkSession, texts: DataFrame, stop_words, threshold: float):
    """Word counts and the promoted pairs, from one pass over the texts.

    Each text contributes its words (``second`` null) and its adjacent pairs
    to a single grouped count; plurals are then folded into singulars on the
    aggregated counts, which are small next to the texts.
    """
    words = _cloud_words(texts, stop_words)
    w = F.col("words")
    singles = F.transform(w, lambda x: F.struct(x.alias("first"), F.lit(None).cast("string").alias("second"), F.lit(False).alias("pair")))
    pairs = F.transform(
        F.arrays_zip(F.slice(w, 1, F.size(w) - 1).alias("a"), F.slice(w, 2, F.size(w) - 1).alias("b")),
        lambda p: F.struct(p["a"].alias("first"), p["b"].alias("second"), F.lit(True).alias("pair")),
    )
    items = F.when(F.size(w) >= 2, F.concat(singles, pairs)).otherwise(singles)
    # Null marks both a stop word and "no second word", so pairs say which they are.
    found = words.select(F.explode(items).alias("i")).where("i.first IS NOT NULL AND (i.second IS NOT NULL OR NOT i.pair)")
    counts = found.groupBy("i.first", "i.second").agg(F.count(F.lit(1)).alias("n"))
    # The counts feed several branches and a scalar total: write them once to
    # the shared checkpoint folder instead of re-reading every text per branch.
    checkpoint_root(spark)
    counts = counts.checkpoint(eager=True)
    raw_uni = counts.where(F.col("second").isNull()).select(F.col("first").alias("word"), "n")
    forms = _standard_forms(raw_uni)
    uni = _standardise(raw_uni, "word", forms).groupBy("word").agg(F.sum("n").alias("n"))
    bi = counts.where(F.col("second").isNotNull()).select("first", "second", F.col("n").alias("pair_count"))
    bi = _standardise(_standardise(bi, "first", forms), "second", forms)
    bi = bi.groupBy("first", "second").agg(F.sum("pair_count").alias("pair_count"))
    total = int(raw_uni.agg(F.sum("n")).first()[0] or 0)
    u1 = uni.select(F.col("word").alias("first"), F.col("n").alias("first_count"))
    u2 = uni.select(F.col("word").alias("second"), F.col("n").alias("second_count"))
    scored = bi.join(u1, "first").join(u2, "second").withColumn(
        "score",
        _llr(F.col("pair_count").cast("double"), F.col("first_count").cast("double"),
             F.col("second_count").cast("double"), F.lit(float(max(total, 1)))),
    )
    promoted = scored.where(F.col("score") > threshold)
    return uni, promoted


def collocations(
    spark: SparkSession,
    texts: DataFrame,
    stop_words: Sequence[str] | None = None,
    threshold: float = COLLOCATION_THRESHOLD,
) -> DataFrame:
    """Adjacent word pairs whose association score exceeds ``threshold``."""
    _, promoted = _pair_stats(spark, texts, stop_words, threshold)
    return promoted.select(
        F.concat_ws(" ", "first", "second").alias("term"),
        "first", "second",
        F.col("pair_count").cast("long"),
        F.col("first_count").cast("long"),
        F.col("second_count").cast("long"),
        "score",
    )


def word_weights(
    spark: SparkSession,
    texts: DataFrame,
    stop_words: Sequence[str] | None = None,
    threshold: float = COLLOCATION_THRESHOLD,
    top: int = TOP_TERMS,
) -> DataFrame:
    """Top terms (words and promoted pairs) with weight = count / largest count.

    A promoted pair's count is subtracted from both of its words.
    """
    uni, promoted = _pair_stats(spark, texts, stop_words, threshold)
    used = promoted.select(F.col("first").alias("word"), "pair_count").unionByName(
        promoted.select(F.col("second").alias("word"), "pair_count")
    ).groupBy("word").agg(F.sum("pair_count").alias("used"))
    words = uni.join(used, "word", "left").select(
        F.col("word").alias("term"), (F.col("n") - F.coalesce(F.col("used"), F.lit(0))).alias("count")
    )
    pair_terms = promoted.select(F.concat_ws(" ", "first", "second").alias("term"), F.col("pair_count").alias("count"))
    allterms = words.unionByName(pair_terms).where(F.col("count") > 0)
    best = allterms.orderBy(F.col("count").desc(), F.col("term").asc()).limit(top)
    return best.select(
        "term",
        F.col("count").cast("long"),
        (F.col("count") / F.max("count").over(Window.partitionBy())).alias("weight"),
    )
