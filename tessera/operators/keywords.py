"""Keyword search over texts and per-keyword top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Letters of a keyword that pick the texts to test it on.
GRAM = 3
# Places of the table that says which first letters occur in keywords.
PLACES = 1 << 16


def _contains_any(text_cols: Sequence[str]) -> F.Column:
    kw = F.lower(F.col("_kw"))
    cond = F.lit(False)
    for c in text_cols:
        cond = cond | F.coalesce(F.contains(F.lower(F.col(c)), kw), F.lit(False))
    return cond


def _place(gram: F.Column) -> F.Column:
    return F.pmod(F.hash(gram), F.lit(PLACES))


def _first_letters(kws: DataFrame) -> F.Column:
    """For each of ``PLACES`` places, whether some keyword's first letters take it; no longer for more keywords."""
    taken = {r[0] for r in kws.select(_place(F.col("_gram"))).distinct().collect()}
    return F.split(F.lit(" ".join(str(int(k in taken)) for k in range(PLACES))), " ").cast("array<int>")


def keyword_matches(
    texts: DataFrame,
    keywords: DataFrame,
    text_cols: Sequence[str],
    keyword_col: str = "keyword",
    key: str = "post_id",
) -> DataFrame:
    """Every (keyword row, text row) pair where the lower-cased keyword is a
    substring of one of the lower-cased ``text_cols`` (null texts never match).

    A text can hold a keyword only if it holds the keyword's first letters.
    Letter groups that start no keyword are dropped inside the scan; the rest,
    with the text's ``key`` alone, meet the keywords in an equi-join.  Texts
    with a candidate then join their candidates by ``key`` and are searched, so
    no text is copied per letter group and none is shuffled more than once.
    Rows may share a key, and each is searched; rows without one match nothing.
    """
    start = F.substring(F.lower(F.col(keyword_col)), 1, GRAM)
    kws = keywords.withColumn("_kw", F.col(keyword_col)).withColumn("_gram", start).where(F.col("_gram").isNotNull())
    lowered = F.concat_ws("\u0000", *[F.coalesce(F.lower(F.col(c)), F.lit("")) for c in text_cols])
    # Every stretch of one to GRAM letters, and the empty one for an empty keyword.
    grams = [F.regexp_extract_all(lowered, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)) for n in range(1, GRAM + 1)]
    taken = _first_letters(kws)
    some = F.array_distinct(F.filter(F.concat(F.array(F.lit("")), *grams), lambda g: taken[_place(g)] == 1))
    pairs = texts.select(F.col(key), F.explode(some).alias("_gram")).distinct().join(kws, "_gram").drop("_gram")
    return texts.join(pairs, key).where(_contains_any(text_cols)).drop("_kw")


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[F.Column],
    limit_col: str,
    max_limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked within each group, keeping ranks up to the group's own limit.

    A first cut at the global ``max_limit`` (a literal) lets Spark apply a
    partial group limit before the shuffle, so a group holding a large share of
    rows never reaches one task whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= max_limit)
    return ranked.where(F.col(rank_col) <= F.col(limit_col))
