"""Quality rules for documents, and for the hosts that they come from."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import SPACES, held, let, words, written
from tessera.session import read_table

#: A text passes with so many words, of which at most this share lies in repeated word triples.
LEAST_WORDS, MOST_REPEATED = 50, 0.5
#: Symbols for each word, and the share of lines equal to an earlier one, that speak against a document's host.
MOST_SYMBOLS, MOST_DUP_LINES = 0.1, 0.3
#: A host is rejected if more than this share of its documents is expected to fail the rule.
HOST_LIMITS = {"base_failed": 0.5, "symbols_failed": 0.5, "lines_failed": 0.5}
#: Documents that the other hosts' rates count for at least, so that no host is rejected for one or two of its own.
LEAST_WEIGHT = 5.0


def repeated_words(tokens: Column) -> Column:
    """How many words lie in a run of three words that the text has twice or more."""

    def triple(i: Column) -> Column:
        return F.struct(F.xxhash64(F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2)).alias("h"), i.alias("i"))

    def again(found: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(found, k)["h"] == x["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(found, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))

    def covered(at: Column) -> Column:
        new = F.transform(at, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - i, F.lit(3))))
        return F.aggregate(new, F.lit(0).cast("long"), lambda total, n: total + n)

    triples = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(tokens) - 3), triple))
    return F.when(F.size(tokens) < 4, F.lit(0).cast("long")).otherwise(let(let(triples, again), covered))


def measures(text: Column) -> Column:
    """A struct of what the rules look at; all zero for a null text."""

    def of(tokens: Column) -> Column:
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.char_length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            repeated_words(tokens).alias("n_repeat_words"),
        )

    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return F.struct(
        let(words(text), of).alias("words"),
        F.coalesce(F.regexp_count(text, F.lit("[#*$%&|<>]")), F.lit(0)).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.array_size(x).alias("n"), F.array_size(F.array_distinct(x)).alias("distinct"))).alias("lines"),
    )


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the measures of ``text`` and which rules it fails, which replace columns of the same name.

    Words are what lies between ASCII white space. A document fails (``base_failed``) with under 50 words, or if over half of its
    words lie in word triples that it repeats. ``symbols_failed`` and ``lines_failed`` count against its host alone: more than one
    symbol in ten words, or over three tenths of its lines repeated. A null text has no words and no lines.
    """
    found = docs.withColumn("measures", measures(F.col("text")))
    lines = F.coalesce("measures.lines.n", F.lit(0))
    each = {k: F.col(f"measures.words.{k}") for k in ("n_words", "word_chars", "n_repeat_words")}
    each |= {"n_symbols": F.col("measures.n_symbols"), "n_dup_lines": (lines - F.coalesce("measures.lines.distinct", F.lit(0))).cast("long")}
    short, repeated = each["n_words"] < LEAST_WORDS, each["n_repeat_words"] > MOST_REPEATED * each["n_words"]
    failed = {
        "base_failed": short | repeated,
        "symbols_failed": each["n_symbols"] > MOST_SYMBOLS * each["n_words"],
        "lines_failed": each["n_dup_lines"] > MOST_DUP_LINES * lines,
    }
    return found.withColumns(each | failed).drop("measures")


def shrinkage(hosts: int, docs: int, squares: float, failed: int, spread: float) -> tuple[float, float]:
    """Mean and weight of a beta distribution fitted by moments to the hosts' own failure rates.

    ``squares`` sums the squared numbers of documents over hosts, ``spread`` failures squared by documents.
    """
    mean = failed / docs
    noise = mean * (1 - mean)
    between = (spread - docs * mean**2 - (hosts - 1) * noise) / max(docs - squares / docs, 1)
    return mean, min(docs, max(LEAST_WEIGHT, noise / between - 1)) if between > 0 else docs


def host_rates(rows: DataFrame, host: str = "source", rules: Iterable[str] = HOST_LIMITS) -> DataFrame:
    """Per host the number of documents ``n`` and, under each rule's name, the failure rate shrunk towards that of all hosts.

    Hosts with few documents lean on the others and large ones speak for themselves.
    """
    rules = list(rules)
    hosts = written(rows.groupBy(host).agg(F.count("*").alias("n"), *(F.count_if(k).alias(k) for k in rules)), "hosts")
    size = F.col("n").cast("double")
    sums = [F.sum(k) for k in rules] + [F.sum(F.col(k).cast("double") ** 2 / size) for k in rules]
    count, docs, squares, *sums = hosts.agg(F.count("*"), F.sum("n"), F.sum(size**2), *sums).first()
    if not count:
        return hosts
    rates = {}
    for rule, failed, spread in zip(rules, sums, sums[len(rules) :]):
        mean, weight = shrinkage(count, docs, squares, failed, spread)
        rates[rule] = (F.col(rule) + mean * weight) / (size + weight)
    return hosts.withColumns(rates)


def judged(rows: DataFrame, host: str = "source", limits: dict[str, float] = HOST_LIMITS) -> DataFrame:
    """``rows`` of ``measured``, once written, with ``kept``: the document passes, and its host passes every rule in ``limits``.

    Rows without a host form a host of their own.
    """
    fails = reduce(Column.__or__, (F.col(rule) > limit for rule, limit in limits.items()))
    bad = host_rates(rows, host, limits).where(fails).select(F.struct(host).alias("bad_host"))
    joined = rows.join(bad, F.struct(rows[host]).eqNullSafe(bad["bad_host"]), "left")
    return joined.withColumn("kept", ~F.col("base_failed") & F.col("bad_host").isNull()).drop("bad_host")


def passing(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with the columns they came with.

    Null, blank and short texts go; repeated rows are judged each and all stay or go; an empty table stays empty.
    """
    rows = docs.select(F.struct("*").alias("row"), "text", "source")
    rows = held(measured(rows).select("row", "source", *HOST_LIMITS))
    return judged(rows).where("kept").select("row.*")


def document_host_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", "text")
    rows = judged(written(measured(docs).drop("text"), "measured"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
