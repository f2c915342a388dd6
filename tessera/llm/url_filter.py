"""Exact allow and block lists for urls by cascades of Bloom filters.

A Bloom filter never misses a listed key but passes some others. All keys that the corpus can ask for are
known, so a second filter holds the unlisted keys that the first one passes, a third the listed keys that
the second passes, and so on, until no key is left. A key is listed if the first filter that doesn't
pass it is an even one. The filters are small, so each task looks keys up without a join.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, log, log2, sqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import constant, written
from tessera.session import read_table

#: What is allowed or blocked; a rule also holds for subdomains and for longer paths.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
#: The most words of 64 bits in a filter (8 MB); longer lists are refused.
MOST_WORDS = 1 << 20


def _bits(key: Column, level: int, hashes: int, words: int) -> list[Column]:
    """The bit positions of a key in a filter."""
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(k)), F.lit(words * 64)) for k in range(hashes)]


class Level:
    """One filter of a cascade: so many hashes, and its bits as an array of 64-bit words."""

    def __init__(self, keys: DataFrame, count: int, chance: float, level: int) -> None:
        """Holds the column ``key`` of ``keys``; other keys pass with about the given chance."""
        self.level = level
        self.hashes = max(1, round(-log2(chance)))
        self.words = ceil(max(1, count) * self.hashes / log(2) / 64)
        if self.words > MOST_WORDS:
            raise ValueError(f"{count} keys need a filter of {self.words} words; {MOST_WORDS} are allowed")
        bit = F.explode(F.array(*_bits(F.col("key"), level, self.hashes, self.words)))
        one = F.expr("shiftleft(1L, cast(bit % 64 as int))")
        set_bits = keys.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / 64).alias("word")).agg(F.bit_or(one))
        found = dict(set_bits.collect())  # at most MOST_WORDS rows
        self.bits = constant((found.get(k, 0) for k in range(self.words)), "long")

    def passes(self, key: Column) -> Column:
        """Whether all bits of a key are set."""
        return reduce(
            Column.__and__,
            [
                F.get(self.bits, F.floor(at / 64).cast("int")).bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), (at % 64).cast("int"))) != 0
                for at in _bits(key, self.level, self.hashes, self.words)
            ],
        )


def cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Filters that tell exactly which keys of ``universe`` are ``listed``.

    Both have the string column ``key``, each key once; null keys are left out. Listed keys outside the universe do no harm.
    The first filter lets about as many other keys pass as are listed, so the size of the cascade follows
    the list, and the logarithm of the universe.
    """
    levels: list[Level] = []
    inside, outside = listed.where("key IS NOT NULL"), universe.join(listed, "key", "left_anti").where("key IS NOT NULL")
    count, others = inside.count(), outside.count()
    chance = min(0.5, count / sqrt(2) / max(1, others))
    while count:
        levels.append(Level(inside, count, max(chance, 1e-12), len(levels)))
        inside, outside = written(outside.where(levels[-1].passes(F.col("key"))), "passed"), inside
        others, count = count, inside.count()
        chance = 0.5 if count > 1000 else 0.5 / others  # a sharp filter for few keys is small, and ends the cascade
    return levels


def contains(levels: list[Level], key: Column) -> Column:
    """Whether a key of the universe is listed."""
    found = F.lit(len(levels) % 2 == 1)
    for k in range(len(levels) - 1, -1, -1):
        found = F.when(levels[k].passes(key), found).otherwise(F.lit(k % 2 == 1))
    return found


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://``: the host, A-Z in lower case, and the path up to ``?``, ``#`` or the end."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judged(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each ``url``.

    A rule is a host and a path, such as ``example.com/en/``. It fits that host and its subdomains if the path starts
    with the rule's; of several the longest wins. Urls that no rule fits are allowed, with a null ``rule``; so are null
    urls and those without ``://``, whose host and path are empty. Columns of the same names are replaced, repeated rows stay.
    """
    host, path = host_and_path(F.col("url"))
    lengths = sorted({len(r) - r.index("/") for r in rules}, reverse=True)
    labels = F.split("host", r"\.")
    deepest = max((r[: r.index("/")].count(".") + 1 for r in rules), default=1)  # no rule fits more labels of a host
    first = F.greatest(F.lit(1), F.size(labels) - deepest + 1)
    hosts = F.transform(F.sequence(first, F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    starts = F.filter(F.array(*(F.substring("path", 1, n) for n in lengths)), lambda p: p != "")
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(F.array_distinct(starts), lambda p: F.concat(h, p))))
    pages = pages.withColumns({"host": host, "path": path})
    universe = written(pages.select(F.explode(keys).alias("key")).distinct(), "url-keys")

    spark, found = pages.sparkSession, {}
    for verdict in ("allow", "block"):
        listed = spark.createDataFrame([(r,) for r, v in rules.items() if v == verdict], "key string")
        found[verdict] = cascade(listed, universe)
    fitting = F.filter(keys, lambda k: contains(found["allow"], k) | contains(found["block"], k))
    longest = F.reduce(fitting, F.lit(None).cast("string"), lambda a, b: F.when(F.length(a) >= F.length(b), a).otherwise(b))
    pages = pages.withColumn("rule", longest)
    blocked = F.coalesce(contains(found["block"], F.col("rule")), F.lit(False)) & F.col("rule").isNotNull()
    return pages.withColumn("verdict", F.when(blocked, "block").otherwise("allow"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rule and verdict of every page's url."""
    return judged(read_table(spark, base_dir, "pages").select("page_id", "url"), RULES).drop("url")
