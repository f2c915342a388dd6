"""Column profiles: the summary statistics of a table, one row per column.

Numeric columns get count, mean, sample standard deviation, min, exact
linearly interpolated quartiles and max.  Text columns get count, exact
distinct count, the most frequent value (ties to the smallest by code point)
and its frequency.

All columns of a kind are profiled together: the table is unpivoted into
``(column_name, value)`` pairs and aggregated once, so profiling 18 columns is
two aggregations, not 18 jobs.  Text statistics come from one count per
``(column, value)``, which Spark combines map-side before the shuffle.
Exact quartiles are distributed order statistics over a range-partitioned
sort of the distinct values, so no task holds a whole column; ``approx=True``
switches to ``percentile_approx`` sketches, one pass and bounded memory.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import checkpoint_root

NUMERIC_STATS = ("count", "mean", "std", "min", "p25", "p50", "p75", "max")
TEXT_STATS = ("count", "unique", "top", "freq")
ALL_STATS = ("count", "unique", "top", "freq", "mean", "std", "min", "p25", "p50", "p75", "max")

_NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def split_columns(df: DataFrame, columns: Sequence[str] | None = None) -> tuple[list[str], list[str]]:
    """Numeric and text columns of ``df`` (booleans, dates and times count as text)."""
    cols = list(columns) if columns is not None else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    numeric = [c for c in cols if isinstance(types[c], _NUMERIC_TYPES)]
    text = [c for c in cols if c not in numeric]
    return numeric, text


def _long_form(df: DataFrame, groups: Sequence[str], columns: Sequence[str], cast: str) -> DataFrame:
    values = [F.col(c).cast(cast).alias(c) for c in columns]
    wide = df.select(*[F.col(g) for g in groups], *values)
    return wide.unpivot(list(groups), list(columns), "column_name", "value")


def _every_column(df: DataFrame, columns: Sequence[str], stats: DataFrame) -> DataFrame:
    """Keep one row per profiled column even when the table has no rows."""
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(stats, "column_name", "left")


def exact_quantiles(
    long: DataFrame,
    keys: Sequence[str],
    qs: Sequence[float] = (0.25, 0.5, 0.75),
    partitions: int | None = None,
) -> DataFrame:
    """Exact quantiles of ``value`` per key, linearly interpolated at rank
    ``(n - 1) * q``, as columns ``q0, q1, ...`` (one per entry of ``qs``).

    Distributed order statistics: values are counted per key, range-partitioned
    by (key, value) so each task holds one contiguous slice of the sorted
    values, and each slice's running counts plus the counts of the slices
    before it give every value's rank range.  No task holds a whole key, so a
    column with billions of distinct values is handled like any other.
    """
    spark = long.sparkSession
    keys = list(keys)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = long.where(F.col("value").isNotNull()).groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("_c"))
    ranged = counted.repartitionByRange(parts, *[F.col(k) for k in keys], F.col("value")).withColumn(
        "_slice", F.spark_partition_id()
    )
    # Both uses of the slices must see the same range boundaries: write them
    # once to the shared checkpoint folder.
    checkpoint_root(spark)
    ranged = ranged.checkpoint(eager=True)
    per_slice = ranged.groupBy(*keys, "_slice").agg(F.sum("_c").alias("_slice_n"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = per_slice.select(
        *keys,
        "_slice",
        "_slice_n",
        F.coalesce(F.sum("_slice_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_slice_n").over(Window.partitionBy(*keys)).alias("_n"),
    )
    # A quantile lies between two ranks, which are one where its place is whole.
    place = lambda q: (F.col("_n") - 1) * F.lit(q)
    ranks = F.array(
        *[
            F.struct(
                F.lit(i).alias("i"),
                F.lit(high).alias("high"),
                (F.ceil if high else F.floor)(place(q)).alias("rank"),
                (place(q) - F.floor(place(q))).alias("part"),
            )
            for i, q in enumerate(qs)
            for high in (False, True)
        ]
    )

    def among(first: Column, count: Column) -> Callable[[Column], Column]:
        return lambda r: (r["rank"] >= first) & (r["rank"] < first + count)

    # Only the slices that hold such a rank are looked at again, a few for each key.
    wanted = slices.withColumn("_ranks", F.filter(ranks, among(F.col("_offset"), F.col("_slice_n"))))
    wanted = wanted.where(F.size("_ranks") > 0).select(*keys, "_slice", "_offset", "_ranks")
    within = Window.partitionBy(*keys, "_slice").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = ranged.join(wanted, [*keys, "_slice"]).withColumn("_first", F.col("_offset") + F.sum("_c").over(within) - F.col("_c"))
    found = counts.select(*keys, "value", F.explode(F.filter("_ranks", among(F.col("_first"), F.col("_c")))).alias("_r"))

    def quantile(i: int) -> Column:
        of = lambda what, high: F.max(F.when((F.col("_r.i") == i) & (F.col("_r.high") == high), F.col(what)))
        low, high = of("value", False), of("value", True)
        return F.when(low == high, low).otherwise(low + of("_r.part", False) * (high - low))

    return found.groupBy(*keys).agg(*[quantile(i).alias(f"q{i}") for i in range(len(qs))])


def numeric_profile(
    df: DataFrame,
    columns: Sequence[str],
    groups: Sequence[str] = (),
    approx: bool = False,
    accuracy: int = 10_000,
) -> DataFrame:
    """One row per group and numeric column: count, mean, std, min, p25, p50, p75, max.

    Quartiles are exact by default (distributed order statistics, see
    ``exact_quantiles``); ``approx=True`` uses ``percentile_approx`` sketches.
    """
    groups = list(groups)
    long = _long_form(df, groups, columns, "double")
    v = F.col("value")
    aggs = [
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    ]
    if approx:
        aggs.append(F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias("_q"))
    agg = long.groupBy(*groups, "column_name").agg(*aggs)
    if approx:
        agg = agg.select("*", F.col("_q")[0].alias("q0"), F.col("_q")[1].alias("q1"), F.col("_q")[2].alias("q2"))
    else:
        quartiles = exact_quantiles(long, [*groups, "column_name"])
        agg = agg.join(quartiles, [*groups, "column_name"], "left")
    if not groups:
        agg = _every_column(df, columns, agg)
    return agg.select(
        *groups,
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean",
        "std",
        "min",
        F.col("q0").cast("double").alias("p25"),
        F.col("q1").cast("double").alias("p50"),
        F.col("q2").cast("double").alias("p75"),
        "max",
    )


def text_profile(df: DataFrame, columns: Sequence[str], groups: Sequence[str] = ()) -> DataFrame:
    """One row per group and text column: count, unique, top and freq.

    Columns with no values still get a row (count 0, unique 0, null top).
    """
    groups = list(groups)
    long = _long_form(df, groups, columns, "string")
    counts = long.groupBy(*groups, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    present = F.col("value").isNotNull()
    best = F.min(F.when(present, F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v"))))
    agg = counts.groupBy(*groups, "column_name").agg(
        F.coalesce(F.sum(F.when(present, F.col("n"))), F.lit(0)).cast("long").alias("count"),
        F.count(F.col("value")).cast("long").alias("unique"),
        best.alias("_best"),
    )
    if not groups:
        agg = _every_column(df, columns, agg)
    return agg.select(
        *groups,
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        F.coalesce(F.col("unique"), F.lit(0)).cast("long").alias("unique"),
        F.col("_best.v").alias("top"),
        (-F.col("_best.neg")).cast("long").alias("freq"),
    )


def describe_columns(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    groups: Sequence[str] = (),
    approx: bool = False,
    materialize: bool = False,
) -> DataFrame:
    """All eleven statistics per (group and) column; inapplicable ones are null.

    The input is read by up to three aggregations; ``materialize=True`` first
    writes it to the shared checkpoint folder, worth it when the input is an
    expensive derived table rather than a plain scan.
    """
    if materialize:
        checkpoint_root(df.sparkSession)
        df = df.checkpoint(eager=True)
    numeric, text = split_columns(df, columns)
    parts = []
    if numeric:
        parts.append(numeric_profile(df, numeric, groups, approx=approx))
    if text:
        parts.append(text_profile(df, text, groups))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    typed = {
        "count": "long", "unique": "long", "top": "string", "freq": "long",
        "mean": "double", "std": "double", "min": "double", "p25": "double",
        "p50": "double", "p75": "double", "max": "double",
    }
    return out.select(*groups, "column_name", *[F.col(s).cast(typed[s]).alias(s) for s in ALL_STATS])
