"""Operators over a total order of rows (stream order) that stay distributed.

A plain ``Window.orderBy`` without a partition would pull every row into one
task.  These operators split the order hierarchically by time buckets of the
ordering timestamp, so each task only sees one bucket, and the only
single-partition step runs over per-bucket summaries whose size is bounded by
the time span, not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, for each key, the first row by ``order`` (ascending; ties in
    ``order`` must not occur, e.g. end it with a unique id).

    An aggregate (``min_by``) rather than a ranking window: Spark combines
    repeated keys map-side before the shuffle, and a key holding many rows is
    reduced to one long before it reaches a single task.
    """
    rest = [c for c in df.columns if c not in keys]
    picked = F.min_by(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(picked.alias("_first")).select(
        *[F.col(c) if c in keys else F.col(f"_first.{c}").alias(c) for c in df.columns]
    )


def exclusive_running_max(
    df: DataFrame,
    value: str,
    time_col: str,
    tie_col: str,
    out: str,
    fine: str = "second",
    coarse: str = "hour",
) -> DataFrame:
    """Add ``out``: the greatest ``value`` over all rows strictly earlier in the
    order ``(time_col, tie_col)``; null for the first row.

    Three levels: rows within one ``fine`` bucket (a window per bucket), fine
    buckets within one ``coarse`` bucket, and coarse buckets (one small
    single-partition window over at most one row per coarse bucket).
    """
    fine_col, coarse_col = "_fine_bucket", "_coarse_bucket"
    d = df.withColumn(fine_col, F.date_trunc(fine, time_col)).withColumn(
        coarse_col, F.date_trunc(coarse, time_col)
    )

    within_fine = (
        Window.partitionBy(fine_col)
        .orderBy(F.col(time_col), F.col(tie_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    d = d.withColumn("_before_in_fine", F.max(value).over(within_fine))

    fines = (
        df.withColumn(fine_col, F.date_trunc(fine, time_col))
        .withColumn(coarse_col, F.date_trunc(coarse, time_col))
        .groupBy(coarse_col, fine_col)
        .agg(F.max(value).alias("_fine_max"))
    )
    fine_order = Window.partitionBy(coarse_col).orderBy(fine_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    fines = fines.withColumn("_before_fine", F.max("_fine_max").over(fine_order))

    coarses = fines.groupBy(coarse_col).agg(F.max("_fine_max").alias("_coarse_max"))
    coarse_order = Window.orderBy(coarse_col).rowsBetween(Window.unboundedPreceding, -1)
    coarses = coarses.withColumn("_before_coarse", F.max("_coarse_max").over(coarse_order))

    # The summaries are joined to each other first, so rows are dealt by fine bucket only.
    before = fines.join(coarses.select(coarse_col, "_before_coarse"), coarse_col).select(fine_col, "_before_fine", "_before_coarse")
    joined = d.join(before, fine_col)
    return joined.withColumn(
        out, F.greatest("_before_in_fine", "_before_fine", "_before_coarse")
    ).drop(fine_col, coarse_col, "_before_in_fine", "_before_fine", "_before_coarse")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str, carry: Sequence[str]) -> DataFrame:
    """Per key, the ``carry`` columns of the row with the greatest ``order``.

    An aggregate (``max_by``) rather than a ranking window, so a key holding a
    large share of rows is reduced map-side instead of landing in one task.
    """
    packed = F.max_by(F.struct(*[F.col(c) for c in carry]), F.col(order)).alias("_latest")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in carry])
