"""Relational building blocks: filters, semi joins, keyed merges, unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unordered_pair(a: str, b: str, x: str, y: str) -> F.Column:
    """Columns ``a`` and ``b`` hold ``x`` and ``y`` in either order (exact text)."""
    return ((F.col(a) == F.lit(x)) & (F.col(b) == F.lit(y))) | (
        (F.col(a) == F.lit(y)) & (F.col(b) == F.lit(x))
    )


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    return df.select(key).distinct()


def semi_join(rows: DataFrame, parents: DataFrame, row_key: str, parent_key: str) -> DataFrame:
    """Rows whose key occurs among the parents' keys; never multiplies rows.

    Left semi join: Spark broadcasts the parent keys when runtime statistics
    (AQE) show them small, and shuffles both sides otherwise.
    """
    keys = parents.select(F.col(parent_key).alias(row_key))
    return rows.join(keys, row_key, "left_semi")


def missing_keys(wanted: DataFrame, present: DataFrame, key: str) -> DataFrame:
    """Rows of ``wanted`` whose key never occurs in ``present``."""
    return wanted.join(present.select(key).distinct(), key, "left_anti")


def first_rows(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order``; planned as a top-k, not a full sort."""
    return df.orderBy(*order).limit(n)


def union_all_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Append frames by column name, keeping duplicates; missing columns are null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def merge_override(base: DataFrame, override: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One row per key of either side; the override side wins on a shared key."""
    b = base.select(key, *[F.col(c).alias(f"_b_{c}") for c in columns])
    o = override.select(key, F.lit(True).alias("_o_present"), *[F.col(c).alias(f"_o_{c}") for c in columns])
    j = b.join(o, key, "full_outer")
    return j.select(
        key,
        *[
            F.when(F.col("_o_present"), F.col(f"_o_{c}")).otherwise(F.col(f"_b_{c}")).alias(c)
            for c in columns
        ],
    )
