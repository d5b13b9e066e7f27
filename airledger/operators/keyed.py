"""Last-write-wins selection per key.

A key may contain null parts (a reading without a pollutant code); window
partitioning treats nulls as equal, which is the rule for every key here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row under ``order`` (put the winner first).

    Planned as a window ``row_number() = 1``; Spark adds a partial group limit
    before the shuffle, so each map task sends at most one row per key.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def greatest_seq_per_key(df: DataFrame, key: Sequence[str], seq: str = "seq") -> DataFrame:
    """One row per key, from the row with the greatest arrival sequence number."""
    return latest_per_key(df, key, [F.col(seq).desc()])


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` where null key parts match each other.

    Catalyst still plans this as an equi-join (hash or sort-merge), keying
    each null-safe equality on the value and its null flag.
    """
    renamed = right.select(
        *[F.col(k).alias(f"_right_{k}") for k in keys],
        *[c for c in right.columns if c not in keys],
    )
    cond = [left[k].eqNullSafe(renamed[f"_right_{k}"]) for k in keys]
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "semi", "left_anti", "anti"):
        return joined
    return joined.drop(*[f"_right_{k}" for k in keys])
