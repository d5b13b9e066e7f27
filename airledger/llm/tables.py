"""Intermediate tables of corpus jobs, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airledger.session import new_work_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    This cuts the lineage at a table that every executor can read, so a lost
    executor costs only its running tasks.
    """
    spark = df.sparkSession
    path = new_work_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused_names(df: DataFrame, *names: str) -> list[str]:
    """Names like the given ones that no column of ``df`` has, to add columns without a clash."""
    taken = {c.lower() for c in df.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        found.append(name)
    return found
