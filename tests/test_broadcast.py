"""Which tables are broadcast."""

from __future__ import annotations

from pyspark.sql import functions as F

from airledger.session import maybe_broadcast


def test_a_table_is_broadcast_by_rows_and_bytes(spark):
    def marked(df, **limits):
        return "ResolvedHint" in maybe_broadcast(df, **limits)._jdf.queryExecution().analyzed().toString()

    rows = spark.range(10).select("id", F.repeat(F.lit("x"), 1000).alias("text"), F.array_repeat("id", 100).alias("list"))
    assert marked(rows) and marked(rows.limit(0))
    assert not marked(rows, max_rows=9)
    assert not marked(rows.drop("list"), max_bytes=9000)
    assert not marked(rows.drop("text"), max_bytes=1500)
    assert marked(rows.select("id"), max_bytes=1500)
