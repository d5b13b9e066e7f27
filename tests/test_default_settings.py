"""Keyed tables in a session that leaves the number of shuffle partitions to Spark."""

from __future__ import annotations

import datetime as dt

from airledger.sources.tables import daily_table

DAY = dt.date(2024, 1, 1)


def test_upsert_without_a_number_of_shuffle_partitions(spark, work):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    table = daily_table(f"{work}/daily")
    for mean in (1.0, 2.0):
        batch = session.createDataFrame([("7", "A", DAY, mean, "ug", "pm10")], table.schema)
        table.upsert(session, batch, prefer_new=True)
    assert [r.avg_value for r in table.read(session).collect()] == [2.0]
