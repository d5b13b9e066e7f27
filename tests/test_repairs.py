"""Catch-up past a crowded instant, backfills that delete, whole JSON files, connected stages.

All stations, readings and file bodies are made up, the broken ones on purpose.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from airledger import schemas
from airledger.sources.tables import measurements_table

UTC = dt.timezone.utc
LANDED = T.StructType([T.StructField("seq", T.LongType())] + list(schemas.MEASUREMENTS.fields))


def reading(seq: int, day: int, parameter: str = "pm10", station: str = "7"):
    return (seq, station, "S", 1.0, "ug", parameter, dt.datetime(2024, 1, day, tzinfo=UTC))


def test_replaced_rows_are_gone_from_days_without_new_rows(spark, work):
    table = measurements_table(f"{work}/m")
    table.create(spark, spark.createDataFrame([reading(1, 1), reading(2, 2), reading(3, 2, station="8")], LANDED))
    fresh = spark.createDataFrame([reading(4, 3)], LANDED)
    table.replace_where(spark, F.col("station_id") == "7", fresh)
    assert sorted(r.seq for r in table.read(spark).collect()) == [3, 4]
