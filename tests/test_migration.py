"""Moving tables to another storage format, with values that formats tend to change."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from airledger.operators.report import report_rows
from airledger.plans.migration import compare_by_station, move_table
from airledger.sources.tables import measurements_table

AT = dt.datetime(2024, 1, 31, 23, 59, 59, 999_999, tzinfo=dt.timezone.utc)
# Made-up rows: NaN, infinity, nulls, an empty text, white space and diacritics.
ROWS = [
    ("1", "Łęg, ul. Żółta ", float("nan"), "µg/m³", "pm10", AT, 1),
    ("1", "", float("inf"), None, "o3", AT, 2),
    ("2", " \t", -0.5, "", None, AT - dt.timedelta(days=1), 3),
    ("2", "B", 1.5, "ug", "pm10", AT + dt.timedelta(microseconds=1), 4),
]


@pytest.mark.parametrize(
    "storage, options", [("orc", {}), ("json", {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})]
)
def test_values_survive_and_a_second_move_replaces_the_first(spark, work, storage, options):
    table = measurements_table(f"{work}/m")
    table.create(spark, spark.createDataFrame(ROWS, table.schema))
    for _ in range(2):
        copy = move_table(spark, table, f"{work}/copy", storage, options)
        original, moved = (t.read(spark).select(*t.columns) for t in (table, copy))
        assert moved.schema.simpleString() == original.schema.simpleString()
        got = compare_by_station(original, moved, F.to_date("measure_date")).collect()
        day = AT.date()
        one = dt.timedelta(days=1)
        assert sorted(map(tuple, got)) == [("1", 2, day, day, 0), ("2", 2, day - one, day + one, 0)]
    # The copy takes upserts like the original.
    copy.upsert(spark, spark.createDataFrame([("1", "A", 2.0, "ug", "pm10", AT, 9)], copy.schema))
    assert copy.read(spark).filter("name = 'A'").count() == 1


def test_rows_of_only_one_table_are_counted(spark):
    schema = "station_id string, name string, value float, day date"
    day = AT.date()
    # Made-up rows; the copy lost a repeated row, changed a null and has one row of its own.
    original = [("1", "A", 1.0, day)] * 2 + [("2", None, 1.0, day), ("3", "A", float("nan"), day), (None, "N", 1.0, None)]
    copy = [("1", "A", 1.0, day), ("2", "", 1.0, day), ("3", "A", float("nan"), day), (None, "N", 1.0, None), ("4", "A", 1.0, day)]
    got = compare_by_station(*(spark.createDataFrame(rows, schema) for rows in (original, copy)), F.col("day")).collect()
    assert {r.station_id: (r.rows, r.mismatches) for r in got} == {"1": (1, 1), "2": (1, 2), "3": (1, 0), None: (1, 0), "4": (1, 1)}
