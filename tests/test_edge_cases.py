"""Hand-computed cases: range bounds, day boundaries, keys, payloads, lists, cursors.

Every station, name, reading, payload and file body below is made up for these
tests, including the deliberately malformed ones.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airledger import schemas
from airledger.operators.daily import daily_means, in_range
from airledger.operators.keyed import greatest_seq_per_key
from airledger.operators.readings import accepted_readings, classify_records, rejected_records
from airledger.operators import report as rep
from airledger.sources import pages as pg
from airledger.sources.tables import daily_table

UTC = dt.timezone.utc
LANDED = T.StructType([T.StructField("seq", T.LongType())] + list(schemas.MEASUREMENTS.fields))


def hour(h: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1, h, tzinfo=UTC)


def boundary_rows():
    nan = float("nan")
    return [
        (1, "7", "S7", 0.0, "ug", "pm10", hour(0)),
        (2, "7", "S7", 1000.0, "ug", "pm10", hour(1)),
        (3, "7", "S7", -0.1, "ug", "pm10", hour(2)),
        (4, "7", "S7", 1000.1, "ug", "pm10", hour(3)),
        (5, "7", "S7", nan, "ug", "pm10", hour(4)),
        (6, "7", "S7", 10.0, "ug", "pm10", hour(23)),
        (7, "7", "S7", 20.0, "ug", "pm10", hour(23)),
        (8, "7", "S7", 4.0, "ug", "pm25", hour(23)),
        (9, "10", "S10", 5000.0, "ug", "co", hour(0)),
    ]


def means(spark, key, tz="UTC"):
    landed = spark.createDataFrame(boundary_rows(), LANDED)
    daily = daily_means(in_range(greatest_seq_per_key(landed, key)), tz)
    return {(r.station_id, r.day.isoformat(), r.parameter): r.avg_value for r in daily.collect()}


def test_default_key_utc_keeps_bounds_and_last_write(spark):
    assert means(spark, schemas.MEASUREMENT_KEY) == {
        ("7", "2024-01-01", "pm10"): pytest.approx(340.0),
        ("7", "2024-01-01", "pm25"): pytest.approx(4.0),
    }


def test_local_time_moves_late_readings_to_next_day(spark):
    assert means(spark, schemas.MEASUREMENT_KEY, "Europe/Warsaw") == {
        ("7", "2024-01-01", "pm10"): pytest.approx(500.0),
        ("7", "2024-01-02", "pm10"): pytest.approx(20.0),
        ("7", "2024-01-02", "pm25"): pytest.approx(4.0),
    }


def test_station_key_lets_pollutants_overwrite_each_other(spark):
    assert means(spark, schemas.STATION_TIME_KEY) == {
        ("7", "2024-01-01", "pm10"): pytest.approx(500.0),
        ("7", "2024-01-01", "pm25"): pytest.approx(4.0),
    }


def test_station_key_daily_sink_keeps_one_row_per_day(spark, work):
    landed = spark.createDataFrame(boundary_rows(), LANDED)
    fresh = daily_means(in_range(greatest_seq_per_key(landed, schemas.STATION_TIME_KEY)))
    table = daily_table(f"{work}/daily")
    table.create(spark)
    table.upsert(spark, fresh, prefer_new=True)
    # The daily key includes the pollutant, so both rows stay.
    assert table.read(spark).count() == 2


def record(value="1.5", name="pm10", units="ug", utc="2024-01-01T00:00:00Z", period=True, parameter=True):
    return {
        "value": value,
        "parameter": {"name": name, "units": units} if parameter else None,
        "period": {"datetime_from": {"utc": utc, "local": None}, "datetime_to": None} if period else None,
    }


PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("error", T.StringType()),
        T.StructField("results", T.ArrayType(schemas.PAGE_RECORD)),
    ]
)


def page(spark, records, page_id=1, run_id=1, station="7", number=1, error=None):
    return spark.createDataFrame([(page_id, run_id, station, number, hour(5), error, records)], PAGES)


def test_payload_acceptance_and_rejection(spark):
    records = [
        record("1.5"),
        record("-5"),
        record(" 2.5e1 "),
        record("NaN"),
        record(None),
        record("x"),
        record(""),
        record("1.5f"),
        record(parameter=False),
        record(period=False),
        record(utc=None),
        record(utc="bad"),
        record(utc="2024-01-01T00:30:00"),
        record(units=None),
        record(utc="2024-01-01T00:30:00+02:00"),
        None,
    ]
    classified = classify_records(pg.page_records(page(spark, records)))
    ok = {r.position: r for r in accepted_readings(classified).collect()}
    bad = {r.position: r.reason for r in rejected_records(classified).collect()}
    assert sorted(ok) == [0, 1, 2, 3, 13, 14]
    assert sorted(bad) == [4, 5, 6, 7, 8, 9, 10, 11, 12, 15]
    assert all(bad.values())
    assert ok[1].value == -5.0 and ok[2].value == 25.0
    assert ok[13].unit is None
    assert ok[14].measure_date == dt.datetime(2023, 12, 31, 22, 30)


def test_paging_stops_at_failure_and_keeps_earlier_pages(spark):
    rows = [
        (1, 1, "7", 1, hour(1), None, [record()]),
        (2, 1, "7", 2, hour(1), "HTTP 500", None),
        (3, 1, "7", 3, hour(1), None, [record()]),
        (4, 1, "8", 1, hour(1), None, [record(), record()]),
        (5, 1, "8", 2, hour(1), None, []),
        (6, 1, "8", 3, hour(1), None, [record()]),
        (7, 1, "9", 1, hour(1), None, [record()]),
        (8, 1, "9", 2, hour(1), None, [record()]),
    ]
    counted = pg.counted_pages(spark.createDataFrame(rows, PAGES), max_pages=1)
    assert sorted(r.page_id for r in counted.collect()) == [1, 4, 7]
    counted = pg.counted_pages(spark.createDataFrame(rows, PAGES), max_pages=50)
    assert sorted(r.page_id for r in counted.collect()) == [1, 4, 7, 8]


LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("list_name", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)


FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("saved_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)


DAILY = "station_id string, name string, day date, avg_value float, unit string, parameter string"


def test_report_order_compares_ids_as_text_and_takes_first_name_and_unit(spark):
    d = dt.date
    rows = [
        ("7", "Seven", d(2024, 1, 1), 1.0, "ug", "pm10"),
        ("10", "Ten B", d(2024, 1, 2), 2.0, "mg", "co"),
        ("10", "Ten A", d(2024, 1, 1), 3.0, "ug", "co"),
        ("10", "Ten C", d(2024, 1, 1), 4.0, "ug", "bc"),
        ("10", "Ten D", d(2024, 1, 1), 5.0, None, None),
    ]
    daily = spark.createDataFrame(rows, DAILY)
    assert [r.station_id for r in rep.preview(daily, 5).collect()][:4] == ["10", "10", "10", "10"]
    names = {r.station_id: r.name for r in rep.station_display_names(daily).collect()}
    assert names == {"7": "Seven", "10": "Ten C"}
    units = {(r.station_id, r.parameter): r.unit for r in rep.series_units(daily).collect()}
    assert units[("10", "co")] == "ug"
    ranks = {(r.kind, r.value): r.rank for r in rep.first_appearance(daily).collect()}
    assert ranks == {
        ("station", "10"): 1, ("station", "7"): 2,
        ("parameter", "bc"): 1, ("parameter", "co"): 2, ("parameter", None): 3, ("parameter", "pm10"): 4,
    }


def test_guidelines_for_known_pollutants_only(spark):
    codes = ["pm25", "pm10", "o3", "no2", "so2", "co", "bc", "PM25", None]
    daily = spark.createDataFrame(
        [("1", "n", dt.date(2024, 1, 1), 1.0, "ug", c) for c in codes], DAILY
    )
    got = {r.parameter: r.guideline for r in rep.with_guidelines(daily).collect()}
    assert got == {"pm25": 5.0, "pm10": 15.0, "o3": 100.0, "no2": 10.0, "so2": 40.0, "co": 4000.0,
                   "bc": None, "PM25": None, None: None}
    series = rep.build_series(daily).collect()
    assert len(series) == 8  # the null pollutant has no series; bc keeps its series


def test_labels_print_null_parts(spark):
    daily = spark.createDataFrame([("1", None, dt.date(2024, 1, 1), 1.0, None, "bc")], DAILY)
    row = rep.series_labels(daily).first()
    assert row.series_label == "bc (null)"
    assert row.guideline_label is None
    assert row.title == "Daily pollutant means for station: null (ID: 1)"


def test_empty_inputs_give_empty_results_with_schema(spark):
    daily = spark.createDataFrame([], DAILY)
    assert rep.report_rows(daily).columns == [
        "station_id", "parameter", "day", "avg_value", "station_name", "unit", "label", "guideline"]
    assert rep.report_rows(daily).count() == 0
    assert rep.summarize(daily).first().asDict() == {"rows": 0, "stations": 0, "parameters": 0}
    landed = spark.createDataFrame([], LANDED)
    assert daily_means(in_range(greatest_seq_per_key(landed, schemas.MEASUREMENT_KEY))).columns == schemas.DAILY_COLUMNS


def test_day_text_and_day_start(spark):
    from airledger.functions import day_start, day_text

    row = spark.createDataFrame([(dt.date(2024, 3, 31),)], "day date").select(
        day_text(F.col("day")).alias("text"), day_start(F.col("day")).alias("start")
    ).first()
    assert row.text == "2024-03-31"
    assert row.start == dt.datetime(2024, 3, 31, 0, 0)
