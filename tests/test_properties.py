"""Properties of the keyed tables and ingest runs, and of the physical plans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from airledger import schemas
from airledger.plans import  measurements
from airledger.session import read_table
from airledger.sources.tables import measurements_table
from tests.compare import assert_same_rows
from tests.conftest import data_dir

UTC = dt.timezone.utc
LANDED = T.StructType([T.StructField("seq", T.LongType())] + list(schemas.MEASUREMENTS.fields))
SMALL = "sf0.001"


def landed(spark):
    return read_table(spark, data_dir(SMALL), "landed_readings")


def stored(spark, table):
    return table.read(spark).select(*table.columns).collect()


def test_upserting_twice_equals_once(spark, work):
    once = measurements_table(f"{work}/once")
    once.create(spark)
    measurements.upsert_landed(spark, landed(spark), once)
    twice = measurements_table(f"{work}/twice")
    twice.create(spark)
    measurements.upsert_landed(spark, landed(spark), twice)
    measurements.upsert_landed(spark, landed(spark), twice)
    assert_same_rows(stored(spark, twice), stored(spark, once))


def test_batches_split_by_seq_in_any_order_equal_one_batch(spark, work):
    rows = landed(spark)
    whole = measurements_table(f"{work}/whole")
    whole.create(spark)
    measurements.upsert_landed(spark, rows, whole)
    split = measurements_table(f"{work}/split")
    split.create(spark)
    cut = rows.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seq)")).first()[0]
    measurements.upsert_landed(spark, rows.filter(F.col("seq") > cut), split)
    measurements.upsert_landed(spark, rows.filter(F.col("seq") <= cut), split)
    assert_same_rows(stored(spark, split), stored(spark, whole))


def hourly_rows(n: int, station: str = "1"):
    start = dt.datetime(2024, 1, 1, tzinfo=UTC)
    return [
        (i + 1, station, "S", float(i), "ug", "pm10", start + dt.timedelta(hours=i)) for i in range(n)
    ]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_partition_filters_prune_days(spark, work):
    table = measurements_table(f"{work}/m")
    table.create(spark)
    measurements.upsert_landed(spark, landed(spark), table)
    plan = plan_text(table.read(spark, [dt.date(2024, 1, 1)]))
    assert "PartitionFilters: [isnotnull(day" in plan


def test_station_filter_is_pushed_below_the_last_write_window(spark):
    plan = plan_text(measurements.station_history(spark, data_dir(SMALL), "3117", 5))
    assert "EqualTo(station_id,3117)" in plan


def test_bucketed_table_equals_unbucketed_and_rewrites_only_touched_buckets(spark, work):
    rows = landed(spark)
    plain = measurements_table(f"{work}/plain")
    plain.create(spark)
    bucketed = measurements_table(f"{work}/bucketed", buckets=4)
    bucketed.create(spark)
    cut = rows.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seq)")).first()[0]
    for table in (plain, bucketed):
        measurements.upsert_landed(spark, rows.filter(F.col("seq") <= cut), table)
    late = rows.filter((F.col("seq") > cut) & (F.col("station_id") == "3117"))
    for table in (plain, bucketed):
        measurements.upsert_landed(spark, late, table)
    parts = bucketed.upsert(spark, measurements.storable(late).select(*bucketed.columns))
    assert len({b for _, b in parts}) == 1
    assert_same_rows(stored(spark, bucketed), stored(spark, plain))
    plan = plan_text(bucketed.read(spark, parts[:3]))
    assert "PartitionFilters" in plan and "bucket" in plan


def test_report_replaces_only_its_own_date(spark, work):
    from airledger.plans import report as report_jobs

    daily = read_table(spark, data_dir(SMALL), "stored_daily")
    first, second = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    report_jobs.publish_report(spark, daily, f"{work}/r", first)
    report_jobs.publish_report(spark, daily.limit(3), f"{work}/r", second)
    report_jobs.publish_report(spark, daily.limit(5), f"{work}/r", first)
    assert report_jobs.read_report(spark, f"{work}/r", first).count() == 5
    assert report_jobs.read_report(spark, f"{work}/r", second).count() == 3
