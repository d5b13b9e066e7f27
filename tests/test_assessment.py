"""Figures per station and histories longer than one pass, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from airledger import schemas
from airledger.operators.report import station_charts
from airledger.plans.backlog import ingest_page_cap
from airledger.sources.pages import counted_pages, page_records
from tests.conftest import data_dir


def test_charts_order_series_alike_and_keep_stations_without_pollutants(spark):
    day = dt.date(2024, 1, 1)
    rows = [
        ("1", "A", day, 3.0, "µg/m³", "so2"),
        ("2", "B", day + dt.timedelta(1), 2.0, None, "no2"),
        ("2", "B", day, 1.0, None, "no2"),
        ("2", "B", day, 4.0, "ppm", "so2"),
        ("2", "B", day, 5.0, "ppm", "xyz"),
        ("3", "C", day, 1.0, None, None),
    ]
    charts = {r.station_id: r for r in station_charts(spark.createDataFrame(rows, schemas.DAILY)).collect()}
    assert [s.parameter for s in charts["2"].series] == ["so2", "no2", "xyz"]
    second = charts["2"].series[1]
    assert (second.label, second.guideline, second.guideline_label) == ("no2 (null)", 10.0, "WHO guideline (no2)")
    assert [(p.time, p.avg_value) for p in second.points] == [
        (dt.datetime(2024, 1, 1), 1.0),
        (dt.datetime(2024, 1, 2), 2.0),
    ]
    assert charts["2"].series[2].guideline_label is None
    assert charts["3"].series == [] and charts["3"].title.endswith("C (ID: 3)")


def test_passes_together_store_what_one_read_would(spark, work):
    pages = ingest_page_cap(spark, data_dir("sf0.001"), max_pages=3, path=f"{work}/capped")
    ingest_page_cap(spark, data_dir("sf0.001"), max_pages=10**6, path=f"{work}/whole")
    capped = spark.read.parquet(f"{work}/capped/readings").drop("pass")
    whole = spark.read.parquet(f"{work}/whole/readings").drop("pass")
    assert capped.count() == whole.count() > 0
    assert capped.exceptAll(whole).isEmpty()
    assert pages.filter("pass > 1").count() > 0
    assert spark.read.parquet(f"{work}/capped/unfinished").count() > 0
    assert spark.read.parquet(f"{work}/whole/unfinished").isEmpty()


def test_page_payloads_are_not_shuffled(spark):
    pages = spark.read.parquet(f"{data_dir('sf0.001')}/reading_pages.parquet")
    plan = page_records(counted_pages(pages))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan
