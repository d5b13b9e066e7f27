"""Fetching pages through the data source and ingesting them."""

from __future__ import annotations

import datetime as dt
from pyspark.sql import types as T
from airledger.sources.service import fetch_pages


def test_pages_respect_the_page_cap(spark):
    plan = spark.createDataFrame(
        [("1", dt.datetime(2024, 1, 1, 5, tzinfo=dt.timezone.utc))], "station_id string, start_from timestamp"
    )
    pages = fetch_pages(spark, plan, "tests.fake_service:fetch", run_id=1, page_size=4, max_pages=2)
    rows = pages.collect()
    assert [r.page for r in sorted(rows, key=lambda r: r.page)] == [1, 2]
    first = sorted(rows, key=lambda r: r.page)[0].results[0]
    assert first.period.datetime_from.utc == "2024-01-01T05:00:00Z"


def test_catalog_scan_reads_until_an_empty_page_and_keeps_pages_before_a_failure(spark):
    from airledger.sources.catalog import catalog_records
    from airledger.sources.service import scan_catalog

    scanned = scan_catalog(spark, [77, 5], "tests.fake_service:catalog")
    per_country = {r.country_id: r["count"] for r in scanned.groupBy("country_id").count().collect()}
    assert per_country == {77: 6, 5: 2}
    assert catalog_records(scanned, [5]).columns == ["id", "name", "locality", "country_id", "page"]
