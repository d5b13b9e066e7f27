"""Fetching reading pages from the measurement service, spread over Spark tasks.

A Spark Python data source: the fetch plan (station, start time) is split
into input partitions, and each task pages through its stations with a
fetcher function supplied by the caller, so the HTTP client, credentials and
retries stay outside this library. For every station a run requests pages
1, 2, ... with the same start time, up to an empty page, a failed page or the
page cap, and pauses between pages to respect the service's rate limit (the
pause applies per task, so divide the allowed rate by the number of tasks).
The output has the layout of landed pages: land it with ``land_pages`` and
ingest the landed files (``streaming.ingest.stream_ingest`` or
``plans.ingest.ingest_pages``), so the service is called once per page.

The fetcher is named as ``"package.module:function"`` and must be importable on
the executors. It is called as ``fetch(station_id, start, page, limit)`` with
``start`` a UTC ``datetime`` and returns a list of records shaped like the
service's JSON: ``{"value", "parameter": {"name", "units"}, "period":
{"datetime_from": {"utc", "local"}, "datetime_to": {"utc", "local"}}}``.
Exceptions end that station's fetch only and are recorded in ``error``.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import time
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from airledger import schemas
from airledger.session import use_utc

FETCHED_PAGES = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("requested_from", T.TimestampType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("error", T.StringType()),
        T.StructField("results", T.ArrayType(schemas.PAGE_RECORD)),
    ]
)


def _record(r: dict | None) -> tuple | None:
    """A service record (JSON-shaped dict) as a tuple in PAGE_RECORD order."""
    if r is None:
        return None

    def span(s):
        return None if s is None else (s.get("utc"), s.get("local"))

    parameter = r.get("parameter")
    period = r.get("period")
    return (
        None if r.get("value") is None else str(r.get("value")),
        None if parameter is None else (parameter.get("name"), parameter.get("units")),
        None if period is None else (span(period.get("datetime_from")), span(period.get("datetime_to"))),
    )


class _Stations(InputPartition):
    def __init__(self, stations: list[tuple[str, str]]):
        self.stations = stations


class _PagesReader(DataSourceReader):
    def __init__(self, options: dict):
        self.plan = json.loads(options["plan"])
        self.fetcher = options["fetcher"]
        self.run_id = int(options.get("run_id", "0"))
        self.page_size = int(options.get("page_size", str(schemas.PAGE_SIZE)))
        self.max_pages = int(options.get("max_pages", str(schemas.MAX_PAGES)))
        self.pause = float(options.get("pause_seconds", "0"))
        self.tasks = max(1, int(options.get("tasks", "1")))

    def partitions(self):
        groups = [self.plan[i :: self.tasks] for i in range(self.tasks)]
        return [_Stations(g) for g in groups if g]

    def read(self, partition: _Stations) -> Iterator[tuple]:
        module, _, name = self.fetcher.partition(":")
        fetch = getattr(importlib.import_module(module), name)
        for station_id, start_text in partition.stations:
            start = dt.datetime.fromisoformat(start_text)
            for page in range(1, self.max_pages + 1):
                fetched_at = dt.datetime.now(dt.timezone.utc)
                try:
                    records = fetch(station_id, start, page, self.page_size)
                except Exception as error:
                    yield (self.run_id, station_id, page, start, fetched_at, repr(error), None)
                    break
                yield (self.run_id, station_id, page, start, fetched_at, None, [_record(r) for r in records])
                if not records:
                    break
                if self.pause:
                    time.sleep(self.pause)


class MeasurementPages(DataSource):
    """``spark.read.format("measurement_pages")``: pages fetched per station."""

    @classmethod
    def name(cls) -> str:
        return "measurement_pages"

    def schema(self) -> T.StructType:
        return FETCHED_PAGES

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return _PagesReader(self.options)


def fetch_pages(
    spark: SparkSession,
    plan: DataFrame,
    fetcher: str,
    run_id: int,
    page_size: int = schemas.PAGE_SIZE,
    max_pages: int = schemas.MAX_PAGES,
    pause_seconds: float = 0.0,
    tasks: int | None = None,
) -> DataFrame:
    """Fetch one run's pages for a plan (station_id, start_from) with ``fetcher``.

    The plan has one row per listed station, so it is passed to the tasks as
    an option. Each page gets a ``page_id`` derived from (run, station, page),
    so a re-fetched page keeps its identity.
    """
    use_utc(spark)
    spark.dataSource.register(MeasurementPages)
    start_text = F.date_format("start_from", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    stations = [(r[0], r[1]) for r in plan.select("station_id", start_text).collect()]
    tasks = tasks or spark.sparkContext.defaultParallelism
    pages = (
        spark.read.format(MeasurementPages.name())
        .option("plan", json.dumps(stations))
        .option("fetcher", fetcher)
        .option("run_id", str(run_id))
        .option("page_size", str(page_size))
        .option("max_pages", str(max_pages))
        .option("pause_seconds", str(pause_seconds))
        .option("tasks", str(tasks))
        .load()
    )
    return pages.withColumn("page_id", F.xxhash64("run_id", "station_id", "page"))


def land_pages(pages: DataFrame, landing: str) -> None:
    """Append one run's fetched pages to a landing folder as new files.

    Landing first means retries and re-evaluation read files instead of calling
    the service again; ``streaming.ingest.stream_ingest`` then picks the new
    files up as one micro-batch holding whole fetches.
    """
    pages.write.mode("append").parquet(landing)


SCANNED_CATALOG = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("locality", T.StringType()),
        T.StructField("country_id", T.IntegerType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("scanned_at", T.TimestampType()),
    ]
)


class _Countries(InputPartition):
    def __init__(self, country_id: int):
        self.country_id = country_id


class _CatalogReader(DataSourceReader):
    def __init__(self, options: dict):
        self.countries = json.loads(options["countries"])
        self.fetcher = options["fetcher"]
        self.pause = float(options.get("pause_seconds", "0"))

    def partitions(self):
        return [_Countries(c) for c in self.countries]

    def read(self, partition: _Countries) -> Iterator[tuple]:
        module, _, name = self.fetcher.partition(":")
        fetch = getattr(importlib.import_module(module), name)
        page = 1
        while True:
            scanned_at = dt.datetime.now(dt.timezone.utc)
            try:
                records = fetch(partition.country_id, page)
            except ConnectionError:
                # The pages read so far are kept; the scan of this country ends.
                return
            if not records:
                return
            for r in records:
                yield (r.get("id"), r.get("name"), r.get("locality"), partition.country_id, page, scanned_at)
            page += 1
            if self.pause:
                time.sleep(self.pause)


class CatalogPages(DataSource):
    """``spark.read.format("catalog_pages")``: catalogue records, page by page, per country."""

    @classmethod
    def name(cls) -> str:
        return "catalog_pages"

    def schema(self) -> T.StructType:
        return SCANNED_CATALOG

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return _CatalogReader(self.options)


def scan_catalog(
    spark: SparkSession, countries: list[int], fetcher: str, pause_seconds: float = 0.0
) -> DataFrame:
    """Scan the station catalogue of each country, one task per country.

    ``fetcher`` (``"package.module:function"``) is called as
    ``fetch(country_id, page)`` and returns a list of ``{"id", "name",
    "locality"}`` records; an empty page ends the scan, and a
    ``ConnectionError`` ends it keeping the pages already read. The result has
    the layout of the ``station_catalog`` table.
    """
    spark.dataSource.register(CatalogPages)
    return (
        spark.read.format(CatalogPages.name())
        .option("countries", json.dumps([int(c) for c in countries]))
        .option("fetcher", fetcher)
        .option("pause_seconds", str(pause_seconds))
        .load()
    )
