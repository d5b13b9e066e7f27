"""All four stages end to end: discover, ingest, aggregate, report.

Each stage reads only what the previous stage wrote: the station list file,
then the measurements table, then the daily table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger import schemas
from airledger.plans.aggregate import aggregate_daily
from airledger.plans.ingest import IngestTables, ingest_pages, seed_cursors
from airledger.plans.report import DEFAULT_REPORT_DATE, publish_report
from airledger.session import new_work_folder, read_table, use_utc
from airledger.sources import catalog as cat
from airledger.sources import cursors as cur
from airledger.sources import station_list as sl
from airledger.sources.tables import daily_table


def discover_stations(
    spark: SparkSession, catalog: DataFrame, country: int, towns, list_path: str
) -> None:
    """Select catalogue stations and write them as the station list.

    A station recorded on several catalogue pages is listed once, under its
    record from the last page (then the last scan) among the selected rows.
    """
    selected = catalog.filter(
        (F.col("country_id") == F.lit(country)) & F.col("locality").isin(list(towns))
    )
    latest = cat.latest_catalog_record(selected)
    stations = latest.selectExpr("CAST(id AS STRING) AS station_id", "name")
    sl.write_station_list(spark, stations, list_path)


def full_refresh(
    spark: SparkSession,
    tables_dir: str,
    country: int = schemas.DEFAULT_COUNTRY,
    towns=schemas.DEFAULT_TOWNS,
    report_date: dt.date = DEFAULT_REPORT_DATE,
    work: str | None = None,
) -> DataFrame:
    """Run discovery, ingest, daily aggregation and the dated report in sequence."""
    use_utc(spark)
    work = work or new_work_folder(spark, "refresh")
    list_path = f"{work}/stations"
    catalog = read_table(spark, tables_dir, "station_catalog")
    discover_stations(spark, catalog, country, towns, list_path)

    stations = sl.split_written_line(sl.read_station_list(spark, list_path))
    tables = IngestTables.under(work)
    seed_cursors(
        spark, cur.import_cursor_files(read_table(spark, tables_dir, "cursor_files")), tables.cursors
    )
    ingest_pages(spark, read_table(spark, tables_dir, "reading_pages"), stations, tables)

    daily = daily_table(f"{work}/daily_averages")
    if not daily.exists(spark):
        daily.create(spark, read_table(spark, tables_dir, "stored_daily"))
    if tables.measurements.has_rows(spark):
        aggregate_daily(spark, tables.measurements.read(spark), daily)

    return publish_report(spark, daily.read(spark), f"{work}/report", report_date)
