"""Keep the station catalogue current from repeated page-by-page scans.

A complete scan of a provider replaces its stations; one that broke off adds or
updates those it saw. So only a provider's last complete scan and the broken
ones after it matter, and no scan has to wait for another.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger import schemas
from airledger.plans.discovery import publish_station_list
from airledger.session import maybe_broadcast, new_work_folder, read_table, use_utc
from airledger.sources import snapshots
from airledger.sources.catalog import select_stations
from airledger.sources.pages import is_stop_page

SCAN = ["provider_id", "scan_id"]


def scan_outcomes(pages: DataFrame) -> DataFrame:
    """One row per scan: the page that ended it, its error, and whether the scan is complete.

    The first page, in order of page and page_id, that failed or holds no records ends
    a scan. The scan is complete if that page is an empty list without an error.
    A scan without such a page broke off after its last one.
    """
    empty = F.col("error").isNull() & F.col("results").isNotNull()
    place = F.struct("page", "page_id", "error", empty.alias("complete"))
    ends = F.min(F.when(is_stop_page(), place)).alias("end")
    return pages.groupBy(*SCAN).agg(ends, F.max(F.struct("page", "page_id")).alias("last")).select(
        *SCAN,
        F.coalesce("end.page", "last.page").alias("page"),
        F.col("end.page_id").alias("end_page_id"),
        F.col("end.error").alias("error"),
        F.coalesce("end.complete", F.lit(False)).alias("complete"),
    )


def current_stations(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Each provider's stations after its last scan, with the scan that last saw each of them.

    Of several records of a station the last by scan, page and position counts.
    Records without an id are skipped.
    """
    finished = F.max(F.when(F.col("complete"), F.col("scan_id"))).over(Window.partitionBy("provider_id"))
    counting = outcomes.withColumn("finished", finished).filter(
        F.col("finished").isNull() | (F.col("scan_id") >= F.col("finished"))
    )
    counting = counting.select(*SCAN, F.struct(F.col("page"), F.col("end_page_id")).alias("end"))
    # One row per scan still in force, so whole pages stay where they are read.
    used = pages.join(maybe_broadcast(counting), SCAN).filter(
        F.col("end.end_page_id").isNull() | (F.struct("page", "page_id") < F.col("end"))
    )
    records = used.select(*SCAN, "page", "page_id", F.posexplode("results").alias("position", "record"))
    last = F.max_by("record", F.struct("scan_id", "page", "page_id", "position")).alias("record")
    return (
        records.filter("record.id IS NOT NULL")
        .groupBy("provider_id", F.col("record.id").alias("station_id"))
        .agg(last, F.max("scan_id").alias("last_scan"))
        .select("provider_id", "station_id", "record.name", "record.locality", "record.country_id", "last_scan")
    )


def catalog_refresh(
    spark: SparkSession,
    tables_dir: str,
    country: int = schemas.DEFAULT_COUNTRY,
    towns: Iterable[str] = schemas.DEFAULT_TOWNS,
    path: str | None = None,
) -> DataFrame:
    """Rebuild the catalogue from all landed scans and republish the station list.

    Under ``path``, new snapshots replace the earlier ``catalog``, ``stations``
    (``id;name`` lines of the selected country and towns) and ``broken_scans``
    (the page and error at which each unfinished scan ended).
    """
    use_utc(spark)
    path = path or new_work_folder(spark, "catalog")
    pages = read_table(spark, tables_dir, "catalog_pages")
    _publish(scan_outcomes(pages), f"{path}/scans")
    outcomes = spark.read.parquet(snapshots.latest_path(spark, f"{path}/scans"))
    _publish(outcomes.filter("NOT complete").select(*SCAN, "page", "error"), f"{path}/broken_scans")
    _publish(current_stations(pages, outcomes), f"{path}/catalog")
    catalog = spark.read.parquet(snapshots.latest_path(spark, f"{path}/catalog"))
    selected = select_stations(catalog.withColumnRenamed("station_id", "id"), country, towns)
    publish_station_list(spark, selected, f"{path}/stations")
    return catalog


def _publish(rows: DataFrame, folder: str) -> None:
    rows.write.parquet(snapshots.next_path(rows.sparkSession, folder))


# The catalogue after every scan, in DuckDB's SQL.
CATALOG_REFRESH = """
WITH placed AS (
  SELECT *, max(error IS NOT NULL OR coalesce(len(results), 0) = 0)
    OVER (PARTITION BY provider_id, scan_id ORDER BY page, page_id ROWS UNBOUNDED PRECEDING) AS stopped
  FROM catalog_pages
),
outcomes AS (
  SELECT provider_id, scan_id, coalesce(arg_min(error IS NULL AND results IS NOT NULL, (page, page_id))
                                        FILTER (stopped), false) AS complete
  FROM placed GROUP BY provider_id, scan_id
),
records AS (
  SELECT *, results[place] AS record
  FROM (SELECT *, generate_subscripts(results, 1) AS place FROM placed WHERE NOT stopped) AS seen
  WHERE scan_id >= coalesce((SELECT max(scan_id) FROM outcomes o
                             WHERE complete AND o.provider_id = seen.provider_id), scan_id)
)
SELECT provider_id, record.id AS station_id, record.name, record.locality, record.country_id, scan_id AS last_scan
FROM records WHERE record.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY provider_id, record.id ORDER BY scan_id DESC, page DESC, page_id DESC, place DESC) = 1
"""
