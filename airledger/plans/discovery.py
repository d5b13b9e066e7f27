"""Station discovery: catalogue scan, selection, and the station list file."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger import schemas
from airledger.session import new_work_folder, read_table, use_utc
from airledger.sources import catalog as cat
from airledger.sources import snapshots
from airledger.sources import station_list as sl


def catalog_scan(
    spark: SparkSession, tables_dir: str, countries: Iterable[int] | None = None
) -> DataFrame:
    """Flat catalogue records of every page (repeats kept), optionally by country."""
    use_utc(spark)
    return cat.catalog_records(read_table(spark, tables_dir, "station_catalog"), countries)


def station_select(
    spark: SparkSession,
    tables_dir: str,
    country: int = schemas.DEFAULT_COUNTRY,
    towns: Iterable[str] = schemas.DEFAULT_TOWNS,
) -> DataFrame:
    """Catalogue rows of one country and an exact set of towns: id, name."""
    use_utc(spark)
    return cat.select_stations(read_table(spark, tables_dir, "station_catalog"), country, towns)


def publish_station_list(spark: SparkSession, selected: DataFrame, folder: str) -> DataFrame:
    """Write selected catalogue rows (id, name) as the station list; return it as read back."""
    sl.write_station_list(
        spark, selected.selectExpr("CAST(id AS STRING) AS station_id", "name"), folder
    )
    return sl.split_written_line(sl.read_station_list(spark, folder))


def station_discovery(
    spark: SparkSession,
    tables_dir: str,
    country: int = schemas.DEFAULT_COUNTRY,
    towns: Iterable[str] = schemas.DEFAULT_TOWNS,
    list_path: str | None = None,
) -> DataFrame:
    """Select stations from the whole catalogue and publish them as the station list.

    Every catalogue page is scanned and repeated records are kept. The list is
    written as headerless ``id;name`` lines, as a new snapshot that replaces
    any earlier list under ``list_path``, and the rows are returned as read
    back from it (split at the first ``;``, so names keep their own ``;``).
    """
    use_utc(spark)
    list_path = list_path or new_work_folder(spark, 'station-list')
    selected = cat.select_stations(read_table(spark, tables_dir, "station_catalog"), country, towns)
    return publish_station_list(spark, selected, list_path)


def station_list_parse(spark: SparkSession, tables_dir: str, list_name: str = "primary") -> DataFrame:
    """Accepted station lines of one list: line_id, station_id, name."""
    return sl.parse_station_lines(read_table(spark, tables_dir, "station_list_lines"), list_name)


def station_list_rejects(
    spark: SparkSession, tables_dir: str, list_name: str | None = None
) -> DataFrame:
    """Station-list lines that are neither blank, comment nor a valid pair."""
    return sl.reject_station_lines(read_table(spark, tables_dir, "station_list_lines"), list_name)


def station_list_write(
    spark: SparkSession, tables_dir: str, list_path: str | None = None
) -> DataFrame:
    """Write the primary list's stations as a list file and read it back.

    Returns the stations that survive the round trip. A name containing ``;``
    cannot: such stations are reported in a ``losses`` table next to the list
    (see ``station_list_round_trip_losses`` for the lines as read back).
    """
    list_path = list_path or new_work_folder(spark, "station-list")
    parsed = sl.parse_station_lines(read_table(spark, tables_dir, "station_list_lines"), "primary")
    sl.write_station_list(spark, parsed, list_path)
    report_unwritable(spark, parsed, f"{list_path}/losses")
    return sl.parse_station_lines(sl.read_station_list(spark, list_path)).select("station_id", "name")


def report_unwritable(spark: SparkSession, stations: DataFrame, folder: str) -> None:
    """Record, as a new snapshot, the stations whose name cannot survive a list file."""
    (
        stations.filter(F.col("name").contains(";"))
        .select("station_id", "name")
        .coalesce(1)
        .write.mode("errorifexists")
        .parquet(snapshots.next_path(spark, folder))
    )


def station_list_round_trip_losses(spark: SparkSession, list_path: str) -> DataFrame:
    """Lines of a written list that do not read back as one station."""
    return sl.reject_station_lines(sl.read_station_list(spark, list_path))
