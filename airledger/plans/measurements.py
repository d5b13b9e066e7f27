"""Jobs over landed readings and the keyed measurements table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger import schemas
from airledger.operators.daily import in_range
from airledger.operators.keyed import greatest_seq_per_key
from airledger.session import new_work_folder, read_table, use_utc
from airledger.sources import fs
from airledger.sources.tables import KeyedTable, measurements_table

LANDED_COLUMNS = ["seq", *schemas.MEASUREMENT_COLUMNS]


def storable(landed: DataFrame) -> DataFrame:
    """Landed rows that may be stored: a reading without a value is rejected."""
    return landed.filter(F.col("value").isNotNull())


def latest_landed(landed: DataFrame, key=schemas.MEASUREMENT_KEY) -> DataFrame:
    """The last write per key among storable landed rows (greatest seq)."""
    return greatest_seq_per_key(storable(landed).select(*LANDED_COLUMNS), key)


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One landed row per measurement key: the one with the greatest seq."""
    use_utc(spark)
    return latest_landed(read_table(spark, tables_dir, "landed_readings"))


def station_history(
    spark: SparkSession, tables_dir: str, station: str = "3117", n: int = 20
) -> DataFrame:
    """A station's newest ``n`` stored measurements, newest first.

    The station filter is on a key column, so Catalyst pushes it below the
    last-write window into the scan.
    """
    use_utc(spark)
    rows = latest_landed(read_table(spark, tables_dir, "landed_readings"))
    return (
        rows.filter(F.col("station_id") == station)
        .orderBy(F.col("measure_date").desc(), F.col("parameter").asc_nulls_last())
        .limit(n)
        .select(*schemas.MEASUREMENT_COLUMNS)
    )


def stored_history(spark: SparkSession, table: KeyedTable, station: str, n: int = 20) -> DataFrame:
    """A station's newest ``n`` rows of the stored table, newest first, reading no more days than needed.

    Days are opened from the latest back, twice as many each time, until they
    hold ``n`` rows of the station; older days are never read.
    """
    prefix = f"{table.partition}="
    names = [f.removeprefix(prefix) for f in fs.child_folders(spark, table.path) if f.startswith(prefix)]
    days = [dt.date.fromisoformat(name) for name in sorted(names, reverse=True)]
    found, opened, more = 0, 0, 1
    while found < n and opened < len(days):
        found += table.read_station(spark, station, days[opened : opened + more]).limit(n).count()
        opened, more = opened + more, 2 * more
    return (
        table.read_station(spark, station, days[:opened])
        .orderBy(F.col("measure_date").desc(), F.col("parameter").asc_nulls_last())
        .limit(n)
        .select(*schemas.MEASUREMENT_COLUMNS)
    )


def upsert_landed(
    spark: SparkSession, landed: DataFrame, table: KeyedTable
) -> KeyedTable:
    """Upsert storable landed rows into ``table``; the greatest seq wins per key."""
    table.upsert(spark, storable(landed).select(*table.columns))
    return table


def measurements_upsert(
    spark: SparkSession, tables_dir: str, path: str | None = None, buckets: int = 1
) -> DataFrame:
    """Upsert all landed rows into a keyed measurements table and read it back."""
    use_utc(spark)
    table = measurements_table(
        path or f"{new_work_folder(spark, 'measurements')}/measurements", buckets=buckets
    )
    table.create(spark)
    upsert_landed(spark, read_table(spark, tables_dir, "landed_readings"), table)
    return table.read(spark).select(*schemas.MEASUREMENT_COLUMNS)


def measurements_upsert_station_key(
    spark: SparkSession, tables_dir: str, path: str | None = None
) -> DataFrame:
    """The same upsert keyed by station and time only: pollutants overwrite each other."""
    use_utc(spark)
    table = measurements_table(
        path or f"{new_work_folder(spark, 'measurements')}/measurements",
        key=schemas.STATION_TIME_KEY,
    )
    table.create(spark)
    upsert_landed(spark, read_table(spark, tables_dir, "landed_readings"), table)
    return table.read(spark).select(*schemas.MEASUREMENT_COLUMNS)


def valid_readings(
    spark: SparkSession,
    tables_dir: str,
    lo: float = schemas.VALID_MIN,
    hi: float = schemas.VALID_MAX,
) -> DataFrame:
    """Stored measurements with a plausible value, ``lo <= value <= hi``.

    The range filter follows the last write per key, so an implausible
    rewrite removes an older plausible reading.
    """
    use_utc(spark)
    rows = latest_landed(read_table(spark, tables_dir, "landed_readings"))
    return in_range(rows, lo, hi).select(*schemas.MEASUREMENT_COLUMNS)
