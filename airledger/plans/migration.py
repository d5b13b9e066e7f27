"""Move keyed tables to another storage format, and prove that nothing was lost."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger import schemas
from airledger.plans.measurements import upsert_landed
from airledger.session import new_work_folder, read_table, use_utc
from airledger.sources import snapshots
from airledger.sources.tables import KeyedTable, daily_table, measurements_table


def move_table(
    spark: SparkSession, table: KeyedTable, folder: str, storage: str, options: Mapping[str, str] | None = None
) -> KeyedTable:
    """Write ``table`` in another format as the next snapshot under ``folder``.

    The copy has the same columns, key and partitions, and takes upserts like the
    original. It replaces an earlier copy once it is complete.
    """
    copy = replace(table, path=snapshots.next_path(spark, folder), format=storage, options=dict(options or {}))
    copy.create(spark, table.read(spark).select(*table.columns))
    return copy


def _row_hashes(columns: list[str]) -> list[Column]:
    """Two hashes of a row that also tell which of its columns are null."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "0").otherwise("1") for c in columns])
    return [F.xxhash64(nulls, *columns), F.xxhash64(*columns[::-1], nulls, F.lit(1))]


def mismatches(original: DataFrame, copy: DataFrame, group: list[str]) -> DataFrame:
    """Per group, the number of rows that only one of two tables has, repeats counted.

    Nulls equal nulls and NaN equals NaN. Counts and sums of row hashes are compared
    first, so only groups that differ have their rows shuffled. Groups without a
    difference are left out.
    """
    columns = original.columns
    both = original.withColumn("_side", F.lit(1)).unionByName(copy.select(*columns).withColumn("_side", F.lit(-1)))
    sums = [F.sum(h.cast("decimal(38,0)") * F.col("_side")).alias(f"_sum{i}") for i, h in enumerate(_row_hashes(columns))]
    totals = both.groupBy(*group).agg(F.sum("_side").alias("_count"), *sums)
    differ = totals.filter("_count != 0 OR _sum0 != 0 OR _sum1 != 0").select(*[F.col(c).alias(f"_{c}") for c in group])
    same_group = F.lit(True)
    for column in group:
        same_group &= F.col(column).eqNullSafe(F.col(f"_{column}"))
    rows = both.join(differ, same_group, "left_semi").groupBy(*columns).agg(F.sum("_side").alias("_left"))
    return rows.groupBy(*group).agg(F.sum(F.abs("_left")).alias("mismatches")).filter("mismatches > 0")


def compare_by_station(original: DataFrame, copy: DataFrame, day: Column) -> DataFrame:
    """Per station of either table: the copy's rows and days, and the rows that don't match."""
    by_day = [df.withColumn("_day", day) for df in (original, copy)]
    wrong = mismatches(*by_day, ["station_id", "_day"]).groupBy("station_id").agg(F.sum("mismatches").alias("mismatches"))
    stations = by_day[0].select("station_id", F.lit(None).cast("date").alias("_day"), F.lit(0).alias("_row"))
    stations = stations.union(by_day[1].select("station_id", "_day", F.lit(1)))
    counted = stations.groupBy("station_id").agg(
        F.sum("_row").alias("rows"), F.min("_day").alias("first_day"), F.max("_day").alias("last_day")
    )
    wrong = wrong.withColumnRenamed("station_id", "_station")
    return counted.join(wrong, F.col("station_id").eqNullSafe(F.col("_station")), "left").select(
        "station_id", "rows", "first_day", "last_day", F.coalesce("mismatches", F.lit(0)).alias("mismatches")
    )


def table_migration(
    spark: SparkSession,
    tables_dir: str,
    storage: str = "orc",
    options: Mapping[str, str] | None = None,
    work: str | None = None,
) -> DataFrame:
    """Move the stored measurements and daily means to another format and compare, station by station."""
    use_utc(spark)
    work = work or new_work_folder(spark, "migration")
    measurements, daily = measurements_table(f"{work}/measurements"), daily_table(f"{work}/daily_averages")
    if not measurements.exists(spark):
        measurements.create(spark)
        upsert_landed(spark, read_table(spark, tables_dir, "landed_readings"), measurements)
    if not daily.exists(spark):
        daily.create(spark, read_table(spark, tables_dir, "stored_daily"))
    found = []
    for name, table, columns, day in (
        ("measurements", measurements, schemas.MEASUREMENT_COLUMNS, F.to_date("measure_date")),
        ("daily_averages", daily, schemas.DAILY_COLUMNS, F.col("day")),
    ):
        copy = move_table(spark, table, f"{work}/{storage}/{name}", storage, options)
        compared = compare_by_station(
            table.read(spark).select(*columns), copy.read(spark).select(*columns), day
        )
        found.append(compared.select(F.lit(name).alias("table_name"), "*"))
    return found[0].union(found[1])


# What a copy without a fault gives, in DuckDB's SQL.
TABLE_MIGRATION = """
WITH readings AS (
  SELECT * FROM landed_readings WHERE value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, parameter, measure_date ORDER BY seq DESC) = 1
),
both_tables AS (
  SELECT 'measurements' AS table_name, station_id, CAST(timezone('UTC', measure_date) AS DATE) AS day FROM readings
  UNION ALL
  SELECT 'daily_averages', station_id, day FROM stored_daily
)
SELECT table_name, station_id, count(*) AS rows, min(day) AS first_day, max(day) AS last_day, 0 AS mismatches
FROM both_tables GROUP BY table_name, station_id
"""
