"""Keep the table of smog alerts current while landed readings stream in."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airledger import schemas
from airledger.operators import alerts as ops
from airledger.operators.daily import daily_means, in_range
from airledger.operators.keyed import join_null_safe
from airledger.plans.measurements import storable
from airledger.sources import snapshots
from airledger.sources.tables import KeyedTable, daily_table, measurements_table
from airledger.streaming.sources import run_batches

ALERTS = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("parameter", T.StringType()),
        T.StructField("first_day", T.DateType()),
        T.StructField("last_day", T.DateType()),
        T.StructField("days", T.IntegerType()),
        T.StructField("peak", T.FloatType()),
        T.StructField("peak_day", T.DateType()),
    ]
)


def alert_table(path: str) -> KeyedTable:
    """Alerts by station, pollutant and first day, partitioned by the year of the first day.

    A withdrawn alert stays as a row without a last day.
    """
    return KeyedTable(
        path=path,
        schema=ALERTS,
        key=("station_id", "parameter", "first_day"),
        order=lambda: [F.col("last_day").desc_nulls_last()],
        day_of=lambda: F.trunc("first_day", "year"),
        cluster=("station_id", "parameter"),
        partition="year",
    )


@dataclass(frozen=True)
class AlertTables:
    """Readings, their daily means and the alerts. A day that has lost its mean has a null one."""

    measurements: KeyedTable
    daily: KeyedTable
    alerts: KeyedTable

    @classmethod
    def under(cls, folder: str, buckets: int = 1) -> "AlertTables":
        return cls(
            measurements_table(f"{folder}/measurements", buckets=buckets),
            daily_table(f"{folder}/daily"),
            alert_table(f"{folder}/alerts"),
        )


def read_alerts(spark: SparkSession, table: KeyedTable) -> DataFrame:
    """The alerts in force."""
    if not table.has_rows(spark):
        return spark.createDataFrame([], ALERTS)
    return table.read(spark).filter("last_day IS NOT NULL").select(*table.columns)


def revise_alerts(
    spark: SparkSession,
    batch: DataFrame,
    tables: AlertTables,
    changes: str,
    levels: Mapping[str, float] = schemas.GUIDELINE_LEVELS,
) -> None:
    """Apply one micro-batch of landed rows (with seq) to readings, daily means and alerts.

    The changed alerts are first written to a snapshot in the folder ``changes``,
    which belongs to this batch alone. Where one is there already, the batch
    stopped while it was being applied; it is then applied again as it stands,
    since the alerts may be changed in part.
    """
    if snapshots.latest_path(spark, changes) is None:
        rows = storable(batch).filter(ops.level_of(F.col("parameter"), levels).isNotNull())
        rows = rows.select(*tables.measurements.columns).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            parts = tables.measurements.upsert(spark, rows)
            if not parts:
                return
            touched = rows.select("station_id", "parameter", F.to_date("measure_date").alias("day")).distinct()
            _revise_days(spark, touched, parts, tables)
            _write_changes(spark, touched, tables, changes, levels)
        finally:
            rows.unpersist()
    found = spark.read.schema(ALERTS).parquet(snapshots.latest_path(spark, changes))
    tables.alerts.upsert(spark, found, prefer_new=True)


def _revise_days(spark: SparkSession, touched: DataFrame, parts: list, tables: AlertTables) -> None:
    """Recompute the means of the touched days from all their stored readings."""
    key = list(schemas.DAILY_KEY)
    readings = join_null_safe(tables.measurements.read(spark, parts), touched, key, "left_semi")
    means = daily_means(in_range(readings))
    # The greatest name and unit win, so an empty row counts only where no mean is left.
    empty = touched.select(*[F.col(c) if c in key else F.lit(None).alias(c) for c in schemas.DAILY_COLUMNS])
    without = join_null_safe(empty, means.select(*key), key, "left_anti")
    tables.daily.upsert(spark, means.unionByName(without), prefer_new=True)


def _write_changes(
    spark: SparkSession, touched: DataFrame, tables: AlertTables, changes: str, levels: Mapping[str, float]
) -> None:
    months = [r[0] for r in touched.select(F.trunc("day", "month")).distinct().collect()]
    first = min(months)
    # Alerts that ended before the month of the earliest touched day can't meet one.
    near = read_alerts(spark, tables.alerts).filter(F.col("last_day") >= F.date_sub(F.lit(first), 1))
    near = near.join(touched.select(*ops.SERIES).distinct(), ops.SERIES, "left_semi").persist()
    days = join_null_safe(tables.daily.read(spark, months), touched, list(schemas.DAILY_KEY), "left_semi")
    pieces = ops.with_peaks(ops.cut_at(near, touched), tables.daily.read(spark))
    pieces = pieces.union(ops.single_days(ops.judged_days(days, levels)).select(*ops.PIECE))
    revised = ops.joined_pieces(pieces).persist()
    try:
        ops.alert_changes(near, revised).write.parquet(snapshots.next_path(spark, changes))
    finally:
        revised.unpersist()
        near.unpersist()


def stream_alerts(
    spark: SparkSession,
    landed: DataFrame,
    tables: AlertTables,
    checkpoint: str,
    until_caught_up: bool = True,
    every: str = "1 hour",
):
    """Revise the alerts from each micro-batch of landed rows, in any order and split."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        revise_alerts(spark, batch, tables, f"{checkpoint}/alert-changes/{batch_id}")

    return run_batches(landed, handle, checkpoint, until_caught_up, every)


# The alerts after all landed rows, in DuckDB's SQL.
SMOG_ALERTS = """
WITH readings AS (
  SELECT * FROM landed_readings WHERE value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, parameter, measure_date ORDER BY seq DESC) = 1
),
means AS (
  SELECT station_id, parameter, CAST(timezone('UTC', measure_date) AS DATE) AS day, name, unit,
         CAST(avg(CAST(value AS DOUBLE)) AS FLOAT) AS avg_value
  FROM readings WHERE value BETWEEN 0 AND 1000 GROUP BY 1, 2, 3, 4, 5
  QUALIFY row_number() OVER (PARTITION BY station_id, parameter, day
                             ORDER BY name DESC NULLS LAST, unit DESC NULLS LAST) = 1
),
high AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY station_id, parameter ORDER BY day) AS INTEGER) AS stretch
  FROM means WHERE avg_value > CASE parameter WHEN 'pm25' THEN 5 WHEN 'pm10' THEN 15 WHEN 'o3' THEN 100
                                    WHEN 'no2' THEN 10 WHEN 'so2' THEN 40 WHEN 'co' THEN 4000 END
)
SELECT station_id, parameter, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS days,
       max(avg_value) AS peak, arg_min(day, (-avg_value, day)) AS peak_day
FROM high GROUP BY station_id, parameter, stretch
"""
