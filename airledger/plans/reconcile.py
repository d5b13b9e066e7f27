"""Find and repair readings that the service has changed behind the cursors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.operators.keyed import latest_per_key
from airledger.operators.readings import accepted_readings, classify_records
from airledger.plans.cursors import primary_stations
from airledger.plans.measurements import upsert_landed
from airledger.plans.statements import LATEST_LANDED, STATION_LIST_PARSE, accepted_records
from airledger.schemas import MEASUREMENT_KEY
from airledger.session import maybe_broadcast, new_work_folder, read_table, use_utc
from airledger.sources.pages import page_records
from airledger.sources.tables import KeyedTable, measurements_table


def service_readings(pages: DataFrame, stations: DataFrame) -> DataFrame:
    """The service's last accepted record per reading key of the listed stations, under their list names."""
    listed = maybe_broadcast(stations.select("station_id", "name"))
    accepted = accepted_readings(classify_records(page_records(pages).join(listed, "station_id")))
    order = [F.desc("fetched_at"), F.desc("page_id"), F.desc("position")]
    return latest_per_key(accepted.drop("record"), MEASUREMENT_KEY, order)


def differences(service: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per key on which the two sides differ, between each station's first and last service reading.

    ``status`` is ``added``, ``withdrawn`` or ``revised``. Nulls are equal to
    each other, and so are NaNs.
    """
    spans = service.groupBy("station_id").agg(F.min("measure_date").alias("first"), F.max("measure_date").alias("last"))
    inside = F.col("measure_date").between(F.col("first"), F.col("last"))
    stored = stored.join(maybe_broadcast(spans), "station_id").filter(inside)
    sides = [
        side.select(*MEASUREMENT_KEY, F.struct("value", "unit", "name").alias(label))
        for side, label in ((service, "theirs"), (stored, "ours"))
    ]
    # Each side has a key at most once, so the group is a join in which null parts match.
    both = (
        sides[0]
        .unionByName(sides[1], allowMissingColumns=True)
        .groupBy(*MEASUREMENT_KEY)
        .agg(F.first("theirs", ignorenulls=True).alias("theirs"), F.first("ours", ignorenulls=True).alias("ours"))
    )
    same = F.col("theirs.value").eqNullSafe(F.col("ours.value")) & F.col("theirs.unit").eqNullSafe(F.col("ours.unit"))
    status = F.when(F.col("ours").isNull(), "added").when(F.col("theirs").isNull(), "withdrawn").when(~same, "revised")
    return both.withColumn("status", status).filter(F.col("status").isNotNull())


def reconcile(spark: SparkSession, service: DataFrame, table: KeyedTable) -> DataFrame:
    """Store added and revised readings as the service has them; return what differed.

    Withdrawn readings stay stored and cursors are not touched. A repair counts as
    arriving with the newest stored row: older arrivals that are replayed don't
    undo it, later ones replace it.
    """
    found = f"{new_work_folder(spark, 'reconcile')}/differences"
    stored = table.read(spark)
    differences(service, stored).write.parquet(found)
    changed = spark.read.parquet(found)
    newest = stored.agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]
    repairs = changed.filter("status != 'withdrawn'").select(*MEASUREMENT_KEY, "theirs.*", F.lit(newest).cast("long").alias("seq"))
    table.upsert(spark, repairs, prefer_new=True)
    return changed.select(
        *MEASUREMENT_KEY, "status", F.col("ours.value").alias("stored_value"), F.col("theirs.value").alias("service_value")
    ).select("station_id", "parameter", "measure_date", "status", "stored_value", "service_value")


def service_reconcile(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Compare the stored measurements of the primary list's stations with the service, and repair them.

    The measurements table under ``work`` is built from the landed rows on first use.
    """
    use_utc(spark)
    table = measurements_table(f"{work or new_work_folder(spark, 'reconcile')}/measurements")
    if not table.exists(spark):
        table.create(spark)
        upsert_landed(spark, read_table(spark, tables_dir, "landed_readings"), table)
    pages = read_table(spark, tables_dir, "backlog_pages")
    return reconcile(spark, service_readings(pages, primary_stations(spark, tables_dir)), table)


SERVICE_DIFFERENCES = f"""
WITH service AS (
  SELECT station_id, parameter, measure_date, value, unit FROM ({accepted_records('backlog_pages')})
  WHERE station_id IN (SELECT station_id FROM ({STATION_LIST_PARSE}))
  QUALIFY row_number() OVER (PARTITION BY station_id, parameter, measure_date
                             ORDER BY fetched_at DESC, page_id DESC, position DESC) = 1
),
spans AS (SELECT station_id, min(measure_date) AS lo, max(measure_date) AS hi FROM service GROUP BY station_id),
stored AS (
  SELECT l.* FROM ({LATEST_LANDED}) l JOIN spans s ON l.station_id = s.station_id AND measure_date BETWEEN lo AND hi
)
SELECT coalesce(a.station_id, b.station_id) AS station_id, coalesce(a.parameter, b.parameter) AS parameter,
       coalesce(a.measure_date, b.measure_date) AS measure_date,
       CASE WHEN b.station_id IS NULL THEN 'added' WHEN a.station_id IS NULL THEN 'withdrawn' ELSE 'revised' END AS status,
       b.value AS stored_value, a.value AS service_value
FROM service a FULL JOIN stored b ON a.station_id = b.station_id AND a.measure_date = b.measure_date
  AND a.parameter IS NOT DISTINCT FROM b.parameter
WHERE a.station_id IS NULL OR b.station_id IS NULL
   OR a.value IS DISTINCT FROM b.value OR a.unit IS DISTINCT FROM b.unit
"""
