"""Jobs over fetched reading pages: records, rejects, counts and failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger import schemas
from airledger.operators.cursors import newest_per_station
from airledger.operators.readings import accepted_readings, classify_records, rejected_records
from airledger.session import new_work_folder, read_table, use_utc
from airledger.sources.tables import quarantine_table
from airledger.sources import pages as pg


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "reading_pages")


def paged_readings(
    spark: SparkSession, tables_dir: str, max_pages: int = schemas.MAX_PAGES
) -> DataFrame:
    """Raw records of the counted pages of every fetch, flat and unparsed."""
    return pg.paged_readings(_pages(spark, tables_dir), max_pages).select(
        "page_id",
        F.col("position").cast("int").alias("position"),
        "run_id",
        "station_id",
        "page",
        "value",
        "parameter_name",
        "units",
        "datetime_from_utc",
    )


def readings_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records of every page as typed measurement rows."""
    classified = classify_records(pg.page_records(_pages(spark, tables_dir)))
    return accepted_readings(classified).select(
        "page_id",
        F.col("position").cast("int").alias("position"),
        "station_id",
        "value",
        "unit",
        "parameter",
        "measure_date",
    )


def readings_rejected(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Quarantine records that cannot become measurements; return the quarantine table.

    Rejected records are upserted into a quarantine table keyed by page and
    position, as JSON text with a reason, so re-running adds nothing twice.
    """
    pages = _pages(spark, tables_dir)
    quarantine = quarantine_table(path or f"{new_work_folder(spark, 'quarantine')}/quarantine")
    quarantine.create(spark)
    quarantine.upsert(spark, rejected_records(classify_records(pg.page_records(pages))))
    return quarantine.read(spark).select("page_id", "position", "station_id", "raw", "reason")


def page_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per page, and per station over all its pages.

    The station totals are an aggregate joined back on station id; adaptive
    execution broadcasts that small side, so a busy station is not gathered
    in one task.
    """
    pages = _pages(spark, tables_dir).select(
        "page_id", "station_id", "page", pg.record_count().alias("records")
    )
    totals = pages.groupBy("station_id").agg(F.sum("records").alias("station_total"))
    return pages.join(totals, "station_id", "left").select(
        "page_id", "station_id", "page", "records", F.col("station_total").cast("long")
    )


def fetch_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed pages with the number of non-empty pages before them in their fetch."""
    pages = _pages(spark, tables_dir).select(
        "page_id",
        "run_id",
        "station_id",
        "page",
        "error",
        F.when(F.size("results") > 0, 1).otherwise(0).alias("_kept"),
    )
    earlier = (
        Window.partitionBy(*pg.FETCH)
        .orderBy("page")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        pages.withColumn("pages_kept", F.coalesce(F.sum("_kept").over(earlier), F.lit(0)))
        .filter(F.col("error").isNotNull())
        .select(
            "page_id", "run_id", "station_id", "page", "error", F.col("pages_kept").cast("int")
        )
    )


def ingest_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and station: non-empty pages, accepted and rejected records, newest time."""
    pages = _pages(spark, tables_dir)
    per_page = pages.groupBy(*pg.FETCH).agg(
        F.sum(F.when(F.size("results") > 0, 1).otherwise(0)).cast("int").alias("pages"),
        F.max(F.col("error").isNotNull()).alias("failed"),
    )
    records = classify_records(pg.page_records(pages))
    per_record = records.groupBy(*pg.FETCH).agg(
        F.sum(F.when(F.col("reason").isNull(), 1).otherwise(0)).cast("long").alias("accepted"),
        F.sum(F.when(F.col("reason").isNotNull(), 1).otherwise(0)).cast("long").alias("rejected"),
        F.max(F.when(F.col("reason").isNull(), F.col("measure_date"))).alias("newest"),
    )
    return per_page.join(per_record, list(pg.FETCH), "left").select(
        "run_id",
        "station_id",
        "pages",
        F.coalesce("accepted", F.lit(0).cast("long")).alias("accepted"),
        F.coalesce("rejected", F.lit(0).cast("long")).alias("rejected"),
        "newest",
        "failed",
    )


def newest_accepted_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's newest accepted reading time over all pages."""
    classified = classify_records(pg.page_records(_pages(spark, tables_dir)))
    return newest_per_station(accepted_readings(classified))
