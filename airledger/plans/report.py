"""Report jobs over the daily-means table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airledger import schemas
from airledger.functions import day_text
from airledger.operators import report as rep
from airledger.session import new_work_folder, read_table, use_utc

DEFAULT_REPORT_DATE = dt.date(2025, 1, 1)

REPORT = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("parameter", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("avg_value", T.FloatType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("guideline", T.DoubleType()),
        T.StructField("report_date", T.StringType()),
    ]
)


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "stored_daily")


def daily_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` daily rows in report order."""
    return rep.preview(_daily(spark, tables_dir), n)


def report_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, distinct stations and distinct pollutants of the daily table."""
    return rep.summarize(_daily(spark, tables_dir))


def distinct_stations_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations and pollutants in order of first appearance in report order."""
    return rep.first_appearance(_daily(spark, tables_dir))


def guideline_overlay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every daily row with the guideline level of its pollutant."""
    return rep.with_guidelines(_daily(spark, tables_dir)).select(*schemas.DAILY_COLUMNS, "guideline")


def report_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One day-ordered series per station and pollutant, for charting."""
    return rep.build_series(_daily(spark, tables_dir))


def series_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display labels of every series, guideline line and station title."""
    return rep.series_labels(_daily(spark, tables_dir))


def station_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The data of one figure per station, in order of station id."""
    return rep.station_charts(_daily(spark, tables_dir)).orderBy("station_id")


def station_display_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One display name per station."""
    return rep.station_display_names(_daily(spark, tables_dir))


def series_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One unit per station and pollutant series: that of its earliest day."""
    return rep.series_units(_daily(spark, tables_dir))


def single_series(
    spark: SparkSession, tables_dir: str, station: str = "3117", parameter: str = "pm10"
) -> DataFrame:
    """One station's series of one pollutant, in day order."""
    daily = _daily(spark, tables_dir)
    return (
        daily.filter((F.col("station_id") == station) & (F.col("parameter") == parameter))
        .orderBy("day")
        .select("day", "avg_value", "name", "unit")
    )


def write_report(
    spark: SparkSession, rows: DataFrame, path: str, report_date: dt.date, storage: str = "parquet"
) -> None:
    """Write report rows under their report date, replacing only that date's output."""
    (
        rows.withColumn("report_date", F.lit(report_date.isoformat()))
        # Range partitioning by report order: each file holds whole, ordered series.
        .repartitionByRange("station_id", "parameter")
        .sortWithinPartitions(*rep.report_order())
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("report_date")
        .format(storage)
        .save(path)
    )


def read_report(spark: SparkSession, path: str, report_date: dt.date, storage: str = "parquet") -> DataFrame:
    """The report rows written under ``report_date``."""
    return (
        spark.read.schema(REPORT)
        .format(storage)
        .load(path)
        .filter(F.col("report_date") == report_date.isoformat())
    )


def publish_report(
    spark: SparkSession, daily: DataFrame, path: str, report_date: dt.date, storage: str = "parquet"
) -> DataFrame:
    """Build the report rows of a daily table, write them, and read them back in order."""
    write_report(spark, rep.report_rows(daily), path, report_date, storage)
    return (
        read_report(spark, path, report_date, storage)
        .orderBy(*rep.report_order())
        .select(*[f.name for f in REPORT.fields if f.name != "report_date"])
    )


def daily_report(
    spark: SparkSession,
    tables_dir: str,
    report_date: dt.date = DEFAULT_REPORT_DATE,
    path: str | None = None,
) -> DataFrame:
    """Chart-ready daily series with labels and guideline levels, under a report date."""
    path = path or f"{new_work_folder(spark, 'report')}/report"
    return publish_report(spark, _daily(spark, tables_dir), path, report_date)


def report_export(
    spark: SparkSession,
    tables_dir: str,
    report_date: dt.date = DEFAULT_REPORT_DATE,
    path: str | None = None,
) -> DataFrame:
    """Write the report under its date and read that date back with text dates."""
    path = path or f"{new_work_folder(spark, 'report')}/report"
    write_report(spark, rep.report_rows(_daily(spark, tables_dir)), path, report_date)
    return read_report(spark, path, report_date).select(
        "report_date",
        "station_id",
        "parameter",
        "day",
        day_text(F.col("day")).alias("day_text"),
        "avg_value",
        "label",
        "guideline",
    )
